"""Web traffic jobs: cohort totals, sessionization, network load and site audiences."""
