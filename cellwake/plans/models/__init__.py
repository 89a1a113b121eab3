"""Models that predict missing labels: demographics, place categories and content types."""
