"""Subscriber jobs: rosters, demographic labels, and population and segment comparisons."""
