"""Batch jobs, grouped by domain.

In each package, ``queries.py`` runs the jobs on a warehouse folder with their default parameters,
and ``sql.py`` holds the equivalent DuckDB reference queries that the tests compare against.
"""
