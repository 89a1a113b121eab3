"""Completeness and data quality reports for the input feeds."""
