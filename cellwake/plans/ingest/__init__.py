"""Ingest source files into tables, tracking every record as accepted or rejected."""
