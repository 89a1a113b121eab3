"""Data sources and sinks: table schemas, input files and output targets."""
