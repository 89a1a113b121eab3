"""Spark jobs that turn mobile-network logs into subscriber and station features."""

__version__ = "0.1.0"
