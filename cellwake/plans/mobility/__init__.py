"""Subscriber location and movement analysis based on base station signalling events."""
