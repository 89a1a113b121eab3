"""Base station category and position lookups, the station dimension and the handover graph."""
