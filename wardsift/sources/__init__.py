"""Data sources and sinks: the warehouse, the mart and shared scratch storage."""
