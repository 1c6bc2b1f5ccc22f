"""Sinks: partitioned tables, JSON lines and bulk search-index delivery."""
