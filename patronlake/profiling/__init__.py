"""Data profiling for the raw feeds, before any cleaning."""
