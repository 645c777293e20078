"""Data-quality checks, the release gate that enforces them, and diagnostics for failed checks."""
