"""Incremental processing: merge new deliveries into existing tables and track history."""
