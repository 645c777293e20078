"""Structured Streaming jobs that incrementally update tables as data arrives.

Streams that maintain warehouse tables use those tables as their state. A state store would have to
duplicate every event and could not resume from a full refresh. Daily traffic, payment matching and
alerts need additional state: daily traffic keeps it in an ID table, the others in Spark's state store.
"""
