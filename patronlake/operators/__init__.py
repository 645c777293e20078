"""Generic, domain-independent DataFrame operators.

All operators are designed for skewed data, where a single key or duplicated row accounts for a
large fraction of the input.
"""
