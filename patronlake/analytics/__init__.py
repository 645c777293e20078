"""Reports built on the cleaned tables for finance, customer service and marketing."""
