"""Consumer access to the stored data product: search, lookup, export, catalog and ad hoc SQL."""
