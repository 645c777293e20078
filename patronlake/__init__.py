"""Customer analytics on PySpark: builds unified customer profiles from raw e-commerce feeds."""

__version__ = "0.1.0"
