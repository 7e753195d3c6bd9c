"""Listening analytics on Spark: from phone signals to plays, weather, marts and reports."""

__version__ = "0.1.0"
