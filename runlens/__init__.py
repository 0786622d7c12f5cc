"""Health metrics and searchable incidents from the query log of SQL builds, on Spark."""

__version__ = "0.1.0"
