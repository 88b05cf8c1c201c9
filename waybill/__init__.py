"""Build a tested star schema and reports from raw logistics exports with Apache Spark."""

__version__ = "0.1.0"
