"""keyroute: validate and route keyed transaction records with Spark, on tables and streams."""

__version__ = "0.1.0"
