"""Customer scoring and ranking for sales campaigns, on Apache Spark."""

__version__ = "0.1.0"
