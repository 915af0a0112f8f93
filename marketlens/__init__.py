"""Market-wide price signals, company screens and post sentiment on Apache Spark."""

__version__ = "0.1.0"
