"""Hospital revenue-cycle warehouse on Spark: landing, bronze, silver history, gold tables and reports."""

__version__ = "0.2.0"
