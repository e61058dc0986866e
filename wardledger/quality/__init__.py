"""Data quality checks for source feeds, referential integrity and load jobs."""
