"""Silver layer: a common data model for both hospitals, with quality flags and SCD Type 2 history."""
