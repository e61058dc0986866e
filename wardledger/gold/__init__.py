"""The gold layer: summary tables for reporting, rebuilt from silver."""
