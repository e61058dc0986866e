"""Reusable DataFrame operators for building jobs. All preserve parallelism under key skew."""
