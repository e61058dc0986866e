"""Column expressions shared by all jobs.

All use built-in Spark functions, never raise on malformed input and are independent of the session
time zone.
"""
