"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

A claim can be resent or corrected months later, so no watermark could safely evict state. These jobs
therefore keep their state in tables instead of the state store. The tables are partitioned by ID range or by
date, and a micro-batch reads only the partitions it affects, so its cost scales with the batch, not the history.
"""
