"""Structured Streaming jobs that incrementally update tables as files and feed lines arrive.

Arbitrarily late data must still be processed, so jobs cannot use watermarks to evict state.
State is instead stored in tables partitioned by day, and each micro-batch reads and rewrites only the
affected partitions. Every batch step is idempotent, so restarting from a checkpoint gives exactly-once results.
"""
