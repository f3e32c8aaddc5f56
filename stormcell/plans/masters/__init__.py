"""Compaction, merges, migration and profiling for the master tables that every load appends to."""
