"""Readers for stored tables, raw files and external record schemas."""
