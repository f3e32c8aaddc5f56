"""Spark jobs for radio-network counters and hail alerts: load, audit, report and stream."""

__version__ = "0.1.0"
