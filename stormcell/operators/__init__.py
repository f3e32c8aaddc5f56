"""Generic DataFrame operators, independent of counters and alerts, that stay parallel under data skew."""
