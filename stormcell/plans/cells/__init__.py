"""Cell reports. Each takes *periods*: the compacted cell master, with one row per cell and begin time.

Windows are partitioned by cell, usually by cell and day, so their size is bounded by the time range.
Sites and controllers can be arbitrarily large, so they are only ever aggregated.
"""
