"""DuckDB reference query for sender arrival gaps. Tests compare its result with the streaming job's output."""

SILENCES_SQL = """
SELECT sender, arrived_at AS silent_since, lead(arrived_at) OVER in_time AS resumed_at,
       (epoch_us(coalesce(lead(arrived_at) OVER in_time, max(arrived_at) OVER ())) - epoch_us(arrived_at)) / 1e6
           AS silent_seconds
FROM (SELECT DISTINCT sender, arrived_at FROM pm_files)
WINDOW in_time AS (PARTITION BY sender ORDER BY arrived_at)
QUALIFY silent_seconds > 4500
"""
