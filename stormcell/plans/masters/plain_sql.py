"""Reference DuckDB queries over the input tables. Tests compare their results with the master jobs' output."""

CELL_COUNTERS = [f"c{number}" for number in range(41001, 41017)]
RELATION_COUNTERS = [f"c{number}" for number in range(52001, 52013)]

VALID_BEGINTIME = r"""
    regexp_full_match(begintime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND try_cast(begintime AS TIMESTAMP) IS NOT NULL"""


def _latest_values_sql(counters: list[str], precedence: str) -> str:
    return ", ".join(
        f"first({c} ORDER BY {precedence}, {c} DESC) FILTER (isfinite({c})) AS {c}"
        for c in counters
    )


COMPACTED_CELLS_SQL = f"""
SELECT begintime, rnc_id, nodeb_id, cell_id, {_latest_values_sql(CELL_COUNTERS, "loaded_at DESC")},
       max(loaded_at) AS loaded_at
FROM hspa_master WHERE {VALID_BEGINTIME}
GROUP BY begintime, rnc_id, nodeb_id, cell_id
"""

COMPACTED_RELATIONS_SQL = f"""
SELECT begintime, rnc_id, nodeb_id, cell_id, dest_rnc, dest_cellid,
       {_latest_values_sql(RELATION_COUNTERS, "loaded_at DESC, source_file DESC")},
       count(DISTINCT source_file) AS n_files, max(loaded_at) AS loaded_at
FROM umtscell_master WHERE {VALID_BEGINTIME}
GROUP BY begintime, rnc_id, nodeb_id, cell_id, dest_rnc, dest_cellid
"""

# The compacted cell master as a common table expression, with the begin time cast to timestamp and date.
PERIODS_CTE = f"""periods AS (
    SELECT *, try_cast(begintime AS TIMESTAMP) AS t, try_cast(left(begintime, 10) AS DATE) AS local_day
    FROM ({COMPACTED_CELLS_SQL}))"""

KEY_USAGE_SQL = """
SELECT table_name, record_key, count(*) AS n_rows, max(loaded_at) AS last_loaded_at
FROM (SELECT 'HSPA' AS table_name, concat_ws('|', begintime, rnc_id, nodeb_id, cell_id) AS record_key, loaded_at
      FROM hspa_master
      UNION ALL
      SELECT 'UMTSCELL', concat_ws('|', begintime, rnc_id, nodeb_id, cell_id, dest_rnc, dest_cellid, source_file),
             loaded_at
      FROM umtscell_master)
GROUP BY ALL
"""

_ALL_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, left(begintime, 10) AS load_day, '{c.upper()}' AS counter,
               if(isfinite({c}), {c}, NULL) AS v FROM {table.lower()}_master"""
    for table, counters in (("HSPA", CELL_COUNTERS), ("UMTSCELL", RELATION_COUNTERS))
    for c in counters
)

COUNTER_PROFILE_SQL = f"""
SELECT table_name, load_day, counter, count(*) AS n_rows, count(v) AS n_values, count(*) FILTER (v = 0) AS n_zero,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM ({_ALL_VALUES}) GROUP BY ALL
"""

MIGRATED_CELLS_SQL = f"""
SELECT begintime, rnc_id, nodeb_id, cell_id, {", ".join(CELL_COUNTERS[:13])},
       coalesce(c41014, 0) AS c41014, NULL::DOUBLE AS c41017, 0::DOUBLE AS c41018
FROM hspa_master
"""

RELATION_TIERS_SQL = f"""
WITH periods AS ({COMPACTED_RELATIONS_SQL})
SELECT 'detail' AS tier, begintime, rnc_id, nodeb_id, cell_id, dest_rnc, dest_cellid, 1::BIGINT AS n_periods,
       {", ".join(RELATION_COUNTERS)}
FROM periods WHERE begintime >= '2015-07-20'
UNION ALL
SELECT 'archive', left(begintime, 10) || ' 00:00:00', rnc_id, nodeb_id, cell_id, dest_rnc, dest_cellid, count(*),
       {", ".join(f"sum({c})" for c in RELATION_COUNTERS)}
FROM periods WHERE begintime < '2015-07-20' GROUP BY ALL
"""
