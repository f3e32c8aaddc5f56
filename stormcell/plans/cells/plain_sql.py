"""What the cell reports return, stated in plain DuckDB SQL over the input tables. Tests compare the two."""

from stormcell.plans.masters.plain_sql import COMPACTED_RELATIONS_SQL, PERIODS_CTE

_DROP_RATE = "sum(c41003) FILTER (c41004 IS NOT NULL) / nullif(sum(c41003 + c41004), 0)"
_CELL_COLUMNS = "rnc_id, nodeb_id, cell_id"

DAILY_KPIS_SQL = f"""
WITH {PERIODS_CTE}
SELECT local_day, {_CELL_COLUMNS}, count(*) AS n_periods, sum(c41005) AS downlink_mb, max(c41008) AS peak_users,
       sum(c41002) FILTER (c41001 IS NOT NULL) / nullif(sum(c41001) FILTER (c41002 IS NOT NULL), 0) AS setup_success,
       {_DROP_RATE} AS drop_rate, 1 - avg(c41010) / 1800 AS availability
FROM periods GROUP BY ALL
"""

CELL_DAYS_SQL = f"""
WITH handovers AS (
    SELECT try_cast(left(begintime, 10) AS DATE) AS local_day, {_CELL_COLUMNS},
           coalesce(sum(c52001) FILTER (soft), 0) + coalesce(sum(c52003) FILTER (hard), 0) AS attempts,
           coalesce(sum(c52002) FILTER (soft), 0) + coalesce(sum(c52004) FILTER (hard), 0) AS successes
    FROM (SELECT *, c52001 >= 0 AND c52002 >= 0 AS soft, c52003 >= 0 AND c52004 >= 0 AS hard
          FROM ({COMPACTED_RELATIONS_SQL}))
    GROUP BY ALL)
SELECT local_day, {_CELL_COLUMNS}, coalesce(n_periods, 0) AS n_periods, downlink_mb, peak_users, setup_success, drop_rate,
       availability, coalesce(attempts, 0) AS handover_attempts, coalesce(successes, 0) AS handover_successes
FROM ({DAILY_KPIS_SQL}) FULL JOIN handovers USING (local_day, {_CELL_COLUMNS})
"""

HOURLY_ROLLUP_SQL = f"""
WITH {PERIODS_CTE}, hours AS (SELECT *, date_trunc('hour', t)::VARCHAR AS local_hour FROM periods)
SELECT local_hour,
       CASE WHEN nodeb_id IS NOT NULL THEN 'site' WHEN rnc_id IS NOT NULL THEN 'controller' ELSE 'network' END AS tier,
       rnc_id, nodeb_id, count(DISTINCT ({_CELL_COLUMNS})) AS n_cells, sum(c41001) AS attempts, sum(c41005) AS downlink_mb,
       {_DROP_RATE} AS drop_rate
FROM hours GROUP BY local_hour, ROLLUP (rnc_id, nodeb_id)
"""

BUSY_HOURS_SQL = f"""
WITH {PERIODS_CTE},
days AS (SELECT local_day, {_CELL_COLUMNS}, sum(c41005) AS day_mb FROM periods GROUP BY ALL)
SELECT local_day, {_CELL_COLUMNS}, a.begintime AS busy_start, a.c41005 + b.c41005 AS downlink_mb,
       list_sum([a.c41012, b.c41012]) AS refused, (a.c41005 + b.c41005) / nullif(day_mb, 0) AS day_share
FROM periods a JOIN periods b USING (local_day, {_CELL_COLUMNS}) JOIN days USING (local_day, {_CELL_COLUMNS})
WHERE b.t = a.t + INTERVAL 30 MINUTE AND a.c41005 + b.c41005 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY local_day, {_CELL_COLUMNS} ORDER BY a.c41005 + b.c41005 DESC, a.t) = 1
"""

WORST_CELLS_SQL = f"""
WITH {PERIODS_CTE},
rated AS (
    SELECT local_day, {_CELL_COLUMNS}, sum(c41003 + c41004) AS releases, {_DROP_RATE} AS drop_rate
    FROM periods GROUP BY ALL HAVING releases >= 100),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY local_day, rnc_id ORDER BY drop_rate DESC, nodeb_id, cell_id) AS place
    FROM rated QUALIFY place <= 5)
SELECT a.local_day, rnc_id, a.place::INT AS place, nodeb_id, cell_id, a.releases, a.drop_rate,
       count(*)::INT AS days_listed
FROM listed a JOIN listed b USING ({_CELL_COLUMNS}) WHERE a.local_day - b.local_day BETWEEN 0 AND 6 GROUP BY ALL
"""


def _consecutive_periods_cte(condition: str) -> str:
    return f"""chains AS (
    SELECT {_CELL_COLUMNS}, min(t) AS first_t, max(t) AS last_t, count(*) AS n_periods
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {_CELL_COLUMNS} ORDER BY t) AS chain_no
          FROM (SELECT *, t > lag(t) OVER (PARTITION BY {_CELL_COLUMNS} ORDER BY t) + INTERVAL 30 MINUTE AS opens
                FROM periods WHERE {condition}))
    GROUP BY {_CELL_COLUMNS}, chain_no)"""


OUTAGES_SQL = f"""
WITH {PERIODS_CTE}, {_consecutive_periods_cte("c41010 >= 1800")}
SELECT rnc_id, nodeb_id, a.cell_id, a.first_t::VARCHAR AS outage_start,
       (a.last_t + INTERVAL 30 MINUTE)::VARCHAR AS outage_end, a.n_periods,
       count(DISTINCT b.cell_id) AS site_cells_down
FROM chains a JOIN chains b USING (rnc_id, nodeb_id)
WHERE b.first_t < a.last_t + INTERVAL 30 MINUTE AND a.first_t < b.last_t + INTERVAL 30 MINUTE
GROUP BY ALL
"""

SLEEPING_CELLS_SQL = f"""
WITH {PERIODS_CTE}, {_consecutive_periods_cte("c41001 = 0 AND c41010 = 0")}
SELECT rnc_id, nodeb_id, s.cell_id, first_t::VARCHAR AS spell_start, last_t::VARCHAR AS last_period, n_periods,
       coalesce(sum(c41001) FILTER (p.cell_id != s.cell_id AND t BETWEEN first_t AND last_t), 0) AS sibling_attempts,
       avg(c41001) FILTER (p.cell_id = s.cell_id) AS usual_attempts
FROM chains s JOIN periods p USING (rnc_id, nodeb_id) WHERE n_periods >= 6 GROUP BY ALL
"""

TRAFFIC_ANOMALIES_SQL = f"""
WITH {PERIODS_CTE},
measured AS (SELECT begintime, {_CELL_COLUMNS}, hour(t) AS h, c41001 AS attempts FROM periods WHERE c41001 IS NOT NULL),
centres AS (SELECT {_CELL_COLUMNS}, h, median(attempts) AS usual FROM measured GROUP BY ALL HAVING count(*) >= 8),
spreads AS (
    SELECT {_CELL_COLUMNS}, h, usual, greatest(median(abs(attempts - usual)), 1) AS spread
    FROM measured JOIN centres USING ({_CELL_COLUMNS}, h) GROUP BY ALL)
SELECT begintime, {_CELL_COLUMNS}, attempts, usual, spread, (attempts - usual) / spread AS score
FROM measured JOIN spreads USING ({_CELL_COLUMNS}, h) WHERE abs(score) > 8
"""

FILLED_GAPS_SQL = f"""
WITH {PERIODS_CTE},
measured AS (
    SELECT {_CELL_COLUMNS}, time_bucket(INTERVAL 30 MINUTE, t) AS s, avg(c41005) AS v
    FROM periods WHERE c41005 IS NOT NULL GROUP BY ALL),
grid AS (SELECT {_CELL_COLUMNS}, unnest(generate_series(min(s), max(s), INTERVAL 30 MINUTE)) AS s
         FROM measured GROUP BY {_CELL_COLUMNS}),
framed AS (
    SELECT {_CELL_COLUMNS}, s, v,
           max(if(v IS NULL, NULL, [epoch(s), v])) OVER (PARTITION BY {_CELL_COLUMNS} ORDER BY s) AS a,
           min(if(v IS NULL, NULL, [epoch(s), v])) OVER (PARTITION BY {_CELL_COLUMNS} ORDER BY s DESC) AS b
    FROM grid LEFT JOIN measured USING ({_CELL_COLUMNS}, s))
SELECT {_CELL_COLUMNS}, s::VARCHAR AS slot,
       CASE WHEN v IS NOT NULL THEN v
            WHEN b[1] - a[1] <= 5 * 1800 THEN a[2] + (b[2] - a[2]) * (epoch(s) - a[1]) / (b[1] - a[1])
       END AS downlink_mb,
       CASE WHEN v IS NOT NULL THEN 'measured' WHEN b[1] - a[1] <= 5 * 1800 THEN 'filled' ELSE 'missing' END AS origin
FROM framed
"""

INVENTORY_FINDINGS_SQL = f"""
WITH {PERIODS_CTE},
measured AS (SELECT nodeb_id, last(rnc_id ORDER BY t, rnc_id) AS measured_rnc, max(begintime) AS last_period
             FROM periods GROUP BY nodeb_id),
findings AS (
    SELECT nodeb_id, 'unlisted' AS finding FROM measured ANTI JOIN cell_sites USING (nodeb_id)
    UNION ALL SELECT nodeb_id, 'never_measured' FROM cell_sites ANTI JOIN measured USING (nodeb_id)
              WHERE rnc_id IS NOT NULL
    UNION ALL SELECT nodeb_id, if(rnc_id IS NULL, 'planned_but_live', 'other_controller')
              FROM cell_sites JOIN measured USING (nodeb_id) WHERE rnc_id IS DISTINCT FROM measured_rnc
    UNION ALL SELECT nodeb_id, 'no_position' FROM cell_sites
              WHERE lon IS NULL OR lat IS NULL OR abs(lon) > 180 OR abs(lat) > 90 OR (lon = 0 AND lat = 0)
    UNION ALL SELECT nodeb_id, 'no_offset' FROM cell_sites WHERE utc_offset_min IS NULL)
SELECT nodeb_id, finding, rnc_id AS listed_rnc, measured_rnc, last_period
FROM findings LEFT JOIN cell_sites USING (nodeb_id) LEFT JOIN measured USING (nodeb_id)
"""
