"""What the handover reports return, stated in plain DuckDB SQL over the input tables. Tests compare the two."""

from stormcell.plans.masters.plain_sql import COMPACTED_RELATIONS_SQL, PERIODS_CTE

RELATION_KPIS_SQL = f"""
SELECT *, successes / nullif(attempts, 0) AS success_rate,
       attempts / nullif(sum(attempts) OVER (PARTITION BY rnc_id, cell_id), 0) AS source_share
FROM (SELECT rnc_id, cell_id, dest_rnc, dest_cellid, count(*) AS n_periods,
             coalesce(sum(c52001) FILTER (soft), 0) + coalesce(sum(c52003) FILTER (hard), 0) AS attempts,
             coalesce(sum(c52002) FILTER (soft), 0) + coalesce(sum(c52004) FILTER (hard), 0) AS successes
      FROM (SELECT *, c52001 >= 0 AND c52002 >= 0 AS soft, c52003 >= 0 AND c52004 >= 0 AS hard
            FROM ({COMPACTED_RELATIONS_SQL}))
      GROUP BY ALL)
"""

NEIGHBOUR_FINDINGS_SQL = f"""
WITH relations AS ({RELATION_KPIS_SQL})
SELECT * FROM (
    SELECT rnc_id, cell_id, dest_rnc, dest_cellid,
           CASE WHEN (rnc_id, cell_id) = (dest_rnc, dest_cellid) THEN 'self'
                WHEN NOT EXISTS (FROM relations b WHERE b.rnc_id = a.dest_rnc AND b.cell_id = a.dest_cellid)
                    THEN 'unknown_target'
                WHEN NOT EXISTS (FROM relations b WHERE b.rnc_id = a.dest_rnc AND b.cell_id = a.dest_cellid
                                                    AND b.dest_rnc = a.rnc_id AND b.dest_cellid = a.cell_id)
                    THEN 'no_return' END AS finding,
           attempts
    FROM relations a)
WHERE attempts > 0 AND finding IS NOT NULL
"""

CONTROLLER_MATRIX_SQL = f"""
WITH pairs AS (
    SELECT rnc_id, dest_rnc, count(*) AS n_relations, sum(attempts) AS attempts, sum(successes) AS successes
    FROM ({RELATION_KPIS_SQL}) GROUP BY ALL)
SELECT a.rnc_id, a.dest_rnc, a.n_relations, a.attempts, a.successes / nullif(a.attempts, 0) AS success_rate,
       coalesce(b.attempts, 0) AS reverse_attempts,
       a.attempts / nullif(sum(a.attempts) OVER (PARTITION BY a.rnc_id), 0) AS outgoing_share
FROM pairs a LEFT JOIN pairs b ON b.rnc_id = a.dest_rnc AND b.dest_rnc = a.rnc_id
"""

CELL_MOBILITY_SQL = f"""
WITH {PERIODS_CTE},
moves AS (SELECT *, try_cast(left(begintime, 10) AS DATE) AS local_day FROM ({COMPACTED_RELATIONS_SQL})),
own AS (SELECT local_day, rnc_id, cell_id, sum(c41002) AS setups FROM periods GROUP BY ALL),
leaving AS (SELECT local_day, rnc_id, cell_id, sum(c52001) AS soft_out FROM moves GROUP BY ALL),
arriving AS (
    SELECT local_day, dest_rnc AS rnc_id, dest_cellid AS cell_id, sum(c52001) AS soft_in FROM moves GROUP BY 1, 2, 3)
SELECT local_day, rnc_id, cell_id, setups, soft_out, soft_in, soft_out / nullif(setups, 0) AS handovers_per_setup
FROM own FULL JOIN leaving USING (local_day, rnc_id, cell_id) FULL JOIN arriving USING (local_day, rnc_id, cell_id)
"""
