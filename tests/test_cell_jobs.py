import pytest

from stormcell.plans.cells import jobs, plain_sql
from stormcell.plans.masters.plain_sql import PERIODS_CTE
from tests.support import (
    assert_matches_sql,
    collect_rows,
    group_by,
    drop_nulls,
    query_duckdb,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.cell_daily_kpis, plain_sql.DAILY_KPIS_SQL),
        (jobs.network_hourly_rollup, plain_sql.HOURLY_ROLLUP_SQL),
        (jobs.cell_busy_hour, plain_sql.BUSY_HOURS_SQL),
        (jobs.worst_cells, plain_sql.WORST_CELLS_SQL),
        (jobs.cell_outages, plain_sql.OUTAGES_SQL),
        (jobs.sleeping_cells, plain_sql.SLEEPING_CELLS_SQL),
        (jobs.cell_traffic_anomalies, plain_sql.TRAFFIC_ANOMALIES_SQL),
        (jobs.cell_gap_fill, plain_sql.FILLED_GAPS_SQL),
        (jobs.site_inventory_audit, plain_sql.INVENTORY_FINDINGS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    rows_by_day_rnc = group_by(
        query_duckdb(data_dir, f"WITH {PERIODS_CTE} FROM periods"),
        lambda row: (row.local_day, row.rnc_id),
    )
    groups = {
        (*key, counter): values
        for key, rows in rows_by_day_rnc.items()
        for counter in ("C41005", "C41007", "C41009", "C41011")
        if (values := drop_nulls(getattr(row, counter.lower()) for row in rows))
    }
    for row in collect_rows(jobs.approx_counter_quantiles(spark, data_dir)):
        values = groups.pop((row.local_day, row.rnc_id, row.counter))
        assert row.n_values == len(values) and row.p50 <= row.p95 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)
    assert not groups
