from collections import Counter

import pytest

from stormcell.plans.handovers import jobs, plain_sql, relations
from stormcell.plans.masters.plain_sql import PERIODS_CTE
from tests.brute_force import graphs
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    group_by,
    query_duckdb,
    read_table_rows,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.handover_relation_kpis, plain_sql.RELATION_KPIS_SQL),
        (jobs.one_way_neighbours, plain_sql.NEIGHBOUR_FINDINGS_SQL),
        (jobs.rnc_handover_matrix, plain_sql.CONTROLLER_MATRIX_SQL),
        (jobs.cell_mobility, plain_sql.CELL_MOBILITY_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def cells_and_edges(data_dir):
    rows = query_duckdb(data_dir, plain_sql.RELATION_KPIS_SQL)
    edges = [
        ((row.rnc_id, row.cell_id), (row.dest_rnc, row.dest_cellid), row)
        for row in rows
    ]
    return sorted({cell for edge in edges for cell in edge[:2]}), edges


def test_handover_clusters_match_connected_components(spark, data_dir):
    cells, edges = cells_and_edges(data_dir)
    component_by_cell = graphs.least_connected(
        cells, [(a, b) for a, b, row in edges if row.successes >= 100]
    )
    expected = [
        (*cell, *component_id, len(members), len({rnc for rnc, _ in members}))
        for component_id, members in group_by(cells, component_by_cell.get).items()
        for cell in members
    ]
    assert_rows(jobs.handover_clusters(spark, data_dir), expected)


def test_handover_rank_matches_page_rank(spark, data_dir):
    cells, edges = cells_and_edges(data_dir)
    ranks = graphs.page_rank(
        cells,
        [(a, b, row.successes) for a, b, row in edges if a != b and row.successes > 0],
    )
    assert_rows(
        jobs.handover_rank(spark, data_dir),
        [(*cell, rank) for cell, rank in ranks.items()],
        tolerance=1e-8,
    )


def test_outage_hops(spark, data_dir):
    cells, edges = cells_and_edges(data_dir)
    outages = query_duckdb(
        data_dir,
        f"WITH {PERIODS_CTE} FROM periods WHERE local_day = '2015-07-20' AND c41010 >= 1800",
    )
    failed_cells = {(row.rnc_id, row.cell_id) for row in outages} & set(cells)
    nearest = graphs.find_nearest_targets(
        failed_cells, [(a, b) for a, b, row in edges if row.attempts > 0]
    )
    expected = [
        (
            (*cell, nearest[cell][0], *nearest[cell][1])
            if cell in nearest
            else (*cell, None, None, None)
        )
        for cell in cells
    ]
    assert_rows(jobs.outage_hops(spark, data_dir), expected)


def test_active_relation_counts_are_exact_within_sketch_capacity(spark, data_dir):
    exact_sql = """
        SELECT rnc_id, load_day, count(*) AS n_rows, count(DISTINCT (cell_id, dest_rnc, dest_cellid)) AS n_relations
        FROM (SELECT *, left(begintime, 10) AS load_day FROM umtscell_master)
        WHERE (isfinite(c52001) AND c52001 > 0) OR (isfinite(c52003) AND c52003 > 0)
        GROUP BY rnc_id, ROLLUP (load_day)"""
    assert_matches_sql(
        jobs.approx_active_relations(spark, data_dir), data_dir, exact_sql
    )


def test_high_cardinality_estimates_are_accurate_and_ignore_order_and_duplicates(spark):
    master_df = spark.range(200_000).selectExpr(
        "concat('2015-07-1', id % 2) AS begintime",
        "1L AS rnc_id",
        "id DIV 500 AS cell_id",
        "2L AS dest_rnc",
        "id % 500 AS dest_cellid",
        "1D AS c52001",
        "0D AS c52003",
    )
    baseline, duplicated = (
        {
            row.load_day: row.n_relations
            for row in relations.estimate_active_relations(
                relations.daily_relation_sketches(df)
            ).collect()
        }
        for df in (master_df, master_df.union(master_df).repartition(3))
    )
    assert (
        baseline
        == duplicated
        == pytest.approx(
            {"2015-07-10": 100_000, "2015-07-11": 100_000, None: 200_000}, rel=0.03
        )
    )


def test_rehoming_reduces_border_traffic_and_keeps_loads_within_bounds(spark, data_dir):
    plan = {
        row.nodeb_id: row
        for row in collect_rows(jobs.rnc_rehoming_plan(spark, data_dir))
    }
    latest_site_sql = f"""WITH {PERIODS_CTE}
        SELECT rnc_id, cell_id, last(nodeb_id ORDER BY t, nodeb_id) AS site FROM periods GROUP BY ALL"""
    site_by_cell = {
        (row.rnc_id, row.cell_id): plan[row.site]
        for row in query_duckdb(data_dir, latest_site_sql)
    }
    site_edges = [
        (site_by_cell[a], site_by_cell[b], row.attempts)
        for a, b, row in cells_and_edges(data_dir)[1]
        if {a, b} <= site_by_cell.keys()
    ]
    before = sum(
        attempts for a, b, attempts in site_edges if a.current_rnc != b.current_rnc
    )
    after = sum(
        attempts for a, b, attempts in site_edges if a.proposed_rnc != b.proposed_rnc
    )
    moved_sites = {site for site, row in plan.items() if row.moved}

    assert after < before if moved_sites else after == before
    assert sum(row.border_handovers_before for row in plan.values()) == pytest.approx(
        2 * before
    )
    assert sum(row.border_handovers_after for row in plan.values()) == pytest.approx(
        2 * after
    )
    assert moved_sites <= {
        site.nodeb_id
        for site in read_table_rows(data_dir, "cell_sites")
        if site.rnc_id is not None
    }

    old_load, new_load = Counter(), Counter()
    for row in plan.values():
        old_load[row.current_rnc] += row.load_mb
        new_load[row.proposed_rnc] += row.load_mb
    mean = old_load.total() / len(old_load)
    assert all(
        min(old_load[rnc], 0.75 * mean) - 1e-6
        <= new_load[rnc]
        <= max(old_load[rnc], 1.25 * mean) + 1e-6
        for rnc in old_load
    )
