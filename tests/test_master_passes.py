"""Tests that initializing and merging the master tables avoids redundant scans."""

import pytest

from stormcell.operators import joins
from stormcell.plans.masters import jobs, merges
from stormcell.plans.masters.compaction import compact_cells, compact_cells_by_time
from stormcell.plans.measurements import wide
from stormcell.sources.tables import read_table
from stormcell.workspace import materialize, create_small_df
from tests.support import assert_rows, collect_rows, physical_plan
from tests.test_plans import count_plan_nodes

ID_FIELDS = "rnc_id bigint, nodeb_id bigint, cell_id bigint, dest_rnc bigint, dest_cellid bigint"
RELATIONS_SCHEMA = f"begintime string, {ID_FIELDS}, source_file string"


@pytest.mark.parametrize(("max_rows", "n_scans"), [(100, 2), (0, 4)])
def test_merge_relations_scans_inputs_once_unless_skewed(
    spark, monkeypatch, as_if_large, max_rows, n_scans
):
    def make_relations_df(counter, *targets):
        rows = [
            ("2015-07-21 12:00:00", 1, 2, 3, 4, target, "/a", 1.0) for target in targets
        ]
        return materialize(
            create_small_df(spark, rows, f"{RELATIONS_SCHEMA}, {counter} double"),
            "relations",
        )

    monkeypatch.setattr(joins, "MAX_UNCOMBINED_ROWS", max_rows)
    merged_df = merges.merge_relations(
        make_relations_df("c1", 1, 1, 2, 2, None),
        make_relations_df("c2", 2, 3, 3, None),
    )
    assert count_plan_nodes(physical_plan(merged_df), "Scan parquet") == n_scans
    assert merged_df.columns[7:] == ["c1", "loaded_at", "merge_action", "c2"]
    kept_rows = [(target, 1.0, None, "kept") for target in (1, 1, None)]
    inserted_rows = [(target, None, 1.0, "inserted") for target in (3, 3, None)]
    result_df = merged_df.select("dest_cellid", "c1", "c2", "merge_action")
    assert_rows(result_df, [*kept_rows, *inserted_rows, (2, None, 1.0, "replaced")])


@pytest.mark.parametrize(("max_days", "is_sampled"), [(1000, False), (0, True)])
def test_cell_compaction_uses_range_partitioning_only_above_day_limit(
    spark, odd_dir, monkeypatch, max_days, is_sampled
):
    monkeypatch.setattr(joins, "MAX_COUNTED_PARTS", max_days)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_TASK", 1)
    master_df = read_table(spark, odd_dir, "hspa_master")
    for null_column in ("begintime", "cell_id"):
        master_df = master_df.unionByName(
            master_df.drop(null_column), allowMissingColumns=True
        )
    compacted_df = compact_cells_by_time(master_df)
    plan = physical_plan(compacted_df)
    assert (
        count_plan_nodes(plan, "Exchange") == 1
        and ("rangepartitioning" in plan) == is_sampled
    )
    assert_rows(compacted_df, collect_rows(compact_cells(master_df)))


def test_daily_close_does_not_rescan_objects_to_count_keys(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        wide,
        "dealt_evenly",
        lambda *_: pytest.fail("the keys were counted in a pass of their own"),
    )
    assert not jobs.network_daily_close(spark, odd_dir).filter("refreshed").isEmpty()


def test_salt_histogram_detects_hot_key(spark, monkeypatch):
    def estimate_partitions(key, condition="true"):
        histogram = (
            spark.range(20_000)
            .selectExpr(joins.salt_histogram([key], condition))
            .first()[0]
        )
        return joins.estimate_partition_count(spark, histogram, 2**20)

    monkeypatch.setattr(joins, "MAX_UNCOMBINED_ROWS", 1000)
    assert [
        estimate_partitions("id"),
        estimate_partitions("if(id % 5 = 0, NULL, id)"),
        estimate_partitions("id", "false"),
    ] == [157, None, 8]
