"""Tests for archiving the relation master table, using small inputs with hand-computed results."""

import pytest

from stormcell.plans.masters.merges import current_relations, upsert_relations
from stormcell.plans.masters.retention import RelationHistory
from stormcell.workspace import create_small_df
from tests.support import assert_rows, utc

IDS = (1, 2, 3, 4, 5)
SCHEMA = """begintime string, rnc_id bigint, nodeb_id bigint, cell_id bigint, dest_rnc bigint, dest_cellid bigint,
    source_file string, c52001 double, c52002 double, loaded_at timestamp"""
LOADS = [
    ("2015-07-18 10:00:00", *IDS, "z", 100.0, None, utc("2015-07-19")),
    ("2015-07-18 10:00:00", *IDS, "b", 1.0, None, utc("2999-01-01")),
    ("2015-07-18 23:30:00", *IDS, "b", 2.0, float("nan"), utc("2015-07-19")),
    ("2015-07-18 24:00:00", *IDS, "b", 50.0, 50.0, utc("2015-07-19")),
    ("2015-07-19 00:00:00", *IDS, "b", 4.0, 8.0, utc("2015-07-20")),
]
ARCHIVED_ROW = ("archive", "2015-07-18 00:00:00", *IDS, 2, 3.0, None)
RETAINED_ROW = ("detail", "2015-07-19 00:00:00", *IDS, 1, 4.0, 8.0)


@pytest.fixture
def history(spark, tmp_path):
    relation_history = RelationHistory(spark, str(tmp_path))
    relation_history.start_from(create_small_df(spark, LOADS, SCHEMA))
    return relation_history


def files(table_dir, day):
    return set(table_dir.glob(f"data/*/load_day={day}/*.parquet"))


def test_archiving_deletes_all_versions_of_expired_partitions_only(
    spark, history, tmp_path
):
    history.master.replace(history.master.read(["2015-07-18"]), ["2015-07-18"])
    retained_files = files(tmp_path / "master", "2015-07-19")
    assert history.archive_before("2015-07-19") == ["2015-07-18"]
    assert_rows(history.read(), [ARCHIVED_ROW, RETAINED_ROW])
    assert files(tmp_path / "master", "*") == retained_files
    assert_rows(
        spark.read.parquet(history.quarantine_dir).select("begintime"),
        [("2015-07-18 24:00:00",)],
    )

    archived_files = files(tmp_path / "archive", "2015-07-18")
    assert [history.archive_before("2015-07-20") for _ in range(2)] == [
        ["2015-07-19"],
        [],
    ]
    assert_rows(history.read(), [ARCHIVED_ROW, ("archive", *RETAINED_ROW[1:])])
    assert files(tmp_path / "archive", "2015-07-18") == archived_files and not files(
        tmp_path / "master", "*"
    )


def test_rerun_completes_interrupted_archiving_and_lists_superseded_folders(
    spark, history, tmp_path, monkeypatch
):
    def failing_drop(days):
        raise InterruptedError

    monkeypatch.setattr(history.master, "drop", failing_drop)
    with pytest.raises(InterruptedError):
        history.archive_before("2015-07-19")
    assert history.archive.parts() == ["2015-07-18"]
    assert_rows(history.read().groupBy("tier").sum("n_periods"), [("detail", 3)])

    resumed_history = RelationHistory(spark, str(tmp_path))
    resumed_history.archive_before("2015-07-19")
    assert_rows(resumed_history.read(), [ARCHIVED_ROW, RETAINED_ROW])
    (superseded_dir,) = tmp_path.glob("master/data/*/load_day=2015-07-18")
    assert resumed_history.master.superseded_folders() == [str(superseded_dir)]


def test_late_arriving_rows_are_added_to_archived_totals(spark, tmp_path):
    history = RelationHistory(spark, str(tmp_path))
    history.master.replace(create_small_df(spark, LOADS, SCHEMA))
    history.archive_before("2015-07-19")
    assert spark.read.parquet(history.quarantine_dir).count() == 1
    late_df = create_small_df(
        spark, [("2015-07-18 11:00:00", *IDS, "c", 10.0, 7.0, None)], SCHEMA
    )
    upsert_relations(history.master, late_df.drop("loaded_at"))
    history.archive_before("2015-07-19")
    assert_rows(history.read(), [(*ARCHIVED_ROW[:-3], 3, 13.0, 7.0), RETAINED_ROW])


def test_upsert_supersedes_existing_rows_regardless_of_file_name_or_load_time(
    spark, tmp_path
):
    master = RelationHistory(spark, str(tmp_path)).master
    master.replace(create_small_df(spark, LOADS[:2], SCHEMA))
    assert_rows(current_relations(master.read()).select("c52001"), [(1.0,)])
    updates_df = create_small_df(
        spark, [("2015-07-18 10:00:00", *IDS, "a", 0.5, None, None)], SCHEMA
    )
    upsert_relations(master, updates_df.drop("loaded_at"))
    assert_rows(current_relations(master.read()).select("c52001"), [(0.5,)])


def test_invalid_cutoff_date_raises_without_archiving(history):
    with pytest.raises(ValueError):
        history.archive_before("yesterday")
    assert history.master.parts() == ["2015-07-18", "2015-07-19"]
