"""Tests for sources, sinks and the scratch space."""

import bz2
import gzip
import json
import random
import re
import zlib
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkContext

from stormcell.sinks.delimited import read_delimited, write_delimited
from stormcell.sinks.parquet import write_dataset
from stormcell.sinks.versioned import VersionedTable
from stormcell.sources.files import glob_regex, read_whole_files
from stormcell.sources.record_schema import RecordSchema, SchemaError
from stormcell.sources.tables import repartition_if_skewed
from stormcell.workspace import (
    materialize,
    scratch_space,
    get_shared_folder,
    create_small_df,
)
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("pattern", "matching", "others"),
    [
        (
            "/15-07-*/*",
            ["/15-07-01/a.tmp", "/15-07-/"],
            ["/15-07-01/a/b", "/15-06-01/a"],
        ),
        (
            "/a?[0-3][!x].{gz,b*}",
            ["/ab1y.gz", "/a.0_.bz2"],
            ["/a/1y.gz", "/ab1x.gz", "/ab1/.gz", "/ab1y_gz"],
        ),
    ],
)
def test_glob_wildcards_do_not_match_path_separators(pattern, matching, others):
    assert [
        path for path in matching + others if re.fullmatch(glob_regex(pattern), path)
    ] == matching


def test_reads_whole_files_matching_glob(spark, tmp_path):
    for name, text in {
        "day1/a": "one\r\ntwo\n",
        "day1/empty": "",
        "day2/deep/b": "é",
        "other/c": "no",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    files_df = read_whole_files(spark, f"{tmp_path}/day*", "text")
    assert_rows(
        files_df,
        [("/day1/a", "one\r\ntwo\n"), ("/day1/empty", ""), ("/day2/deep/b", "é")],
    )


def test_many_files_are_partitioned_evenly_without_listing_paths_in_plan(
    spark, tmp_path, monkeypatch
):
    for number in range(60):
        (tmp_path / f"{number}.xml").write_text(str(number))
    files_df = read_whole_files(spark, str(tmp_path), "text")
    assert not [path for path in files_df.inputFiles() if path.endswith(".xml")]
    assert_rows(files_df, [(f"/{number}.xml", str(number)) for number in range(60)])
    monkeypatch.setattr("stormcell.sources.files.FILES_PER_TASK", 10)
    assert (
        read_whole_files(
            spark, str(tmp_path), "text", min_tasks=2
        ).rdd.getNumPartitions()
        == 6
    )


@pytest.mark.parametrize("arrow_opens_store", [True, False])
def test_read_whole_files_decompresses_and_replaces_invalid_utf8(
    spark, tmp_path, monkeypatch, arrow_opens_store
):
    if not arrow_opens_store:
        monkeypatch.setattr(
            "stormcell.sources.files.arrow_file_system", lambda root: None
        )
    # The invalid UTF-8 byte is synthetic test data.
    invalid_utf8 = "é\n".encode() + b"\xff"
    contents = {
        "plain": invalid_utf8,
        "two parts.gz": gzip.compress(invalid_utf8[:1])
        + gzip.compress(invalid_utf8[1:]),
        "a.bz2": bz2.compress(invalid_utf8),
        "a.deflate": zlib.compress(invalid_utf8),
    }
    for name, content in (contents | {"empty.gz": b""}).items():
        (tmp_path / name).write_bytes(content)
    expected = [(f"/{name}", "é\n\N{REPLACEMENT CHARACTER}") for name in contents]
    assert_rows(
        read_whole_files(spark, str(tmp_path), "text"), [*expected, ("/empty.gz", "")]
    )


def test_repartitions_only_skewed_input(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    balanced_df = spark.range(0, 200, numPartitions=20)
    assert repartition_if_skewed(balanced_df, "id") is balanced_df
    partition_ids_df = repartition_if_skewed(
        balanced_df.union(spark.range(200, 300, numPartitions=1)), "id"
    ).selectExpr("spark_partition_id() AS task")
    assert (
        partition_ids_df.groupBy("task")
        .count()
        .selectExpr("sum(count) = 300 AND max(count) < 60")
        .first()[0]
    )


def test_delimited_text_round_trip(spark, tmp_path):
    rng = random.Random(1)
    tokens = ["\\", "N", "n", "r", "001", "\n", "\r", "\x01", "\t", '"', "🌩"]
    rows = [
        (None, ""),
        ("\\N", None),
        *(("".join(rng.choices(tokens, k=5)), rng.choice(tokens)) for _ in range(300)),
    ]
    write_delimited(create_small_df(spark, rows, "a string, b string"), str(tmp_path))
    assert_rows(read_delimited(spark, str(tmp_path), ["a", "b"]), rows)


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    for rows in ([(1, "a"), (2, "b")], [(3, "b")]):
        stored_df = write_dataset(
            create_small_df(spark, rows, "n int, day string"),
            str(tmp_path),
            "day",
            mode="overwrite",
        )
    assert_rows(stored_df, [(1, "a"), (3, "b")])


def test_partitions_are_replaced_atomically(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), tens="n DIV 10", parity="n % 2")
    schema = "n int"
    table.replace(create_small_df(spark, [(1,), (2,), (11,)], schema))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stopped by the test"):
        table.replace(
            spark.range(9).selectExpr(
                "int(if(id < 8, id, raise_error('stopped by the test'))) AS n"
            )
        )
    assert table.parts() == ["0/0", "0/1", "1/1"]

    table.replace(create_small_df(spark, [(3,)], schema), ["0/0", "0/1"])
    assert_rows(table.read(), [(3,), (11,)])
    assert_rows(snapshot_df, [(1,), (2,), (11,)])
    assert_rows(spark.read.parquet(*table.superseded_folders()), [(1,), (2,)])


def test_versioned_table_reads_latest_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    for version in range(1, 8):
        table.replace(create_small_df(spark, [(version,)], "n int"), ["all"])
        assert_rows(table.read(), [(version,)])


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_space(spark):
        (part_file,) = materialize(
            spark.range(0, 3, numPartitions=1), "numbers"
        ).inputFiles()
        path = Path(part_file.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize(
    "fields",
    [
        None,
        [{"name": "a"}],
        [{"name": "a", "type": ["int", "string"]}],
        [{"name": "a", "type": {"type": "array", "items": "int"}}],
        [{"name": "a", "type": "int"}, {"name": "A", "type": "int"}],
    ],
)
def test_rejects_invalid_or_nested_record_schemas(fields):
    with pytest.raises(SchemaError):
        RecordSchema.parse(json.dumps({"type": "record", "fields": fields}))


def test_null_in_required_field_fails_job(spark):
    schema = RecordSchema.parse(
        json.dumps({"fields": [{"name": "C1", "type": "double"}]})
    )
    df = create_small_df(spark, [(1.0,), (None,)], "c1 double")
    with pytest.raises(Exception, match="C1 has no value and no default"):
        df.selectExpr(*schema.columns(df, [], cast=True)).collect()
