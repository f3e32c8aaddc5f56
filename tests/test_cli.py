"""The command line. The measurement and feed files are made up for the tests."""

import json
import os
import shutil

import pytest

from stormcell.cli import get_all_jobs, main
from stormcell.functions.times import is_valid_local_datetime
from stormcell.plans.cells import plain_sql as cell_sql
from stormcell.plans.inputs import (
    CURRENT_CELLS,
    CURRENT_RELATIONS,
    cell_periods,
    relation_periods,
)
from stormcell.sinks.versioned import VersionedTable
from stormcell.sources.tables import read_table
from stormcell.streaming.measurements import CellUpsert
from tests.landing import NOON, TODAY, YESTERDAY, Landing
from tests.odd_tables import cell, document_xml, feed_line, group_xml
from tests.support import assert_matches_sql, assert_rows, utc


@pytest.fixture(autouse=True)
def on_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("stormcell.cli.build_session", lambda name: spark)


def run(*args, **options):
    return main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_measurement_load_prints_outcomes_and_fails_on_rerun(spark, tmp_path, capsys):
    landing = Landing(tmp_path)
    landing.add(
        "RNC1.xml",
        document_xml(f"{TODAY}T12:00:00Z", group_xml(1, "1\n2", (cell(5, 6), "3 4"))),
    )
    options = {
        "table": "HSPA",
        "input": tmp_path / "input",
        "schema": tmp_path / "schema.avsc",
        "group_lookup": tmp_path / "groups.csv",
        "allow_list": tmp_path / "counters.csv",
        "current_day": TODAY,
        "previous_day": YESTERDAY,
        "current_output": landing.output / "current",
        "previous_output": landing.output / "previous",
        "input_partitions": 2,
    }
    assert [
        run("load-measurements", "--line-feed-separates", **options) for _ in range(2)
    ] == [0, 1]
    outcomes = [
        json.loads(line)["outcome"] for line in capsys.readouterr().out.splitlines()
    ]
    assert outcomes == ["written", "empty", "refused", "empty"]
    assert_rows(landing.stored(spark), [(NOON, 1, 5, 6, 3.0, 4.0)])
    with pytest.raises(SystemExit, match="2"):
        run("load-measurements", **options | {"current_day": "today"})


def test_alert_load_overwrites_output_and_preserves_feed_files(tmp_path):
    paths = [
        "15-06-30/23/55/a",
        "15-07-01/00/00/b c.tmp",
        "15-07-01/00/00/deeper/d",
        "15-07-01/shallow",
    ]
    for path in paths:
        (tmp_path / "feed" / path).parent.mkdir(parents=True, exist_ok=True)
        feature = {
            "geometry": {"rings": [[[1, 2.5]]]},
            "attributes": {"OBJECTID": f"{path}\n"},
        }
        (tmp_path / "feed" / path).write_text(f"{feed_line(feature)}\r\n\n")

    def load_alerts(pattern):
        return run(
            "load-alerts",
            root=tmp_path / "feed",
            pattern=pattern,
            output=tmp_path / "out",
        )

    assert [load_alerts(f"15-{month}-*/*/*/*") for month in ("06", "07", "08")] == [
        0,
        0,
        1,
    ]
    text = "".join(part.read_text() for part in tmp_path.glob("out/part-*"))
    assert text == "\x01".join(["[[[1,2.5]]]", f"{paths[1]}\\n", *17 * ["\\N"]]) + "\n"
    assert all((tmp_path / "feed" / path).exists() for path in paths)


def test_job_writes_result_and_refuses_to_overwrite(spark, odd_dir, tmp_path):
    assert run("run", "cell_outages", data=odd_dir, output=tmp_path) == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), odd_dir, cell_sql.OUTAGES_SQL
    )
    for options in ({}, {"result": tmp_path / "new", "pattern": "*"}):
        with pytest.raises(SystemExit, match="2"):
            run("run", "cell_outages", data=odd_dir, output=tmp_path, **options)


def test_reports_include_upserted_rows(spark, odd_dir, tmp_path):
    tables_dir = shutil.copytree(odd_dir, tmp_path / "tables")
    assert (
        run(
            "run",
            "hspa_master_upsert",
            data=tables_dir,
            output=tables_dir / CURRENT_CELLS,
        )
        == 0
    )
    assert (
        run(
            "run",
            "umtscell_master_upsert",
            data=tables_dir,
            output=tables_dir / CURRENT_RELATIONS,
        )
        == 0
    )
    assert run("run", "cell_daily_kpis", data=tables_dir, output=tmp_path / "kpis") == 0
    for read_periods, table_name in (
        (cell_periods, CURRENT_CELLS),
        (relation_periods, CURRENT_RELATIONS),
    ):
        key_columns = ["begintime", "rnc_id", "nodeb_id", "cell_id"]
        merged_df = (
            spark.read.parquet(f"{tables_dir}/{table_name}/result")
            .filter(is_valid_local_datetime("begintime"))
            .select(key_columns)
        )
        assert (
            read_periods(spark, str(tables_dir)).select(key_columns).distinct().count()
            == merged_df.distinct().count()
        )
        assert (
            read_periods(spark, str(tables_dir)).count()
            > read_periods(spark, odd_dir).count()
        )
    kpis = spark.read.parquet(f"{tmp_path}/kpis/result").collect()
    assert "2015-07-21" in {str(value) for row in kpis for value in row}


def test_superseded_lists_replaced_partitions(spark, tmp_path, capsys):
    table = VersionedTable(spark, str(tmp_path), day="id")
    table.replace(spark.range(2))
    (replaced_dir,) = tmp_path.glob("data/*/day=1")
    table.replace(spark.range(1, 2), ["1"])
    assert (
        run("superseded", table=tmp_path) == 0
        and capsys.readouterr().out == f"{replaced_dir}\n"
    )


def test_landed_files_are_upserted_into_cell_table_exactly_once(spark, tmp_path):
    landing = Landing(tmp_path)
    shutil.copy(tmp_path / "schema.avsc", tmp_path / "HSPA.avsc")
    for path, values in (
        ("north/RNC1 b.xml", "3 NIL"),
        ("north/late/RNC1.xml", "5 NIL"),
        ("RNC1.xml", "7 4"),
    ):
        landing.add(
            path,
            document_xml(
                f"{TODAY}T12:00:00Z", group_xml(1, "1 2", (cell(5, 6), values))
            ),
        )
        os.utime(tmp_path / "input" / path, 2 * (utc(NOON).timestamp(),))
        assert run("ingest", "pm_files", input=tmp_path / "input", data=tmp_path) == 0
        assert run("stream", "cells", data=tmp_path, output=landing.output) == 0
    upsert = CellUpsert.from_tables(spark, str(landing.output), str(tmp_path))
    assert_rows(upsert.result(), [(NOON, 1, 5, 6, 5.0, 4.0)])
    assert_rows(
        read_table(spark, str(tmp_path), "pm_files").select("sender", "arrived_at"),
        [(sender, utc(NOON)) for sender in ("north", "north", "")],
    )


def test_feed_files_are_ingested_as_numbered_lines(spark, tmp_path):
    (tmp_path / "feed/15-07-01").mkdir(parents=True)
    (tmp_path / "feed/15-07-01/poll").write_text("{}\r\n\n[]\n")
    assert run("ingest", "alert_lines", input=tmp_path / "feed", data=tmp_path) == 0
    assert_rows(
        read_table(spark, str(tmp_path), "alert_lines").drop("arrived_at"),
        [
            ("/15-07-01/poll", line_no, text)
            for line_no, text in enumerate(["{}", "", "[]"], start=1)
        ],
    )


def test_list_prints_every_job_with_description(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_jobs().keys()
