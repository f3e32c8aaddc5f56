"""The daily load from plain files. All file content, the broken text too, is made up for the tests."""

import gzip
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from stormcell.plans.measurements import wide
from stormcell.plans.measurements.documents import Dialect
from stormcell.plans.measurements.load import LoadFailed, LoadSettings, load_folder
from stormcell.sinks.parquet import StagedDataset
from stormcell.sources.record_schema import SchemaError
from tests.landing import NOON, TODAY, YESTERDAY, Landing
from tests.odd_tables import (
    CELL_IDS,
    RELATION_IDS,
    cell,
    document_xml,
    group_xml,
    relation_ldn,
    schema_text,
)
from tests.support import assert_rows


@pytest.fixture
def landing(tmp_path):
    return Landing(tmp_path / "RNC999 mount")


def single_cell_document(value, day=TODAY):
    return document_xml(
        f"{day}T12:00:00-04:00", group_xml(1, "1 2 ", (cell(5, 6), f"{value} NIL "))
    )


def summarize_outcomes(outcomes):
    return [(outcome.outcome, outcome.n_rows) for outcome in outcomes]


def snapshot_files(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_writes_relations_as_typed_snappy_parquet(spark, landing):
    landing.configure("UMTSCELL", ["C1", "C2", "C3"])
    objects = (relation_ldn(7, 8, 31, 9), "1 2.5 1e2 "), (
        relation_ldn(7, 8, 32, "010"),
        "4 null ",
    )
    landing.add(
        "day 1/A+B%20|RNC31.xml",
        document_xml(f"{TODAY}T12:00:00.250-04:00", group_xml(1, "1 2 3 ", *objects)),
    )

    assert summarize_outcomes(landing.load(spark, table="UMTSCELL", reducers=1)) == [
        ("written", 2),
        ("empty", 0),
    ]
    assert_rows(
        landing.stored(spark),
        [
            (NOON, 31, 7, 8, 31, 9, "/day 1/A+B%20|RNC31.xml", 1.0, 2.5, 100.0),
            (NOON, 31, 7, 8, 32, 10, "/day 1/A+B%20|RNC31.xml", 4.0, None, None),
        ],
    )
    (part_file,) = (landing.output / "current").glob("*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"
    assert pq.read_schema(part_file).names == [
        "begintime",
        *RELATION_IDS,
        "source_file",
        "c1",
        "c2",
        "c3",
    ]
    assert [path.name for path in landing.output.iterdir()] == ["current"]


def test_reads_compressed_files_and_quarantines_empty_files(spark, landing):
    landing.add("RNC1.xml.gz", gzip.compress(single_cell_document(3).encode()))
    landing.add(
        "RNC2.xml", single_cell_document(4).replace("AB5", "\xe9 5").encode("latin-1")
    )
    landing.add("RNC3 (copy).xml", "")
    landing.load(spark)
    assert_rows(
        landing.stored(spark), [(NOON, 1, 5, 6, 3.0, None), (NOON, 2, 5, 6, 4.0, None)]
    )
    assert_rows(
        landing.report(spark, "quarantine").select("file_path", "reason"),
        [("/RNC3 (copy).xml", "malformed")],
    )
    assert landing.report(spark, "files").count() == 3


def test_writes_both_outputs_when_current_and_previous_day_match(spark, landing):
    landing.add("RNC1.xml", single_cell_document(3))
    assert summarize_outcomes(landing.load(spark, previous_day=TODAY)) == [
        ("written", 1),
        ("written", 1),
    ]
    assert (
        landing.stored(spark, "previous").collect() == landing.stored(spark).collect()
    )


def test_skip_other_days_keeps_all_load_day_rows(spark, landing):
    for rnc_id, day in enumerate(
        [TODAY, "2015-07\n-03", "2015&#45;07-03", "2014-01-01"]
    ):
        landing.add(f"RNC{rnc_id}.xml", single_cell_document(3, day))
    assert summarize_outcomes(landing.load(spark, skip_other_days=True)) == [
        ("written", 3),
        ("empty", 0),
    ]
    assert landing.report(spark, "files").count() == 3


def test_refuses_to_overwrite_existing_dataset_but_writes_missing_one(spark, landing):
    landing.add("RNC1.xml", single_cell_document(3))
    landing.load(spark)
    before = snapshot_files(landing.output / "current")
    landing.add("RNC2.xml", single_cell_document(4))
    landing.add("RNC3.xml", single_cell_document(5, YESTERDAY))
    with pytest.raises(LoadFailed, match="already exists") as exc_info:
        landing.load(spark)
    assert summarize_outcomes(exc_info.value.outcomes) == [
        ("refused", 2),
        ("written", 1),
    ]
    assert snapshot_files(landing.output / "current") == before
    assert landing.report(spark, "files").select("reported_at").distinct().count() == 2


def test_restart_writes_only_the_missing_day(spark, landing, monkeypatch):
    landing.add("RNC1.xml", single_cell_document(3))
    landing.add("RNC2.xml", single_cell_document(4, YESTERDAY))
    original_publish = StagedDataset.publish

    def publish_only_current(dataset):
        if dataset.target.endswith("previous"):
            raise OSError("stopped by the test")
        original_publish(dataset)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(StagedDataset, "publish", publish_only_current)
        landing.load(spark, run_id="night")
    assert [path.name for path in landing.output.iterdir()] == ["current"]

    before = snapshot_files(landing.output)
    assert summarize_outcomes(landing.load(spark, run_id="night")) == [
        ("kept", 1),
        ("written", 1),
    ]
    after = snapshot_files(landing.output)
    assert before.items() < after.items()
    assert summarize_outcomes(landing.load(spark, run_id="night")) == [
        ("kept", 1),
        ("kept", 1),
    ]
    assert snapshot_files(landing.output) == after


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        (single_cell_document(1)[:-30], "malformed"),
        (single_cell_document("many"), "bad_value"),
    ],
)
def test_strict_load_writes_no_output_on_invalid_input(spark, landing, text, reason):
    landing.add("RNC1.xml", single_cell_document(3))
    landing.add("RNC2.xml", text)
    with pytest.raises(LoadFailed, match=f"/RNC2.xml: {reason}"):
        landing.load(spark, strict=True)
    assert not landing.output.exists()
    assert landing.report(spark, "quarantine").count() == 1


def test_strict_load_rejects_malformed_lookup_line(spark, landing):
    (landing.root / "groups.csv").write_text("1,HSPA\r\nseven,HSPA\r\n")
    with pytest.raises(LoadFailed, match="line 2 of .*groups.csv"):
        landing.load(spark, strict=True)


def test_rejects_schema_with_missing_key_fields(spark, landing):
    landing.add("RNC1.xml", single_cell_document(3))
    (landing.root / "schema.avsc").write_text(schema_text(CELL_IDS[:2], ["C1"]))
    with pytest.raises(SchemaError, match="lacks the key fields cell_id"):
        landing.load(spark)


@pytest.mark.parametrize(
    ("dialect", "row"),
    [
        (Dialect(), (NOON, 7, 5, 6, None, None, 8.0)),
        (
            Dialect(line_feed_separates=True, controller_from_name=True),
            (NOON, 1, 5, 6, 8.0, 9.0, None),
        ),
    ],
)
def test_dialects(spark, landing, dialect, row):
    landing.configure("HSPA", ["C1", "C2", "C12"])
    landing.add(
        "RNC_relay7/RNC1.xml",
        document_xml(f"{TODAY}T12:00:00Z", group_xml(1, "1\n2", (cell(5, 6), "8 9"))),
    )
    landing.load(spark, dialect=dialect)
    assert_rows(landing.stored(spark), [row])


def test_concatenates_counter_list_split_across_elements(spark, landing):
    landing.add(
        "RNC1.xml",
        single_cell_document("3 4").replace("1 2 ", "1 </measTypes><measTypes>2 "),
    )
    landing.load(spark)
    assert_rows(landing.stored(spark), [(NOON, 1, 5, 6, 3.0, 4.0)])


@pytest.mark.parametrize(
    ("table", "n_counters", "max_reports"),
    [("HSPA", 20, 10), ("HSPA", 150, 999), ("HSPA", 40, 10), ("UMTSCELL", 40, 10)],
)
def test_keeps_last_non_null_value_in_narrow_wide_and_skewed_tables(
    spark, landing, monkeypatch, table, n_counters, max_reports
):
    monkeypatch.setattr(wide, "MAX_REPORTS_PER_KEY", max_reports)
    rng, expected = random.Random(n_counters), {}
    landing.configure(
        table, [f"C{i}" for i in range(n_counters)], also_allowed=[f"C{n_counters}"]
    )
    for file_name in (f"RNC1_{i:02}.xml" for i in range(12)):
        groups = []
        for sampler in (rng.sample, rng.choices, rng.sample):
            counter_ids, objects = sampler(range(n_counters + 2), k=12), []
            for cell_id in (0, 0, rng.randrange(1, 30), 30):
                values = [
                    rng.choice(["NIL", str(rng.randrange(99))])
                    for _ in range(rng.randint(9, 14))
                ]
                values = ["NIL"] if cell_id == 30 else values
                objects.append((relation_ldn(1, cell_id, 2, 3), " ".join(values)))
                key = (
                    (NOON, 1, 1, cell_id)
                    if table == "HSPA"
                    else (NOON, 1, 1, cell_id, 2, 3, f"/{file_name}")
                )
                non_null = {
                    counter: float(value)
                    for counter, value in zip(counter_ids, values)
                    if value != "NIL"
                }
                expected.setdefault(key, {}).update(non_null)
            groups.append(group_xml(1, " ".join(map(str, counter_ids)), *objects))
        groups.append(group_xml(1, "unlisted", (relation_ldn(1, 31, 2, 3), "1")))
        expected[(NOON, 1, 1, 31, *key[4:])] = {}
        landing.add(file_name, document_xml(f"{TODAY}T12:00:00Z", *groups))
    landing.load(spark, table=table)
    assert_rows(
        landing.stored(spark),
        [
            (*key, *map(counters.get, range(n_counters)))
            for key, counters in expected.items()
        ],
    )


@pytest.mark.parametrize(
    "change",
    [
        {"table": ""},
        {"current_day": "20150721"},
        {"previous_day": "2015-02-30"},
        {"previous_output": "a"},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(LoadSettings("HSPA", TODAY, YESTERDAY, "a", "b"), **change)


def test_rejects_missing_file_paths_before_reading():
    settings = LoadSettings("HSPA", TODAY, YESTERDAY, "a", "b")
    with pytest.raises(ValueError, match="schema_file, allow_list_file"):
        load_folder(
            None,
            settings,
            input_dir="in",
            schema_file="",
            group_lookup_file="g",
            allow_list_file="",
        )
