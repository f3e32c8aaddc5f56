"""Tests for merge conflict detection when only a few of many counters are duplicated."""

from stormcell.plans.measurements import audits, jobs
from stormcell.workspace import materialize
from tests import odd_tables
from tests.brute_force import measurements
from tests.odd_tables import cell, document_xml, group_xml
from tests.support import assert_rows, utc


def test_materializes_per_value_rows_only_for_duplicate_counters(
    spark, tmp_path, monkeypatch
):
    counter_ids = [str(i) for i in range(100, 170)]
    full_group = group_xml(
        1,
        " ".join(counter_ids),
        *((cell(1, cell_id), "1 " * len(counter_ids)) for cell_id in range(40)),
    )
    duplicates = [
        ("100 169", 1, "2 1"),
        ("169", 2, "3"),
        ("169", 2, "1"),
        ("101 101", 50, "4 5"),
        ("102", 3, "NIL"),
    ]
    groups = [
        full_group,
        *(
            group_xml(1, ids, (cell(1, cell_id), values))
            for ids, cell_id, values in duplicates
        ),
    ]
    files = [
        (
            f"/RNC1/{i}.xml",
            "sender",
            utc("2015-07-21"),
            document_xml("2015-07-21T12:00:00Z", group),
        )
        for i, group in enumerate(groups)
    ]
    input_dir = odd_tables.write(
        tmp_path,
        pm_files=files,
        pm_group_lines=[(1, "1,HSPA")],
        pm_counter_lines=[
            (int(counter), f"HSPA|C{counter},0") for counter in counter_ids
        ],
    )
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(audits, "materialize", materialize_spy)
    conflicts = jobs.pm_merge_conflicts(spark, input_dir).collect()
    assert_rows(conflicts, measurements.pm_merge_conflicts(input_dir))
    assert sorted((row.counter, row.n_values) for row in conflicts) == [
        ("C100", 2),
        ("C101", 2),
        ("C169", 3),
    ]
    assert max(df.count() for df in materialized_dfs) == 40 + len(duplicates)
