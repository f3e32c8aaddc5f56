import pytest
from pyspark import TaskContext

from stormcell.plans.inputs import load_inputs
from stormcell.plans.measurements import jobs, plain_sql
from stormcell.plans.measurements.load import LoadSettings, run_load
from tests.brute_force import measurements as expected
from tests.support import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    "name",
    [
        "pm_load_umtscell",
        "pm_load_restart",
        "pm_backfill_days",
        "pm_object_keys",
        "pm_counter_values",
        "pm_object_quarantine",
        "pm_group_inventory",
        "pm_value_accounting",
        "pm_counter_coverage",
        "pm_merge_conflicts",
        "pm_layout_changes",
        "pm_delivery_delays",
        "pm_missing_periods",
    ],
)
def test_job_matches_brute_force(spark, data_dir, name):
    assert_rows(getattr(jobs, name)(spark, data_dir), getattr(expected, name)(data_dir))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.pm_group_lookup, plain_sql.GROUP_LOOKUP_SQL),
        (jobs.pm_allow_list, plain_sql.ALLOW_LIST_SQL),
        (jobs.pm_duplicate_files, plain_sql.DUPLICATE_FILES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_cell_load_writes_rows_and_reports_all_files_and_errors(
    spark, data_dir, tmp_path
):
    assert_rows(
        jobs.pm_load_hspa(spark, data_dir, str(tmp_path)),
        expected.pm_load_hspa(data_dir),
    )

    files = expected.files(data_dir)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report/files").drop("reported_at"),
        [(f.file_path, f.status, f.begintime or None) for f in files],
    )
    invalid_objects = [
        o
        for o in expected.objects(data_dir)
        if o.fault and o.table == "HSPA" and expected.on_load_days(o.file)
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report/quarantine").select(
            "file_path", "reason", "xml_text"
        ),
        [(f.file_path, f.status, f.xml_text) for f in files if f.status != "ok"]
        + [(o.file.file_path, o.fault[0], None) for o in invalid_objects],
    )


def test_task_retries_do_not_change_output(spark, odd_dir, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    files_df, lookups, schema = load_inputs(spark, odd_dir, "UMTSCELL")
    output_paths = f"{tmp_path}/current", f"{tmp_path}/previous"
    settings = LoadSettings(
        "UMTSCELL", *expected.DAYS, *output_paths, report_dir=str(tmp_path)
    )
    run_load(
        files_df.mapInArrow(fail_first_attempt, files_df.schema),
        lookups,
        schema,
        settings,
    )
    assert_rows(spark.read.parquet(*output_paths), expected.pm_load_umtscell(odd_dir))
    assert spark.read.parquet(f"{tmp_path}/files").count() == len(
        expected.files(odd_dir)
    )


def test_file_audit_quarantines_invalid_files_with_raw_xml(spark, data_dir, tmp_path):
    assert_rows(
        jobs.pm_file_audit(spark, data_dir, str(tmp_path)),
        expected.pm_file_audit(data_dir),
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [
            (file.file_path, file.status, file.xml_text)
            for file in expected.files(data_dir)
            if file.status != "ok"
        ],
    )


def test_strict_load_reports_an_error_for_each_failed_sender(spark, data_dir, tmp_path):
    assert_rows(
        jobs.pm_load_strict(spark, data_dir, str(tmp_path)),
        expected.pm_load_strict(data_dir),
    )
    sender_by_path = {file.file_path: file.sender for file in expected.files(data_dir)}
    for failure in (
        spark.read.parquet(f"{tmp_path}/verdicts")
        .filter("outcome = 'failed'")
        .collect()
    ):
        assert (
            sender_by_path[failure.first_fault.file_path] == failure.sender
            and failure.first_fault.reason
        )


def test_writes_rejected_lookup_lines_with_line_numbers(spark, odd_dir, tmp_path):
    jobs.pm_group_lookup(spark, odd_dir, f"{tmp_path}/groups")
    jobs.pm_allow_list(spark, odd_dir, f"{tmp_path}/counters")
    for lookup, line_numbers in (
        ("groups", [*range(8, 15)]),
        ("counters", [21, 22, 23, 24, 29]),
    ):
        assert (
            sorted(
                row.line_no
                for row in spark.read.parquet(f"{tmp_path}/{lookup}/rejected").collect()
            )
            == line_numbers
        )
