import pytest

from stormcell.sources.tables import read_table
from stormcell.streaming import jobs
from stormcell.streaming.alerts import ClientEpisodes, FeatureStore
from stormcell.streaming.base import read_inbox
from stormcell.streaming.measurements import (
    CellUpsert,
    HourlyTraffic,
    MeasurementStream,
    RelationAppend,
)
from stormcell.streaming.silences import SilentSenders
from stormcell.streaming.warned_cells import WarnedCells
from tests.brute_force import alerts, measurements
from tests.brute_force import streams as expected
from tests.support import assert_rows, collect_rows

STREAMS = {
    "stream_hspa_upsert": CellUpsert,
    "stream_umtscell_append": RelationAppend,
    "stream_hourly_traffic": HourlyTraffic,
    "stream_silent_senders": SilentSenders,
    "stream_alert_features": FeatureStore,
    "stream_client_episodes": ClientEpisodes,
    "stream_warned_cells": WarnedCells,
}


def assert_final_table(df, job_name, data_dir):
    rows = collect_rows(df)
    for row in rows if "rings" in df.columns else []:
        row.rings = alerts.normalize_json(row.rings)
    assert_rows(rows, getattr(expected, job_name)(data_dir))


@pytest.mark.parametrize("name", STREAMS)
def test_final_table_matches_brute_force(spark, data_dir, name):
    assert_final_table(getattr(jobs, name)(spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_out_of_order_input_and_crash_before_commit(
    spark, odd_dir, tmp_path, name
):
    stream_cls = STREAMS[name]

    def stage_sources(bucket):
        for table in stream_cls.feeds:
            df = read_table(spark, odd_dir, table)
            df.filter(f"pmod(hash(*), 2) = {bucket}").write.parquet(
                f"{tmp_path}/{table}/{bucket}"
            )
            yield read_inbox(spark, f"{tmp_path}/{table}", df.schema)

    def process_and_crash(batch_df, batch_id):
        stream_cls.process(crashing_job, batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    initial_job, crashing_job, resumed_job = (
        stream_cls.from_tables(spark, f"{tmp_path}/job", odd_dir) for _ in range(3)
    )
    initial_job.start(*stage_sources(0)).awaitTermination()
    sources = list(stage_sources(1))
    crashing_job.process = process_and_crash
    with pytest.raises(Exception, match="stopped by the test"):
        crashing_job.start(*sources).awaitTermination()
    resumed_job.start(*sources).awaitTermination()

    assert_final_table(resumed_job.result(), name, odd_dir)
    if issubclass(stream_cls, MeasurementStream):
        files = measurements.files(odd_dir)
        assert_rows(
            spark.read.parquet(f"{tmp_path}/job/untimely").drop("batch_id"),
            [
                (f.file_path, f.sender, f.arrived_at, f.xml_text)
                for f in files
                if f.status == "ok" and not measurements.is_timely(f)
            ],
        )
        assert_rows(
            spark.read.parquet(f"{tmp_path}/job/quarantine")
            .filter("object_pos IS NULL")
            .select("file_path", "reason"),
            [(file.file_path, file.status) for file in files if file.status != "ok"],
        )
    if stream_cls is FeatureStore:
        assert_rows(
            spark.read.parquet(f"{tmp_path}/job/quarantine").select("json_text"),
            [(line.json_text,) for line in alerts.lines(odd_dir) if not line.is_json],
        )
