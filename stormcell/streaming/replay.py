"""Replay stored tables through a streaming job in arrival order to backfill its tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.sql import with_columns
from stormcell.sources.filesystem import Location
from stormcell.streaming.base import StreamJob, read_inbox
from stormcell.workspace import run_concurrently


def replay(job: StreamJob, *tables: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay each table in ``n_batches`` batches ordered by ``arrived_at`` and return the job's result.

    The query is stopped after the first batch and restarted from its checkpoint, so a job directory that
    cannot support recovery is detected early. The job directory must be new.
    """
    spark = job.spark
    tables_by_dir = {
        f"{job.folder}/replay/{index}": table for index, table in enumerate(tables)
    }
    run_concurrently(
        spark,
        *(
            partial(_write_batches, table, n_batches, feed_dir)
            for feed_dir, table in tables_by_dir.items()
        ),
    )
    sources = [
        read_inbox(spark, f"{feed_dir}/inbox", table.schema)
        for feed_dir, table in tables_by_dir.items()
    ]
    for batch_indices in (range(1), range(1, n_batches)):
        query = job.start(*sources, every="0 seconds")
        try:
            for batch_index in batch_indices:
                _deliver_batch(spark, tables_by_dir, batch_index)
                query.processAllAvailable()
        finally:
            query.stop()
    return job.result()


def _deliver_batch(
    spark: SparkSession, feed_dirs: Iterable[str], batch_index: int
) -> None:
    for feed_dir in feed_dirs:
        staging_dir = Location(spark, f"{feed_dir}/waiting/portion={batch_index}")
        if staging_dir.exists():
            staging_dir.move_to(Location(spark, f"{feed_dir}/inbox/{batch_index}"))


def _write_batches(table: DataFrame, n_portions: int, feed: str) -> None:
    arrival_seconds = "unix_seconds(arrived_at)"
    probabilities = [index / n_portions for index in range(1, n_portions)]
    boundaries = table.selectExpr(f"{arrival_seconds} AS second").approxQuantile(
        "second", probabilities, 0.01
    )
    batch_index_expr = " + ".join(
        ["0", *(f"int({arrival_seconds} > {int(boundary)})" for boundary in boundaries)]
    )
    with_columns(table, portion=batch_index_expr).write.parquet(
        f"{feed}/waiting", partitionBy="portion"
    )
    Location(table.sparkSession, f"{feed}/inbox").make_folder()
