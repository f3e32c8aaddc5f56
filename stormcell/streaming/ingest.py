"""Incrementally ingest raw files into the ``pm_files`` and ``alert_lines`` tables.

This lists and opens millions of small files once rather than once per job. The tables also serve as
sources for the streaming jobs. Each file is read only once, so it must be fully written before it gets
its final name. Spark skips empty files and file names that start with a dot or an underscore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stormcell.functions.sql import aliased_columns
from stormcell.sources.files import explode_lines, relative_path_sql
from stormcell.sources.filesystem import Location
from stormcell.streaming.base import MAX_BATCH_BYTES, with_trigger


def _read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.text(folder, wholetext=True, recursiveFileLookup=True).select(
        *aliased_columns(
            file_path=relative_path_sql("_metadata.file_path", Location(spark, folder)),
            arrived_at="_metadata.file_modification_time",
            text="make_valid_utf8(value)",
        )
    )


def measurement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``pm_files`` rows from a landing directory with one subdirectory per sender."""
    return _read_landing_files(spark, folder).selectExpr(
        "file_path",
        "regexp_extract(file_path, '^/([^/]*)/', 1) AS sender",
        "arrived_at",
        "text AS xml_text",
    )


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``alert_lines`` rows from a landing directory with one file per poll."""
    lines = explode_lines(_read_landing_files(spark, folder), "text")
    return lines.selectExpr(
        "file_path", "line_no", "arrived_at", "line_text AS json_text"
    )


RAW_FEEDS = {"pm_files": measurement_files, "alert_lines": feed_lines}


def ingest(
    spark: SparkSession,
    table_name: str,
    folder: str,
    data_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new file under ``folder`` to ``table_name`` in ``data_dir``, exactly once across restarts."""
    stream_df = RAW_FEEDS[table_name](spark, folder).coalesce(
        spark.sparkContext.defaultParallelism
    )
    return with_trigger(stream_df.writeStream, every).start(
        f"{data_dir}/{table_name}.parquet",
        format="parquet",
        checkpointLocation=f"{data_dir}/_progress/{table_name}",
    )
