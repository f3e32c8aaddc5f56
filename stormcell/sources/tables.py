"""Readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.sources.files import path_matches, read_numbered_lines
from stormcell.sources.filesystem import Location

# The two master tables are omitted because external schemas define their counter columns.
TABLE_SCHEMAS = {
    "pm_files": "file_path string, sender string, arrived_at timestamp, xml_text string",
    "pm_group_lines": "line_no bigint, line_text string",
    "pm_counter_lines": "line_no bigint, line_text string",
    "pm_schemas": "schema_name string, schema_text string",
    "alert_lines": "file_path string, line_no bigint, arrived_at timestamp, json_text string",
    "cell_sites": "nodeb_id bigint, rnc_id bigint, site_name string, lon double, lat double, utc_offset_min int",
}
# Lookups are maintained manually, so a CSV file can override each lookup table.
LOOKUP_FILES = {"pm_group_lines": "groups.csv", "pm_counter_lines": "counters.csv"}
MANY_SPLITS_PER_CORE = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, applying its declared schema if it has one."""
    if (
        name in LOOKUP_FILES
        and Location(spark, f"{data_dir}/{LOOKUP_FILES[name]}").exists()
    ):
        return read_numbered_lines(spark, f"{data_dir}/{LOOKUP_FILES[name]}")
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_skewed(
    df: DataFrame, *keys: str, max_tasks: int | None = None
) -> DataFrame:
    """Repartition a scan by ``keys`` across all cores if its largest split would leave half of them idle.

    Spark sizes input splits by compressed bytes, so one split can hold a large share of the rows, such as
    a single row group or many copies of one file. The skew check counts rows per split without reading
    any columns, and is skipped when there are so many splits that a single one has little impact.

    If ``keys`` may also be skewed, set ``max_tasks`` to shuffle only small inputs whose effective
    parallelism is at most that many tasks.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    shuffle_threshold = min(n_cores // 2, max_tasks or n_cores)
    parallelism = df.rdd.getNumPartitions()
    if (
        shuffle_threshold
        < parallelism
        <= (MANY_SPLITS_PER_CORE if max_tasks is None else 2) * n_cores
    ):
        split_counts = (
            df.selectExpr("spark_partition_id() AS split").groupBy("split").count()
        )
        parallelism = split_counts.selectExpr(
            "coalesce(sum(count) / max(count), 0)"
        ).first()[0]
    return df.repartition(n_cores, *keys) if parallelism <= shuffle_threshold else df


def read_measurement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested measurement files, repartitioning for parallel parsing if needed."""
    return repartition_if_skewed(read_table(spark, data_dir, "pm_files"), "file_path")


def read_alert_lines(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Read alert lines, optionally filtered by the path glob ``pattern``, repartitioning for parsing if needed."""
    lines = read_table(spark, data_dir, "alert_lines")
    return repartition_if_skewed(
        lines.filter(path_matches(pattern)) if pattern else lines,
        "file_path",
        "line_no",
    )
