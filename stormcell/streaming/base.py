"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stormcell.functions.sql import with_columns
from stormcell.sinks.parquet import write_partitioned, write_report
from stormcell.sources.filesystem import Location
from stormcell.workspace import scratch_space, create_small_df

MAX_BATCH_BYTES = 256 * 2**30


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, splitting a large backlog into micro-batches."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as ``"5 minutes"``, or ``availableNow`` if no interval is given."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``job_dir``.

    ``feeds`` lists the job's input tables, one per streaming source.
    """

    feeds: tuple[str, ...]

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir

    @classmethod
    def from_tables(cls, spark: SparkSession, job_dir: str, data_dir: str) -> Self:
        """Create the job, loading any required lookups, schema or site inventory from ``data_dir``."""
        return cls(spark, job_dir)

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. Must be idempotent under full or partial retries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last processed batch."""

    def combine(self, *sources: DataFrame) -> DataFrame:
        """Return the single input stream. Jobs with multiple sources must override this to combine them."""
        (source,) = sources
        return source

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query at an interval such as ``"5 minutes"``, or with ``availableNow`` by default."""

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                self.process(batch, batch_id)

        writer = self.combine(*sources).writeStream.foreachBatch(run_batch)
        return with_trigger(writer, every).start(
            checkpointLocation=f"{self.folder}/progress"
        )

    def set_aside(self, rows: DataFrame, name: str, batch_id: int) -> None:
        """Write a batch's rejected rows under ``<job_dir>/<name>``."""
        write_report(rows, f"{self.folder}/{name}/batch_id={batch_id}", "overwrite")


class DailyAppendTable:
    """An append-only Parquet table partitioned as ``<day_column>=.../batch_id=...``.

    Appends are idempotent because a retried batch overwrites its own partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, day_column: str, day_expr: str
    ) -> None:
        self.spark = spark
        self.root = root
        self.day_name = day_column
        self.day_of = f"string({day_expr})"

    def days(self) -> list[str]:
        """List the existing day partitions."""
        return Location(self.spark, self.root).partition_values(self.day_name)

    def append(self, rows: DataFrame, batch_id: int, n_days: int | None = None) -> None:
        """Append a batch. Passing its number of day partitions as ``n_days`` can avoid a shuffle."""
        output_df = with_columns(
            rows, **{self.day_name: self.day_of}, batch_id=str(batch_id)
        )
        write_partitioned(
            output_df,
            self.root,
            self.day_name,
            "batch_id",
            mode="overwrite",
            n_folders=n_days,
        )

    def read(
        self,
        schema: StructType | str,
        days: Collection[str] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Read the columns in ``schema``, optionally limited to ``days`` and to batch IDs less than ``before``."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        partition_paths = [
            f"{self.root}/{self.day_name}={day}"
            for day in self.days()
            if days is None or day in days
        ]
        if not partition_paths:
            return create_small_df(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*partition_paths)
        )
        return (df if before is None else df.filter(f"batch_id < {before}")).selectExpr(
            *schema.names
        )
