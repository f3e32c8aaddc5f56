"""Read and write Snappy-compressed Parquet datasets."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from stormcell.functions.sql import aliased_columns
from stormcell.sources.filesystem import Location
from stormcell.workspace import create_small_df

logger = logging.getLogger(__name__)

COMPRESSION = "snappy"
COMPLETION_MARKER = "_COMPLETE.json"
FEW_PARTITIONS_THRESHOLD = 3


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset with the given schema, or return an empty DataFrame if ``path`` does not exist."""
    if not Location(spark, path).exists():
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def gathered(
    frame: DataFrame, *split_by: str, n_folders: int | None = None
) -> DataFrame:
    """Rebalance by the partition columns to avoid every task writing a file to every output partition.

    The ``rebalance`` hint lets Spark split a large partition across tasks. It is skipped when the partition
    count ``n_folders`` is known to be small, because the extra files then cost less than the shuffle.
    """
    skip_rebalance = not split_by or (
        n_folders is not None and n_folders <= FEW_PARTITIONS_THRESHOLD
    )
    return frame if skip_rebalance else frame.hint("rebalance", *split_by)


def write_partitioned(
    frame: DataFrame,
    path: str,
    *split_by: str,
    mode: str = "error",
    n_folders: int | None = None,
) -> None:
    """Write a dataset partitioned by the ``split_by`` columns.

    ``mode="overwrite"`` uses dynamic partition overwrite: only partitions with rows in ``frame`` are replaced.
    """
    writer = gathered(frame, *split_by, n_folders=n_folders).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        path, mode=mode, partitionBy=list(split_by) or None, compression=COMPRESSION
    )


def write_dataset(
    frame: DataFrame, path: str, *split_by: str, mode: str = "error"
) -> DataFrame:
    """Write with :func:`write_partitioned`, then read back and return the entire dataset."""
    write_partitioned(frame, path, *split_by, mode=mode)
    return read_dataset(frame.sparkSession, path, frame.schema)


def write_report(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Write sparse output, such as quarantined rows, rebalancing first to avoid many small files."""
    write_partitioned(rows.hint("rebalance"), path, mode=mode)


def append_report(rows: DataFrame, path: str) -> None:
    """Append rows to a report, adding a ``reported_at`` timestamp to distinguish runs."""
    write_report(
        rows.selectExpr("*", "current_timestamp() AS reported_at"), path, "append"
    )


@dataclass(frozen=True)
class StagedDataset:
    """An unpublished dataset in a hidden staging directory next to its target path."""

    spark: SparkSession
    hidden: str
    target: str

    def write(self, frame: DataFrame, metadata: dict[str, Any]) -> int:
        """Write ``frame`` and a completion marker containing ``metadata`` and the row count; return the row count."""
        observation = Observation()
        frame.observe(observation, *aliased_columns(n_rows="count(1)")).write.parquet(
            self.hidden, compression=COMPRESSION
        )
        Location(self.spark, f"{self.hidden}/{COMPLETION_MARKER}").write_text(
            json.dumps(metadata | observation.get)
        )
        return observation.get["n_rows"]

    def publish(self) -> None:
        """Publish the whole dataset with a single rename. Raise ``FileExistsError`` if the target exists."""
        Location(self.spark, self.hidden).move_to(Location(self.spark, self.target))


@contextmanager
def draft_dataset(spark: SparkSession, path: str) -> Iterator[StagedDataset]:
    """Yield a staged dataset for ``path``, which is discarded on exit unless it has been published."""
    with Location(spark, path).parent().temporary_child("_draft") as staging_dir:
        yield StagedDataset(spark, f"{staging_dir}/dataset", path)


def read_completion_marker(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the completion marker written by :meth:`StagedDataset.write`, or ``None`` if it is missing."""
    marker = Location(spark, f"{path}/{COMPLETION_MARKER}")
    return json.loads(marker.read_text()) if marker.exists() else None


def write_metrics(spark: SparkSession, path: str, figures: dict[str, Any]) -> None:
    """Log a job's summary metrics and write them to ``path`` as JSON."""
    logger.info("%s: %s", path, figures)
    Location(spark, path).write_text(json.dumps(figures))
