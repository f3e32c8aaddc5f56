"""Utilities for materializing, caching and sharing intermediate results between outputs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormcell.functions.sql import aliased_columns
from stormcell.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Target upper limit on the uncompressed data that one task sorts or hashes.
WORKING_BYTES = 128 << 20

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stormcell-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/stormcell/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete, on exit, all tables written by :func:`materialize` inside this context.

    Results derived from those tables must be written or collected before the context exits.
    """
    with Location(spark, f"{get_shared_folder(spark)}/stormcell").temporary_child(
        "scratch"
    ) as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to Parquet in the shared directory and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the optimizer
    accurate size statistics.
    """
    spark = frame.sparkSession
    scratch_dir = _scratch_folder.get()
    path = (
        f"{scratch_dir}/{label}-{uuid.uuid4().hex}"
        if scratch_dir
        else new_scratch_path(spark, label)
    )
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, label: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the aggregate expressions in ``metrics`` in the same pass."""
    observation = Observation()
    return (
        materialize(frame.observe(observation, *aliased_columns(**metrics)), label),
        observation.get,
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a frequently reused DataFrame and unpersist it when the context exits."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to ``repartition`` prevents Spark from coalescing partitions that are small but
    expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, n_bytes: float) -> int:
    """Return a partition count for ``n_bytes`` of in-memory data, at least :func:`get_shuffle_partitions`."""
    return max(get_shuffle_partitions(spark), math.ceil(n_bytes / WORKING_BYTES))


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame whose size is known to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
