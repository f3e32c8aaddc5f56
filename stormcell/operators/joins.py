"""Skew-aware joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.workspace import (
    materialize_with_metrics,
    get_shuffle_partitions,
    estimate_partitions,
)

NUM_SALT_BUCKETS = 512
MAX_BROADCAST_KEYS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
BLOCK_ROWS = 4096
MAX_UNCOMBINED_ROWS = 250_000
MAX_COUNTED_PARTS = 1000
MIN_ROWS_PER_TASK = 32_768


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return with_columns(
        df, _salt=f"pmod(xxhash64({', '.join(salt_cols)}), {NUM_SALT_BUCKETS})"
    )


class SkewAwareLookup:
    """A materialized lookup table for joining to rows with arbitrarily skewed keys.

    The table's size is measured as it is materialized, using ``row_bytes``, a SQL expression for the size of
    one row. Up to ``MAX_BROADCAST_BYTES`` it is broadcast. Beyond that the input rows are salted, and each
    lookup entry is replicated only to the salt buckets in which its key occurs.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], label: str, row_bytes: str = "64"
    ) -> None:
        self.keys = list(keys)
        self.table, metrics = materialize_with_metrics(
            table, label, n_bytes=f"coalesce(sum(bigint({row_bytes})), 0)"
        )
        self.is_small = metrics["n_bytes"] <= MAX_BROADCAST_BYTES

    def join(
        self,
        rows: DataFrame,
        salt_cols: Sequence[str] = (),
        how: str = "inner",
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table. A salted join hashes ``salt_cols`` and reads ``rows`` twice.

        Omit ``salt_cols`` when the keys in ``rows`` cannot be skewed. ``n_tasks`` sets the number of
        partitions for a salted join.
        """
        if self.is_small or not salt_cols:
            return rows.join(
                F.broadcast(self.table) if self.is_small else self.table, self.keys, how
            )
        salted = _with_salt(rows, salt_cols)
        salted_keys = [*self.keys, "_salt"]

        def maybe_repartition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            return df.repartition(n_tasks, *keys) if n_tasks else df

        salted_lookup = maybe_repartition(
            salted.select(*salted_keys).distinct(), self.keys
        ).join(maybe_repartition(self.table, self.keys), self.keys)
        return (
            maybe_repartition(salted, salted_keys)
            .join(maybe_repartition(salted_lookup, salted_keys), salted_keys, how)
            .drop("_salt")
        )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add a column for each ``name=(function, value)``, holding that aggregate over the row's whole group.

    Equivalent to a window over the non-null ``keys``, without moving a whole group into one task: rows are
    salted by ``salt_cols``, and only the partial aggregates per salt are combined. The function must be
    ``sum``, ``min`` or ``max``. ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    salted = _with_salt(df, salt_cols)
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *aliased_columns(
            **{
                name: f"{function}({value})"
                for name, (function, value) in aggregates.items()
            }
        )
    )
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    group_aggs = with_columns(
        partial_aggs,
        **{
            name: f"{function}({name}) {window}"
            for name, (function, _) in aggregates.items()
        },
    )
    return salted.join(group_aggs, [*keys, "_salt"]).drop("_salt")


def crowded_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame | None:
    """Return the non-null ``keys`` with more than ``max_rows`` rows, ready to join, or ``None`` if there are none.

    This lets a job handle the few hot keys that are too large for one task separately from the rest.
    """
    key_counts = df.groupBy(*keys).count()
    hot_keys, n_hot_keys = _materialize_key_stats(
        key_counts.filter(f"count > {max_rows}").select(*keys)
    )
    return hot_keys if n_hot_keys else None


def dealt_evenly(
    rows: DataFrame, keys: Sequence[str], row_bytes: int, by_range: bool = False
) -> DataFrame | None:
    """Repartition ``rows`` by ``keys`` into partitions of bounded size, or return ``None`` if a key is too large to fit.

    When keys rarely repeat, map-side aggregation sorts the rows twice and only makes them wider. It is needed only
    for a hot key, which is detected as a salt bucket with far more rows than the others. The keys are read twice.
    """
    spark = rows.sparkSession
    salt_counts = _with_salt(rows, keys).groupBy("_salt").count()
    n_rows, max_bucket_rows = salt_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    if max_bucket_rows - n_rows / NUM_SALT_BUCKETS > MAX_UNCOMBINED_ROWS:
        return None
    repartition = rows.repartitionByRange if by_range else rows.repartition
    n_tasks = estimate_partitions(spark, n_rows * row_bytes)
    return (
        repartition(n_tasks, *keys)
        if n_tasks > get_shuffle_partitions(spark)
        else repartition(*keys)
    )


def _is_skewed(salt_counts: Collection[float]) -> bool:
    return (
        max(salt_counts, default=0) - sum(salt_counts) / NUM_SALT_BUCKETS
        > MAX_UNCOMBINED_ROWS
    )


def has_skewed_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key is too large for one partition, using the same check as :func:`dealt_evenly`."""
    return _is_skewed(
        [
            n_rows
            for _, n_rows in _with_salt(rows, keys).groupBy("_salt").count().collect()
        ]
    )


def salt_histogram(keys: Sequence[str], where: str) -> str:
    """Return a SQL aggregate of rows per salt for :func:`estimate_partition_count`, computable during a table write."""
    return f"histogram_numeric(if({where}, double(pmod(xxhash64({', '.join(keys)}), {NUM_SALT_BUCKETS})), NULL), {NUM_SALT_BUCKETS})"


def estimate_partition_count(
    spark: SparkSession, histogram: Iterable[tuple[float, float]] | None, row_bytes: int
) -> int | None:
    """Estimate the number of bounded-size partitions from a :func:`salt_histogram`; ``None`` if there is a hot key."""
    salt_counts = Counter()
    for salt, n_rows in histogram or ():
        salt_counts[round(salt)] += n_rows
    return (
        None
        if _is_skewed(salt_counts.values())
        else estimate_partitions(spark, salt_counts.total() * row_bytes)
    )


def repartition_by_range_id(
    rows: DataFrame, keys: Sequence[str], part: str, row_bytes: int
) -> DataFrame | None:
    """Range-partition like :func:`dealt_evenly`, but without Spark's sampling pass over all columns.

    ``part`` is a SQL expression for a non-null numeric range ID derived from the first key, such as its day. Rows are
    counted per range and per salt in one pass, then the ordered ranges are split into equal-sized partitions.
    A later grouping that includes ``_task`` needs no shuffle.
    """
    salted = with_columns(_with_salt(rows, keys), _part=part)
    pair_counts = salted.groupBy("_part", "_salt").count()
    totals = (
        pair_counts.groupingSets([["_part"], ["_salt"]], "_part", "_salt")
        .sum("count")
        .collect()
    )
    range_sizes = dict(
        sorted((range_id, n) for range_id, salt, n in totals if salt is None)
    )
    if _is_skewed([n for _, salt, n in totals if salt is not None]):
        return None
    if not 0 < len(range_sizes) <= MAX_COUNTED_PARTS:
        return with_columns(
            dealt_evenly(rows, keys, row_bytes, by_range=True), _task="0"
        )

    def build_lookup_expr(values: Iterable[int]) -> str:
        return f"map({', '.join(f'{range_id}, {value}L' for range_id, value in zip(range_sizes, values))})[_part]"

    n_rows = sum(range_sizes.values())
    offsets = accumulate(range_sizes.values(), initial=0)
    n_tasks = min(
        estimate_partitions(rows.sparkSession, n_rows * row_bytes),
        math.ceil(n_rows / MIN_ROWS_PER_TASK),
    )
    position_expr = f"{build_lookup_expr(offsets)} + pmod(xxhash64({', '.join(keys)}), {build_lookup_expr(range_sizes.values())})"
    assigned_rows = salted.select(
        *rows.columns,
        *aliased_columns(_task=f"int(({position_expr}) * {n_tasks} DIV {n_rows})"),
    )
    return assigned_rows.repartitionById(n_tasks, "_task")


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Inner equi-join whose output is far larger than its input, so its partitions must not be coalesced."""
    return left.repartition(
        n_tasks or get_shuffle_partitions(left.sparkSession), *keys
    ).join(right, list(keys))


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block_rows: int = BLOCK_ROWS,
    labels: tuple[str, str] | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Inner equi-join for keys with many rows on both sides.

    Spark detects skew by input size, so it misses a small input that produces many pairs. Here each
    hot key is split into blocks of about ``block_rows`` rows per side, and each pair of blocks gets
    its own join key. Other keys are not replicated. Both inputs are read more than once.

    ``labels`` names one column per side; pairs with equal labels are excluded. For a hot key's most frequent
    label, those pairs are never generated at all. ``n_tasks`` overrides the session's shuffle partition count.
    """
    labels_differ = F.expr(f"{labels[0]} != {labels[1]}" if labels else "true")
    block_count_exprs = {
        "_left_blocks": f"ceil(count_if(_is_left) / {block_rows})",
        "_right_blocks": f"ceil(count_if(NOT _is_left) / {block_rows})",
    }
    hot_keys, n_hot_keys = _materialize_key_stats(
        left.select(*keys, *aliased_columns(_is_left="true"))
        .unionByName(right.select(*keys, *aliased_columns(_is_left="false")))
        .groupBy(*keys)
        .agg(*aliased_columns(**block_count_exprs))
        .filter(
            "(_left_blocks > 1 OR _right_blocks > 1) AND least(_left_blocks, _right_blocks) > 0"
        )
    )
    if n_hot_keys == 0:
        return fan_out_join(left, right, keys, n_tasks).filter(labels_differ)
    if labels:
        left, right = _with_pairing_key(left, right, keys, labels, hot_keys)
        return (
            blocked_join(left, right, [*keys, "_pairing"], block_rows, None, n_tasks)
            .drop("_pairing")
            .filter(labels_differ)
        )

    block_keys = [*keys, "_left_block", "_right_block"]

    def partition_by_block(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64({', '.join(df.columns)}), coalesce({block_col}s, 1)) AS {block_col}",
                f"explode(sequence(0, coalesce({other_block_col}s, 1) - 1)) AS {other_block_col}",
            )
            .repartition(
                n_tasks or get_shuffle_partitions(df.sparkSession), *block_keys
            )
        )

    return (
        partition_by_block(left, "_left_block", "_right_block")
        .join(partition_by_block(right, "_right_block", "_left_block"), block_keys)
        .drop("_left_block", "_right_block")
    )


def _materialize_key_stats(key_stats: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count per-key statistics, adding a broadcast hint if there are few keys."""
    materialized, metrics = materialize_with_metrics(
        key_stats, "crowded-keys", n_keys="count(1)"
    )
    return (
        F.broadcast(materialized)
        if metrics["n_keys"] <= MAX_BROADCAST_KEYS
        else materialized
    ), metrics["n_keys"]


def _with_pairing_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    labels: tuple[str, str],
    hot_keys: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Add the join key ``_pairing``, so that rows with a hot key's most frequent label match only other labels."""
    top_labels, _ = _materialize_key_stats(
        left.join(hot_keys, list(keys), "left_semi")
        .groupBy(*keys, labels[0])
        .count()
        .groupBy(*keys)
        .agg(*aliased_columns(_frequent=f"max(struct(count, {labels[0]})).{labels[0]}"))
    )
    left_pairing = f"if({labels[0]} = _frequent, 'others', 'all')"
    right_pairing = (
        f"explode(if({labels[1]} != _frequent, array('others', 'all'), array('all')))"
    )
    return (
        with_columns(
            left.join(top_labels, list(keys), "left"), _pairing=left_pairing
        ).drop("_frequent"),
        with_columns(
            right.join(top_labels, list(keys), "left"), _pairing=right_pairing
        ).drop("_frequent"),
    )
