"""Ordered window calculations over keys that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.workspace import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: str | None,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add a column for each ``name=(function, value)``, holding that aggregate over the key's preceding rows.

    The function must be ``sum``, ``min`` or ``max``. ``bucket`` is a SQL expression that must be
    non-decreasing in ``order_cols``. Each bucket is sorted in its own task, preceded by a carry-in row
    with the aggregate of all earlier buckets. ``df`` is read twice, so it should be materialized or
    cheap to recompute. Pass ``None`` for ``bucket`` when every key is known to have few rows.
    """
    value_exprs = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {
        name: f"{function}({name})" for name, (function, _) in aggregates.items()
    }

    def build_window_exprs(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, str]:
        window = (
            f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return {
            name: f"{agg_expr} OVER ({window})" for name, agg_expr in agg_exprs.items()
        }

    if bucket is None:
        return with_columns(
            with_columns(df, **value_exprs), **build_window_exprs(keys, order_cols)
        )
    bucketed = with_columns(df, _bucket=bucket, _is_row="true", **value_exprs)
    bucket_totals = bucketed.groupBy(*keys, "_bucket").agg(
        *aliased_columns(**agg_exprs)
    )
    carry_in_rows = with_columns(
        bucket_totals, _is_row="false", **build_window_exprs(keys, ["_bucket"])
    )
    combined = bucketed.unionByName(carry_in_rows, allowMissingColumns=True)
    return (
        with_columns(
            combined, **build_window_exprs([*keys, "_bucket"], ["_is_row", *order_cols])
        )
        .filter("_is_row")
        .drop("_bucket", "_is_row")
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    bucket: str | None,
) -> DataFrame:
    """Add the struct ``previous``, holding the ``order_cols`` and ``value_cols`` of the key's previous row.

    Equivalent to ``lag``, with ``bucket`` as in :func:`with_running_aggregates`. ``order_cols`` must be unique per key.
    """
    row_struct = f"struct({', '.join((*order_cols, *value_cols))})"
    if bucket is None:
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_cols)}"
        return with_columns(df, previous=f"lag({row_struct}) OVER ({window})")
    return with_running_aggregates(
        df, keys, order_cols, bucket, previous=("max", row_struct)
    )


def with_range_buckets(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``slice_no``, the ID of an evenly sized range bucket over ``order_cols``.

    Use it as the bucket for :func:`with_running_aggregates` when there is no natural time bucket. Range
    boundaries are sampled, so the result is materialized to keep them stable. ``df`` is read twice.
    """
    bucketed = df.repartitionByRange(*order_cols).selectExpr(
        "*", "spark_partition_id() AS slice_no"
    )
    return materialize(bucketed, "slices")


def exact_median(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the ``median`` of ``value_col`` per key, given each distinct value's frequency in ``weight_col``.

    Values are ranked across tasks, so a key's values never have to be collected in one task.
    """
    bucketed = with_range_buckets(value_counts, [*keys, value_col])
    group_sizes = bucketed.groupBy(*keys).agg(
        *aliased_columns(_size=f"sum({weight_col})")
    )
    ranked = with_running_aggregates(
        bucketed, keys, [value_col], "slice_no", _before=("sum", weight_col)
    )
    return (
        ranked.join(group_sizes, list(keys))
        .filter(
            f"_size BETWEEN 2 * coalesce(_before, 0) AND 2 * (coalesce(_before, 0) + {weight_col})"
        )
        .groupBy(*keys)
        .agg(*aliased_columns(median=f"avg({value_col})"))
    )
