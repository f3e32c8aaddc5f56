"""Merge numeric spans (intervals) that touch or overlap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.workspace import get_shuffle_partitions


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    bucket_width: float,
    aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge spans (``span_start``, ``span_end``) into one row per key and maximal contiguous interval.

    ``aggregates`` maps additional columns to the function (``sum``, ``min`` or ``max``) that combines them.
    Spans are first merged within buckets of ``bucket_width``, which distributes a hot key across many
    tasks; the final pass per key sees only those partial results. The output can be merged again
    with more spans.
    """
    bucketed = with_columns(spans, _bucket=f"floor(span_start / {bucket_width})")
    partially_merged = _merge_spans_by_window(
        bucketed, [*keys, "_bucket"], aggregates or {}
    )
    return _merge_spans_by_window(partially_merged, keys, aggregates or {})


def max_preceding_end(keys: Sequence[str]) -> str:
    """Return a SQL expression for the maximum ``span_end`` of the key's preceding spans; null for the first span."""
    return f"max(span_end) OVER ({_span_window_spec(keys)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _span_window_spec(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY span_start"


def _merge_spans_by_window(
    spans: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    with_start_markers = with_columns(
        spans, _opening=f"if(span_start <= {max_preceding_end(keys)}, NULL, span_start)"
    )
    agg_exprs = {
        column: f"{function}({column})" for column, function in aggregates.items()
    }
    return (
        with_columns(
            with_start_markers,
            _chain_start=f"max(_opening) OVER ({_span_window_spec(keys)})",
        )
        .groupBy(*keys, *aliased_columns(span_start="_chain_start"))
        .agg(*aliased_columns(span_end="max(span_end)", **agg_exprs))
    )


def explode_range(
    df: DataFrame,
    start_expr: str,
    end_expr: str,
    output_col: str,
    chunk: int = 1024,
    shuffle: bool = False,
) -> DataFrame:
    """Emit one row per integer from ``start_expr`` to ``end_expr`` inclusive, as ``output_col``; none for an empty range.

    Ranges are expanded ``chunk`` integers at a time, so a very long one never becomes one huge array.
    With ``shuffle``, the chunks are repartitioned first, so that no single task expands a whole long range.
    """
    chunks = (
        with_columns(df, _first=start_expr, _last=end_expr)
        .filter("_first <= _last")
        .selectExpr("*", f"explode(sequence(_first, _last, {chunk})) AS _chunk")
    )
    if shuffle:
        chunks = chunks.repartition(get_shuffle_partitions(df.sparkSession))
    explode_expr = (
        f"explode(sequence(_chunk, least(_chunk + {chunk - 1}, _last))) AS {output_col}"
    )
    return chunks.selectExpr("*", explode_expr).drop("_first", "_last", "_chunk")
