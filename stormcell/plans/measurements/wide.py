"""Merge decoded objects into one wide row per key.

Narrow tables use one aggregate per counter. That cost scales with objects times counters, and a schema
may have hundreds of counters while each object reports only a few dozen. For wide tables, objects are
therefore shuffled as short arrays and expanded into columns only once per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormcell.functions.arrays import scatter_to_dense
from stormcell.functions.sql import literal, aliased_columns, quoted, with_columns
from stormcell.operators.joins import crowded_keys, dealt_evenly
from stormcell.plans.measurements.keys import key_columns, order_by_selectivity
from stormcell.plans.measurements.objects import IS_ACCEPTED
from stormcell.sources.record_schema import RecordSchema, SchemaError

MAX_NARROW_COUNTERS = 24
MAX_REPORTS_PER_KEY = 4096
REPORT_BYTES = 512


def require_key_fields(schema: RecordSchema, table: str) -> None:
    """Raise :class:`SchemaError` if the schema is missing any of the table's key columns."""
    columns = {field.column for field in schema.fields}
    if missing := [column for column in key_columns(table) if column not in columns]:
        raise SchemaError(
            f"the schema of {table} lacks the key fields {', '.join(missing)}"
        )


def _is_keyed_by_file(table: str) -> bool:
    return "source_file" in key_columns(table)


def list_reports(
    decoded: DataFrame, table: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the key, ``slots``, ``numbers`` and ``precedence`` of the table's accepted objects.

    Conflicts resolve to the highest precedence, ordered by file path and then by position in the file.
    """
    position = "shiftleft(bigint(group_pos), 32) + object_pos"
    precedence = (
        position
        if _is_keyed_by_file(table)
        else f"struct(file_path, {position} AS place)"
    )
    return decoded.filter(
        f"{IS_ACCEPTED} AND table_name = {literal(table)}"
    ).selectExpr(
        *within, *key_columns(table), "slots", "numbers", f"{precedence} AS precedence"
    )


def merge_reports(
    reports: DataFrame, table: str, schema: RecordSchema, within: Sequence[str] = ()
) -> DataFrame:
    """Merge reports into one row per key, conforming to ``schema`` and keeping each counter's last measured value.

    ``within`` lists additional grouping columns, which come first in the result.
    ``reports`` may be scanned twice, so it should be materialized.
    """
    require_key_fields(schema, table)
    key = [*order_by_selectivity(key_columns(table)), *within]
    if len(schema.counters) <= MAX_NARROW_COUNTERS:
        merged = _merge_counter_columns(reports, key, schema.counters)
    else:
        bounded_reports = (
            reports if _is_keyed_by_file(table) else _reduce_skewed_keys(reports, key)
        )
        merged = _merge_by_aggregation(bounded_reports, key, schema.counters)
    return merged.selectExpr(
        *within, *schema.columns(merged, key_columns(table), cast=True)
    )


def _merge_counter_columns(
    reports: DataFrame, key: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Aggregate to one value per key and counter, so even a hot key reduces to one row per task."""
    value_exprs = {
        name: f"nanvl(get(numbers, int(array_position(slots, {slot})) - 1), NULL)"
        for slot, name in enumerate(counters, start=1)
    }
    agg_exprs = {
        name: f"max_by({quoted(name)}, if({quoted(name)} IS NOT NULL, precedence, NULL))"
        for name in counters
    }
    return (
        reports.select(*key, "precedence", *aliased_columns(**value_exprs))
        .groupBy(*key)
        .agg(*aliased_columns(_n="count(1)", **agg_exprs))
    )


def _merge_by_aggregation(
    reports: DataFrame, key: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Collect each key's reports and pivot their values into columns. Requires few reports per key."""
    return (
        reports.groupBy(*key)
        .agg(
            *aliased_columns(
                reports="sort_array(collect_list(struct(precedence, slots, numbers)))"
            )
        )
        .selectExpr(
            *key,
            "flatten(reports.slots) AS slots",
            "flatten(reports.numbers) AS numbers",
        )
        .selectExpr(
            *key, f"{scatter_to_dense('slots', 'numbers', len(counters))} AS latest"
        )
        .selectExpr(
            *key,
            *(
                f"nanvl(get(latest, {i}), NULL) AS {quoted(name)}"
                for i, name in enumerate(counters)
            ),
        )
    )


def _reduce_skewed_keys(reports: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pre-aggregate skewed keys so each key's reports fit in one task, without changing the merged result."""
    skewed_keys = crowded_keys(reports, key, MAX_REPORTS_PER_KEY)
    if skewed_keys is None:
        return reports
    pre_aggregated = _select_highest_precedence_values(
        reports.join(skewed_keys, list(key), "left_semi"), key
    )
    return reports.join(skewed_keys, list(key), "left_anti").unionByName(pre_aggregated)


def _select_highest_precedence_values(
    reports: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Reduce reports to one per key and counter using map-side aggregation."""
    rank = "struct(coalesce(number != double('NaN'), false) AS is_measured, precedence, at, number)"
    return (
        reports.selectExpr(
            *key, "precedence", "slots", "posexplode_outer(numbers) AS (at, number)"
        )
        .groupBy(*aliased_columns(slot="get(slots, at)"), *key)
        .agg(*aliased_columns(winner=f"max({rank})"))
        .selectExpr(
            *key,
            "array_compact(array(slot)) AS slots",
            "winner.number",
            "winner.precedence",
        )
        .selectExpr(
            *key, "slots", "array_repeat(number, size(slots)) AS numbers", "precedence"
        )
    )


def build_wide_rows(
    decoded: DataFrame,
    table: str,
    schema: RecordSchema,
    within: Sequence[str] = (),
    reducers: int | None = None,
) -> DataFrame:
    """Build the wide rows of ``table`` from materialized decoded objects, using ``reducers`` partitions if set."""
    reports = list_reports(decoded, table, within)
    key = key_columns(table)
    partitioned = reports.repartition(reducers, *key) if reducers else reports
    if len(schema.counters) <= MAX_NARROW_COUNTERS and not _is_keyed_by_file(table):
        partitioned_by_key = (
            partitioned if reducers else dealt_evenly(reports, key, REPORT_BYTES)
        )
        partitioned = (
            partitioned
            if partitioned_by_key is None
            else _rank_precedence(partitioned_by_key, key)
        )
    return merge_reports(partitioned, table, schema, within)


def _rank_precedence(reports: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace ``precedence`` with a row number to avoid buffering and comparing a file path per counter."""
    window_spec = (
        f"PARTITION BY {', '.join(order_by_selectivity(key))} ORDER BY precedence"
    )
    return with_columns(reports, precedence=f"row_number() OVER ({window_spec})")


def non_null_count_sql(schema: RecordSchema) -> str:
    """Return SQL that counts the non-null counters in a wide row."""
    return f"size(array_compact(array({', '.join(map(quoted, schema.counters))})))"
