"""Audit file content for data that a load would reject, silently drop or overwrite."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame

from stormcell.functions.sql import (
    literal,
    string_literals,
    aliased_columns,
    with_columns,
)
from stormcell.functions.text import tokens
from stormcell.functions.times import date_prefix
from stormcell.operators.running import with_previous_row, with_range_buckets
from stormcell.plans.measurements.documents import (
    group_objects,
    list_groups,
    parse_files,
    value_lists,
)
from stormcell.plans.measurements.keys import CELL_KEY, CELL_TABLE, TARGET_COLUMNS
from stormcell.plans.measurements.lookups import Lookups
from stormcell.plans.measurements.objects import (
    IS_ACCEPTED,
    OBJECT_POSITION_COLUMNS,
    check_objects,
)
from stormcell.sources.record_schema import RecordSchema
from stormcell.workspace import materialize


def file_audit(files: DataFrame, current_day: str, previous_day: str) -> DataFrame:
    """Return each file's status, with begin time, day role and counts if valid, or ``xml_text`` if invalid."""
    audit_exprs = {
        "begintime": "begintime",
        "day_role": f"""
            CASE {date_prefix("begintime")} WHEN {literal(current_day)} THEN 'current'
                                         WHEN {literal(previous_day)} THEN 'previous'
                                         ELSE 'other' END""",
        "n_groups": "size(groups)",
        "n_objects": "aggregate(groups, 0, (n, info) -> n + coalesce(array_size(info.measValue), 0))",
    }
    return parse_files(files).select(
        "file_path",
        "status",
        *aliased_columns(
            **{
                name: f"if(status = 'ok', {expr}, NULL)"
                for name, expr in audit_exprs.items()
            }
        ),
        *aliased_columns(xml_text="if(status != 'ok', xml_text, NULL)"),
    )


def group_inventory(files: DataFrame, tables: DataFrame) -> DataFrame:
    """Report the target table, if any, and the number of too-short or too-long value lists per sender and group."""
    lengths = f"transform({value_lists(group_objects('info'))}, results -> size({tokens('results')}))"
    groups = with_columns(
        list_groups(files),
        surplus=f"transform(coalesce({lengths}, array()), n -> n - size(layout))",
    )
    agg_exprs = {
        "n_files": "count(DISTINCT file_path)",
        "n_objects": "sum(size(surplus))",
        "n_short": "sum(size(filter(surplus, n -> n < 0)))",
        "n_long": "sum(size(filter(surplus, n -> n > 0)))",
        "n_unpaired": "sum(aggregate(surplus, 0L, (total, n) -> total + abs(n)))",
    }
    return (
        groups.groupBy("sender", "meas_info_id")
        .agg(*aliased_columns(**agg_exprs))
        .join(tables, "meas_info_id", "left")
        .select("sender", "meas_info_id", "table_name", *agg_exprs)
    )


def reconcile_value_counts(files: DataFrame, lookups: Lookups) -> DataFrame:
    """Count the accepted and dropped value list entries in valid files, per sender, day and table.

    Each entry is counted under the first load step that drops it, or otherwise as accepted, so the
    counts add up to ``n_entries``. Groups missing from the lookup have a null table name.
    """
    groups = with_columns(
        list_groups(files).join(lookups.tables, "meas_info_id", "left"),
        objects=group_objects("info"),
    )
    is_accepted = "table_name IS NOT NULL AND reason IS NULL"
    remaining_by_step = {
        "n_unknown_group": "if(table_name IS NOT NULL, length, 0)",
        "n_quarantined": f"if({is_accepted}, length, 0)",
        "n_unpaired": f"if({is_accepted}, least(length, size(layout)), 0)",
        "n_not_allowed": f"if({is_accepted}, size(array_compact(numbers)), 0)",
        "n_not_measured": f"if({is_accepted}, size(filter(numbers, number -> number != double('NaN'))), 0)",
    }
    totals = [f"sum({count})" for count in ("length", *remaining_by_step.values())]
    dropped_by_step = {
        step: f"{before} - {after}"
        for step, (before, after) in zip(
            remaining_by_step, pairwise(totals), strict=True
        )
    }
    return (
        check_objects(groups, lookups, length=f"size({tokens('text')})")
        .groupBy(
            "sender", *aliased_columns(load_day=date_prefix("begintime")), "table_name"
        )
        .agg(
            *aliased_columns(
                n_entries=totals[0], **dropped_by_step, n_accepted=totals[-1]
            )
        )
    )


def counter_coverage(
    files: DataFrame,
    tables: DataFrame,
    allow_list: DataFrame,
    schemas: Mapping[str, RecordSchema],
) -> DataFrame:
    """Classify every counter found in the allow-list, schema or files for the tables in ``schemas``.

    Files are counted per distinct set of layouts before the sets are exploded, because nearly all
    files share one of a few sets.
    """
    in_scope = f"table_name IN ({string_literals(schemas)})"
    reported = (
        list_groups(files, with_objects=False)
        .join(tables.filter(in_scope), "meas_info_id")
        .groupBy("file_path", "table_name")
        .agg(
            *aliased_columns(layouts="sort_array(collect_set(array_join(layout, ' ')))")
        )
        .groupBy("table_name", "layouts")
        .agg(*aliased_columns(n_files="count(1)"))
        .selectExpr(
            "*", "explode(array_distinct(split(array_join(layouts, ' '), ' '))) AS id"
        )
        .filter("id != ''")
        .selectExpr("table_name", "concat('C', id) AS counter", "n_files")
    )
    allowed = allow_list.filter(in_scope).selectExpr(
        "table_name", "counter", "true AS allowed"
    )
    values_sql = ", ".join(
        f"({literal(table)}, {literal(name)}, true)"
        for table, schema in schemas.items()
        for name in schema.counters
    )
    declared = files.sparkSession.sql(
        f"VALUES {values_sql} AS declared(table_name, counter, in_schema)"
    )
    coverage = (
        reported.unionByName(allowed, allowMissingColumns=True)
        .unionByName(declared, allowMissingColumns=True)
        .groupBy("table_name", "counter")
        .agg(
            *aliased_columns(
                allowed="count(allowed) > 0",
                in_schema="count(in_schema) > 0",
                n_files="coalesce(sum(n_files), 0)",
            )
        )
    )
    return with_columns(
        coverage,
        finding="""
            CASE WHEN allowed AND NOT in_schema THEN 'not_in_schema'
                 WHEN n_files = 0 THEN 'never_reported'
                 WHEN NOT allowed THEN 'not_allowed'
                 ELSE 'loaded' END""",
    )


def find_conflict_candidates(objects: DataFrame) -> DataFrame:
    """Return the accepted objects whose key receives a counter more than once. Only these can conflict.

    ``numbers`` entries are set to null for counters known to occur only once. Each allowed counter maps to one bit in
    a bitmask, so a key's objects are pre-aggregated into one row per 64 counters before the shuffle. Keys are compared
    by hash, and a collision only adds false positives.
    """
    key_cols = ("table_name", *CELL_KEY, *TARGET_COLUMNS)
    accepted = objects.filter(IS_ACCEPTED).selectExpr(
        *key_cols,
        *OBJECT_POSITION_COLUMNS,
        "reason",
        "array_join(layout, ' ') AS layout",
        "kept",
        "ranks",
        "numbers",
    )
    key_hash = f"xxhash64({', '.join(key_cols)}, if(table_name = {literal(CELL_TABLE)}, NULL, file_path))"
    hashed = with_columns(materialize(accepted, "objects"), key_hash=key_hash)
    present_mask = "bit_or(bit)"
    even_count_mask = "(bit_or(bit) ^ bit_xor(bit))"
    at_most_twice = (
        f"count(1) = bit_count({present_mask}) + bit_count({even_count_mask})"
    )
    candidate_keys = (
        hashed.selectExpr("key_hash", "explode(ranks) AS rank")
        .selectExpr(
            "key_hash", "rank DIV 64 AS word", "shiftleft(1L, rank % 64) AS bit"
        )
        .groupBy("key_hash", "word")
        .agg(
            *aliased_columns(
                repeated=f"if({at_most_twice}, {even_count_mask}, {present_mask})"
            )
        )
        .filter("repeated != 0")
        .groupBy("key_hash")
        .agg(*aliased_columns(repeated="bit_or(repeated)"))
    )
    return with_columns(
        hashed.join(candidate_keys.hint("shuffle_hash"), "key_hash"),
        source_file="file_path",
        layout="split(layout, ' ')",
        numbers="zip_with(numbers, ranks, (number, rank) -> if(bit_get(repeated, rank % 64) = 1, number, NULL))",
    ).drop("key_hash", "repeated")


def find_merge_conflicts(values: DataFrame) -> DataFrame:
    """Return the counters with conflicting values for the same key, along with the value a load keeps.

    Conflicts are rare, so candidates are first identified by key hash, which is cheap to shuffle.
    Only those candidates are then compared by their full keys.
    """
    key_cols = ("table_name", "record_key", "counter")
    hashed = with_columns(
        materialize(values, "values"), key_hash=f"xxhash64({', '.join(key_cols)})"
    )
    conflict_flags = hashed.groupBy("key_hash").agg(
        *aliased_columns(differ="min(counter_value) < max(counter_value)")
    )
    candidates = hashed.join(
        materialize(conflict_flags.filter("differ"), "suspects"),
        "key_hash",
        "left_semi",
    )
    file_stats = candidates.groupBy("key_hash", *key_cols, "file_path").agg(
        *aliased_columns(
            n_values="count(1)",
            min_value="min(counter_value)",
            max_value="max(counter_value)",
            kept_value="max_by(counter_value, struct(group_pos, object_pos, list_pos))",
        )
    )
    return (
        file_stats.groupBy("key_hash", *key_cols)
        .agg(
            *aliased_columns(
                n_values="sum(n_values)",
                n_files="count(1)",
                min_value="min(min_value)",
                max_value="max(max_value)",
                kept_value="max_by(kept_value, file_path)",
                kept_file="max(file_path)",
            )
        )
        .filter("min_value < max_value")
        .drop("key_hash")
    )


def detect_layout_changes(files: DataFrame) -> DataFrame:
    """Return the groups whose counter list differs from the sender's previous list for that group."""
    partition_cols = ("sender", "meas_info_id")
    order_cols = ("begintime", "file_path", "group_pos")
    groups = materialize(
        list_groups(files, with_objects=False).select(
            *partition_cols, *order_cols, "layout"
        ),
        "layouts",
    )
    lagged = with_previous_row(
        with_range_buckets(groups, [*partition_cols, *order_cols]),
        partition_cols,
        order_cols,
        ["layout"],
        "slice_no",
    )
    return lagged.filter("layout != previous.layout").selectExpr(
        "file_path",
        "group_pos",
        *partition_cols,
        "begintime",
        "sort_array(array_except(layout, previous.layout)) AS added",
        "sort_array(array_except(previous.layout, layout)) AS removed",
    )
