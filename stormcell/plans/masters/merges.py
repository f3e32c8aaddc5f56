"""Upsert a new batch into a stored master, reading and rewriting only the affected day partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.numbers import finite_or_null
from stormcell.functions.sql import literal, aliased_columns, with_columns
from stormcell.functions.times import day_partition_name, is_valid_local_datetime
from stormcell.operators.joins import dealt_evenly, has_skewed_key
from stormcell.plans.masters.compaction import (
    compact_cells_by_time,
    compact_relations,
    estimate_row_bytes,
)
from stormcell.plans.masters.counters import counter_columns
from stormcell.plans.measurements.keys import (
    CELL_COLUMNS,
    CELL_KEY,
    RELATION_KEY,
    TARGET_COLUMNS,
    order_by_selectivity,
)
from stormcell.sinks.versioned import VersionedTable

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def open_day_partitioned_table(spark: SparkSession, root: str) -> VersionedTable:
    """Open a versioned measurement table partitioned by the day of ``begintime``."""
    return VersionedTable(spark, root, load_day=day_partition_name("begintime"))


def start_cells(table: VersionedTable, loads: DataFrame) -> None:
    """Initialize a cell master by compacting the appended ``loads``, replacing any existing content."""
    table.replace(compact_cells_by_time(loads).drop("loaded_at"), is_gathered=True)


def current_cells(stored: DataFrame) -> DataFrame:
    """Normalize a merged cell master to match compaction output. Its keys are unique, so no shuffle is needed."""
    valid = stored.filter(is_valid_local_datetime("begintime"))
    return valid.select(
        *CELL_KEY,
        *aliased_columns(
            **{counter: finite_or_null(counter) for counter in counter_columns(stored)}
        ),
    )


def current_relations(stored: DataFrame) -> DataFrame:
    """Deduplicate a relation master by relation and period. A master without ``source_file`` is already unique.

    Unless a cell key is skewed, the rows are repartitioned by cell, so per-cell aggregations need no further shuffle.
    """
    if "source_file" not in stored.columns:
        return stored
    by_cell = dealt_evenly(stored, CELL_COLUMNS, estimate_row_bytes(stored))
    return compact_relations(_with_load_time(stored if by_cell is None else by_cell))


def _with_load_time(stored: DataFrame) -> DataFrame:
    """Add a null ``loaded_at`` if the column is missing, so those rows rank as the oldest."""
    return (
        stored
        if "loaded_at" in stored.columns
        else with_columns(stored, loaded_at="timestamp(NULL)")
    )


def _cast_ids_to_long(rows: DataFrame) -> DataFrame:
    """Cast id columns to bigint, since loads use 32-bit ids and masters use 64-bit ids."""
    return with_columns(
        rows,
        **{
            c: f"bigint({c})"
            for c in (*CELL_COLUMNS, *TARGET_COLUMNS)
            if c in rows.columns
        },
    )


def _join_stored_and_batch(
    stored: DataFrame, batch: DataFrame, how: str
) -> tuple[DataFrame, Sequence[str]]:
    """Join cell rows by key, packing each side's counters into a ``stored`` or ``loaded`` struct."""
    counters = list(dict.fromkeys(counter_columns(stored) + counter_columns(batch)))

    def pack_counters(rows: DataFrame, alias: str) -> DataFrame:
        fields = ", ".join(
            c if c in rows.columns else f"double(NULL) AS {c}" for c in counters
        )
        return _cast_ids_to_long(rows).selectExpr(
            *CELL_KEY, f"struct({fields}) AS {alias}"
        )

    return (
        pack_counters(stored, "stored").join(
            pack_counters(batch, "loaded"), list(CELL_KEY), how
        ),
        counters,
    )


def merge_cells(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the stored cell rows, overwriting counters only with non-null batch values.

    Both sides must have one row per key. ``merge_action`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    joined, counters = _join_stored_and_batch(stored, batch, "full")
    merged = {
        counter: f"coalesce(loaded.{counter}, stored.{counter})" for counter in counters
    }
    is_unchanged = f"array({', '.join(merged.values())}) <=> array({', '.join(f'stored.{c}' for c in counters)})"
    action = f"CASE WHEN stored IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
    return joined.select(*CELL_KEY, *aliased_columns(**merged, merge_action=action))


def merge_relations(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the stored relation rows; each batch row replaces all stored rows with its key.

    ``merge_action`` is ``inserted``, ``replaced`` or ``kept``. Stored keys may have duplicates. Unless a key is skewed,
    both sides go through a single shuffle, so the batch is computed only once.
    """
    stored = _with_load_time(stored).select(
        *RELATION_KEY, *counter_columns(stored), "loaded_at"
    )
    merge_fn = (
        _merge_by_joins if has_skewed_key(stored, RELATION_KEY) else _merge_by_window
    )
    return merge_fn(stored, _cast_ids_to_long(batch))


def _merge_by_window(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge using a window over the union of both sides. As in a join, a key containing a null never matches."""
    existing = with_columns(stored, merge_action="'kept'", _is_new="false")
    incoming = with_columns(batch, _is_new="true")
    key_window = f"OVER (PARTITION BY {', '.join(order_by_selectivity(RELATION_KEY))})"
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in RELATION_KEY)
    combined = with_columns(
        existing.unionByName(incoming, allowMissingColumns=True),
        _is_matched=f"{key_not_null} AND min(_is_new) {key_window} != max(_is_new) {key_window}",
    )
    action = "CASE WHEN NOT _is_new THEN 'kept' WHEN _is_matched THEN 'replaced' ELSE 'inserted' END"
    return with_columns(
        combined.filter("_is_new OR NOT _is_matched"), merge_action=action
    ).drop("_is_new", "_is_matched")


def _merge_by_joins(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge using joins. Spark splits skewed keys in the anti join, and the left join uses distinct stored keys."""
    join_keys = list(RELATION_KEY)
    unmatched = stored.join(batch, join_keys, "left_anti")
    stored_keys = stored.selectExpr(*join_keys, "'replaced' AS merge_action").distinct()
    incoming = batch.join(stored_keys, join_keys, "left").fillna(
        {"merge_action": "inserted"}
    )
    return with_columns(unmatched, merge_action="'kept'").unionByName(
        incoming, allowMissingColumns=True
    )


def upsert_cells(
    table: VersionedTable, batch: DataFrame, days: Collection[str] | None = None
) -> DataFrame:
    """Apply :func:`merge_cells` to a stored table, and return the full table. The upsert is idempotent.

    Passing ``days`` avoids an extra pass over the batch; it must include every day in the batch.
    """
    return _upsert(table, batch, days, merge_cells, "unchanged")


def upsert_relations(
    table: VersionedTable, batch: DataFrame, days: Collection[str] | None = None
) -> DataFrame:
    """Like :func:`upsert_cells`, but using :func:`merge_relations`.

    A measurement may be stored under several file names, and reports use the latest load. The batch therefore gets
    a ``loaded_at`` later than any other in the affected partitions, even if one of those is in the future.
    """

    def merge_as_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
        next_load_time = "greatest(unix_micros(timestamp(max(loaded_at))) + 1, unix_micros(current_timestamp()))"
        (micros,) = _with_load_time(stored).selectExpr(next_load_time).first()
        return merge_relations(
            stored, with_columns(batch, loaded_at=f"timestamp_micros({micros})")
        )

    return _upsert(table, batch, days, merge_as_latest, "kept").drop("loaded_at")


def _upsert(
    table: VersionedTable,
    batch: DataFrame,
    days: Collection[str] | None,
    merge_fn: MergeFunction,
    unaffected_action: str,
) -> DataFrame:
    days = table.parts_touched_by(batch) if days is None else days
    table.replace(merge_fn(table.read(days, batch.schema), batch), days)
    unaffected = table.read([day for day in table.parts() if day not in days])
    return table.read(days).unionByName(
        with_columns(unaffected, merge_action=literal(unaffected_action))
    )


def diff_cell_counters(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return one row per counter that differs between a stored cell row and the batch row with the same key."""
    joined, counters = _join_stored_and_batch(stored, batch, "inner")
    stack_args = ", ".join(
        f"{literal(c.upper())}, stored.{c}, loaded.{c}" for c in counters
    )
    diffs = joined.selectExpr(
        *CELL_KEY,
        f"stack({len(counters)}, {stack_args}) AS (counter, stored_value, loaded_value)",
    ).filter("NOT stored_value <=> loaded_value")
    return with_columns(
        diffs,
        change_kind="""
            CASE WHEN stored_value IS NULL THEN 'filled'
                 WHEN loaded_value IS NULL THEN 'absent'
                 ELSE 'corrected' END""",
    )
