"""Decode measurement groups into measured objects with their keys and counter values.

Decoding runs in the task that parsed the file. The positions of allowed counters are computed once
per group, so each object costs one regex match on its value list, one split, and one cast per
retained value. The cost is independent of the width of the output schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stormcell.functions.arrays import scatter_to_dense
from stormcell.functions.sql import (
    let,
    literal,
    string_literals,
    with_columns,
    with_expensive_columns,
)
from stormcell.functions.text import DECIMAL_PATTERN, matches, tokens
from stormcell.plans.measurements import keys
from stormcell.plans.measurements.documents import (
    explode_groups,
    group_objects,
    list_groups,
    value_lists,
)
from stormcell.plans.measurements.lookups import Lookups
from stormcell.sources.record_schema import RecordSchema

# Tokens in a value list that mean "not measured".
NULL_TOKENS = ("NIL", "null")

OBJECT_POSITION_COLUMNS = ("file_path", "group_pos", "object_pos")
FAULT_COLUMNS = (
    *OBJECT_POSITION_COLUMNS,
    "table_name",
    "begintime",
    "object_name",
    "reason",
    "counter",
    "bad_token",
)

IS_ACCEPTED = "(object_pos IS NOT NULL AND reason IS NULL)"
IS_FIRST_OF_FILE = "(coalesce(group_pos, 1) = 1 AND coalesce(object_pos, 1) = 1)"

_VALID_TOKEN_PATTERN = "|".join((DECIMAL_PATTERN, *NULL_TOKENS))
_VALID_LIST_PATTERN = rf"(?:[0-9]++ |(?:{_VALID_TOKEN_PATTERN})(?: |\z))++ *"


def _parse_numbers(text: str, positions: str) -> str:
    """Return SQL that parses a value list's tokens at ``positions`` as doubles.

    Unmeasured values become NaN, which no valid number parses to. Out-of-range positions yield null.
    """
    for token in NULL_TOKENS:
        text = f"replace({text}, {literal(token)}, 'NaN')"
    values_expr = f"transform({positions}, at -> try_cast(get(entries, at) AS double))"
    return let("entries", f"split(rtrim({text}), ' ')", values_expr)


def _first_invalid_token(text: str) -> str:
    """Return SQL for the ``counter`` and ``bad_token`` of the first invalid value of an allowed counter, if any.

    A single regex match validates most value lists; only those that fail are checked token by token.
    """
    invalid_tokens = f"""transform(
        filter(kept, at -> NOT {matches("get(entries, at)", _VALID_TOKEN_PATTERN)}),
        at -> struct(concat('C', layout[at]) AS counter, entries[at] AS bad_token))"""
    return f"if({matches(text, _VALID_LIST_PATTERN)}, NULL, get({let('entries', tokens(text), invalid_tokens)}, 0))"


def _known_groups(files: DataFrame, tables: DataFrame) -> DataFrame:
    return with_columns(
        list_groups(files).join(tables, "meas_info_id"), objects=group_objects("info")
    )


def _with_allowed_positions(groups: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``kept``, the zero-based list positions of the counters allowed for the group's table."""
    positions_expr = "array_compact(transform(layout, (id, at) -> if(array_contains(allowed_ids, id), at, NULL)))"
    return with_columns(
        groups.join(lookups.allowed, "table_name", "left"), kept=positions_expr
    )


def _explode_objects(groups: DataFrame, **value_exprs: str) -> DataFrame:
    """Explode groups into one row per object with its name, IDs and ``value_exprs`` (SQL over its value list ``text``).

    Empty groups keep one row. Value lists are parsed before the explode because Spark does not
    support codegen for higher-order array functions or the operators around them.
    """
    fields = ", ".join(
        ("object_name", *(f"{expr} AS {name}" for name, expr in value_exprs.items()))
    )
    objects_expr = f"zip_with(objects._measObjLdn, {value_lists('objects')}, (object_name, text) -> struct({fields}))"
    exploded = (
        with_columns(groups, objects=objects_expr)
        .selectExpr("*", "posexplode_outer(objects) AS (_index, _object)")
        .selectExpr(
            "* EXCEPT (info, objects, _index, _object)",
            "_index + 1 AS object_pos",
            "_object.*",
        )
    )
    return with_expensive_columns(exploded, **keys.object_id_exprs())


def _explode_and_check_objects(groups: DataFrame, **value_exprs: str) -> DataFrame:
    """Apply :func:`_explode_objects` and add a rejection ``reason`` for invalid files and objects.

    Entries past the end of the counter or value list, and values of disallowed counters, are not errors.
    """
    return with_columns(
        _explode_objects(groups, _fault=_first_invalid_token("text"), **value_exprs),
        reason=f"""
            CASE WHEN status != 'ok' THEN status
                 WHEN object_pos IS NULL THEN NULL
                 WHEN NOT {keys.has_complete_key()} THEN 'bad_key'
                 WHEN _fault IS NOT NULL THEN 'bad_value' END""",
        counter=f"if({keys.has_complete_key()}, _fault.counter, NULL)",
        bad_token=f"if({keys.has_complete_key()}, _fault.bad_token, NULL)",
    ).drop("allowed_ids", "_fault")


def _map_objects_to_slots(
    groups: DataFrame, schemas: Mapping[str, RecordSchema]
) -> DataFrame:
    """Validate objects and add the values (``numbers``) and distinct ``slots`` of the counters in their schema.

    If a counter is listed more than once, each object keeps its last measured value.
    """
    counter_id_cases = " ".join(
        f"WHEN {literal(table)} THEN cast(array({string_literals(name[1:] for name in schema.counters)}) AS array<string>)"
        for table, schema in schemas.items()
    )
    slots_expr = f"transform(kept, at -> int(array_position(CASE table_name {counter_id_cases} END, layout[at])))"
    mapped_groups = with_expensive_columns(
        with_columns(groups, places=slots_expr),
        positions="filter(kept, (at, i) -> places[i] > 0)",
        listed="array_remove(places, 0)",
        repeats="size(array_except(places, array(0))) < size(array_remove(places, 0))",
    )
    width = max(1, *(len(schema.counters) for schema in schemas.values()))
    numbers_expr = _parse_numbers("text", "positions")
    return _explode_and_check_objects(
        with_columns(mapped_groups, slots=f"if(repeats, sequence(1, {width}), listed)"),
        numbers=f"if(repeats, {let('read', numbers_expr, scatter_to_dense('listed', 'read', width))}, {numbers_expr})",
    ).drop("layout", "kept", "places", "positions", "listed", "repeats")


def check_objects(groups: DataFrame, lookups: Lookups, **value_exprs: str) -> DataFrame:
    """Explode and validate each group's ``objects``, adding the ``numbers`` allowed for ``table_name``.

    ``ranks`` holds the position of each value's counter among the allowed counters. ``value_exprs`` defines
    extra columns as SQL over the object's value list ``text``.
    """
    ranks_expr = "transform(kept, at -> int(array_position(allowed_ids, layout[at])))"
    ranked = with_columns(_with_allowed_positions(groups, lookups), ranks=ranks_expr)
    objects = _explode_and_check_objects(
        ranked, numbers=_parse_numbers("text", "kept"), **value_exprs
    )
    return objects.filter("object_pos IS NOT NULL")


def list_objects(files: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the objects of all known groups in valid files, with their validation results."""
    return check_objects(_known_groups(files, lookups.tables), lookups)


def object_keys(files: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the table, typed IDs and composite key of every object whose group is in ``tables``."""
    record_key = f"{keys.object_record_key()} AS record_key"
    return (
        _explode_objects(_known_groups(files, tables))
        .filter("object_pos IS NOT NULL")
        .selectExpr(
            *OBJECT_POSITION_COLUMNS,
            "table_name",
            *keys.CELL_KEY,
            *keys.TARGET_COLUMNS,
            record_key,
        )
    )


def explode_counter_values(objects: DataFrame) -> DataFrame:
    """Explode accepted objects into one row per allowed counter, with ``list_pos``, ``counter`` and its value."""
    exploded = (
        with_expensive_columns(
            objects.filter(IS_ACCEPTED), record_key=keys.object_record_key()
        )
        .selectExpr("*", "posexplode_outer(numbers) AS (_index, _number)")
        .filter("_number IS NOT NULL")
    )
    return with_columns(
        exploded,
        list_pos="get(kept, _index) + 1",
        counter="concat('C', get(layout, get(kept, _index)))",
        counter_value="nanvl(_number, NULL)",
    ).drop("_index", "_number", "kept", "ranks", "layout", "numbers")


def decode(
    parsed: DataFrame,
    lookups: Lookups,
    schemas: Mapping[str, RecordSchema],
    wanted: str = "true",
    keep_text: str = "status != 'ok'",
) -> DataFrame:
    """Decode parsed files into a single DataFrame of objects and file statuses, so no file is parsed twice.

    Returns one row per object of the tables in ``schemas``, from files matching the ``wanted`` predicate.
    ``slots`` is parallel to ``numbers`` and holds each value's one-based position among the counters of
    the table's schema. Counters missing from the schema are validated and then dropped.

    Every file keeps a row matching ``IS_FIRST_OF_FILE``. Invalid files and objects have a ``reason``.
    ``object_name`` is retained only on those rows, and ``xml_text`` only on rows matching ``keep_text``.
    """
    pruned = with_columns(
        parsed,
        outlined_groups=f"if({wanted}, outlined_groups, NULL)",
        xml_text=f"if({keep_text}, xml_text, NULL)",
    )
    groups = with_columns(
        explode_groups(pruned)
        .join(
            lookups.tables.filter(f"table_name IN ({string_literals(schemas)})"),
            "meas_info_id",
            "left",
        )
        .filter("table_name IS NOT NULL OR coalesce(group_pos, 1) = 1"),
        objects=f"if(table_name IS NOT NULL, {group_objects('info')}, NULL)",
    )
    objects = _map_objects_to_slots(
        _with_allowed_positions(groups, lookups), schemas
    ).drop("meas_info_id", "header_time")
    return with_columns(
        objects, object_name="if(reason IS NOT NULL, object_name, NULL)"
    )
