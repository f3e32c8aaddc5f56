"""Measurement key definitions shared by input files and stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from stormcell.functions.sql import literal
from stormcell.functions.text import extract_int_after

CELL_TABLE = "HSPA"
RELATION_TABLE = "UMTSCELL"

CELL_COLUMNS = ("rnc_id", "nodeb_id", "cell_id")
TARGET_COLUMNS = ("dest_rnc", "dest_cellid")
CELL_KEY = ("begintime", *CELL_COLUMNS)
RELATION_KEY = (*CELL_KEY, *TARGET_COLUMNS, "source_file")

# Prefix of each ID. The controller ID is parsed from the file path, the others from the object name.
ID_PREFIXES = {
    "rnc_id": "RNC",
    "nodeb_id": "Label=",
    "cell_id": "CellID=",
    "dest_rnc": "UMTS:",
    "dest_cellid": "Cell ID",
}
KEY_SEPARATOR = "|"

_COLUMNS_BY_SELECTIVITY = (
    "nodeb_id",
    "cell_id",
    "dest_cellid",
    "begintime",
    "rnc_id",
    "dest_rnc",
    "source_file",
)
_IS_CELL = f"table_name = {literal(CELL_TABLE)}"


def key_columns(table: str) -> tuple[str, ...]:
    """Return the table's key columns. All tables except the cell table use the neighbour relation key."""
    return CELL_KEY if table == CELL_TABLE else RELATION_KEY


def record_key(table: str) -> str:
    """Return SQL that concatenates the table's key columns, yielding null if any of them is null."""
    parts = (f"string({column})" for column in key_columns(table))
    return "concat(" + f", {literal(KEY_SEPARATOR)}, ".join(parts) + ")"


def order_by_selectivity(key: Sequence[str]) -> list[str]:
    """Order key columns for grouping, most selective first.

    Spark sorts on an eight-byte prefix of the first column before comparing full rows. Begin times
    within a month all share that prefix, whereas site IDs rarely do.
    """
    return sorted(key, key=_COLUMNS_BY_SELECTIVITY.index)


def file_id_exprs(controller_from_name: bool = False) -> dict[str, str]:
    """Return SQL for the key columns derived from ``file_path``, optionally searching only the file name."""
    source_expr = (
        "substring_index(file_path, '/', -1)" if controller_from_name else "file_path"
    )
    return {
        "rnc_id": extract_int_after(source_expr, ID_PREFIXES["rnc_id"]),
        "source_file": "file_path",
    }


def object_id_exprs() -> dict[str, str]:
    """Return SQL for the key columns derived from ``object_name``. Target columns are null for cells."""
    ids = {
        name: extract_int_after("object_name", ID_PREFIXES[name])
        for name in (*CELL_COLUMNS[1:], *TARGET_COLUMNS)
    }
    return ids | {name: f"if({_IS_CELL}, NULL, {ids[name]})" for name in TARGET_COLUMNS}


def object_record_key() -> str:
    """Return SQL for an object's composite key, based on its ``table_name``."""
    return f"if({_IS_CELL}, {record_key(CELL_TABLE)}, {record_key(RELATION_TABLE)})"


def has_complete_key() -> str:
    """Return a SQL predicate checking that all IDs in the key for ``table_name`` are non-null."""
    has_cell, has_target = (
        " AND ".join(f"{name} IS NOT NULL" for name in ids)
        for ids in (CELL_COLUMNS, TARGET_COLUMNS)
    )
    return f"({has_cell} AND ({_IS_CELL} OR {has_target}))"
