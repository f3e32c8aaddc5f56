"""Helpers for sparse arrays, stored as parallel arrays of 1-based ``indices`` and ``values``."""

from __future__ import annotations

from stormcell.functions.sql import let

_STRIDE = 2**32


def scatter_to_dense(indices: str, values: str, width: int) -> str:
    """Convert a sparse array to a dense array of length ``width``; unset entries are null or NaN.

    For duplicate indices, keep the last value that is neither null nor NaN.
    """
    padded = f"arrays_zip(array_union({indices}, sequence(1, {width})), {values})"
    sorted_by_index = (
        f"sort_array(cast({padded} AS array<struct<slot: int, number: double>>)).number"
    )
    return f"if(size(array_distinct({indices})) = size({indices}), {sorted_by_index}, {_scatter_with_duplicates(indices, values, width)})"


def _scatter_with_duplicates(indices: str, values: str, width: int) -> str:
    """Scatter values with duplicate indices. This slow path is still faster than a search per index.

    Each index is packed with its input position into one integer and sorted along with a sentinel that
    marks the start of each index. The entry before a sentinel is then the last input position for the
    previous index, or that index's own sentinel if it has no value.
    """
    packed = f"if({values}[i] != double('NaN'), slot, {width + 1}) * {_STRIDE}L + i + 1"
    sentinels = f"sequence({_STRIDE}L, {(width + 1) * _STRIDE}L, {_STRIDE}L)"
    return let(
        "ordered",
        f"sort_array(concat(transform({indices}, (slot, i) -> {packed}), {sentinels}))",
        f"""transform(
            filter(ordered, (entry, i) -> get(ordered, i + 1) & {_STRIDE - 1}L = 0),
            entry -> get({values}, int(entry & {_STRIDE - 1}L) - 1))""",
    )
