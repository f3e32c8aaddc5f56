"""Join rows whose bounding boxes overlap in space, time or both, using an equi-join on grid cells.

No single cell size suits both very small and very large boxes, so the grid is hierarchical, with each level
four times as coarse as the previous one. A box is assigned to the finest level whose cells are at least as
large as the box, so it spans at most two cells per dimension. Two boxes are joined at the level of the larger
one. Only the cell containing the lower corner of their intersection emits the pair, so no deduplication is
needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.operators.joins import BLOCK_ROWS, blocked_join, fan_out_join

LEVEL_RATIO = 4
OVERLAP_DEPTH_RATIO = 16

Range = tuple[str, str]


@dataclass(frozen=True)
class Grid:
    """A hierarchical grid over dimensions that share a unit, such as longitude and latitude.

    ``left`` and ``right`` give each side's finite ``(low, high)`` expressions per dimension; for a point,
    use the same expression for both bounds. ``finest`` is the minimum cell width.
    """

    left: Sequence[Range]
    right: Sequence[Range]
    finest: float

    def level(self, ranges: Sequence[Range]) -> str:
        extents = ", ".join(f"double(({high}) - ({low}))" for low, high in ranges)
        return f"int(ceil(log({LEVEL_RATIO}, greatest({extents}, {self.finest}D) / {self.finest}D)))"

    def cell(self, coordinate: str, level: str) -> str:
        return f"floor(({coordinate}) / ({self.finest}D * pow({LEVEL_RATIO}, {level})))"


def box_join(
    left: DataFrame,
    right: DataFrame,
    grids: Sequence[Grid],
    keys: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
    labels: tuple[str, str] | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return each pair of rows with equal ``keys`` whose boxes overlap or touch, exactly once.

    Apart from ``keys``, the inputs must not share column names. Both are scanned more than once.
    See :func:`blocked_join` for ``block_rows``, ``labels`` and ``n_tasks``.
    """
    left_level_exprs = {
        f"_level{g}": grid.level(grid.left) for g, grid in enumerate(grids)
    }
    right_level_exprs = {
        f"_level{g}": grid.level(grid.right) for g, grid in enumerate(grids)
    }
    columns = [
        *left.columns,
        *(column for column in right.columns if column not in keys),
    ]
    left_counts, right_counts = _max_rows_per_key(
        left.select(*keys, *aliased_columns(**left_level_exprs)),
        right.select(*keys, *aliased_columns(**right_level_exprs)),
        keys,
    )
    if not (left_counts and right_counts):
        return left.unionByName(right, allowMissingColumns=True).limit(0)

    cell_keys, conditions = list(keys), []
    for g, grid in enumerate(grids):
        level = f"_level{g}"
        left_is_larger = f"_left_is_larger{g}"
        left_levels, right_levels = (
            sorted({levels[g] for levels in side})
            for side in (left_counts, right_counts)
        )
        level_pairs = [
            (a, b, (max(a, b), a >= b)) for a in left_levels for b in right_levels
        ]
        left = _replicate_to_levels(
            left,
            left_level_exprs[level],
            [(a, target) for a, _, target in level_pairs],
            level,
            left_is_larger,
        )
        right = _replicate_to_levels(
            right,
            right_level_exprs[level],
            [(b, target) for _, b, target in level_pairs],
            level,
            left_is_larger,
        )
        cell_keys += [level, left_is_larger]
        for d, (left_range, right_range) in enumerate(
            zip(grid.left, grid.right, strict=True)
        ):
            cell = f"_cell{g}_{d}"
            left = _explode_to_cells(left, grid, left_range, level, cell)
            right = _explode_to_cells(right, grid, right_range, level, cell)
            low = f"greatest({left_range[0]}, {right_range[0]})"
            high = f"least({left_range[1]}, {right_range[1]})"
            cell_keys.append(cell)
            conditions.append(f"{low} <= {high} AND {grid.cell(low, level)} = {cell}")

    # A cell cannot have more rows than its key, so skip the skew detection pass if every key fits in one block.
    if max(sum(left_counts.values()), sum(right_counts.values())) <= block_rows:
        candidates = fan_out_join(left, right, cell_keys, n_tasks).filter(
            " != ".join(labels) if labels else "true"
        )
    else:
        candidates = blocked_join(left, right, cell_keys, block_rows, labels, n_tasks)
    return candidates.filter(" AND ".join(conditions)).selectExpr(*columns)


def compute_sampling_strides(
    boxes: DataFrame,
    grids: Sequence[Grid],
    keys: Sequence[str] = (),
    ratio: int = OVERLAP_DEPTH_RATIO,
) -> list[int]:
    """Return decreasing strides for downsampling the densest cell of ``boxes``, the right side of the grids.

    Sampling at the first stride gives a low overlap depth, and each later stride selects ``ratio`` times as
    many boxes. A job that resolves what it can at each step avoids an all-pairs join in that cell. The list
    is empty if no cell is dense enough to need sampling.
    """
    cell_exprs = {}
    for g, grid in enumerate(grids):
        level = cell_exprs[f"_level{g}"] = grid.level(grid.right)
        cell_exprs |= {
            f"_cell{g}_{d}": grid.cell(low, level)
            for d, (low, _) in enumerate(grid.right)
        }
    max_depth = (
        boxes.groupBy(*keys, *aliased_columns(**cell_exprs))
        .count()
        .selectExpr("coalesce(max(count), 1)")
        .first()[0]
    )
    return [ratio**power for power in range(int(math.log(max_depth, ratio)) - 1, 0, -1)]


def _max_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[dict[tuple[int, ...], int]]:
    """Return each side's maximum row count per key for each combination of levels (the non-key columns)."""
    group_columns = [
        "is_left",
        *(column for column in left.columns if column not in keys),
    ]
    combined = with_columns(left, is_left="true").unionByName(
        with_columns(right, is_left="false")
    )
    key_counts = combined.groupBy(*group_columns, *keys).count()
    max_counts = (
        key_counts.groupBy(*group_columns).max("count") if keys else key_counts
    ).collect()
    return [
        {tuple(levels): n for is_left, *levels, n in max_counts if is_left == side}
        for side in (True, False)
    ]


def _replicate_to_levels(
    df: DataFrame,
    source_level_expr: str,
    level_targets: Sequence[tuple[int, tuple[int, bool]]],
    level: str,
    left_is_larger: str,
) -> DataFrame:
    """Replicate each row to every level at which it could match a row from the other side.

    The join key includes which side has the larger box; otherwise all the small boxes replicated to a
    coarse cell would be paired with each other there.
    """
    structs_by_level: dict[int, set[str]] = {}
    for source_level, (target_level, flag) in level_targets:
        structs_by_level.setdefault(source_level, set()).add(
            f"struct({target_level} AS {level}, {flag} AS {left_is_larger})"
        )
    cases = " ".join(
        f"WHEN {source_level} THEN array({', '.join(sorted(structs))})"
        for source_level, structs in structs_by_level.items()
    )
    return df.selectExpr("*", f"inline(CASE {source_level_expr} {cases} END)")


def _explode_to_cells(
    df: DataFrame, grid: Grid, extent: Range, level: str, cell: str
) -> DataFrame:
    first, last = (grid.cell(coordinate, level) for coordinate in extent)
    return with_columns(
        df, **{cell: first if first == last else f"explode(sequence({first}, {last}))"}
    )
