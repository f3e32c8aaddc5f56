"""Parse the lookup files used by a load: the group-to-table mapping and the counter allow-list."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.functions.sql import aliased_columns
from stormcell.functions.text import parse_int32
from stormcell.workspace import run_concurrently

logger = logging.getLogger(__name__)

MAX_BROADCAST_LINES = 200_000
MAX_BROADCAST_BYTES = 16 * 2**20

_FIRST_FIELD = "split_part(line_text, ',', 1)"
_SECOND_FIELD = "split_part(line_text, ',', 2)"
_IS_GROUP_LINE = f"({parse_int32(_FIRST_FIELD)} IS NOT NULL AND {_SECOND_FIELD} != '')"
_IS_COUNTER_LINE = (
    f"(contains({_FIRST_FIELD}, '|') AND {parse_int32(_SECOND_FIELD)} IS NOT NULL)"
)


def group_lookup(lines: DataFrame) -> DataFrame:
    """Parse ``id,table`` lines and deduplicate by group ID, keeping the last definition."""
    return (
        lines.filter(_IS_GROUP_LINE)
        .groupBy(*aliased_columns(meas_info_id=parse_int32(_FIRST_FIELD)))
        .agg(
            *aliased_columns(
                table_name=f"max_by({_SECOND_FIELD}, line_no)",
                line_no="max(line_no)",
                n_definitions="count(1)",
            )
        )
    )


def allow_list(lines: DataFrame) -> DataFrame:
    """Parse ``table|counter,integer`` lines into one row per table and counter."""
    return (
        lines.filter(_IS_COUNTER_LINE)
        .selectExpr(f"split({_FIRST_FIELD}, '[|]', 2) AS pair")
        .groupBy(*aliased_columns(table_name="pair[0]", counter="get(pair, 1)"))
        .agg(*aliased_columns(n_lines="count(1)"))
    )


def rejected_group_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines of the group lookup."""
    return lines.filter(f"NOT {_IS_GROUP_LINE}")


def rejected_counter_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines of the allow-list."""
    return lines.filter(f"NOT {_IS_COUNTER_LINE}")


@dataclass(frozen=True)
class Lookups:
    """Both lookup tables, ready to join to groups, and their ``rejected`` lines tagged by ``lookup``."""

    tables: DataFrame
    allowed: DataFrame
    rejected: DataFrame

    @classmethod
    def from_lines(cls, group_lines: DataFrame, counter_lines: DataFrame) -> Lookups:
        builders = partial(tables_by_group, group_lines), partial(
            counters_by_table, counter_lines
        )
        bad_groups = rejected_group_lines(group_lines).selectExpr(
            "'groups' AS lookup", "line_no", "line_text"
        )
        bad_counters = rejected_counter_lines(counter_lines).selectExpr(
            "'counters' AS lookup", "line_no", "line_text"
        )
        return cls(
            *run_concurrently(group_lines.sparkSession, *builders),
            bad_groups.union(bad_counters),
        )


def tables_by_group(lines: DataFrame) -> DataFrame:
    """Build the lookup from ``meas_info_id`` to ``table_name``, broadcast if small enough."""

    def build(source: DataFrame) -> DataFrame:
        return group_lookup(source).select("meas_info_id", "table_name")

    return _broadcast_if_small(build, lines, _IS_GROUP_LINE, "group lookup")


def counters_by_table(lines: DataFrame) -> DataFrame:
    """Build the lookup from ``table_name`` to its sorted ``allowed_ids``, broadcast if small enough."""

    def build(source: DataFrame) -> DataFrame:
        counters = allow_list(source).filter("startswith(counter, 'C')")
        return counters.groupBy("table_name").agg(
            *aliased_columns(allowed_ids="sort_array(collect_list(substr(counter, 2)))")
        )

    return _broadcast_if_small(build, lines, _IS_COUNTER_LINE, "allow-list")


def _broadcast_if_small(
    build: Callable[[DataFrame], DataFrame],
    lines: DataFrame,
    is_valid: str,
    lookup_name: str,
) -> DataFrame:
    """Broadcast a lookup if its file is within the size limits; otherwise leave it to a shuffle join."""
    n_lines, n_bytes, n_rejected = lines.selectExpr(
        "count(1)",
        "coalesce(sum(octet_length(line_text)), 0)",
        f"count_if(NOT {is_valid})",
    ).first()
    if n_rejected:
        logger.warning(
            "%s: %d of %d lines are rejected", lookup_name, n_rejected, n_lines
        )
    if n_lines > MAX_BROADCAST_LINES or n_bytes > MAX_BROADCAST_BYTES:
        return build(lines)
    return F.broadcast(build(lines.coalesce(1)))
