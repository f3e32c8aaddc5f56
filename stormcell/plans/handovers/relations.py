"""Handover volume and success per relation, controller border and cell."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcell.functions.numbers import finite_or_null
from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.functions.times import date_prefix, local_day
from stormcell.operators.joins import SkewAwareLookup, with_group_aggregates
from stormcell.plans.masters import counters as c
from stormcell.plans.measurements.keys import CELL_COLUMNS, TARGET_COLUMNS
from stormcell.workspace import materialize

SOURCE_COLUMNS = ("rnc_id", "cell_id")
RELATION_COLUMNS = (*SOURCE_COLUMNS, *TARGET_COLUMNS)

# A sketch retains 2**14 hashes: it is exact up to that many relations, with about 1% error beyond that.
SKETCH_BITS = 14

_HANDOVER_COUNTER_PAIRS = (
    (c.SOFT_ATTEMPTS, c.SOFT_SUCCESSES),
    (c.HARD_ATTEMPTS, c.HARD_SUCCESSES),
)
_ATTEMPTS = " + ".join(
    f"if({attempts} >= 0 AND {successes} >= 0, {attempts}, 0)"
    for attempts, successes in _HANDOVER_COUNTER_PAIRS
)
_SUCCESSES = " + ".join(
    f"if({attempts} >= 0 AND {successes} >= 0, {successes}, 0)"
    for attempts, successes in _HANDOVER_COUNTER_PAIRS
)


def relation_totals(periods: DataFrame) -> DataFrame:
    """Aggregate ``n_periods``, ``attempts`` and ``successes`` per relation, combining soft and hard handovers.

    A handover type counts in a period only if both of its counters are non-null and non-negative.
    """
    return periods.groupBy(*RELATION_COLUMNS).agg(
        *aliased_columns(
            n_periods="count(1)",
            attempts=f"sum({_ATTEMPTS})",
            successes=f"sum({_SUCCESSES})",
        )
    )


def daily_handovers(periods: DataFrame) -> DataFrame:
    """Sum outgoing handovers per cell and day, using the same rules as :func:`relation_totals`."""
    return periods.groupBy(
        *aliased_columns(local_day=local_day("begintime")), *CELL_COLUMNS
    ).agg(
        *aliased_columns(
            handover_attempts=f"sum({_ATTEMPTS})",
            handover_successes=f"sum({_SUCCESSES})",
        )
    )


def relation_kpis(relations: DataFrame) -> DataFrame:
    """Add each relation's success rate and share of the source cell's attempts to the relation totals."""
    materialized = materialize(relations, "relations")
    return with_group_aggregates(
        materialized, SOURCE_COLUMNS, TARGET_COLUMNS, outgoing=("sum", "attempts")
    ).selectExpr(
        *relations.columns,
        "try_divide(successes, attempts) AS success_rate",
        "try_divide(attempts, outgoing) AS source_share",
    )


def neighbour_findings(relations: DataFrame) -> DataFrame:
    """Find active relations that are self-referencing, target an unknown cell, or have no reverse relation.

    Reverse relations are joined on both cells, which form a unique key. Only the unmatched relations are
    then joined on the target cell, a key that may be heavily skewed.
    """
    materialized = materialize(
        relations.select(*RELATION_COLUMNS, "attempts"), "relations"
    )
    is_self = "rnc_id = dest_rnc AND cell_id = dest_cellid"
    reverse_relations = (
        materialized.filter(f"NOT ({is_self})")
        .select(*TARGET_COLUMNS, *SOURCE_COLUMNS)
        .toDF(*RELATION_COLUMNS)
    )
    known_cells = with_columns(
        materialized.select(*SOURCE_COLUMNS).distinct().toDF(*TARGET_COLUMNS),
        is_known="true",
    )
    one_way = materialized.filter("attempts > 0").join(
        reverse_relations, list(RELATION_COLUMNS), "left_anti"
    )
    finding = f"CASE WHEN {is_self} THEN 'self' WHEN is_known THEN 'no_return' ELSE 'unknown_target' END"
    joined = SkewAwareLookup(known_cells, TARGET_COLUMNS, "source-cells").join(
        one_way, SOURCE_COLUMNS, "left"
    )
    return joined.selectExpr(*RELATION_COLUMNS, f"{finding} AS finding", "attempts")


def controller_matrix(relations: DataFrame) -> DataFrame:
    """Aggregate handover traffic per ordered controller pair, with the attempts in the reverse direction."""
    pairs = relations.groupBy("rnc_id", "dest_rnc").agg(
        *aliased_columns(
            n_relations="count(1)", attempts="sum(attempts)", successes="sum(successes)"
        )
    )
    pair_window = "OVER (PARTITION BY least(rnc_id, dest_rnc), greatest(rnc_id, dest_rnc) ORDER BY rnc_id)"
    reverse_attempts = (
        f"coalesce(lag(attempts) {pair_window}, lead(attempts) {pair_window}, 0)"
    )
    return pairs.selectExpr(
        "rnc_id",
        "dest_rnc",
        "n_relations",
        "attempts",
        "try_divide(successes, attempts) AS success_rate",
        f"if(rnc_id = dest_rnc, attempts, {reverse_attempts}) AS reverse_attempts",
        "try_divide(attempts, sum(attempts) OVER (PARTITION BY rnc_id)) AS outgoing_share",
    )


def cell_mobility(cell_periods: DataFrame, relation_periods: DataFrame) -> DataFrame:
    """Sum incoming and outgoing soft handovers and successful session setups per cell and day.

    The three inputs are unioned and summed in a single aggregation to avoid two outer joins.
    """
    day_expr = f"{local_day('begintime')} AS local_day"
    setups = cell_periods.selectExpr(
        day_expr, *SOURCE_COLUMNS, f"{c.SETUP_SUCCESSES} AS setups"
    )
    handovers = relation_periods.selectExpr(
        day_expr,
        f"""stack(2, rnc_id, cell_id, {c.SOFT_ATTEMPTS}, NULL,
                     dest_rnc, dest_cellid, NULL, {c.SOFT_ATTEMPTS})
            AS (rnc_id, cell_id, soft_out, soft_in)""",
    )
    return (
        setups.unionByName(handovers, allowMissingColumns=True)
        .groupBy("local_day", *SOURCE_COLUMNS)
        .agg(
            *aliased_columns(
                setups="sum(setups)", soft_out="sum(soft_out)", soft_in="sum(soft_in)"
            )
        )
        .selectExpr("*", "try_divide(soft_out, setups) AS handovers_per_setup")
    )


def daily_relation_sketches(master: DataFrame) -> DataFrame:
    """Build a Theta sketch of the relations with handover attempts, per controller and day.

    A sketch retains the smallest relation hashes, regardless of row order or duplicates. Sketches for
    any set of days can be merged without rescanning the master.
    """
    return (
        master.filter(
            f"{finite_or_null(c.SOFT_ATTEMPTS)} > 0 OR {finite_or_null(c.HARD_ATTEMPTS)} > 0"
        )
        .groupBy("rnc_id", *aliased_columns(load_day=date_prefix("begintime")))
        .agg(
            *aliased_columns(
                n_rows="count(1)",
                sketch=f"theta_sketch_agg(xxhash64({', '.join(RELATION_COLUMNS)}), {SKETCH_BITS})",
            )
        )
    )


def estimate_active_relations(sketches: DataFrame) -> DataFrame:
    """Estimate the number of active relations per controller, by day and overall (null ``load_day``)."""
    return sketches.groupingSets(
        [["rnc_id", "load_day"], ["rnc_id"]], "rnc_id", "load_day"
    ).agg(
        *aliased_columns(
            n_rows="sum(n_rows)",
            n_relations=f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_BITS}))",
        )
    )
