"""Propose rehoming sites between controllers to reduce inter-controller handovers.

The plan is optimized iteratively. In each iteration, a site is a candidate to move to a neighbouring
controller with which it has more handovers than with its own. Of two adjacent sites, only the one with
the higher gain may move, so gains are exactly additive and every iteration reduces border traffic. The
best candidate overall is always accepted, and the loop ends when no candidates remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcell.functions.geometry import KM_PER_DEGREE
from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.operators.joins import SkewAwareLookup
from stormcell.operators.running import with_running_aggregates
from stormcell.plans.handovers.relations import SOURCE_COLUMNS
from stormcell.plans.masters.counters import DOWNLINK_MB
from stormcell.plans.measurements.keys import CELL_COLUMNS, TARGET_COLUMNS
from stormcell.workspace import materialize, materialize_with_metrics


def build_rehoming_plan(
    periods: DataFrame,
    relations: DataFrame,
    inventory: DataFrame,
    load_tolerance: float = 0.25,
    max_km: float = 50,
) -> DataFrame:
    """Return one row per measured site, with its current and proposed controller and the plan's effect.

    A site's load is its mean downlink volume per period. No move takes a controller further than
    ``load_tolerance`` from the mean load of all controllers, or worsens an existing violation. Only
    sites that the inventory lists as in service move, and only to a controller that serves one of their
    handover partners within ``max_km``. Border handovers count both incoming and outgoing attempts.
    """
    cells = materialize(
        periods.groupBy(*CELL_COLUMNS).agg(
            *aliased_columns(load_mb=f"avg({DOWNLINK_MB})", last_seen="max(begintime)")
        ),
        "cells",
    )
    measured_sites = cells.groupBy("nodeb_id").agg(
        *aliased_columns(
            current_rnc="max(struct(last_seen, rnc_id)).rnc_id",
            load_mb="greatest(round(sum(load_mb), 3), 0)",
        )
    )
    inventory_sites = inventory.selectExpr(
        "nodeb_id", "site_name", "lon", "lat", "rnc_id IS NOT NULL AS movable"
    )
    sites = materialize(
        measured_sites.join(inventory_sites, "nodeb_id", "left"), "sites"
    )
    mean_load = sites.selectExpr(
        "coalesce(try_divide(sum(load_mb), count(DISTINCT current_rnc)), 0)"
    ).first()[0]
    edges = materialize(_build_site_edges(relations, cells, sites, max_km), "site-ties")

    initial_assignments = assignments = sites.selectExpr(
        "nodeb_id", "load_mb", "movable", "current_rnc AS rnc_id"
    )
    load_bounds = (1 - load_tolerance) * mean_load, (1 + load_tolerance) * mean_load
    while True:
        candidates, metrics = materialize_with_metrics(
            _propose_moves(assignments, edges, *load_bounds),
            "wishes",
            n_wishes="count(1)",
        )
        if metrics["n_wishes"] == 0:
            break
        with_moves = assignments.join(
            _select_moves(candidates, edges), "nodeb_id", "left"
        )
        assignments = materialize(
            with_columns(with_moves, rnc_id="coalesce(to_rnc, rnc_id)").drop("to_rnc"),
            "homes",
        )

    plan = sites.join(
        assignments.selectExpr("nodeb_id", "rnc_id AS proposed_rnc"), "nodeb_id"
    )
    for name, state in (("before", initial_assignments), ("after", assignments)):
        border_handovers = (
            _handovers_by_controller(state, edges)
            .filter("to_rnc != rnc_id")
            .groupBy("nodeb_id")
            .agg(*aliased_columns(**{name: "sum(pull)"}))
        )
        plan = plan.join(border_handovers, "nodeb_id", "left")
    return plan.selectExpr(
        "nodeb_id",
        "site_name",
        "current_rnc",
        "proposed_rnc",
        "proposed_rnc != current_rnc AS moved",
        "load_mb",
        "coalesce(before, 0) AS border_handovers_before",
        "coalesce(after, 0) AS border_handovers_after",
    )


def _build_site_edges(
    relations: DataFrame, cells: DataFrame, sites: DataFrame, max_km: float
) -> DataFrame:
    """Sum ``handovers`` in both directions per site and ``partner``, and flag pairs within ``max_km``."""
    cell_to_site = cells.groupBy(*SOURCE_COLUMNS).agg(
        *aliased_columns(site="max(struct(last_seen, nodeb_id)).nodeb_id")
    )
    for join_keys, other_keys, site_column in (
        (SOURCE_COLUMNS, TARGET_COLUMNS, "a"),
        (TARGET_COLUMNS, SOURCE_COLUMNS, "b"),
    ):
        relations = SkewAwareLookup(
            cell_to_site.toDF(*join_keys, site_column), join_keys, "cell-sites"
        ).join(relations, other_keys)
    positions = sites.select("nodeb_id", "lon", "lat")
    distance = f"{KM_PER_DEGREE} * hypot((lon - partner_lon) * cos(radians(lat)), lat - partner_lat)"
    return (
        relations.filter("a != b AND attempts > 0")
        .selectExpr("stack(2, a, b, b, a) AS (nodeb_id, partner)", "attempts")
        .groupBy("nodeb_id", "partner")
        .agg(*aliased_columns(handovers="sum(attempts)"))
        .join(positions, "nodeb_id")
        .join(positions.toDF("partner", "partner_lon", "partner_lat"), "partner")
        .selectExpr(
            "nodeb_id", "partner", "handovers", f"{distance} <= {max_km} AS near"
        )
    )


def _handovers_by_controller(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum each site's handovers (``pull``) by the controller of its partner sites (``to_rnc``)."""
    return (
        edges.join(
            assignments.selectExpr("nodeb_id AS partner", "rnc_id AS to_rnc"), "partner"
        )
        .groupBy("nodeb_id", "to_rnc")
        .agg(*aliased_columns(pull="sum(handovers)", near="bool_or(near)"))
        .join(assignments, "nodeb_id")
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, min_load: float, max_load: float
) -> DataFrame:
    """Return each site's highest-gain move that, in isolation, satisfies both controllers' load limits."""
    controller_loads = assignments.groupBy("rnc_id").agg(
        *aliased_columns(total="sum(load_mb)")
    )
    intra_rnc_handovers = (
        "sum(if(to_rnc = rnc_id, pull, 0)) OVER (PARTITION BY nodeb_id)"
    )
    return (
        with_columns(
            _handovers_by_controller(assignments, edges),
            gain=f"pull - {intra_rnc_handovers}",
        )
        .filter("gain > 0 AND near AND movable")
        .join(
            controller_loads.selectExpr("rnc_id", f"total - {min_load!r}D AS spare"),
            "rnc_id",
        )
        .join(
            controller_loads.selectExpr(
                "rnc_id AS to_rnc", f"{max_load!r}D - total AS room"
            ),
            "to_rnc",
        )
        .filter("load_mb <= spare AND load_mb <= room")
        .groupBy("nodeb_id", "rnc_id", "load_mb", "spare")
        .agg(*aliased_columns(best="max(struct(gain, to_rnc, room))"))
        .select("nodeb_id", "rnc_id", "load_mb", "spare", "best.*")
    )


def _select_moves(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Select the candidates that outrank their neighbours and fit the load limits after all higher-ranked moves."""
    outranked = (
        edges.join(candidates.select("nodeb_id", "gain"), "nodeb_id")
        .join(
            candidates.selectExpr("nodeb_id AS partner", "gain AS partner_gain"),
            "partner",
        )
        .filter("partner_gain > gain OR (partner_gain = gain AND partner < nodeb_id)")
    )
    load_transfers = candidates.join(outranked, "nodeb_id", "left_anti").selectExpr(
        "nodeb_id",
        "to_rnc",
        "gain",
        "load_mb",
        "stack(2, rnc_id, 'out', spare, to_rnc, 'in', room) AS (controller, direction, allowance)",
    )
    running_totals = with_running_aggregates(
        load_transfers,
        ["controller", "direction"],
        ["gain DESC", "nodeb_id"],
        "-floor(16 * log2(gain))",
        taken=("sum", "load_mb"),
    )
    return (
        running_totals.groupBy("nodeb_id", "to_rnc")
        .agg(
            *aliased_columns(fits="bool_and(coalesce(taken, 0) + load_mb <= allowance)")
        )
        .filter("fits")
        .drop("fits")
    )
