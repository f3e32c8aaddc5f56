"""Key performance indicators per cell, site, controller and network."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormcell.functions.numbers import ratio_of_sums, sum_where_not_null
from stormcell.functions.sql import literal, aliased_columns, with_columns
from stormcell.functions.times import (
    PERIOD_SECONDS,
    to_local_seconds,
    format_local_seconds,
    local_day,
    truncate_to_hour,
)
from stormcell.plans.masters import counters as c
from stormcell.plans.measurements.keys import CELL_COLUMNS

ALARM_COUNTERS = (c.DOWNLINK_MB, c.MEAN_USERS, c.POWER_DBM, c.NOISE_DBM)


def daily_kpis(periods: DataFrame) -> DataFrame:
    """Compute each cell's daily traffic, setup success rate, drop rate and availability.

    Each ratio uses only the periods in which all of its counters are non-null.
    """
    return periods.groupBy(
        *aliased_columns(local_day=local_day("begintime")), *CELL_COLUMNS
    ).agg(
        *aliased_columns(
            n_periods="count(1)",
            downlink_mb=f"sum({c.DOWNLINK_MB})",
            peak_users=f"max({c.PEAK_USERS})",
            setup_success=ratio_of_sums(c.SETUP_SUCCESSES, c.SETUP_ATTEMPTS),
            drop_rate=c.DROP_RATE,
            availability=f"1 - avg({c.SECONDS_UNAVAILABLE}) / {PERIOD_SECONDS}",
        )
    )


def hourly_rollup(periods: DataFrame) -> DataFrame:
    """Compute hourly totals at site, controller and network level.

    Pre-aggregates by site, so the grouping sets expand one row per site and hour rather than every period.
    """
    site_totals = periods.groupBy(
        *aliased_columns(local_hour=truncate_to_hour("begintime")), "rnc_id", "nodeb_id"
    ).agg(
        *aliased_columns(
            n_cells="count(DISTINCT cell_id)",
            attempts=f"sum({c.SETUP_ATTEMPTS})",
            downlink_mb=f"sum({c.DOWNLINK_MB})",
            drops=sum_where_not_null(c.DROPS, c.RELEASES),
            releases=f"sum({c.RELEASES})",
        )
    )
    group_columns = ["local_hour", "rnc_id", "nodeb_id"]
    aggregates = {
        "n_cells": "sum(n_cells)",
        "attempts": "sum(attempts)",
        "downlink_mb": "sum(downlink_mb)",
        "drop_rate": "try_divide(sum(drops), sum(releases))",
    }
    tier = "CASE grouping_id() WHEN 0 THEN 'site' WHEN 1 THEN 'controller' ELSE 'network' END"
    return (
        site_totals.groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(*aliased_columns(tier=tier, **aggregates))
        .select("local_hour", "tier", "rnc_id", "nodeb_id", *aggregates)
    )


def busy_hours(periods: DataFrame) -> DataFrame:
    """Find the two consecutive periods with the most downlink traffic per cell and day, taking the earliest on ties."""
    measured_periods = with_columns(
        periods.filter(f"{c.DOWNLINK_MB} IS NOT NULL"),
        local_day=local_day("begintime"),
        second=to_local_seconds("begintime"),
    )
    next_period_window = f"""OVER (PARTITION BY {", ".join(CELL_COLUMNS)}, local_day ORDER BY second
                            RANGE BETWEEN {PERIOD_SECONDS} FOLLOWING AND {PERIOD_SECONDS} FOLLOWING)"""
    candidate_hours = with_columns(
        measured_periods,
        hour_mb=f"{c.DOWNLINK_MB} + max({c.DOWNLINK_MB}) {next_period_window}",
        next_refused=f"max({c.SETUPS_REFUSED}) {next_period_window}",
    )
    refused_setups = (
        f"coalesce({c.SETUPS_REFUSED} + next_refused, {c.SETUPS_REFUSED}, next_refused)"
    )
    return (
        candidate_hours.groupBy(*CELL_COLUMNS, "local_day")
        .agg(
            *aliased_columns(
                busiest=f"max(struct(hour_mb, -second AS earliness, {refused_setups} AS refused))",
                day_mb=f"sum({c.DOWNLINK_MB})",
            )
        )
        .filter("busiest.hour_mb IS NOT NULL")
        .select(
            "local_day",
            *CELL_COLUMNS,
            *aliased_columns(
                busy_start=format_local_seconds("-busiest.earliness"),
                downlink_mb="busiest.hour_mb",
                refused="busiest.refused",
                day_share="try_divide(busiest.hour_mb, day_mb)",
            ),
        )
    )


def rank_worst_cells(
    periods: DataFrame, top_n: int = 5, min_releases: int = 100, lookback_days: int = 7
) -> DataFrame:
    """Return each controller's ``top_n`` cells by daily drop rate, with a rolling count of the days each was listed.

    Spark also applies the limit on ``place`` before the shuffle, so even a large controller shuffles
    at most ``top_n`` rows per day and task.
    """
    daily_drop_rates = (
        periods.groupBy(
            *aliased_columns(local_day=local_day("begintime")), *CELL_COLUMNS
        )
        .agg(*aliased_columns(releases=f"sum({c.RELEASES})", drop_rate=c.DROP_RATE))
        .filter(f"releases >= {min_releases}")
    )
    ranked_cells = with_columns(
        daily_drop_rates,
        place="row_number() OVER (PARTITION BY local_day, rnc_id ORDER BY drop_rate DESC, nodeb_id, cell_id)",
    ).filter(f"place <= {top_n}")
    days_listed = f"""int(count(1) OVER (PARTITION BY {", ".join(CELL_COLUMNS)} ORDER BY unix_date(local_day)
                                         RANGE BETWEEN {lookback_days - 1} PRECEDING AND CURRENT ROW))"""
    return with_columns(ranked_cells, days_listed=days_listed).select(
        "local_day",
        "rnc_id",
        "place",
        "nodeb_id",
        "cell_id",
        "releases",
        "drop_rate",
        "days_listed",
    )


def counter_quantiles(
    periods: DataFrame,
    counters: Sequence[str] = ALARM_COUNTERS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate daily percentiles per controller and counter, using mergeable sketches of bounded size."""
    sketches = ", ".join(
        f"""struct({literal(counter.upper())} AS counter, count({counter}) AS n_values,
                   percentile_approx({counter}, array(0.5, 0.95, 0.99), {round(1 / rank_error)}) AS p)"""
        for counter in counters
    )
    return (
        periods.groupBy(*aliased_columns(local_day=local_day("begintime")), "rnc_id")
        .agg(*aliased_columns(sketches=f"array({sketches})"))
        .selectExpr("local_day", "rnc_id", "inline_outer(sketches)")
        .filter("n_values > 0")
        .selectExpr(
            "local_day",
            "rnc_id",
            "counter",
            "n_values",
            "p[0] AS p50",
            "p[1] AS p95",
            "p[2] AS p99",
        )
    )
