"""Detect outages and sleeping cells (available but without traffic), and compare them with the rest of the site."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.functions.times import (
    DAY_SECONDS,
    PERIOD_SECONDS,
    to_local_seconds,
    format_local_seconds,
    epoch_day,
)
from stormcell.operators.box_join import Grid, box_join
from stormcell.operators.spans import merge_spans
from stormcell.plans.masters.counters import SECONDS_UNAVAILABLE, SETUP_ATTEMPTS
from stormcell.plans.measurements.keys import CELL_COLUMNS
from stormcell.workspace import materialize

IS_DOWN = f"{SECONDS_UNAVAILABLE} >= {PERIOD_SECONDS}"

_SITE_KEY = ["rnc_id", "nodeb_id"]
_SITE_SPAN_KEY = [*_SITE_KEY, "span_start", "span_end"]


def _merge_consecutive_periods(rows: DataFrame) -> DataFrame:
    """Merge each cell's adjacent or overlapping periods, which start at ``second``, into spans."""
    spans = with_columns(
        rows, span_start="second", span_end=f"second + {PERIOD_SECONDS}", n_periods="1L"
    )
    return merge_spans(spans, CELL_COLUMNS, DAY_SECONDS, {"n_periods": "sum"})


def _explode_by_day(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``day`` it overlaps, so that ranges can be matched by equi-join."""
    days = f"sequence({epoch_day('span_start')}, {epoch_day('span_end - 1')})"
    return with_columns(spans, day=f"explode({days})")


def find_outages(periods: DataFrame) -> DataFrame:
    """Return each cell outage, with the number of cells at the site that were down at any point during it.

    Cells that fail together share a span, so each site is reduced to distinct spans weighted by cell
    count, however many cells it has, and only overlapping spans are joined. Each cell is counted only
    for its first overlapping outage, which turns the distinct count into a plain sum.
    """
    down_periods = with_columns(
        periods.filter(IS_DOWN), second=to_local_seconds("begintime")
    )
    previous_end = f"lag(span_end) OVER (PARTITION BY {', '.join(CELL_COLUMNS)} ORDER BY span_start)"
    outages = materialize(
        with_columns(
            _merge_consecutive_periods(down_periods), previous_end=previous_end
        ),
        "outages",
    )
    weighted_spans = (
        outages.groupBy(*_SITE_SPAN_KEY, "previous_end")
        .agg(*aliased_columns(n_cells="count(1)"))
        .withColumnsRenamed({"span_start": "other_start", "span_end": "other_end"})
    )
    time_grid = Grid(
        [("span_start", "span_end - 1")],
        [("other_start", "other_end - 1")],
        PERIOD_SECONDS,
    )
    cells_down = (
        box_join(
            outages.select(*_SITE_SPAN_KEY).distinct(),
            weighted_spans,
            [time_grid],
            keys=_SITE_KEY,
        )
        .filter("previous_end IS NULL OR previous_end <= span_start")
        .groupBy(*_SITE_SPAN_KEY)
        .agg(*aliased_columns(site_cells_down="sum(n_cells)"))
    )
    return outages.join(cells_down, _SITE_SPAN_KEY).select(
        *CELL_COLUMNS,
        *aliased_columns(
            outage_start=format_local_seconds("span_start"),
            outage_end=format_local_seconds("span_end"),
        ),
        "n_periods",
        "site_cells_down",
    )


def find_sleeping_cells(periods: DataFrame, min_periods: int = 6) -> DataFrame:
    """Return spans in which an available cell had no setup attempts, with the traffic of its sibling cells.

    Sibling traffic is the site total minus the cell's own traffic, which avoids a cell-to-cell join.
    """
    period_attempts = materialize(
        periods.filter(f"{SETUP_ATTEMPTS} IS NOT NULL").select(
            *CELL_COLUMNS,
            *aliased_columns(
                second=to_local_seconds("begintime"),
                attempts=SETUP_ATTEMPTS,
                silent=f"{SETUP_ATTEMPTS} = 0 AND {SECONDS_UNAVAILABLE} = 0",
            ),
        ),
        "attempts",
    )
    sleeping_spans = materialize(
        _merge_consecutive_periods(period_attempts.filter("silent")).filter(
            f"n_periods >= {min_periods}"
        ),
        "spells",
    )
    active_periods = with_columns(
        period_attempts.filter("attempts != 0"), day=epoch_day("second")
    )
    is_within_span = f"second BETWEEN span_start AND span_end - {PERIOD_SECONDS}"

    site_spans = _explode_by_day(sleeping_spans.select(*_SITE_SPAN_KEY).distinct())
    site_traffic = (
        active_periods.join(
            _explode_by_day(sleeping_spans), [*_SITE_KEY, "day"], "left_semi"
        )
        .groupBy(*_SITE_KEY, "day", "second")
        .agg(*aliased_columns(attempts="sum(attempts)", n_rows="count(1)"))
        .join(site_spans, [*_SITE_KEY, "day"])
        .filter(is_within_span)
        .groupBy(*_SITE_SPAN_KEY)
        .agg(*aliased_columns(site_attempts="sum(attempts)", site_rows="sum(n_rows)"))
    )
    own_traffic = (
        active_periods.join(_explode_by_day(sleeping_spans), [*CELL_COLUMNS, "day"])
        .filter(is_within_span)
        .groupBy(*CELL_COLUMNS, "span_start")
        .agg(*aliased_columns(own_attempts="sum(attempts)", own_rows="count(1)"))
    )
    baseline = (
        period_attempts.join(sleeping_spans, list(CELL_COLUMNS), "left_semi")
        .groupBy(*CELL_COLUMNS)
        .agg(*aliased_columns(usual_attempts="avg(attempts)"))
    )
    return (
        sleeping_spans.join(site_traffic, _SITE_SPAN_KEY, "left")
        .join(own_traffic, [*CELL_COLUMNS, "span_start"], "left")
        .join(baseline, list(CELL_COLUMNS))
        .select(
            *CELL_COLUMNS,
            *aliased_columns(
                spell_start=format_local_seconds("span_start"),
                last_period=format_local_seconds(f"span_end - {PERIOD_SECONDS}"),
                n_periods="n_periods",
                sibling_attempts="""
                    if(site_rows > coalesce(own_rows, 0), site_attempts - coalesce(own_attempts, 0), 0)""",
            ),
            "usual_attempts",
        )
    )
