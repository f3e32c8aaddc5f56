"""Alert revision history: effective intervals per revision, and daily summaries per client."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcell.functions.numbers import floor_to_multiple
from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.functions.times import DAY_SECONDS, MICROS_PER_SECOND
from stormcell.operators.running import with_running_aggregates, with_previous_row
from stormcell.operators.spans import explode_range, merge_spans
from stormcell.plans.alerts.features import severity_name, severity_rank
from stormcell.workspace import materialize_with_metrics

REVISION_KEY = ("alert_id", "sequence_number")
HAS_REVISION_KEY = "alert_id IS NOT NULL AND sequence_number IS NOT NULL"

# Aggregates that combine a revision's features into one row. They are idempotent, so reapplying them is safe.
REVISION_AGGREGATES = {
    "client_id": "min(client_id)",
    "issued_at": "min(issued_at)",
    "starts_at": "min(starts_at)",
    "ends_at": "max(ends_at)",
    "severity": severity_name(f"max({severity_rank('severity')})"),
}

_REVISIONS_PER_TASK = 65_536
_DAY_MICROS = DAY_SECONDS * MICROS_PER_SECOND


def _build_revision_intervals(features: DataFrame) -> tuple[DataFrame, str | None]:
    """Return revisions with ``active_until``, and a bucket expression to split long histories (None if not needed)."""
    revisions, metrics = materialize_with_metrics(
        features.filter(HAS_REVISION_KEY)
        .groupBy(*REVISION_KEY)
        .agg(*aliased_columns(**REVISION_AGGREGATES)),
        "revisions",
        are_short=f"count_if(sequence_number >= {_REVISIONS_PER_TASK}) = 0",
    )
    bucket = (
        None if metrics["are_short"] else f"(sequence_number DIV {_REVISIONS_PER_TASK})"
    )
    with_superseded_at = with_running_aggregates(
        revisions,
        ["alert_id"],
        ["sequence_number DESC"],
        bucket and f"-{bucket}",
        superseded_at=("min", "starts_at"),
    )
    effective_end = "least(ends_at, superseded_at)"
    active_until = f"if(ends_at IS NOT NULL AND {effective_end} > starts_at, {effective_end}, NULL)"
    return (
        with_columns(with_superseded_at, active_until=active_until).drop(
            "superseded_at"
        ),
        bucket,
    )


def get_effective_revisions(features: DataFrame) -> DataFrame:
    """Return one row per revision, with ``active_until``: when it expired or was superseded by a higher revision.

    ``active_until`` is null for a revision that never took effect.
    """
    return _build_revision_intervals(features)[0]


def revision_history(features: DataFrame) -> DataFrame:
    """Return revisions with their lead time and whether severity increased from the previous revision."""
    revisions, bucket = _build_revision_intervals(features)
    with_previous = with_previous_row(
        revisions, ["alert_id"], ["sequence_number"], ["severity"], bucket
    )
    return with_previous.selectExpr(
        *REVISION_KEY,
        *REVISION_AGGREGATES,
        f"(unix_micros(starts_at) - unix_micros(issued_at)) / {MICROS_PER_SECOND} AS lead_seconds",
        f"coalesce({severity_rank('severity')} > {severity_rank('previous.severity')}, false) AS escalated",
        "active_until",
    )


def summarize_client_days(revisions: DataFrame) -> DataFrame:
    """Return the active alert count, maximum severity and time under any alert per client and UTC day."""
    key = ["client_id", "day_no"]
    active_revisions = with_columns(
        revisions.filter("client_id IS NOT NULL AND active_until IS NOT NULL"),
        span_start="unix_micros(starts_at)",
        span_end="unix_micros(active_until)",
    )
    first_day, last_day = (
        f"{floor_to_multiple(t, _DAY_MICROS)} DIV {_DAY_MICROS}"
        for t in ("span_start", "span_end - 1")
    )
    daily_spans = with_columns(
        explode_range(active_revisions, first_day, last_day, "day_no", shuffle=True),
        span_start=f"greatest(span_start, day_no * {_DAY_MICROS})",
        span_end=f"least(span_end, (day_no + 1) * {_DAY_MICROS})",
    )
    alerts = daily_spans.groupBy(*key).agg(
        *aliased_columns(
            n_alerts="count(DISTINCT alert_id)",
            severity=REVISION_AGGREGATES["severity"],
        )
    )
    durations = (
        merge_spans(daily_spans, key, bucket_width=60 * MICROS_PER_SECOND)
        .groupBy(*key)
        .agg(
            *aliased_columns(
                warned_seconds=f"sum(span_end - span_start) / {MICROS_PER_SECOND}"
            )
        )
    )
    return alerts.join(durations, key).selectExpr(
        "client_id",
        "date_from_unix_date(int(day_no)) AS utc_day",
        "n_alerts",
        "warned_seconds",
        "severity",
    )
