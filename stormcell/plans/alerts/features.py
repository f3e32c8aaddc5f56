"""Parse alert features into typed ID, timestamp and severity columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from stormcell.functions.sql import literal, aliased_columns, with_columns
from stormcell.functions.text import identifier, matches
from stormcell.functions.times import feed_instant
from stormcell.plans.alerts.feed import FEED_ORDER, explode_features, parse_lines
from stormcell.sinks.parquet import write_dataset, write_metrics

# Ordered from least to most severe.
SEVERITIES = ("MINOR", "MODERATE", "SEVERE", "EXTREME")

_SEVERITY_NAMES = f"array({', '.join(map(literal, SEVERITIES))})"


def severity_rank(name: str) -> str:
    """Return SQL for a severity's 1-based rank, so that ``max`` selects the most severe."""
    return f"int(array_position({_SEVERITY_NAMES}, {name}))"


def severity_name(rank: str) -> str:
    """Return SQL that maps a rank to its severity name; a null or 0 rank yields null."""
    return f"get({_SEVERITY_NAMES}, {rank} - 1)"


def _parse_severity(text: str) -> str:
    return f"CASE WHEN {matches(text, ' *(?i:' + '|'.join(SEVERITIES) + ') *')} THEN upper(trim({text})) END"


# Maps each typed column to its source attribute and conversion function.
_CONVERSIONS = {
    "objectid": ("OBJECTID", identifier),
    "alert_id": ("ALERT_ID", identifier),
    "sequence_number": ("SEQUENCE_NUMBER", identifier),
    "polygon_number": ("POLYGON_NUMBER", identifier),
    "client_id": ("CLIENT_ID", identifier),
    "recipient_id": ("RECIPIENT_ID", identifier),
    "issued_at": ("ISSUE_DATE_TIME", feed_instant),
    "starts_at": ("START_DATE_TIME", feed_instant),
    "ends_at": ("END_DATE_TIME", feed_instant),
    "severity": ("SEVERITY", _parse_severity),
}
_TYPED_COLUMNS = (*FEED_ORDER, "typed.*", "event_type", "rings")


def _cast_features(lines: DataFrame) -> DataFrame:
    """Return features with their raw string attributes and a ``typed`` struct of converted values."""
    attributes = [*(attribute for attribute, _ in _CONVERSIONS.values()), "EVENT_TYPE"]
    fields = (
        f"{convert(attribute.lower())} AS {name}"
        for name, (attribute, convert) in _CONVERSIONS.items()
    )
    features = explode_features(parse_lines(lines, attributes), attributes)
    return with_columns(features, typed=f"struct({', '.join(fields)})")


def parse_typed_features(lines: DataFrame) -> DataFrame:
    """Return one typed row per feature, with its source position. Values that fail conversion become null."""
    return _cast_features(lines).selectExpr(*_TYPED_COLUMNS)


def write_typed_features(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the typed features, and ``unconverted.json``: how many values each column lost."""
    observation = Observation()
    failure_counts = {
        name: f"count_if({attribute.lower()} IS NOT NULL AND typed.{name} IS NULL)"
        for name, (attribute, _) in _CONVERSIONS.items()
    }
    features = (
        _cast_features(lines)
        .observe(observation, *aliased_columns(**failure_counts))
        .selectExpr(*_TYPED_COLUMNS)
    )
    stored = write_dataset(features, f"{output_dir}/features")
    write_metrics(lines.sparkSession, f"{output_dir}/unconverted.json", observation.get)
    return stored
