"""A persisted table of each alert's latest revision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.sql import aliased_columns
from stormcell.functions.times import utc_day
from stormcell.operators.joins import with_group_aggregates
from stormcell.plans.alerts.features import parse_typed_features
from stormcell.plans.alerts.feed import FEED_ORDER
from stormcell.sinks.parquet import write_report
from stormcell.sinks.versioned import VersionedTable
from stormcell.workspace import (
    materialize_with_metrics,
    run_concurrently,
    scratch_space,
)

_KEY_COLUMNS = ("alert_id", "polygon_number", "recipient_id", "sequence_number")
_VALUE_COLUMNS = ("client_id", "starts_at", "ends_at", "severity", "rings")
_HAS_COMPLETE_KEY = " AND ".join(f"{column} IS NOT NULL" for column in _KEY_COLUMNS)


def get_latest_revisions(features: DataFrame) -> DataFrame:
    """Return each alert's latest revision, deduplicated to the last feature in feed order per polygon and recipient.

    The result retains the feed order columns, so it can be deduplicated again together with more features.
    """
    deduplicated = (
        features.groupBy(*_KEY_COLUMNS)
        .agg(
            *aliased_columns(
                latest=f"max(struct({', '.join(FEED_ORDER + _VALUE_COLUMNS)}))"
            )
        )
        .select(*_KEY_COLUMNS, "latest.*")
    )
    return (
        with_group_aggregates(
            deduplicated,
            ["alert_id"],
            _KEY_COLUMNS[1:],
            newest=("max", "sequence_number"),
        )
        .filter("sequence_number = newest")
        .drop("newest")
    )


class CurrentAlerts:
    """The current alerts table under ``folder``, partitioned by the alert's UTC start day.

    The feed reports alerts that are about to start, so a batch touches only a few partitions however long the history is.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        start_day = f"coalesce(string({utc_day('starts_at')}), 'unknown')"
        self.table = VersionedTable(spark, f"{folder}/alerts", start_day=start_day)

    def merge(self, feed_lines: DataFrame, batch_name: str) -> None:
        """Upsert feed lines, rewriting only the affected partitions. Merges are idempotent and order-independent.

        A revision may move an alert to another day, so the existing partitions of the batch's alerts are looked up
        too. That lookup reads two columns, filtered to the batch's alert ID range. Features with a null in any of the
        four key columns are written to ``quarantine/batch=<batch_name>``.
        """
        with scratch_space(feed_lines.sparkSession):
            features, metrics = materialize_with_metrics(
                parse_typed_features(feed_lines),
                "features",
                days=f"collect_set(if({_HAS_COMPLETE_KEY}, {self.table.part_of}, NULL))",
                least_id="coalesce(min(alert_id), 0)",
                greatest_id="coalesce(max(alert_id), 0)",
            )
            updates = features.filter(_HAS_COMPLETE_KEY).select(
                *_KEY_COLUMNS, *FEED_ORDER, *_VALUE_COLUMNS
            )
            affected_days = set(metrics["days"])
            if self.table.exists():
                existing = self.table.read().filter(
                    f"alert_id BETWEEN {metrics['least_id']} AND {metrics['greatest_id']}"
                )
                affected_days.update(
                    self.table.parts_touched_by(
                        existing.join(updates.select("alert_id").distinct(), "alert_id")
                    )
                )
            merged = get_latest_revisions(
                self.table.read(affected_days, updates.schema).unionByName(updates)
            )
            quarantine_path = f"{self.folder}/quarantine/batch={batch_name}"
            run_concurrently(
                feed_lines.sparkSession,
                lambda: self.table.replace(merged, affected_days),
                lambda: write_report(
                    features.filter(f"NOT ({_HAS_COMPLETE_KEY})"),
                    quarantine_path,
                    "overwrite",
                ),
            )

    def read(self) -> DataFrame:
        return self.table.read().select(*_KEY_COLUMNS, *_VALUE_COLUMNS)
