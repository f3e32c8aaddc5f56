"""Detect inactive senders from gaps in their file arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.functions.times import MICROS_PER_SECOND, utc_day
from stormcell.operators.spans import merge_spans
from stormcell.sinks.versioned import VersionedTable
from stormcell.streaming.base import StreamJob
from stormcell.workspace import materialize_with_metrics


class SilentSenders(StreamJob):
    """Tracks gaps longer than ``timeout_seconds`` in each sender's file arrivals.

    Each file acts as a heartbeat that marks its sender active until the timeout. State holds merged activity
    spans, one per gap, rather than individual arrivals. A late file adds a span that splits the gap it
    falls in. The gap after a sender's last file is measured up to the latest arrival from any sender.

    Each row holds a span and the following gap, partitioned by the day that gap ended. A batch therefore reads
    and rewrites only the partitions from its earliest arrival onward, plus each sender's latest span.
    """

    feeds = ("pm_files",)
    SPANS = "sender string, span_start bigint, span_end bigint, next_seen bigint"
    # Partition value for each sender's latest span; it sorts after all day partitions.
    LAST = "last"

    def __init__(
        self, spark: SparkSession, job_dir: str, timeout_seconds: int = 4500
    ) -> None:
        super().__init__(spark, job_dir)
        self.limit = timeout_seconds * MICROS_PER_SECOND
        partition_expr = (
            f"coalesce(string({utc_day('timestamp_micros(next_seen)')}), '{self.LAST}')"
        )
        self.spans = VersionedTable(
            spark, f"{job_dir}/silences", resumed_on=partition_expr
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrival_micros = "unix_micros(arrived_at)"
        new_spans, metrics = materialize_with_metrics(
            batch.groupBy(
                "sender",
                *aliased_columns(stretch=f"floor({arrival_micros} / {self.limit})"),
            )
            .agg(
                *aliased_columns(
                    span_start=f"min({arrival_micros})",
                    span_end=f"max({arrival_micros}) + {self.limit}",
                )
            )
            .drop("stretch"),
            "vouched",
            first_day=f"string({utc_day('timestamp_micros(min(span_start))')})",
        )
        if metrics["first_day"] is None:
            return
        affected_partitions = [
            partition
            for partition in self.spans.parts()
            if partition >= metrics["first_day"]
        ]
        combined_spans = new_spans.unionByName(
            self.spans.read(affected_partitions, self.SPANS).drop("next_seen")
        )
        merged_spans = merge_spans(
            combined_spans, ["sender"], bucket_width=1024 * self.limit
        )
        next_seen = "lead(span_start) OVER (PARTITION BY sender ORDER BY span_start)"
        self.spans.replace(
            with_columns(merged_spans, next_seen=next_seen), affected_partitions
        )

    def result(self) -> DataFrame:
        last_seen = f"(span_end - {self.limit})"
        latest_arrival = (
            self.spans.read([self.LAST], self.SPANS)
            .selectExpr(f"coalesce(max({last_seen}), 0)")
            .first()[0]
        )
        gaps = self.spans.read(schema_if_new=self.SPANS).filter(
            f"coalesce(next_seen, {latest_arrival}) > span_end"
        )
        return gaps.selectExpr(
            "sender",
            f"timestamp_micros({last_seen}) AS silent_since",
            "timestamp_micros(next_seen) AS resumed_at",
            f"(coalesce(next_seen, {latest_arrival}) - {last_seen}) / {MICROS_PER_SECOND} AS silent_seconds",
        )
