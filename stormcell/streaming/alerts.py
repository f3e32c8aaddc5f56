"""Streaming jobs that deduplicate alert features and sessionize each client's notices into storm episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.sql import (
    string_literals,
    aliased_columns,
    with_columns,
    with_expensive_columns,
)
from stormcell.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    feed_instant,
    utc_day,
)
from stormcell.operators.spans import merge_spans
from stormcell.plans.alerts.features import parse_typed_features
from stormcell.plans.alerts.feed import POLYGON_COLUMNS, explode_features, parse_lines
from stormcell.sinks.versioned import VersionedTable
from stormcell.streaming.base import DailyAppendTable, StreamJob
from stormcell.workspace import (
    cached,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)


class FeatureStore(StreamJob):
    """Deduplicates alert features across polls, no matter how late a duplicate arrives.

    Duplicates share the original's issue time. Features are partitioned by issue day, so each batch is
    checked only against the SHA-256 digests in the matching partitions rather than the full history.
    """

    feeds = ("alert_lines",)
    SCHEMA = ", ".join(f"{column} string" for column in POLYGON_COLUMNS)

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        issue_day_expr = (
            f"coalesce(string({utc_day(feed_instant('issue_date_time'))}), 'unknown')"
        )
        self.features = DailyAppendTable(
            spark, f"{job_dir}/features", "issue_day", issue_day_expr
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        columns_sql = ", ".join(POLYGON_COLUMNS)
        digest_expr = f"if(coalesce({columns_sql}) IS NULL, NULL, unhex(sha2(to_json(array({columns_sql})), 256)))"
        with cached(
            with_columns(
                parse_lines(batch), json_text="if(well_formed, NULL, json_text)"
            )
        ) as parsed:
            deduplicated = (
                explode_features(parsed).selectExpr(*POLYGON_COLUMNS).distinct()
            )
            features, metrics = materialize_with_metrics(
                with_expensive_columns(deduplicated, digest=digest_expr).filter(
                    "digest IS NOT NULL"
                ),
                "features",
                days=f"collect_set({self.features.day_of})",
            )
            existing_digests = self.features.read(
                "digest binary", metrics["days"], before=batch_id
            )
            run_concurrently(
                batch.sparkSession,
                lambda: self.features.append(
                    features.join(existing_digests, "digest", "left_anti"),
                    batch_id,
                    len(metrics["days"]),
                ),
                lambda: self.set_aside(
                    parsed.filter("NOT well_formed").select(*batch.columns),
                    "quarantine",
                    batch_id,
                ),
            )

    def result(self) -> DataFrame:
        return self.features.read(self.SCHEMA)


class ClientEpisodes(StreamJob):
    """Sessionizes each client's notices into episodes separated by at least ``gap_seconds`` of inactivity.

    New notices are merged with existing episodes as time intervals, so a late notice can merge two episodes.
    Counts are recomputed only for changed episodes, using the stored notices for the days they cover.
    Episodes are partitioned by end day, so a batch skips partitions before its time range and rewrites
    only the days covered by a changed episode.
    """

    feeds = ("alert_lines",)
    NOTICE = ("client_id", "alert_id", "sequence_number", "issued_at")
    SCHEMA = "client_id bigint, first_issued timestamp, last_issued timestamp, n_notices bigint, n_alerts bigint"

    def __init__(
        self, spark: SparkSession, job_dir: str, gap_seconds: int = HOUR_SECONDS
    ) -> None:
        super().__init__(spark, job_dir)
        self.reach = gap_seconds * MICROS_PER_SECOND - 1
        self.notices = DailyAppendTable(
            spark, f"{job_dir}/notices", "issue_day", utc_day("issued_at")
        )
        self.episodes = VersionedTable(
            spark, f"{job_dir}/episodes", last_day=utc_day("last_issued")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        notices, metrics = materialize_with_metrics(
            parse_typed_features(batch).select(*self.NOTICE).dropna().distinct(),
            "notices",
            first_day=f"string({utc_day(f'timestamp_micros(unix_micros(min(issued_at)) - {self.reach})')})",
            horizon=f"unix_micros(max(issued_at)) + {self.reach}",
        )
        if metrics["first_day"] is None:
            return
        existing = self.episodes.read(
            [day for day in self.episodes.parts() if day >= metrics["first_day"]],
            self.SCHEMA,
        )
        is_merge_candidate = f"first_issued <= timestamp_micros({metrics['horizon']})"
        _, episodes = run_concurrently(
            batch.sparkSession,
            lambda: self.notices.append(notices, batch_id),
            lambda: materialize(
                self._extended(existing.filter(is_merge_candidate), notices), "episodes"
            ),
        )
        changed = episodes.filter("changed").selectExpr(
            "client_id",
            "first_issued",
            "last_issued",
            f"explode(sequence({utc_day('first_issued')}, {utc_day('last_issued')})) AS day",
        )
        affected_days = [
            str(row.day) for row in changed.select("day").distinct().collect()
        ]
        recomputed = (
            with_columns(
                self.notices.read(notices.schema, affected_days),
                day=utc_day("issued_at"),
            )
            .join(changed, ["client_id", "day"])
            .filter("issued_at BETWEEN first_issued AND last_issued")
            .groupBy("client_id", "first_issued", "last_issued", "alert_id")
            .agg(
                *aliased_columns(n_notices="count(DISTINCT sequence_number, issued_at)")
            )
            .groupBy("client_id", "first_issued", "last_issued")
            .agg(*aliased_columns(n_notices="sum(n_notices)", n_alerts="count(1)"))
        )
        days_to_overwrite = [
            day for day in affected_days if day >= metrics["first_day"]
        ]
        unchanged = (
            episodes.filter("NOT changed")
            .drop("changed")
            .unionByName(existing.filter(f"NOT {is_merge_candidate}"))
        )
        unchanged_to_rewrite = unchanged.filter(
            f"{self.episodes.part_of} IN ({string_literals(days_to_overwrite)})"
        )
        self.episodes.replace(
            recomputed.unionByName(unchanged_to_rewrite), days_to_overwrite
        )

    def result(self) -> DataFrame:
        return self.episodes.read(schema_if_new=self.SCHEMA)

    def _extended(self, episodes: DataFrame, notices: DataFrame) -> DataFrame:
        """Merge ``notices`` into ``episodes``. Counts are valid only for rows where ``changed`` is false."""
        new_spans = notices.groupBy(
            "client_id",
            *aliased_columns(stretch=f"floor(unix_micros(issued_at) / {self.reach})"),
        ).agg(
            *aliased_columns(
                first_issued="min(issued_at)",
                last_issued="max(issued_at)",
                changed="true",
            )
        )
        spans = with_columns(
            with_columns(episodes, changed="false").unionByName(
                new_spans, allowMissingColumns=True
            ),
            span_start="unix_micros(first_issued)",
            span_end=f"unix_micros(last_issued) + {self.reach}",
        )
        aggregates = dict.fromkeys(("n_notices", "n_alerts", "changed"), "max")
        return merge_spans(
            spans, ["client_id"], 1024 * self.reach, aggregates
        ).selectExpr(
            "client_id",
            "timestamp_micros(span_start) AS first_issued",
            f"timestamp_micros(span_end - {self.reach}) AS last_issued",
            *aggregates,
        )
