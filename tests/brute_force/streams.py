"""Batch reference implementations that compute the expected final output of the streaming jobs."""

import json
from datetime import timedelta

from stormcell.streaming.plain_sql import SILENCES_SQL
from tests.brute_force import alerts, measurements
from tests.support import group_by, drop_nulls, query_duckdb, total


def stream_hspa_upsert(data_dir):
    return measurements.build_wide_rows(data_dir, "HSPA", measurements.is_timely)


def stream_umtscell_append(data_dir):
    return measurements.build_wide_rows(data_dir, "UMTSCELL", measurements.is_timely)


def stream_hourly_traffic(data_dir):
    for key, rows in group_by(
        stream_hspa_upsert(data_dir), lambda row: (row[1], row[0][:13] + ":00:00")
    ).items():
        yield *key, len(rows), *(
            total(row[column] for row in rows) for column in (4, 6, 8)
        )


def stream_silent_senders(data_dir):
    return query_duckdb(data_dir, SILENCES_SQL)


def stream_alert_features(data_dir):
    return {
        feature[2:]
        for line in alerts.lines(data_dir)
        for feature in line.features
        if drop_nulls(feature[2:])
    }


def stream_client_episodes(data_dir):
    episodes = []
    for event in sorted(
        alerts.group_features_by(
            data_dir, "client_id", "issued_at", "alert_id", "sequence_number"
        )
    ):
        if (
            episodes
            and episodes[-1][-1][0] == event[0]
            and event[1] - episodes[-1][-1][1] < timedelta(hours=1)
        ):
            episodes[-1].append(event)
        else:
            episodes.append([event])
    return [
        (*events[0][:2], events[-1][1], len(events), len({e[2] for e in events}))
        for events in episodes
    ]


def stream_warned_cells(data_dir):
    degraded_keys = {
        obj.key
        for obj in measurements.objects(data_dir)
        if obj.table == "HSPA" and measurements.parse_local_time(obj.file.begintime)
        if any(
            counter in ("C41003", "C41010") and (value or 0) > 0
            for _, counter, value in obj.values
        )
    }
    features_by_key = alerts.group_features_by(
        data_dir, "rings", "alert_id", "starts_at", "ends_at"
    )
    polygons = [
        (json.loads(key[0]), features)
        for key, features in features_by_key.items()
        if key[2] < key[3]
    ]
    polygons = [
        (rings, features)
        for rings, features in polygons
        if alerts.shape_status(rings) == "valid"
    ]
    periods_by_site = group_by(degraded_keys, lambda key: key[2])
    for site in alerts.sites_with_coordinates(data_dir).values():
        site_features = [
            f
            for rings, features in polygons
            if alerts.contains_point(rings, site.lon, site.lat)
            for f in features
        ]
        for key in (
            periods_by_site[site.nodeb_id] if site.utc_offset_min is not None else []
        ):
            start, end = alerts.utc_period(key[0], site)
            matches = [
                feature
                for feature in site_features
                if feature.starts_at < end and start < feature.ends_at
            ]
            for alert_id, features in group_by(
                matches, lambda feature: feature.alert_id
            ).items():
                yield *key, alert_id, alerts.max_severity(features)
