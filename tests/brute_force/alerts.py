"""Reference implementations of the alert jobs, using the standard library's JSON parser and pairwise comparison."""

from __future__ import annotations

import json
import math
import re
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import combinations, pairwise
from types import SimpleNamespace

import numpy as np

from tests.brute_force import graphs
from tests.support import group_by, drop_nulls, read_table_rows

SEVERITIES = ["MINOR", "MODERATE", "SEVERE", "EXTREME"]
ATTRIBUTE_NAMES = """OBJECTID CLIENT_NAME SEQUENCE_NUMBER ALERT_ID POLYGON_NUMBER RECIPIENT_NAME RECIPIENT_ID ISSUE_DATE_TIME
    START_DATE_TIME END_DATE_TIME DISPLAY_DATE_TIME CLIENT_ID EVENT_TYPE SEVERITY CLIENT_EVENT_TYPE METEOROLOGIST_NAME
    TEXT CONTACT_PHONE_NUMBER""".split()
ID_COLUMNS = [
    "objectid",
    "alert_id",
    "sequence_number",
    "polygon_number",
    "client_id",
    "recipient_id",
]
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def _get_member(value, name, kind=object):
    member = value.get(name) if isinstance(value, dict) else None
    return member if isinstance(member, kind) else None


def _to_json(value):
    return None if value is None else json.dumps(value, separators=(",", ":"))


def _text(value):
    return value if isinstance(value, str) else _to_json(value)


def normalize_json(text):
    """Normalize JSON text, since the formatting of very large and very small numbers is unspecified."""
    return text and json.dumps(json.loads(text), separators=(",", ":"))


def _parse_timestamp(text):
    if re.fullmatch("[0-9]{13}", text or ""):
        return EPOCH + timedelta(milliseconds=int(text))
    try:
        return (
            datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
            if len(text or "") == 20
            else None
        )
    except ValueError:
        return None


def max_severity(rows):
    return max(
        drop_nulls(row.severity for row in rows), key=SEVERITIES.index, default=None
    )


@cache
def lines(data_dir):
    alert_lines = sorted(
        read_table_rows(data_dir, "alert_lines"),
        key=lambda line: (line.file_path, line.line_no),
    )
    for line in alert_lines:
        line.in_load = bool(
            re.fullmatch("/feeds/alerts/15-07-[^/]*/[^/]*/[^/]*/[^/]*", line.file_path)
        )
        try:
            line.layers, line.is_json = (
                _get_member(
                    json.loads(line.json_text, parse_constant=int), "layers", list
                ),
                True,
            )
        except ValueError:
            line.layers, line.is_json = None, False
        line.features = [
            (
                i,
                j,
                _to_json(_get_member(_get_member(f, "geometry"), "rings")),
                *(
                    _text(_get_member(_get_member(f, "attributes"), n))
                    for n in ATTRIBUTE_NAMES
                ),
            )
            for i, layer in enumerate(line.layers or [], start=1)
            for j, f in enumerate(_get_member(layer, "features", list) or [], start=1)
        ]
    return alert_lines


def alert_load_polygons(data_dir):
    return [
        feature[2:]
        for line in lines(data_dir)
        if line.in_load
        for feature in line.features
    ]


def alert_layer_view(data_dir):
    for line in lines(data_dir):
        for pos, layer in enumerate(line.layers or [] if line.in_load else [], start=1):
            features = _get_member(layer, "features")
            features_json = (
                None if features is None else normalize_json(json.dumps(features))
            )
            yield line.file_path, line.line_no, pos, features_json, (
                len(features) if isinstance(features, list) else None
            )


def published_objects(data_dir, month):
    pattern = f"/feeds/alerts/{month}-[^/]*/[^/]*/[^/]*/[^/]*"
    loaded_lines = [
        line for line in lines(data_dir) if re.fullmatch(pattern, line.file_path)
    ]
    layers = [
        _get_member(layer, "features")
        for line in loaded_lines
        for layer in line.layers or []
    ]
    rings = [feature[2] for line in loaded_lines for feature in line.features]
    return [
        (
            "raw",
            "table",
            len(loaded_lines),
            sum(line.json_text == "" for line in loaded_lines),
        ),
        ("layers", "view", len(layers), layers.count(None)),
        ("polygons", "view", len(rings), rings.count(None)),
    ]


def alert_line_audit(data_dir):
    for line in lines(data_dir):
        status = (
            "ok"
            if line.features
            else (
                "no_features"
                if line.layers is not None
                else "no_layers" if line.is_json else "not_json"
            )
        )
        yield line.file_path, line.line_no, line.in_load, status, len(
            line.layers or []
        ), len(line.features)


@cache
def alert_typed_features(data_dir):
    rows = []
    for line in lines(data_dir):
        for layer_pos, feature_pos, rings, *values in line.features:
            attrs = dict(zip(map(str.lower, ATTRIBUTE_NAMES), values))
            severity = (attrs["severity"] or "").strip(" ").encode().upper().decode()
            rows.append(
                SimpleNamespace(
                    file_path=line.file_path,
                    line_no=line.line_no,
                    layer_pos=layer_pos,
                    feature_pos=feature_pos,
                    **{
                        name: (
                            int(attrs[name])
                            if re.fullmatch("[0-9]{1,18}", attrs[name] or "")
                            else None
                        )
                        for name in ID_COLUMNS
                    },
                    issued_at=_parse_timestamp(attrs["issue_date_time"]),
                    starts_at=_parse_timestamp(attrs["start_date_time"]),
                    ends_at=_parse_timestamp(attrs["end_date_time"]),
                    severity=severity if severity in SEVERITIES else None,
                    event_type=attrs["event_type"],
                    rings=rings,
                )
            )
    return rows


def group_features_by(data_dir, *names):
    groups = group_by(
        alert_typed_features(data_dir),
        lambda f: tuple(getattr(f, name) for name in names),
    )
    return {key: features for key, features in groups.items() if None not in key}


def alert_current_upsert(data_dir):
    features_by_key = group_features_by(
        data_dir, "alert_id", "polygon_number", "recipient_id", "sequence_number"
    )
    latest_sequence = {
        alert_id: max(key[3] for key in keys)
        for alert_id, keys in group_by(features_by_key, lambda key: key[0]).items()
    }
    for key, (*_, f) in features_by_key.items():
        if key[3] == latest_sequence[key[0]]:
            yield *key, f.client_id, f.starts_at, f.ends_at, f.severity, f.rings


@cache
def alert_revisions(data_dir):
    rows = [
        SimpleNamespace(
            alert_id=alert_id,
            sequence_number=sequence,
            client_id=min(drop_nulls(f.client_id for f in features), default=None),
            issued_at=min(drop_nulls(f.issued_at for f in features), default=None),
            starts_at=min(drop_nulls(f.starts_at for f in features), default=None),
            ends_at=max(drop_nulls(f.ends_at for f in features), default=None),
            severity=max_severity(features),
        )
        for (alert_id, sequence), features in sorted(
            group_features_by(data_dir, "alert_id", "sequence_number").items()
        )
    ]
    for history in group_by(rows, lambda row: row.alert_id).values():
        for i, row in enumerate(history):
            prev_severity = history[i - 1].severity if i else None
            effective_end = min(
                drop_nulls(
                    [row.ends_at, *(later.starts_at for later in history[i + 1 :])]
                ),
                default=None,
            )
            row.lead_seconds = (
                row.starts_at
                and row.issued_at
                and (row.starts_at - row.issued_at).total_seconds()
            )
            row.escalated = bool(
                prev_severity
                and row.severity
                and SEVERITIES.index(row.severity) > SEVERITIES.index(prev_severity)
            )
            row.active_until = (
                effective_end
                if row.starts_at and row.ends_at and effective_end > row.starts_at
                else None
            )
    return rows


def union_seconds(spans):
    boundaries = sorted({boundary for span in spans for boundary in span})
    return sum(
        (b - a).total_seconds()
        for a, b in pairwise(boundaries)
        if any(start <= a < end for start, end in spans)
    )


def alert_client_daily(data_dir):
    segments = []
    for row in alert_revisions(data_dir):
        start = row.starts_at
        while (
            row.client_id is not None and row.active_until and start < row.active_until
        ):
            midnight = EPOCH + timedelta(days=(start - EPOCH).days + 1)
            segments.append((row, start, min(midnight, row.active_until)))
            start = midnight
    for key, group in group_by(
        segments, lambda segment: (segment[0].client_id, segment[1].date())
    ).items():
        yield *key, len({s[0].alert_id for s in group}), union_seconds(
            [s[1:] for s in group]
        ), max_severity(s[0] for s in group)


def shape_status(rings):
    def is_point(point):
        return (
            isinstance(point, list)
            and len(point) == 2
            and all(type(value) in (int, float) for value in point)
        )

    if not (
        isinstance(rings, list)
        and rings
        and all(isinstance(r, list) and all(map(is_point, r)) for r in rings)
    ):
        return "bad_shape"
    if any(len(ring) < 4 for ring in rings):
        return "too_short"
    if any(ring[0] != ring[-1] for ring in rings):
        return "open_ring"
    return (
        "out_of_range"
        if any(abs(x) > 180 or abs(y) > 90 for ring in rings for x, y in ring)
        else "valid"
    )


def bounding_box(rings):
    xs, ys = zip(*(point for ring in rings for point in ring))
    return tuple(map(float, (min(xs), min(ys), max(xs), max(ys))))


def _polygons(data_dir):
    for key, features in group_features_by(
        data_dir, "alert_id", "sequence_number", "polygon_number"
    ).items():
        if serialized_rings := drop_nulls(feature.rings for feature in features):
            yield key, json.loads(serialized_rings[-1])


def alert_polygon_shapes(data_dir):
    for key, rings in _polygons(data_dir):
        if shape_status(rings) != "valid":
            yield *key, shape_status(rings), *[None] * 6
            continue
        west, south, east, north = bounding_box(rings)
        shoelace_sum = sum(
            (p[0] - west) * (q[1] - south) - (q[0] - west) * (p[1] - south)
            for r in rings
            for p, q in pairwise(r)
        )
        area = (
            abs(shoelace_sum)
            / 2
            * 111.32**2
            * math.cos(math.radians((south + north) / 2))
        )
        yield *key, "valid", sum(map(len, rings)), west, south, east, north, area


@cache
def alert_zones(data_dir):
    revisions = {
        (row.alert_id, row.sequence_number): row for row in alert_revisions(data_dir)
    }
    return [
        SimpleNamespace(
            **dict(zip(("alert_id", "sequence_number", "polygon_number"), key)),
            client_id=revision.client_id,
            severity=revision.severity,
            active_from=revision.starts_at,
            active_until=revision.active_until,
            rings=[[[float(x), float(y)] for x, y in ring] for ring in rings],
        )
        for key, rings in _polygons(data_dir)
        if (revision := revisions[key[:2]]).active_until
        and shape_status(rings) == "valid"
    ]


def contains_point(rings, x, y):
    """Run a point-in-polygon test by casting a ray north (even-odd rule); ``x`` and ``y`` may be arrays."""
    inside = np.zeros(np.shape(x), bool) if np.ndim(x) else False
    for (x1, y1), (x2, y2) in (edge for ring in rings for edge in pairwise(ring)):
        if x1 != x2:
            inside ^= ((x1 <= x) != (x2 <= x)) & (
                y < y1 + (x - x1) * (y2 - y1) / (x2 - x1)
            )
    return inside


def covered_squares(rings, grid_size_deg):
    west, south, east, north = (
        math.floor(value / grid_size_deg) for value in bounding_box(rings)
    )
    xs, ys = np.meshgrid(np.arange(west, east + 1), np.arange(south, north + 1))
    inside = contains_point(
        rings, (xs + 0.5) * grid_size_deg, (ys + 0.5) * grid_size_deg
    )
    return zip(xs[inside].tolist(), ys[inside].tolist())


def alert_grid_exposure(data_dir):
    square_zones = (
        (square, zone)
        for zone in alert_zones(data_dir)
        for square in covered_squares(zone.rings, 0.02)
    )
    for square, pairs in group_by(square_zones, lambda pair: pair[0]).items():
        zones = [zone for _, zone in pairs]
        yield *square, len({z.alert_id for z in zones}), len(
            {z.active_from.date() for z in zones}
        ), max_severity(zones)


def union_km2(polygons, step=0.0003):
    """Approximate the area of the polygons' union by integrating along closely spaced meridians."""
    intervals = []
    for rings in polygons:
        x1, y1, x2, y2 = np.array(
            [[*p, *q] for ring in rings for p, q in pairwise(ring)]
        ).T
        for column in range(math.floor(x1.min() / step), math.ceil(x1.max() / step)):
            x = (column + 0.5) * step
            crosses = (x1 <= x) != (x2 <= x)
            lats = sorted(
                y1[crosses]
                + (x - x1[crosses]) * (y2 - y1)[crosses] / (x2 - x1)[crosses]
            )
            intervals += [
                (column, south, north) for south, north in zip(lats[::2], lats[1::2])
            ]
    area, max_north = 0.0, {}
    for column, south, north in sorted(intervals):
        south = max(south, max_north.get(column, south))
        max_north[column] = north = max(north, south)
        area += (
            math.degrees(math.sin(math.radians(north)) - math.sin(math.radians(south)))
            * step
            * 111.32**2
        )
    return area


def polygons_intersect(a, b):
    edges_a, edges_b = (
        np.array(
            [[complex(*p), complex(*q)] for ring in rings for p, q in pairwise(ring)]
        )
        for rings in (a, b)
    )
    offset = edges_b[:, 0] - edges_a[:, :1]
    dir_a = edges_a[:, 1:] - edges_a[:, :1]
    dir_b = edges_b[:, 1] - edges_b[:, 0]
    with np.errstate(all="ignore"):
        s, t = (
            (offset.conj() * direction).imag / (dir_a.conj() * dir_b).imag
            for direction in (dir_b, dir_a)
        )
    edges_cross = ((s >= 0) & (s <= 1) & (t >= 0) & (t <= 1)).any()
    return edges_cross or any(
        contains_point(outer, *np.array(ring).T).any()
        for outer, inner in ((a, b), (b, a))
        for ring in inner
    )


@cache
def alert_overlaps(data_dir):
    zones = [
        (zone, bounding_box(zone.rings))
        for zone in sorted(alert_zones(data_dir), key=lambda zone: zone.alert_id)
    ]
    overlaps = [
        (a.alert_id, b.alert_id, max(a.active_from, b.active_from))
        for (a, p), (b, q) in combinations(zones, 2)
        if p[0] <= q[2]
        and q[0] <= p[2]
        and p[1] <= q[3]
        and q[1] <= p[3]
        and a.alert_id != b.alert_id
        if a.active_from < b.active_until
        and b.active_from < a.active_until
        and polygons_intersect(a.rings, b.rings)
    ]
    return [
        (*pair, len(group), min(o[2] for o in group))
        for pair, group in group_by(overlaps, lambda o: o[:2]).items()
    ]


def storm_systems(data_dir):
    zones = alert_zones(data_dir)
    system_ids = graphs.least_connected(
        {zone.alert_id for zone in zones},
        [pair[:2] for pair in alert_overlaps(data_dir)],
    )
    for system_id, members in group_by(
        zones, lambda zone: system_ids[zone.alert_id]
    ).items():
        alert_ids = {zone.alert_id for zone in members}
        for alert_id in alert_ids:
            yield (
                alert_id,
                system_id,
                len(alert_ids),
                min(z.active_from for z in members),
                max(z.active_until for z in members),
            )


def sites_with_coordinates(data_dir):
    sites = read_table_rows(data_dir, "cell_sites")
    return {
        s.nodeb_id: s
        for s in sites
        if None not in (s.lon, s.lat) and math.isfinite(s.lon) and math.isfinite(s.lat)
    }


@cache
def zones_by_site(data_dir):
    return {
        nodeb_id: [
            zone
            for zone in alert_zones(data_dir)
            if contains_point(zone.rings, site.lon, site.lat)
        ]
        for nodeb_id, site in sites_with_coordinates(data_dir).items()
    }


def sites_under_alert(data_dir):
    for nodeb_id, site_zones in zones_by_site(data_dir).items():
        for alert_id, zones in group_by(site_zones, lambda zone: zone.alert_id).items():
            spans = [(zone.active_from, zone.active_until) for zone in zones]
            yield (
                nodeb_id,
                alert_id,
                len(zones),
                min(spans)[0],
                max(end for _, end in spans),
                union_seconds(spans),
                max_severity(zones),
            )


def utc_period(begintime, site):
    start = datetime.fromisoformat(begintime).replace(tzinfo=UTC) - timedelta(
        minutes=site.utc_offset_min
    )
    return start, start + timedelta(minutes=30)


def storm_cell_impact(data_dir, periods):
    sites = {
        key: site
        for key, site in sites_with_coordinates(data_dir).items()
        if site.utc_offset_min is not None
    }

    def get_exposure_key(row):
        start, end = utc_period(row.begintime, sites[row.nodeb_id])
        zones = [
            z
            for z in zones_by_site(data_dir)[row.nodeb_id]
            if z.active_from < end and start < z.active_until
        ]
        return row.rnc_id, (max_severity(zones) or "UNRATED") if zones else "NONE"

    for key, rows in group_by(
        (row for row in periods if row.nodeb_id in sites), get_exposure_key
    ).items():
        complete_rows = [row for row in rows if None not in (row.c41003, row.c41004)]
        releases = sum(r.c41003 + r.c41004 for r in complete_rows)
        unavailable = drop_nulls(row.c41010 for row in rows)
        drop_rate = (
            sum(row.c41003 for row in complete_rows) / releases if releases else None
        )
        n_cells = len({(row.nodeb_id, row.cell_id) for row in rows})
        yield *key, len(rows), n_cells, drop_rate, (
            sum(unavailable) / len(unavailable) if unavailable else None
        )


def alert_attribute_coverage(data_dir):
    paths_by_attribute = {name: [] for name in ATTRIBUTE_NAMES}
    for line in lines(data_dir):
        for layer in line.layers or []:
            for feature in _get_member(layer, "features", list) or []:
                for name in _get_member(feature, "attributes", dict) or {}:
                    paths_by_attribute.setdefault(name, []).append(line.file_path)
    for name, paths in paths_by_attribute.items():
        finding = (
            "loaded"
            if name in ATTRIBUTE_NAMES
            else (
                "misspelt"
                if name.strip(" ").upper() in ATTRIBUTE_NAMES
                else "not_loaded"
            )
        )
        yield name, finding if paths else "never_sent", len(paths), min(
            paths, default=None
        ), max(paths, default=None)
