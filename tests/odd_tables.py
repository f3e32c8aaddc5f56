"""A small set of input tables full of awkward rows. All content, the broken text too, is made up for the tests."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc

CELL_COUNTERS = [f"C{number}" for number in range(41001, 41017)]
RELATION_COUNTERS = [f"C{number}" for number in range(52001, 52013)]
CELL_IDS = ["rnc_id", "nodeb_id", "cell_id"]
RELATION_IDS = [*CELL_IDS, "dest_rnc", "dest_cellid"]

_TEXT = pa.string()
_ID = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
COLUMNS = {
    "pm_files": {
        "file_path": _TEXT,
        "sender": _TEXT,
        "arrived_at": _INSTANT,
        "xml_text": _TEXT,
    },
    "pm_group_lines": {"line_no": _ID, "line_text": _TEXT},
    "pm_counter_lines": {"line_no": _ID, "line_text": _TEXT},
    "pm_schemas": {"schema_name": _TEXT, "schema_text": _TEXT},
    "hspa_master": {
        "begintime": _TEXT,
        **dict.fromkeys(CELL_IDS, _ID),
        **{name.lower(): pa.float64() for name in CELL_COUNTERS},
        "loaded_at": _INSTANT,
    },
    "umtscell_master": {
        "begintime": _TEXT,
        **dict.fromkeys(RELATION_IDS, _ID),
        "source_file": _TEXT,
        **{name.lower(): pa.float64() for name in RELATION_COUNTERS},
        "loaded_at": _INSTANT,
    },
    "cell_sites": {
        "nodeb_id": _ID,
        "rnc_id": _ID,
        "site_name": _TEXT,
        "lon": pa.float64(),
        "lat": pa.float64(),
        "utc_offset_min": pa.int32(),
    },
    "alert_lines": {
        "file_path": _TEXT,
        "line_no": _ID,
        "arrived_at": _INSTANT,
        "json_text": _TEXT,
    },
}

GROUP_LINES = [
    "1,UMTSCELL",
    "+01,HSPA,again",
    "2,UMTSCELL",
    "3,HSPA",
    "4,hspa",
    "5,HSPA ",
    "-6,OTHER",
    "",
    " 7,HSPA",
    "8",
    "8,",
    "2147483648,HSPA",
    "٩,HSPA",
    "9.0,HSPA",
]
COUNTER_LINES = [
    *(f"HSPA|{name},0" for name in CELL_COUNTERS[:12]),
    *(f"UMTSCELL|{name},-1,x" for name in RELATION_COUNTERS[:4]),
    "HSPA|C41001,7",
    "HSPA|C99,0",
    "HSPA|c41013,0",
    "HSPA|C41014 ,0",
    "HSPA|C41015, 1",
    "HSPA|C41016",
    "C1,1",
    "",
    "OTHER|C,0",
    "OTHER|C1,0",
    "A|B|C,0",
    "|,0",
    "hspa|C41001,99999999999",
]


def schema_text(id_fields, counters, string_fields=(), zero=()):
    fields = [
        {"name": "begintime", "type": "string"},
        *({"name": name, "type": "int"} for name in id_fields),
    ]
    fields += [{"name": name, "type": "string"} for name in string_fields]
    fields += [
        (
            {"name": name, "type": ["double", "null"], "default": 0.0}
            if name in zero
            else {"name": name, "type": ["null", "double"], "default": None}
        )
        for name in counters
    ]
    return json.dumps({"type": "record", "name": "row", "fields": fields})


SCHEMAS = {
    "HSPA": schema_text(CELL_IDS, CELL_COUNTERS),
    "UMTSCELL": schema_text(RELATION_IDS, RELATION_COUNTERS, ["source_file"]),
    "HSPA_NEXT": schema_text(
        CELL_IDS, [*CELL_COUNTERS[:14], "C41017", "C41018"], zero=["C41014", "C41018"]
    ),
}


def cell(site_id, cell_id):
    return f"X/CELL:Label=AB{site_id}-2100-S1, CellID={cell_id}"


def relation_ldn(site_id, cell_id, dest_rnc, dest_cell):
    return f"{cell(site_id, cell_id)}/RC7UMTS:{dest_rnc}/DEST Cell ID:{dest_cell}"


def group_xml(group_id, counter_ids, *measurements):
    def element(tag, text):
        return "" if text is None else f"<{tag}>{text}</{tag}>"

    def attribute(name, text):
        return "" if text is None else f' {name}="{text}"'

    values = "".join(
        f"\n  <measValue{attribute('measObjLdn', ldn)}>{element('measResults', results)}</measValue>"
        for ldn, results in measurements
    )
    return f"<measInfo{attribute('measInfoId', group_id)}>{element('measTypes', counter_ids)}{values}</measInfo>"


def document_xml(begin, *groups):
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<measCollecFile xmlns="urn:test">\n'
        f'<fileHeader><measCollec beginTime="{begin}"/></fileHeader>\n<measData>{"".join(groups)}</measData>\n'
        '<fileFooter><measCollec beginTime="1999-01-01T00:00:00Z"/></fileFooter></measCollecFile>\n'
    )


def _measurement_files(rng):
    noon = "2015-07-21T12:00:00-05:00"
    valid_xml = document_xml(
        noon,
        group_xml(1, "41001 41003 ", (cell(10, 1), "5 1 ")),
        group_xml(2, "52001", (relation_ldn(10, 1, 7, 2), "3")),
    )
    meas_results = [
        "1 2 3 4 ",
        "1 2",
        "1 2 3 4 x y",
        "NIL null 3 NIL",
        "1 2 3 word",
        " 1 2 3",
        "1  3",
        "",
        "   ",
        None,
        "1e3 -.5 +5. 1E-2",
        "nil",
        "NILL",
        "1,5",
        "1d",
        "NaN",
        "0x1p3",
        "１",
        "1\t2",
        "1 <!-- note -->2 <![CDATA[3]]> &#52;",
    ]
    ldns = [
        cell("0011", "007"),
        cell(12, 2147483647),
        cell(12, 2147483648),
        cell("７", 3),
        "Label=北丘13, CellID=4",
        None,
        "",
        "label=1, CellID=1",
        "Label=R&amp;K14, CellID=",
        "CellID=5, Label=15, CellID=6",
    ]
    documents = [
        valid_xml,
        valid_xml,
        valid_xml.replace("\n", "\r\n"),
        "﻿" + valid_xml,
        valid_xml + "<!-- end --> ",
        valid_xml.replace("5 1", "6 NIL"),
        valid_xml.replace("<", "<p:")
        .replace("<p:/", "</p:")
        .replace("<p:?", "<?")
        .replace("xmlns", "xmlns:p"),
        valid_xml.replace("<measData>", "<measData/><measData>").replace(
            "</measInfo><", "</measInfo></measData><measData><"
        ),
        "",
        "",
        " ",
        valid_xml[:-30],
        valid_xml + "junk",
        valid_xml + valid_xml,
        valid_xml + "<x/>",
        valid_xml.replace("AB", "A&B"),
        valid_xml.replace("measCollecFile", "otherFile"),
        "<measCollecFile/>",
        valid_xml.replace(f' beginTime="{noon}"', ""),
        document_xml(noon),
        document_xml(noon, group_xml(1, "41001")),
        document_xml(noon, group_xml(1, None, (cell(16, 1), "1"))),
        document_xml(
            noon,
            group_xml(
                1,
                "41001 41002 41001 77 ",
                *((cell(20, i), text) for i, text in enumerate(meas_results)),
            ),
        ),
        document_xml(
            noon,
            group_xml(
                3, "41002 99", *((ldn, "1 2") for ldn in ldns), (cell(17, 1), "1 bad")
            ),
        ),
        document_xml(
            noon,
            group_xml(
                1,
                "410\n01 41002\n41003  41004",
                (cell(18, 1), "1 2 3 4"),
                (cell(18, 1), "9 9 9 NIL"),
            ),
        ),
        document_xml(
            noon,
            *(
                group_xml(
                    n, "41001 1", (relation_ldn(19, 1, 7, 1), "1 2"), (cell(19, 1), "1")
                )
                for n in (99, 2, 4, 5, -6)
            ),
        ),
        document_xml(
            noon,
            group_xml(
                -6,
                "",
                (relation_ldn(19, 1, 7, 1), ""),
                (relation_ldn(19, 2, 7, 1), "8"),
                (relation_ldn(19, 3, 7, 1), " "),
            ),
        ),
        *(
            valid_xml.replace('Id="2"', f'Id="{invalid_id}"')
            for invalid_id in ("G-2", " 2", "", "2147483648")
        ),
        document_xml("2015-07-01T00:00:00Z", group_xml(None, "1")),
        *(
            valid_xml.replace(noon, begin)
            for begin in (
                "2015-07-21",
                "2015-07-21T12:10:30.750+02:00",
                "2015-07-21T24:00:00Z",
                "2015-07-21 03:00:00",
                "2015-07-20T23:30:00Z",
                "2015-07-19T23:30:00-05:00",
                "2015-02-30T00:00:00Z",
                "1969-12-31T23:59:59.5Z",
                "TT/..=%:é not a time at all",
            )
        ),
    ]
    start = utc("2015-07-21 17:20:00")
    files = [
        (
            f"/in/RNC7/odd {i:02d}+%.xml",
            f"odd-{i % 9}",
            start + timedelta(seconds=500.25 * (i // 2)),
            text,
        )
        for i, text in enumerate(documents)
    ]
    files += [
        (path, "paths", start + timedelta(seconds=4500 * i), valid_xml)
        for i, path in enumerate(
            [
                "/in/rnc7/a.xml",
                "/in/RNC_relay8/RNC7/a|b.xml",
                "/in/RNC7/\U0001f327.xml",
                "/in/RNC7/ｚ.xml",
            ]
        )
    ]
    for i in range(90):
        rnc = rng.choice([7, 7, 8, 9])
        begin = datetime(2015, 7, 20, 20) + timedelta(minutes=30 * rng.randrange(14))
        counter_ids = rng.choice(
            [
                "41001 41003 41005 41010",
                "41003 41001 41005 41010",
                "41001 41003 41004 41017",
            ]
        )

        def random_values():
            return " ".join(
                rng.choice(["0", "1", "5", "5.00", "2.5", "NIL"]) for _ in range(4)
            )

        text = document_xml(
            f"{begin:%Y-%m-%dT%H:%M:%S}-05:00",
            group_xml(
                rng.choice([1, 3]),
                counter_ids,
                *(
                    (cell(rng.randrange(1, 7), rng.randrange(1, 3)), random_values())
                    for _ in range(6)
                ),
            ),
            group_xml(
                2,
                "52001 52002 52001 52009",
                *(
                    (relation_ldn(1, 1, 7, rng.randrange(3)), random_values())
                    for _ in range(3)
                ),
            ),
        )
        delay = timedelta(
            hours=5,
            minutes=rng.choice([20, 35, 40, 90, 95, 3000]),
            seconds=rng.randrange(3),
        )
        files.append(
            (
                (
                    f"/in/RNC{rnc}/{rng.random():.6f}.xml"
                    if i > 2
                    else f"/in/RNC7/{i}.xml"
                ),
                f"S{rnc}",
                utc(str(begin)) + delay,
                text,
            )
        )
    return files


_BAD_TIMES = [
    "2015-07-20 24:00:00",
    "2015-02-30 00:00:00",
    "2015-7-20 01:00:00",
    "2015-07-20 01:00:00\n",
    "",
    "né/e=%",
]


def _maybe_corrupt(rng, value):
    return (
        rng.choice([None, math.nan, math.inf, -math.inf])
        if rng.random() < 0.06
        else float(value)
    )


def _cell_master(rng):
    rows = []
    cells = [(7, 1, n) for n in range(1, 8)] + [
        (7, 2, 1),
        (7, 2, 8),
        (8, 3, 1),
        (8, 4, 2),
        (8, 5, 3),
        (9, 6, 1),
        (2**40, 99, -1),
    ]
    for rnc_id, site_id, cell_id in cells:
        state = "up"
        times = [
            datetime(2015, 7, 16) + timedelta(minutes=30 * slot)
            for slot in range(5 * 48 + 4)
            if rng.random() > 0.04
        ]
        times = [time for time in times if not (time.day == 17 and time.hour < cell_id)]
        times += [
            time + timedelta(seconds=rng.choice([1, 900]))
            for time in times
            if rng.random() < 0.05
        ]
        if cell_id == 8:
            times += [
                datetime(2015, 3, 8, 1, 30) + timedelta(minutes=30 * slot)
                for slot in range(4)
            ]
        for time in sorted(times):
            if rng.random() < (0.06 if state == "up" else 0.12):
                state = rng.choice(["down", "asleep"]) if state == "up" else "up"
            has_traffic = state == "up" or time.second
            attempts = (
                rng.randrange(30, 40) * rng.choice([1] * 30 + [9]) + 0.1
            ) * bool(has_traffic)
            users = 3 if cell_id == 2 else rng.randrange(20)
            for _ in range(rng.choice([1, 1, 1, 1, 3])):
                values = [
                    attempts,
                    attempts // 2,
                    rng.randrange(3) * bool(has_traffic),
                    attempts // 1,
                    rng.randrange(4) * time.hour,
                ]
                values += [
                    1,
                    users,
                    users + rng.randrange(3),
                    40 if cell_id == 3 else 30 + users / 3 + rng.random(),
                ]
                values += [
                    1800 * (state == "down"),
                    -100,
                    rng.randrange(2),
                    0,
                    0,
                    4294967295,
                ]
                loaded_at = utc("2015-07-21") + timedelta(hours=rng.randrange(2))
                rows.append(
                    (
                        str(time),
                        rnc_id,
                        site_id,
                        cell_id,
                        *(_maybe_corrupt(rng, value) for value in values),
                        None,
                        loaded_at,
                    )
                )
    rows += [(text, *rows[0][1:]) for text in _BAD_TIMES]
    return [
        *rows,
        *rows[:20],
        ("2015-07-18 00:00:00", 9, 77, 77, *[None] * 16, utc("2015-07-21")),
    ]


def _relation_master(rng):
    cells = [(7, 1, n) for n in range(1, 8)] + [
        (7, 2, 1),
        (7, 2, 8),
        (8, 3, 1),
        (8, 4, 2),
        (8, 5, 3),
        (9, 6, 1),
        (2**40, 99, -1),
    ]
    cells += [(10, 50, n) for n in range(8)]
    rows = []
    for source in cells:
        for dest_rnc, _, dest_cell in [
            *rng.sample(cells, 2),
            rng.choice([source, cells[0], (11, 0, rng.randrange(3))]),
        ]:
            scale = rng.choice([0, 3, 30])
            for _ in range(12):
                begintime = str(
                    datetime(2015, 7, 20, 22) + timedelta(minutes=30 * rng.randrange(8))
                )
                values = [
                    _maybe_corrupt(rng, scale * rng.choice([0, 1, 1, 2, -1]) + 0)
                    for _ in range(11)
                ]
                loaded_at = utc("2015-07-21") + timedelta(hours=rng.randrange(2))
                rows.append(
                    (
                        begintime,
                        *source,
                        dest_rnc,
                        dest_cell,
                        f"/in/RNC7/{rng.randrange(3)}.xml",
                        *values,
                        None,
                        loaded_at,
                    )
                )
    rows += 2 * [
        (
            "2015-07-21 12:00:00",
            7,
            10,
            1,
            7,
            2,
            "/in/RNC7/odd 00+%.xml",
            *[1.0] * 12,
            utc("2015-07-21"),
        )
    ]
    return [*rows, *rows[:20], *((text, *rows[0][1:]) for text in _BAD_TIMES)]


SITES = [
    (1, 7, "One", 0.013, 0.017, -300),
    (2, 7, None, 0.013, 0.017, 60),
    (3, 8, "Three", -0.111, 0.093, -330),
    (4, 8, "No offset", 0.051, -0.047, None),
    (5, None, "No position", None, 0.1, -300),
    (10, 7, "Ten", 0.151, 0.149, -300),
    (97, 7, "Not a number", math.nan, 0.0, 0),
    (98, 7, "Far", 1e300, -1e300, 0),
    (99, 7, "Infinite", math.inf, 0.0, 0),
]


def rectangle_ring(west, south, width, height=None):
    east = west + width
    north = south + (height or width)
    return [[west, south], [west, north], [east, north], [east, south], [west, south]]


def random_ring(rng, lon, lat, radius, num_vertices=7):
    angles = sorted(
        (rng.uniform(0, math.tau) for _ in range(num_vertices)), reverse=True
    )
    ring = [
        [
            round(lon + radius * math.cos(a), 6),
            round(lat + radius * rng.uniform(0.5, 1) * math.sin(a), 6),
        ]
        for a in angles
    ]
    return [*ring, ring[0]]


def feature(
    alert_id, sequence_number, polygon_number, rings, start, minutes=90, **attributes
):
    millis = int(start.timestamp() * 1000)
    ids = {
        "OBJECTID": 1,
        "ALERT_ID": alert_id,
        "SEQUENCE_NUMBER": sequence_number,
        "POLYGON_NUMBER": polygon_number,
        "CLIENT_ID": 1,
        "RECIPIENT_ID": 1,
    }
    times = {
        "ISSUE_DATE_TIME": millis - 60_500,
        "START_DATE_TIME": millis,
        "END_DATE_TIME": millis + minutes * 60_000,
    }
    return {
        "attributes": {**ids, **times, "SEVERITY": "MINOR", **attributes},
        "geometry": {"rings": rings},
    }


def feed_line(*features):
    return json.dumps({"layers": [{"features": list(features)}]})


def _alert_lines(rng):
    start = utc("2015-07-20 22:30:00")
    box = [rectangle_ring(0.005, 0.005, 0.2)]
    valid_feature = feature(1, 1, 1, box, start)
    feature_json = json.dumps(valid_feature)
    lines = [
        "",
        " ",
        "null",
        "5",
        '"text"',
        "[]",
        f"[{feed_line(valid_feature)}]",
        "<html>",
        "{}",
        feed_line(valid_feature)[:-9],
        feed_line(valid_feature) + " x",
        feed_line(valid_feature) + "}",
        2 * feed_line(valid_feature),
        f"{feed_line(valid_feature)},{feed_line(valid_feature)}",
        f" {feed_line(valid_feature)}\t",
        "{'layers':[{}]}",
        '{"layers":[NaN]}',
        '{"a": x, "layers":[{}]}',
        '{"Layers":[{}]}',
        '{"layers":null}',
        '{"layers":[]}',
        '{"layers":""}',
        json.dumps({"layers": {"features": [valid_feature]}}),
        json.dumps({"layers": "[{}]"}),
        json.dumps(feed_line(valid_feature)),
        f'{{"layers":[{{}}],"layers":[{{"features":[{feature_json}]}}]}}',
        json.dumps(
            {
                "layers": [
                    None,
                    1,
                    [{"features": [valid_feature]}],
                    json.dumps({"features": [valid_feature]}),
                    {"features": [valid_feature]},
                ]
            }
        ),
        json.dumps(
            {
                "layers": [
                    {"features": value}
                    for value in (
                        None,
                        [],
                        valid_feature,
                        "none",
                        "",
                        json.dumps([valid_feature]),
                        2.5,
                        True,
                        [valid_feature],
                    )
                ]
            }
        ),
        feed_line(
            None,
            {},
            {"geometry": None},
            {"attributes": valid_feature["attributes"]},
            {"geometry": valid_feature["geometry"]},
        ),
        feed_line(
            7,
            "text",
            feature_json,
            [valid_feature],
            {**valid_feature, "geometry": [1]},
            {**valid_feature, "attributes": "x"},
            valid_feature,
        ),
        feed_line(valid_feature).replace(
            '"SEVERITY"', '"SEVERITY": "EXTREME", "severity": "SEVERE", "SEVERITY"'
        ),
    ]
    edge_case_values = [
        'a\nb\r\nc\x01d\\n\\N\\\\001\t\U0001f327/é"',
        "\\N",
        "\\",
        "",
        None,
        1.5,
        10**30,
        True,
        {"a": [1, None]},
    ]
    lines += [
        feed_line(feature(2, 1, 1, box, start, TEXT=text)) for text in edge_case_values
    ]
    lines += [
        feed_line(feature(alert_id, 1, 1, box, start))
        for alert_id in ("003", -4, 5.0, " 6", 10**18 - 1, 10**18, "٧", None)
    ]
    times = [
        "2015-07-20T23:00:00Z",
        "2015-07-20T24:00:00Z",
        "2015-02-30T00:00:00Z",
        "2015-07-20T23:00:00",
        "1437433200000",
        1437433200,
    ]
    lines += [
        feed_line(feature(10 + i, 1, 1, box, start, START_DATE_TIME=time))
        for i, time in enumerate(times)
    ]
    severities = [" Severe ", None, "mınor", "extreme", "\tMINOR", "MINOR", "MODERATE"]
    lines += [
        feed_line(
            feature(
                20, i * 40_000, 1, box, start + timedelta(minutes=7 * i), SEVERITY=s
            )
        )
        for i, s in enumerate(severities)
    ]
    shapes = [
        [],
        [[]],
        [None],
        [[None]],
        box[0],
        {"x": 1},
        3,
        [[*box[0][:2], [1], *box[0][2:]]],
        [[*box[0][:2], [1, None], *box[0][2:]]],
        [[[*point, 0] for point in box[0]]],
        [[[str(x), y] for x, y in box[0]]],
        [[["NaN", 1]] * 4],
        [box[0][:3]],
        [box[0][:4]],
        [rectangle_ring(179.5, 0, 1)],
        [box[0][::-1]],
        [[[1, 1], [1.25, 1.3], [1.25, 1], [1, 1.3], [1, 1]]],
        [[[7.001, 7.001]] * 4],
    ]
    lines.append(
        feed_line(*(feature(21, 1, i, rings, start) for i, rings in enumerate(shapes)))
    )
    lines.append(
        feed_line(
            feature(
                30,
                1,
                1,
                [
                    rectangle_ring(2.005, 2.005, 0.5),
                    rectangle_ring(2.105, 2.105, 0.3)[::-1],
                ],
                start,
            ),
            feature(31, 1, 1, [rectangle_ring(2.205, 2.205, 0.05)], start),
            feature(
                32,
                1,
                1,
                [rectangle_ring(2.015, 2.015, 0.02)],
                start + timedelta(minutes=90),
            ),
            feature(
                33,
                1,
                1,
                [rectangle_ring(1.905, 2.2255, 0.8, 0.001)],
                start - timedelta(days=3),
                minutes=6000,
            ),
            feature(
                34,
                1,
                1,
                [rectangle_ring(-1.505, -1.505, 2.0)],
                start + timedelta(hours=18),
                minutes=31,
            ),
        )
    )
    for alert_id in range(100, 135):
        begin = start + timedelta(minutes=15 * rng.randrange(-8, 44))
        for sequence_number in rng.sample(range(1, 5), rng.randrange(1, 4)):
            for polygon_number in range(rng.randrange(1, 3)):
                rings = [
                    random_ring(
                        rng,
                        rng.uniform(-0.25, 0.25),
                        rng.uniform(-0.25, 0.25),
                        rng.choice([0.02, 0.1, 0.3]),
                    )
                ]
                attributes = {
                    "CLIENT_ID": rng.choice([1, 1, 2, alert_id, None]),
                    "SEVERITY": rng.choice([*severities, "SEVERE"]),
                }
                revised_start = begin + timedelta(
                    minutes=rng.choice([-20, 30, 60]) * sequence_number
                )
                recipient_features = [
                    feature(
                        alert_id,
                        sequence_number,
                        polygon_number,
                        rings,
                        revised_start,
                        rng.choice([-5, 45, 200]),
                        RECIPIENT_ID=r,
                        **attributes,
                    )
                    for r in (1, 2)
                ]
                lines += [feed_line(*recipient_features)] * rng.randrange(1, 3)
    paths = ["15-07-20/22/00/poll"] * 5 + [
        "15-07-21/01/30/poll 1.tmp",
        "15-07-21/recovered/poll",
        "15-06-30/01/00/poll",
    ]
    return [
        (
            f"/feeds/alerts/{paths[0] if i < 70 else rng.choice(paths)}",
            i + 1,
            utc("2015-07-16") + timedelta(hours=rng.randrange(96)),
            text,
        )
        for i, text in enumerate(lines)
    ]


def write(data_dir, **overrides):
    """Write the tables to ``data_dir`` and return its path. ``overrides`` maps table names to replacement rows."""
    rng = random.Random(5)
    tables = {
        "pm_files": _measurement_files(rng),
        "pm_group_lines": list(enumerate(GROUP_LINES, start=1))[::-1],
        "pm_counter_lines": list(enumerate(COUNTER_LINES, start=1)),
        "pm_schemas": list(SCHEMAS.items()),
        "hspa_master": _cell_master(rng),
        "umtscell_master": _relation_master(rng),
        "cell_sites": SITES,
        "alert_lines": _alert_lines(rng),
    }
    data_dir.mkdir(exist_ok=True)
    for name, rows in (tables | overrides).items():
        records = [dict(zip(COLUMNS[name], row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(COLUMNS[name])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
