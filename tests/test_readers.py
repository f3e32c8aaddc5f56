"""The file, XML and JSON readers on unusual input. All content, the broken text too, is made up for the tests."""

import gzip
import json

import pytest

from stormcell.plans.alerts import feed, load, zones
from stormcell.plans.alerts.features import parse_typed_features
from stormcell.plans.measurements.documents import parse_files
from stormcell.sources.files import read_matching_lines
from stormcell.workspace import create_small_df
from tests.landing import NOON, TODAY, Landing
from tests.odd_tables import (
    cell,
    document_xml,
    feature,
    feed_line,
    group_xml,
    rectangle_ring,
)
from tests.support import assert_rows, utc

VALID_XML = document_xml(
    f"{TODAY}T12:00:00Z", group_xml(1, "1 2 ", (cell(5, 6), "5 1 "))
)
# Each case is (XML text, expected status, expected group count if the file is valid).
XML_CASES = [
    (VALID_XML, "ok", 1),
    (VALID_XML.replace("measInfoId", "measinfoid"), "bad_group_id", None),
    (VALID_XML.replace("beginTime", "BEGINTIME"), "bad_begintime", None),
    (VALID_XML.replace("fileHeader", "FileHeader"), "bad_begintime", None),
    (
        VALID_XML.replace("<measInfo ", "<measinfo ").replace(
            "</measInfo>", "</measinfo>"
        ),
        "ok",
        0,
    ),
    (VALID_XML.replace("</measInfo>", "</measinfo>"), "malformed", None),
    (
        VALID_XML.replace(
            "<measInfo ", "<measInfo MEASINFOID='x \" >' measinfoid='y' "
        ),
        "ok",
        1,
    ),
    (VALID_XML.replace("<measData>", "<!-- </measCollecFile> --><measData>"), "ok", 1),
    (
        VALID_XML.replace(
            "<measData>", "<note><![CDATA[</measCollecFile> x]]></note><measData>"
        ),
        "ok",
        1,
    ),
    (VALID_XML + "<!-- a - b --> <?check sum?>\r", "ok", 1),
    (VALID_XML + '<?xml version="1.0"?>', "malformed", None),
    (VALID_XML + "<!-- a -- b -->", "malformed", None),
    (VALID_XML + "<!-- open", "malformed", None),
    (VALID_XML + "<![CDATA[ ]]>", "malformed", None),
    (VALID_XML + "<more/>", "malformed", None),
    ("<other/>text", "malformed", None),
    ("<other/> ", "bad_begintime", None),
]
LINES_SCHEMA = "file_path string, line_no bigint, json_text string"


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_xml_parser_validates_name_case_and_trailing_content(
    spark, with_settings, case_sensitive
):
    file_rows = [(f"/{n}", case[0]) for n, case in enumerate(XML_CASES)]
    with with_settings({"spark.sql.caseSensitive": case_sensitive}):
        parsed_df = parse_files(
            create_small_df(spark, file_rows, "file_path string, xml_text string")
        )
        result_df = parsed_df.selectExpr(
            "file_path", "status", "if(status = 'ok', size(groups), NULL)"
        )
        assert_rows(
            result_df, [(f"/{n}", *case[1:]) for n, case in enumerate(XML_CASES)]
        )


def test_measurement_element_and_attribute_names_are_case_sensitive(spark):
    xml_texts = [
        VALID_XML.replace(name, name.lower())
        for name in ("measValue", "measObjLdn", "measResults", "measTypes")
    ]
    xml_texts.append(VALID_XML.replace(cell(5, 6), "a MEASINFO=1"))
    files_df = create_small_df(
        spark,
        [(f"/{n}", text) for n, text in enumerate(xml_texts)],
        "file_path string, xml_text string",
    )
    result_df = parse_files(files_df).selectExpr(
        "file_path", "groups[0].measTypes", "inline_outer(groups[0].measValue)"
    )
    counter_ids = ["1 2 "]
    name = cell(5, 6)
    values = ["5 1 "]
    expected = [
        (counter_ids, None, None),
        (counter_ids, None, values),
        (counter_ids, name, None),
        (None, name, values),
    ]
    assert_rows(
        result_df,
        [
            (f"/{n}", *row)
            for n, row in enumerate([*expected, (counter_ids, "a MEASINFO=1", values)])
        ],
    )


def test_load_reads_hidden_files_concatenates_values_and_reports_rejected_lookup_lines(
    spark, tmp_path
):
    landing = Landing(tmp_path)
    for name in (
        "RNC1.xml",
        "_RNC2.xml",
        ".RNC3.xml",
        "_resend/RNC4.xml",
        "RNC5.xml._COPYING_",
    ):
        landing.add(name, VALID_XML.replace("5 1 ", "5 </measResults><measResults>1 "))
    landing.add("_RNC6.xml.gz", gzip.compress(VALID_XML.encode()))
    (tmp_path / "groups.csv").write_text("1,HSPA\n" + "no group\n" * 250_000)
    landing.load(spark, reducers=3)
    assert_rows(
        landing.stored(spark),
        [(NOON, rnc_id, 5, 6, 5.0, 1.0) for rnc_id in range(1, 7)],
    )
    rejected_df = (
        landing.report(spark, "rejected_lines")
        .groupBy("lookup")
        .agg({"line_no": "max"})
    )
    assert_rows(rejected_df, [("groups", 250_001)])


def test_feed_lines_are_read_verbatim_and_numbered_from_one(spark, tmp_path):
    files = {
        "07/a": "\N{BYTE ORDER MARK}{}\n\nlast",
        "07/_b.tmp": "b\r\n",
        "07/.c.tmp": "c\n",
        "07/empty": "",
        "07/_deep/d": "d",
    }
    for name, text in (files | {"_07/e": "e", "06/_f": "f"}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    assert_rows(
        read_matching_lines(spark, str(tmp_path), "*07/*", "line"),
        [
            *(
                ("/07/a", n, line)
                for n, line in enumerate(["\N{BYTE ORDER MARK}{}", "", "last"], start=1)
            ),
            ("/07/_b.tmp", 1, "b\r"),
            ("/07/.c.tmp", 1, "c"),
            ("/_07/e", 1, "e"),
        ],
    )


def test_feed_flags_malformed_lines_and_quoted_rings_and_shares_views_across_sessions(
    spark, tmp_path
):
    rings = [rectangle_ring(0, 0, 1)]
    start = utc("2015-07-01 00:00")
    valid_line = feed_line(feature(1, 1, 1, rings, start))
    quoted_rings_line = feed_line(feature(2, 1, 1, json.dumps(rings), start))
    invalid_suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        f'],"items":[{valid_line}',
        f']}},"sealed":{{"a":[{valid_line}',
        ",1",
        "]",
    ]
    json_texts = [
        valid_line,
        quoted_rings_line,
        *(valid_line + suffix for suffix in invalid_suffixes),
    ]
    lines_df = create_small_df(
        spark, [("/f", n, text) for n, text in enumerate(json_texts)], LINES_SCHEMA
    )

    statuses_df = feed.audit_lines(lines_df, "/*").select("line_no", "status")
    assert_rows(
        statuses_df, enumerate(["ok", "ok", *["not_json"] * len(invalid_suffixes)])
    )
    polygons_df = zones.profile_polygons(parse_typed_features(lines_df)).select(
        "alert_id", "status"
    )
    assert_rows(polygons_df, [(1, "valid"), (2, "bad_shape")])

    load.load_polygons(lines_df, "/*", f"{tmp_path}/polygons", f"{tmp_path}/raw")
    other_session = spark.newSession()
    assert [
        other_session.table(name).count() for name in (load.RAW_TABLE, load.LAYER_VIEW)
    ] == [len(json_texts), 2]
    expected_rings_json = [
        (json.dumps(rings, separators=(",", ":")),),
        (json.dumps(json.dumps(rings)),),
    ]
    assert_rows(
        other_session.table(load.POLYGON_VIEW).select("rings"), expected_rings_json
    )
