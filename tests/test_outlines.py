"""Files are parsed by their outline. All content, the broken text too, is made up for the tests."""

import pytest

from stormcell.plans.inputs import LOAD_DAYS, load_inputs
from stormcell.plans.measurements import documents
from stormcell.plans.measurements.load import decode_days
from stormcell.workspace import create_small_df
from tests.odd_tables import cell, document_xml, group_xml
from tests.support import physical_plan

NOON = "2015-07-21T12:00:00Z"
FILES_SCHEMA = "file_path string, xml_text string"
PLAIN_OBJECT = (
    '<measValue measObjLdn="a--b"><measResults>1 2 </measResults></measValue>'
)
OBJECT_CASES = [
    "",
    PLAIN_OBJECT,
    *(
        PLAIN_OBJECT.replace("1 2 ", values)
        for values in (
            "",
            " ",
            "\n",
            "1\n2",
            "1\r\n2",
            "&#49;",
            "]]>",
            "\0",
            PLAIN_OBJECT,
        )
    ),
    *(
        PLAIN_OBJECT.replace("a--b", name)
        for name in ("", "a\tb", "a\nb", "é", "a&amp;b", "a<b", "\x7f1", "&\n#127;1")
    ),
    PLAIN_OBJECT.replace("</measResults>", "</measResults><suspect>true</suspect>"),
    PLAIN_OBJECT.replace(
        "</measResults>", "</measResults><measResults>3</measResults>"
    ),
    PLAIN_OBJECT.replace("measValue", "measvalue"),
    PLAIN_OBJECT.removesuffix("</measValue>"),
    "<measValue/>",
    "<!-- a note -->",
    f"<!--{PLAIN_OBJECT}-->",
    f"<?skip {PLAIN_OBJECT}?>",
    f"<other>{PLAIN_OBJECT}</other>",
    f"<measTypes>{PLAIN_OBJECT}</measTypes>",
    f"<measTypes><![CDATA[{PLAIN_OBJECT}]]></measTypes>",
    "\0",
]


def test_outline_collapses_run_of_any_length_to_one_element(spark):
    xml_texts = [
        document_xml(
            NOON, group_xml(1, "1 2 ", *((cell(5, n), "5 1 ") for n in range(size)))
        )
        for size in (1, 20_000)
    ]
    files_df = create_small_df(
        spark, [("/RNC1", text) for text in xml_texts], FILES_SCHEMA
    )
    (short_run_outline,), (long_run_outline,) = files_df.selectExpr(
        documents._outline(documents._split_at_runs("xml_text"), "''")
    ).collect()
    assert (
        short_run_outline == long_run_outline
        and long_run_outline.count("<measValue") == 1
    )
    assert documents.parse_files(files_df).selectExpr(
        "size(groups[0].measValue)"
    ).collect() == [(1,), (20_000,)]


@pytest.mark.parametrize("line_feed_separates", [False, True])
def test_outline_parsing_matches_full_parsing(spark, monkeypatch, line_feed_separates):
    valid_xml = document_xml(
        NOON,
        group_xml(1, "1 2 ", (cell(5, 6), "5 1 ")),
        group_xml(2, "3"),
        group_xml(3, "4", (cell(5, 6), "7")),
    )
    xml_texts = [
        valid_xml.replace("</measInfo>", f"{case}{PLAIN_OBJECT}</measInfo>", 1)
        for case in OBJECT_CASES
    ]
    xml_texts += [
        None,
        "",
        valid_xml,
        valid_xml,
        valid_xml[:-90],
        valid_xml + PLAIN_OBJECT,
        PLAIN_OBJECT,
        PLAIN_OBJECT * 2,
    ]
    files_df = create_small_df(
        spark,
        [(None, valid_xml), *(("/RNC1", text) for text in xml_texts)],
        FILES_SCHEMA,
    )
    dialect = documents.Dialect(line_feed_separates)

    outline_rows = (
        documents.parse_files(files_df, dialect=dialect)
        .drop("outlined_groups")
        .collect()
    )
    monkeypatch.setattr(documents, "_outline", lambda parts, line_feed: "string(NULL)")
    assert (
        outline_rows
        == documents.parse_files(files_df, dialect=dialect)
        .drop("outlined_groups")
        .collect()
    )


def test_runs_are_parsed_once_after_group_lookup_join(spark, odd_dir):
    files_df, lookups, schema = load_inputs(spark, odd_dir, "HSPA")
    plan = physical_plan(decode_days(files_df, lookups, "HSPA", schema, LOAD_DAYS))
    before_join, _, after_join = plan.partition("Left keys [1]: [meas_info_id")
    assert [
        section.count(".run, <measResults>") for section in (before_join, after_join)
    ] == [0, 1]
