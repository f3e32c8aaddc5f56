"""Parse measurement files and run file-level validation.

XML parsing is expensive per element, and nearly all elements belong to objects of one plain form. The parser is
therefore given an *outline* of the file, with a placeholder for each run of consecutive plain objects. It still
validates the file, parses all other objects and determines each run's group. Runs are extracted by regex, and only
for the groups that are needed.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stormcell.functions.sql import (
    let,
    literal,
    string_literals,
    with_columns,
    with_expensive_columns,
)
from stormcell.functions.text import parse_int32, tokens
from stormcell.plans.measurements.keys import file_id_exprs


def _printable_ascii_except(excluded: str) -> str:
    """List printable ASCII except ``excluded``. Java matches an explicit class faster than a range or negation."""
    return re.escape(
        "".join(char for char in map(chr, range(32, 127)) if char not in excluded)
    )


# Schema of the fields to read; attributes start with an underscore. All values are strings so that
# timestamps are not shifted by their UTC offset. The corrupt record column must come last.
_OBJECTS_TYPE = (
    "measValue: array<struct<_measObjLdn: string, measResults: array<string>>>"
)
_DOCUMENT_TYPE = """
    fileHeader struct<measCollec: struct<_beginTime: string>>,
    measData array<struct<measInfo: array<struct<_measInfoId: string, measTypes: array<string>{objects}>>>>,
    _unread string"""

_XML_OPTIONS = """map(
    'ignoreNamespace', 'true',
    'ignoreSurroundingSpaces', 'false',
    'columnNameOfCorruptRecord', '_unread')"""

# from_xml neither checks the name of the root element nor reads past its end.
_ROOT = r"(?:[^\s<>:]++:)?measCollecFile"
_IGNORABLE = r"\s++|<\?.*?\?>|<!--.*?-->"
_DOCTYPE = r"<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>"
_STARTS_WITH_ROOT = rf"(?s)^\uFEFF?(?>{_IGNORABLE}|{_DOCTYPE})*+<{_ROOT}[\s/>]"
_CONTENT_AFTER_END_TAG = (
    r"measCollecFile(?<=</(?:[^\s<>:]{1,64}:)?measCollecFile)\s*+>[ \t\r]*+[^ \t\r]"
)
# XML tokens: comments, CDATA sections, processing instructions, the DOCTYPE, tags, and the text between them.
_TAG = r"""<(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>?"""
_XML_TOKEN = rf"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|{_DOCTYPE}|{_TAG}|[^<]++"
_TAG_TOKEN = r"""(?s)"[^"]*+"|'[^']*+'|[^\s<>/=:"']++:?|."""
_ILLEGAL_CHARACTER = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_LEGAL_AFTER_ROOT = (
    rf"(?s)\A(?!.*{_ILLEGAL_CHARACTER})"
    r"(?:[ \t\r]+|<!--(?>.*?--)>|<\?(?!(?i:xml)[\s?])[\p{L}_][\p{L}\p{N}_.-]*+(?:\s.*)?\?>)\z"
)

# from_xml also matches names case-insensitively, unless case sensitivity is enabled for the whole session.
_ELEMENTS = (
    "fileHeader",
    "measCollec",
    "measData",
    "measInfo",
    "measTypes",
    "measValue",
    "measResults",
)
_NAMES = (*_ELEMENTS, "beginTime", "measInfoId", "measObjLdn")
# Matching the first two letters with explicit character classes makes this search five times as fast.
_MISCASED_NAME = rf"[bfmBFM](?=[eiEI])(?i:{'|'.join(name[1:] for name in _NAMES)})(?<!{'|'.join(_NAMES)})\b"
# Consuming long spans of text, and the names common to all groups and objects, in single steps is faster still.
_FREQUENT_NAME = "meas(?:Value|Results|ObjLdn|Types|InfoId|Info[ >])"
_HAS_MISCASED_NAME = rf"(?s)\A(?:[{_printable_ascii_except('bfmBFM')}]+|{_FREQUENT_NAME}|(?!{_MISCASED_NAME}).)*+."

# A plain object has only a name and one value list, with no characters that a parser would unescape or reject.
_PLAIN_CHARS = _printable_ascii_except('"&<>')
_PLAIN_NAME = f'<measValue measObjLdn="([{_PLAIN_CHARS}]+)">'
_PLAIN_LIST = rf"<measResults>([{_PLAIN_CHARS}\n]+)</measResults>"
_OPTIONAL_WHITESPACE = r"[ \t\r\n]*"
_PLAIN_OBJECT = f"{_PLAIN_NAME}{_OPTIONAL_WHITESPACE}{_PLAIN_LIST}{_OPTIONAL_WHITESPACE}</measValue>{_OPTIONAL_WHITESPACE}"
_PLAIN_RUN = f"{_PLAIN_OBJECT}(?:{_PLAIN_OBJECT})*+"
# Separates runs from the surrounding text and prefixes placeholder names.
_RUN_DELIMITER = "chr(127)"
# Contexts where a run would be literal text: CDATA, a DOCTYPE, or a comment or list that contains markup.
_HAS_QUOTED_MARKUP = r"<!(?!--[^<]*-->)"
_HAS_MARKUP_IN_LIST = (
    rf"meas(?:Types|Results)(?<!/measTypes)(?>[{_PLAIN_CHARS}>]*[^<]*)<(?!/)"
)


def _split_at_runs(text: str) -> str:
    """Return SQL that splits ``text`` with plain object runs at odd indexes; null if it contains the delimiter."""
    delimited = f"regexp_replace({text}, {literal(_PLAIN_RUN)}, {_RUN_DELIMITER} || '$0' || {_RUN_DELIMITER})"
    return f"if(contains({text}, {_RUN_DELIMITER}), NULL, split({delimited}, {_RUN_DELIMITER}))"


def _outline(parts: str, line_feed: str) -> str:
    """Return SQL that concatenates ``parts``, replacing each run with a placeholder.

    The result is null if there are no runs, a run might be literal text, or a character reference might encode the
    delimiter.
    """
    placeholder = f"""concat('<measValue measObjLdn="', {_RUN_DELIMITER}, at, '"/>')"""
    joined = f"array_join(transform({parts}, (part, at) -> if(at % 2 = 0, part, {placeholder})), '')"
    is_ambiguous = f"""contains(outline, '&#') OR outline RLIKE {literal(_HAS_MARKUP_IN_LIST)}
        OR (contains(outline, '<!') AND outline RLIKE {literal(_HAS_QUOTED_MARKUP)})"""
    outline = let(
        "outline",
        _replace_line_feeds(joined, line_feed),
        f"if({is_ambiguous}, NULL, outline)",
    )
    return f"if(size({parts}) > 1, {outline}, NULL)"


def _with_objects(groups: str, objects: str) -> str:
    """Return SQL that replaces each group's objects with ``objects``, an expression over the group ``info``."""
    return f"transform({groups}, info -> struct(info._measInfoId, info.measTypes, {objects} AS measValue))"


def _with_runs(groups: str, parts: str, line_feed: str) -> str:
    """Return SQL that wraps each object in ``groups`` as ``parsed``, adding a placeholder's ``run`` from ``parts``."""
    run_index = f"if(startswith(item._measObjLdn, {_RUN_DELIMITER}), try_cast(substr(item._measObjLdn, 2) AS int), NULL)"
    item_struct = f"struct(item AS parsed, get({parts}, {run_index}) AS run, {line_feed} AS line_feed)"
    return _with_objects(groups, f"transform(info.measValue, item -> {item_struct})")


def group_objects(group: str) -> str:
    """Return SQL for an outlined group's objects in document order, each with ``_measObjLdn`` and ``measResults``."""
    run_objects = f"""zip_with(
        regexp_extract_all(item.run, {literal(_PLAIN_NAME)}),
        regexp_extract_all(item.run, {literal(_PLAIN_LIST)}),
        (name, list) -> struct(name AS _measObjLdn, array({_replace_line_feeds("list", "item.line_feed")}) AS measResults))"""
    return f"flatten(transform({group}.measValue, item -> if(item.run IS NULL, array(item.parsed), {run_objects})))"


def _replace_line_feeds(text: str, replacement: str) -> str:
    return rf"replace({text}, '\n', {replacement})"


def _pieces(text: str) -> str:
    return f"regexp_extract_all({text}, {literal(_XML_TOKEN)}, 0)"


def _rename_miscased_names(text: str) -> str:
    """Return SQL that renames elements and attributes in ``text`` that differ from an expected name only by case."""
    is_miscased = f"lower(word) IN ({string_literals(map(str.lower, _NAMES))}) AND word NOT IN ({string_literals(_NAMES)})"
    tag_tokens = f"regexp_extract_all(piece, {literal(_TAG_TOKEN)}, 0)"
    tag = f"array_join(transform({tag_tokens}, word -> if({is_miscased}, word || '.other', word)), '')"
    renamed = f"array_join(transform({_pieces('text')}, piece -> if(piece RLIKE '^<[^!?]', {tag}, piece)), '')"
    return let(
        "text", text, f"if(text RLIKE {literal(_HAS_MISCASED_NAME)}, {renamed}, text)"
    )


def _document(outline: str, text: str, document_type: str, line_feed: str) -> str:
    """Return SQL that parses ``outline`` if well-formed, falling back to a best-effort parse of the full ``text``."""
    parsed = f"from_xml({_rename_miscased_names(_replace_line_feeds('source', line_feed))}, {literal(document_type)}, {_XML_OPTIONS})"
    return f"""aggregate(
        array({outline}, {text}),
        cast(NULL AS struct<{document_type}>),
        (document, source) -> if(document IS NULL OR document._unread IS NOT NULL, {parsed}, document))"""


def _has_trailing_content(text: str) -> str:
    """Return a SQL predicate for content after the root, ignoring whitespace and legal comments and instructions."""
    is_tag = "piece RLIKE '^<[^!?]'"
    depth_delta = f"CASE WHEN NOT {is_tag} OR endswith(piece, '/>') THEN 0 WHEN startswith(piece, '</') THEN -1 ELSE 1 END"
    return f"""aggregate(
        {_pieces(text)},
        struct(0 AS depth, false AS has_ended, false AS has_trailer),
        (seen, piece) -> struct(
            seen.depth + {depth_delta} AS depth,
            seen.has_ended OR ({is_tag} AND seen.depth + {depth_delta} = 0) AS has_ended,
            seen.has_trailer OR (seen.has_ended AND NOT piece RLIKE {literal(_LEGAL_AFTER_ROOT)}) AS has_trailer)
        ).has_trailer"""


@dataclass(frozen=True)
class Dialect:
    """Sender-specific parsing options.

    By default, line feeds are removed so that a list wrapped in the middle of an id reads as one line;
    ``line_feed_separates`` replaces them with spaces instead. The controller id is normally extracted from the full
    path; ``controller_from_name`` uses only the file name, for landing areas with a directory named ``RNC...``.
    """

    line_feed_separates: bool = False
    controller_from_name: bool = False


def parse_files(
    files: DataFrame, with_objects: bool = True, dialect: Dialect = Dialect()
) -> DataFrame:
    """Parse ``xml_text`` once per file, without a shuffle, and add these columns:

    - ``header_time``: the header's raw begin time, and ``begintime``: the same value as a local
      datetime string, without fractional seconds or offset;
    - ``rnc_id`` and ``source_file``: derived from the path;
    - ``groups``: the file's groups in document order, and ``outlined_groups``: the same groups with their plain
      objects still unparsed, for :func:`group_objects`;
    - ``status``: ``malformed``, ``bad_begintime``, ``bad_group_id`` or ``ok``.

    Passing ``with_objects=False`` is faster and validates files just as strictly.
    """
    document_type = _DOCUMENT_TYPE.format(
        objects=f", {_OBJECTS_TYPE}" if with_objects else ""
    )
    line_feed = literal(" " if dialect.line_feed_separates else "")
    full_text = _replace_line_feeds("xml_text", line_feed)
    segmented = with_columns(files, _parts=_split_at_runs("xml_text"))
    outlined = with_columns(segmented, _outline=_outline("_parts", line_feed))
    parsed = with_expensive_columns(
        with_columns(outlined, _text=f"coalesce(_outline, {full_text})"),
        _document=_document("_outline", "xml_text", document_type, line_feed),
        _has_root=f"_text RLIKE {literal(_STARTS_WITH_ROOT)}",
        _has_more=f"_text RLIKE {literal(_CONTENT_AFTER_END_TAG)}",
    )
    # Skip the trailing content scan for files with a header and nothing after the first root end tag.
    has_trailer = (
        f"(_has_more OR header_time IS NULL) AND {_has_trailing_content(full_text)}"
    )
    unpacked = with_columns(
        parsed,
        header_time="if(_has_root, _document.fileHeader.measCollec._beginTime, NULL)",
        outlined_groups="coalesce(flatten(array_compact(_document.measData.measInfo)), array())",
    )
    validated = with_expensive_columns(
        unpacked,
        begintime="left(regexp_replace(header_time, '^([^T]*)T', '$1 '), 19)",
        status=f"""
            CASE WHEN _document IS NULL OR _document._unread IS NOT NULL OR ({has_trailer})
                     THEN 'malformed'
                 WHEN header_time IS NULL OR length(header_time) < 19
                     THEN 'bad_begintime'
                 WHEN exists(outlined_groups, info -> {parse_int32("info._measInfoId")} IS NULL)
                     THEN 'bad_group_id'
                 ELSE 'ok' END""",
        **file_id_exprs(dialect.controller_from_name),
    )
    if with_objects:
        runs = "if(_outline IS NULL, NULL, _parts)"
        validated = with_columns(
            validated, outlined_groups=_with_runs("outlined_groups", runs, line_feed)
        )
    groups = (
        _with_objects("outlined_groups", group_objects("info"))
        if with_objects
        else "outlined_groups"
    )
    return with_columns(validated, groups=groups).drop(
        "_parts", "_outline", "_text", "_document", "_has_root", "_has_more"
    )


def may_begin_on(days: Collection[str]) -> str:
    """Return a SQL pre-filter that excludes only files that cannot begin on any of ``days``, without parsing them.

    A matching file must contain the date literally, unless it uses character references or custom entities.
    """
    contains_any = " OR ".join(
        f"contains(text, {literal(substring)})"
        for substring in (*days, "&#", "<!ENTITY")
    )
    return let("text", r"replace(xml_text, '\n', '')", contains_any)


def explode_groups(parsed: DataFrame) -> DataFrame:
    """Explode valid files into one row per group, with ``group_pos``, ``meas_info_id``, ``layout`` and ``info``.

    ``layout`` is the group's list of counter ids, and ``info`` is the outlined group. An invalid
    file, or one without groups, yields a single row with a null ``group_pos``.
    """
    exploded = parsed.selectExpr(
        "*",
        "posexplode_outer(if(status = 'ok', outlined_groups, NULL)) AS (_index, info)",
    )
    return with_columns(
        exploded,
        group_pos="_index + 1",
        meas_info_id=parse_int32("info._measInfoId"),
        layout=tokens("array_join(info.measTypes, '')"),
    ).drop("groups", "outlined_groups", "_index")


def value_lists(objects: str) -> str:
    """Return SQL for each object's value list as text, concatenating lists that span multiple elements."""
    return f"transform({objects}.measResults, parts -> array_join(parts, ''))"


def list_groups(files: DataFrame, with_objects: bool = True) -> DataFrame:
    """Return the groups of all valid files, including groups missing from the lookup."""
    return explode_groups(parse_files(files, with_objects).drop("xml_text")).filter(
        "group_pos IS NOT NULL"
    )
