"""Flatten feed lines into layers and features, without a shuffle.

Most lines match the expected schema and are parsed once, directly into nested structs. Spark nulls out
an entire array if one element has the wrong type, so other lines fall back to level-by-level parsing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from stormcell.functions.json import (
    get_json_member,
    object_elements,
    parse_json,
    parse_json_strict,
)
from stormcell.functions.sql import (
    let,
    literal,
    string_literals,
    aliased_columns,
    with_columns,
    with_expensive_columns,
)
from stormcell.sources.files import path_matches

# Feature attributes to load, in polygon table column order.
ATTRIBUTES = (
    "OBJECTID",
    "CLIENT_NAME",
    "SEQUENCE_NUMBER",
    "ALERT_ID",
    "POLYGON_NUMBER",
    "RECIPIENT_NAME",
    "RECIPIENT_ID",
    "ISSUE_DATE_TIME",
    "START_DATE_TIME",
    "END_DATE_TIME",
    "DISPLAY_DATE_TIME",
    "CLIENT_ID",
    "EVENT_TYPE",
    "SEVERITY",
    "CLIENT_EVENT_TYPE",
    "METEOROLOGIST_NAME",
    "TEXT",
    "CONTACT_PHONE_NUMBER",
)
POLYGON_COLUMNS = ("rings", *(name.lower() for name in ATTRIBUTES))
FEED_ORDER = ("file_path", "line_no", "layer_pos", "feature_pos")

_OBJECT_START = r"^\s*\{"
# Nested JSON read as a string is indistinguishable from a string value containing that JSON. These patterns
# detect such string values, and any key whose name is obscured by Unicode escapes.
_ESCAPED_LETTER = r"\\u00[67]"
_FEATURES_AS_STRING = r'"features"\s*:\s*"'
_RINGS_AS_STRING = r'"rings"\s*:\s*"'


def _lacks_pattern(text: str, pattern: str) -> str:
    return f"NOT ({text} RLIKE {literal(pattern)} OR {text} RLIKE {literal(_ESCAPED_LETTER)})"


def _attributes_type(attributes: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{name}: string' for name in attributes)}>"


def _features_type(attributes_type: str) -> str:
    return (
        f"array<struct<geometry: struct<rings: string>, attributes: {attributes_type}>>"
    )


def _feature_columns(attributes: Sequence[str]) -> list[str]:
    return [
        "feature.geometry.rings AS rings",
        *(f"feature.attributes.{name} AS {name.lower()}" for name in attributes),
    ]


def _parse_features_expr(text: str, attributes_type: str) -> str:
    """Return SQL that parses a JSON array of features; non-array input yields null."""
    rings = let(
        "geometry",
        get_json_member("item", "geometry"),
        get_json_member("geometry", "rings"),
    )
    attributes = parse_json("item", f"attributes {attributes_type}")
    feature = f"struct(struct({rings} AS rings) AS geometry, {attributes}.attributes AS attributes)"
    fallback_expr = (
        f"transform({object_elements(text)}, item -> if(item IS NULL, NULL, {feature}))"
    )
    features = let(
        "all",
        parse_json_strict(text, _features_type(attributes_type)),
        f"if(all.fits AND {_lacks_pattern(text, _RINGS_AS_STRING)}, all.value, {fallback_expr})",
    )
    return f"if(startswith({text}, '['), {features}, NULL)"


def _parse_line_expr(
    features_type: str, parse_features: Callable[[str], str], fallback_pattern: str
) -> str:
    """Return SQL for a struct of ``well_formed`` and ``layers`` (features per layer; null without a layers array)."""
    layer_texts = let(
        "listed", get_json_member("line.value", "layers"), object_elements("listed")
    )
    layer_features = let(
        "features", get_json_member("layer", "features"), parse_features("features")
    )
    fallback_expr = let(
        "line",
        parse_json_strict("json_text", "string"),
        f"""struct(
            line.fits AS well_formed,
            if(line.fits AND json_text RLIKE {literal(_OBJECT_START)},
               transform({layer_texts}, layer -> {layer_features}), NULL) AS layers)""",
    )
    return let(
        "direct",
        parse_json_strict(
            "json_text", f"struct<layers: array<struct<features: {features_type}>>>"
        ),
        f"""if(direct.fits AND {_lacks_pattern("json_text", fallback_pattern)},
               struct(true AS well_formed, direct.value.layers.features AS layers),
               {fallback_expr})""",
    )


def _with_features(lines: DataFrame, attributes_type: str) -> DataFrame:
    parse_features = partial(_parse_features_expr, attributes_type=attributes_type)
    content = _parse_line_expr(
        _features_type(attributes_type), parse_features, _RINGS_AS_STRING
    )
    return with_expensive_columns(lines, _content=content).selectExpr(
        *lines.columns, "_content.*"
    )


def parse_lines(lines: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Add ``well_formed`` and ``layers``, an array of feature arrays with the given attributes."""
    return _with_features(lines, _attributes_type(attributes))


def explode_features(
    parsed_lines: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return one row per feature with its feed position, plus ``rings`` and attributes as strings."""
    return (
        parsed_lines.selectExpr(
            "file_path", "line_no", "posexplode(layers) AS (layer_no, features)"
        )
        .selectExpr(
            "file_path",
            "line_no",
            "layer_no",
            "posexplode(features) AS (feature_no, feature)",
        )
        .selectExpr(
            "file_path",
            "line_no",
            "layer_no + 1 AS layer_pos",
            "feature_no + 1 AS feature_pos",
            *_feature_columns(attributes),
        )
    )


def layers_query(lines_table: str) -> str:
    """Build a query over ``lines_table`` that returns one row per layer, with ``features`` as a JSON string.

    The queries here use outer explodes because Spark adds a filter before an inner explode that reparses the JSON.
    """
    content = _parse_line_expr("string", lambda text: text, _FEATURES_AS_STRING)
    return f"""
        SELECT file_path, line_no, layer_no + 1 AS layer_pos, features, json_array_length(features) AS n_features
        FROM (SELECT file_path, line_no, posexplode_outer({content}.layers) AS (layer_no, features) FROM {lines_table})
        WHERE layer_no IS NOT NULL"""


def polygons_query(layers_view: str) -> str:
    """Build a query over ``layers_view`` that returns one row per feature, with JSON ``rings`` and string attributes."""
    features = _parse_features_expr("features", _attributes_type(ATTRIBUTES))
    return f"""
        SELECT {", ".join(_feature_columns(ATTRIBUTES))}
        FROM (SELECT posexplode_outer({features}) AS (feature_no, feature) FROM {layers_view})
        WHERE feature_no IS NOT NULL"""


def audit_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Return each line's parse status and layer and feature counts, keeping ``json_text`` if it has no layers array."""
    lines_with_counts = with_columns(
        parse_lines(lines, ATTRIBUTES[:1]),
        n_layers="coalesce(array_size(layers), 0)",
        n_features="coalesce(array_size(flatten(array_compact(layers))), 0)",
    )
    return lines_with_counts.selectExpr(
        "file_path",
        "line_no",
        f"{path_matches(pattern)} AS in_load",
        """CASE WHEN NOT well_formed THEN 'not_json'
                WHEN layers IS NULL THEN 'no_layers'
                WHEN n_features = 0 THEN 'no_features'
                ELSE 'ok' END AS status""",
        "n_layers",
        "n_features",
        "if(layers IS NULL, json_text, NULL) AS json_text",
    )


def attribute_coverage(lines: DataFrame) -> DataFrame:
    """Report the load status of every attribute found in the feed or expected by the polygon table.

    The polygon table has a fixed schema, so new or misspelt attributes would otherwise be dropped silently.
    ``first_file`` and ``last_file`` show when an attribute was seen, since feed paths start with the arrival time.
    """
    attribute_keys = "transform(flatten(array_compact(layers)), feature -> array_distinct(map_keys(feature.attributes)))"
    observed = (
        _with_features(lines, "map<string, string>")
        .selectExpr(
            "file_path",
            f"explode_outer(flatten(array_compact({attribute_keys}))) AS attribute",
        )
        .filter("attribute IS NOT NULL")
    )
    expected = lines.sparkSession.sql(
        f"SELECT explode(array({string_literals(ATTRIBUTES)})) AS attribute"
    )
    finding = f"""
        CASE WHEN count(file_path) = 0 THEN 'never_sent'
             WHEN attribute IN ({string_literals(ATTRIBUTES)}) THEN 'loaded'
             WHEN upper(trim(attribute)) IN ({string_literals(ATTRIBUTES)}) THEN 'misspelt'
             ELSE 'not_loaded' END"""
    usage_aggs = {
        "n_features": "count(file_path)",
        "first_file": "min(file_path)",
        "last_file": "max(file_path)",
    }
    all_attributes = observed.unionByName(expected, allowMissingColumns=True)
    return all_attributes.groupBy("attribute").agg(
        *aliased_columns(finding=finding, **usage_aggs)
    )
