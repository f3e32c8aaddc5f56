"""Strict JSON parsing built on ``from_json``.

By default, Spark accepts single quotes, ignores trailing content after the first complete value, and returns
the same text for a JSON object and a string containing that object. These helpers avoid those behaviours.
"""

from __future__ import annotations

from stormcell.functions.sql import let, literal

_PARSER_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_unread')"""


def parse_json(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``, yielding null where it does not match the schema."""
    return f"from_json({text}, {literal(data_type)}, {_PARSER_OPTIONS})"


def parse_json_strict(text: str, data_type: str) -> str:
    """Parse ``text`` into a ``(fits, value)`` struct; ``fits`` is true if it is exactly one ``data_type`` value.

    The input is wrapped in an envelope that only parses fully if there is no trailing content. The envelope's
    two keys are derived from the input's hash, so the input cannot forge them or inject a third key
    undetected. Any well-formed JSON is valid for the ``string`` type.
    """
    envelope = (
        f"""concat('{{"sealed":{{"', seal, '":[', {text}, '],"', seal, '.":[]}}}}')"""
    )
    parsed = let(
        "envelope",
        parse_json(envelope, f"sealed map<string, array<{data_type}>>, _unread string"),
        """struct(
            coalesce(envelope._unread IS NULL AND map_keys(envelope.sealed) = array(seal, seal || '.')
                AND size(envelope.sealed[seal]) = 1, false) AS fits,
            get(envelope.sealed[seal], 0) AS value)""",
    )
    return let("seal", f"md5({text})", parsed)


def get_json_member(json_object: str, name: str) -> str:
    """Return an object member as JSON text (strings stay quoted), or null if it is missing or null."""
    as_text = parse_json(json_object, f"{name} string")
    as_variant = parse_json(json_object, f"{name} variant")
    return let(
        "typed",
        f"{as_variant}.{name}",
        f"if(schema_of_variant(typed) = 'STRING', to_json(typed), {as_text}.{name})",
    )


def object_elements(json_array: str) -> str:
    """Return the elements of a JSON array as strings, replacing non-objects with null.

    The array is parsed a second time with the leading brace of string values masked, so that only
    actual objects still start with a brace.
    """
    masked = f"""replace({json_array}, '"{{', '"_')"""
    return f"""zip_with(
        {parse_json(json_array, "array<string>")},
        {parse_json(masked, "array<string>")},
        (element, probe) -> if(startswith(probe, '{{'), element, NULL))"""
