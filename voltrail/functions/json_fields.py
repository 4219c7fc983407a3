"""Strict JSON object parsing, built on ``from_json``.

On its own, ``from_json`` ignores trailing content after the first value and can't distinguish
``"7"`` from ``7``. Two preprocessing steps address this:

* Every string is prefixed with an apostrophe, so a field read as text retains its JSON type.
* The text is wrapped in an array, followed by an end sentinel. The sentinel has no apostrophe, so
  producers can't forge it, and it is the second element only if the text is exactly one value.

A field parsed this way is called a token: ``'EV-1``, ``7``, ``true`` or ``[1,2]``. The token for a
JSON null is null or empty.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    nullif,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from voltrail.functions.json_oversize import reparse_oversize_json
from voltrail.functions.numbers import is_true

_STRING_MARKER = "'"
_END_SENTINEL = "end"
# Also matches unterminated strings; a failed match would restart the search at every escaped quote.
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}

# Values that need no parser, by column type: strings without escapes or commas, numbers, booleans.
_FAST_PATH_VALUE_PATTERNS = {
    "string": r'"([\w:.+-]*)"',
    "timestamp": r'"([\w:.+-]*)"',
    "double": r"(?:(-?(?:0|[1-9]\d*)(?:\.\d+)?)|null)",
    "boolean": "(?:(true|false)|null)",
}


def extract_tokens_fast_path(
    text: Column, schema: StructType, field_names: Sequence[str]
) -> Column:
    """Extract the tokens for ``field_names`` as a comma-separated string, using a single regex.

    Returns null unless ``text`` has exactly the fields of ``schema``, in order and with simple
    values. Nearly all producers use this layout, and the regex is much faster than ``parse_object``.
    """
    field_patterns = [
        f'"{field.name}": ?{_FAST_PATH_VALUE_PATTERNS[field.dataType.typeName()]}'
        for field in schema
    ]
    object_pattern = r"\{" + ", ?".join(field_patterns) + r"\}\z"
    token_templates = {
        name: f"{_STRING_MARKER}${group}" if pattern.endswith('"') else f"${group}"
        for group, (name, pattern) in enumerate(
            zip(schema.names, field_patterns), start=1
        )
    }
    replacement = ",".join(token_templates[name] for name in field_names)
    joined_tokens = regexp_replace(text, f"(?s)^(?:{object_pattern}|.*)", replacement)
    no_match_result = re.sub(r"\$\d+", "", replacement)
    return nullif(joined_tokens, lit(no_match_result))


def parse_object(text: Column, field_names: Sequence[str] | None = None) -> Column:
    """Parse ``text`` for ``get_object_tokens``, reading all fields or only ``field_names``."""
    if field_names is None:
        return _parse(text, "map<string, string>", f'{{"{_END_SENTINEL}": 0}}')
    fields_ddl = ", ".join(f"`{_STRING_MARKER}{name}` string" for name in field_names)
    return _parse(
        text,
        f"struct<{fields_ddl}, `{_END_SENTINEL}` string>",
        f'{{"{_END_SENTINEL}": 0}}',
    )


def get_object_tokens(parsed: Column) -> Column:
    """Return the top-level tokens, or null unless the text was exactly one well-formed object.

    Fields requested by name are returned as a struct, keeping the last value for duplicate keys.
    Otherwise the result is a map of tokens that preserves input order and duplicate keys.
    """
    elements = parsed["elements"]
    has_sentinel = (array_size(elements) == 2) & get(elements, 1)[
        _END_SENTINEL
    ].isNotNull()
    return when(parsed["fault"].isNull() & has_sentinel, get(elements, 0))


def parse_oversize(text: Column, tokens: Column) -> Column:
    """Reparse oversize text whose ``tokens`` are null. Return null unless it is one JSON value."""
    return reparse_oversize_json(text, tokens.isNull(), _STRING_MARKER)


def get_oversize_tokens(
    parsed: Column, field_names: Sequence[str] | None = None
) -> Column:
    """Return the tokens of a ``parse_oversize`` result in the format of ``get_object_tokens``."""
    fields = parsed["fields"]
    if field_names is None:
        return fields
    selected_keys = [*(_STRING_MARKER + name for name in field_names), _END_SENTINEL]

    def select_fields(token_map: Column) -> Column:
        return struct(*[token_map[key].alias(key) for key in selected_keys])

    # A higher-order function keeps this rare case out of codegen, whose output would get too large.
    return when(fields.isNotNull(), transform(array(fields), select_fields)[0])


def parse_value(text: Column) -> Column:
    """Parse ``text`` for ``is_single_json_value``."""
    return _parse(text, "string", f'"{_END_SENTINEL}"')


def is_single_json_value(parsed: Column) -> Column:
    """Check whether the text was exactly one JSON value, of any type."""
    elements = parsed["elements"]
    has_sentinel = (array_size(elements) == 2) & (get(elements, 1) == _END_SENTINEL)
    return is_true(parsed["fault"].isNull() & has_sentinel)


def token_type(token: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    return (
        when(token.startswith(_STRING_MARKER), "string")
        .when(token.isin("true", "false"), "boolean")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token != "", "number")
        .otherwise("null")
    )


def as_string(token: Column) -> Column:
    return when(token.startswith(_STRING_MARKER), substr(token, lit(2)))


def as_number(token: Column) -> Column:
    # Skip empty tokens: each failed cast costs an exception, and dead sensors send nulls constantly.
    return when(token != "", token).try_cast("double")


def as_boolean(token: Column) -> Column:
    return when(token == "true", True).when(token == "false", False)


def _parse(text: Column, element_type: str, sentinel_json: str) -> Column:
    marked = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped = concat(lit('{"elements": ['), marked, lit(f", {sentinel_json}]}}"))
    parsed = from_json(
        wrapped, f"elements array<{element_type}>, fault string", _PARSER_OPTIONS
    )
    return when(~_has_unsupported_infinity(text), parsed)


def _has_unsupported_infinity(text: Column) -> Column:
    """Detect the three infinity literals that Spark's parser accepts but producers must not use."""
    is_candidate = text.contains("INF") | text.contains("+Infinity")
    return is_candidate & regexp_replace(text, _STRING_PATTERN, "").rlike(
        r"INF|\+Infinity"
    )
