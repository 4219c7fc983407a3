"""Strict fallback JSON parser for the rare inputs that exceed the limits of Spark's parser.

Spark rejects very long keys and numbers and very deep nesting. This parser has no such limits,
uses an explicit stack and runs in linear time. It produces the tokens described in ``json_fields``.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, octet_length, when

# Inputs up to this many bytes can't hit any of Spark's parser limits.
_SAFE_LENGTH = 1_000

_LEXEME_PATTERN = re.compile(
    r'[ \t\n\r]*("[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*"'
    r"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null|NaN|-?Infinity"
    r"|[][{}:,])"
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}

# Pickle this module by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def reparse_oversize_json(
    text: Column, parse_failed: Column, string_marker: str
) -> Column:
    """Reparse oversize text where ``parse_failed``; return a struct for one JSON value, else null.

    The struct's ``fields`` maps each object key to its last token, and is null for non-objects.
    Keys and strings are prefixed with ``string_marker``. Rows that don't need reparsing are passed
    to the Python UDF as nulls.
    """
    result_type = pa.struct({"fields": pa.map_(pa.string(), pa.string())})

    def parse_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), result_type)
        return pa.array(
            [text and _read(text, string_marker) for text in texts.to_pylist()],
            result_type,
        )

    oversize_text = when(parse_failed & (octet_length(text) > _SAFE_LENGTH), text)
    return arrow_udf(parse_batch, "fields map<string, string>")(oversize_text)


def _read(text: str, string_marker: str) -> dict | None:
    fields: dict[str, str] = {}
    bracket_stack: list[str] = []
    expected = "value"
    previous = ""
    key = ""
    position = 0
    while match := _LEXEME_PATTERN.match(text, position):
        lexeme, position = match[1], match.end()
        if bracket_stack[-1:] == [lexeme] and (
            expected == "," or previous in _CLOSING_BRACKETS
        ):
            bracket_stack.pop()
            expected = ","
        elif expected == "value" and lexeme not in "]}:,":
            if bracket_stack == ["}"]:
                fields[_lexeme_to_token(key, string_marker)] = _lexeme_to_token(
                    lexeme, string_marker
                )
            bracket_stack.extend(_CLOSING_BRACKETS.get(lexeme, ""))
            expected = {"{": "name", "[": "value"}.get(lexeme, ",")
        elif expected == "name" and lexeme[0] == '"':
            key, expected = lexeme, ":"
        elif lexeme == expected and bracket_stack:
            expected = "name" if (lexeme, bracket_stack[-1]) == (",", "}") else "value"
        else:
            return None
        previous = lexeme
    if bracket_stack or expected != "," or text[position:].strip(" \t\n\r"):
        return None
    return {"fields": fields if previous == "}" else None}


def _lexeme_to_token(lexeme: str, string_marker: str) -> str:
    if lexeme[0] == '"':
        return string_marker + json.loads(lexeme).encode(errors="replace").decode()
    return "" if lexeme == "null" else lexeme
