"""Readings as JSON messages and back. The same functions serve tables and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    reverse,
    size,
    split,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)

from voltrail import schemas
from voltrail.functions import clock
from voltrail.functions import json_fields as json
from voltrail.functions.numbers import is_true
from voltrail.operators.readings import with_finite_measures
from voltrail.schemas import READING_KEY, READING_VALUES

_FIELDS = schemas.READING.names

# The JSON type that a field must have, unless null, to fit a column of each type.
_JSON_TYPES = {
    "string": "string",
    "timestamp": "string",
    "boolean": "boolean",
    "double": "number",
}


def with_payload(fact: DataFrame) -> DataFrame:
    """Add each reading's JSON text. Missing values are written as null, never left out."""
    fields = struct(*_FIELDS).withField(
        "timestamp", clock.format_timestamp("timestamp")
    )
    return fact.withColumn("payload", to_json(fields, {"ignoreNullFields": "false"}))


def decode(messages: DataFrame, values: Sequence[str] = READING_VALUES) -> DataFrame:
    """Every message with the key, ``timestamp_text`` and ``values`` of the reading in its payload.

    ``fault`` says why a message is no usable reading, and is null otherwise. A reading must name a
    vehicle and an instant; a missing or mistyped measure merely becomes null.
    """
    unnamed = ~is_true(col("vehicle_id") != "")
    fault = when(unnamed, "bad_vehicle_id").when(isnull("timestamp"), "bad_timestamp")
    names = [*READING_KEY, *values]
    typed = _cast_fields(_parse_payload(messages, names), names)
    return typed.select(
        *messages.columns, _with_validation_error([*names, "timestamp_text"], fault)
    )


def decode_for_raw_table(messages: DataFrame) -> DataFrame:
    """Like ``decode``, but ``fault`` says why a message doesn't fit the raw stream table.

    That table takes any gaps, even a missing vehicle or instant, but no value of the wrong type.
    """

    def misfits(token: Column, declared: Column) -> Column:
        return ~json.token_type(token).isin(lit("null"), declared)

    declared_types = lit(
        [_JSON_TYPES[field.dataType.typeName()] for field in schemas.READING]
    )
    mistyped = array_contains(
        zip_with(array("fields.*"), declared_types, misfits), True
    )
    misdated = isnotnull("timestamp_text") & isnull("timestamp")
    fault = when(col("mistyped"), "wrong_type").when(misdated, "bad_timestamp")
    typed = _cast_fields(
        _parse_payload(messages, _FIELDS).withColumn("mistyped", mistyped), _FIELDS
    )
    return typed.select(*messages.columns, _with_validation_error(_FIELDS, fault))


def parse_valid_readings(
    messages: DataFrame, values: Sequence[str] = READING_VALUES
) -> DataFrame:
    """One reading per usable delivery, with ``event_date`` and the message's other columns."""
    usable = decode(messages, values).filter(isnull("fault"))
    day = clock.utc_date("timestamp").alias("event_date")
    return usable.select(*messages.drop("payload").columns, *READING_KEY, *values, day)


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Each message that ``valid_readings`` drops, once, with the reason and its deliveries."""
    return (
        decode(messages, values=())
        .filter(isnotnull("fault"))
        .groupBy(*schemas.MESSAGE.names, col("fault").alias("reason"))
        .agg(count("*").alias("deliveries"))
        .withColumn("publish_date", clock.utc_date("publish_time"))
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Which top-level fields senders use with which JSON types, and since when.

    Messages come in few shapes. They are counted by shape, and only shapes are split into fields.
    """
    sent_names = transform(map_keys("fields"), json.as_string)
    tokens = coalesce(split("plain", ","), map_values("fields"))
    sent_types = transform(tokens, json.token_type)
    shapes = (
        _parse_payload(messages, names=None)
        .select(
            "message_id",
            "publish_time",
            sent_names.alias("names"),
            sent_types.alias("types"),
        )
        .distinct()
        .groupBy("names", "types")
        .agg(
            count("*").alias("messages"), F.min("publish_time").alias("first_published")
        )
    )
    # A plain message has types but no names of its own, and an unreadable one has neither.
    names = when(isnotnull("types"), coalesce("names", lit(_FIELDS)))
    last_use = size(names) - array_position(reverse(names), col("field"))
    return (
        shapes.withColumn("field", explode(array_distinct(names)))
        .groupBy("field", get("types", last_use).alias("json_type"))
        .agg(
            col("field").isin(_FIELDS).alias("known"),
            F.sum("messages").alias("messages"),
            F.min("first_published").alias("first_published"),
        )
    )


def _with_validation_error(fields: Sequence[str], content_fault: Column) -> Column:
    """Selects ``fields``, and as ``fault`` one of syntax or else ``content_fault``."""
    fault = (
        when(isnotnull("plain") | isnotnull("fields"), content_fault)
        .when(isnull("text"), "not_utf8")
        .when(
            json.is_single_json_value(col("other_value")) | isnotnull("oversize"),
            "not_object",
        )
        .otherwise("not_json")
    )
    # No filter passes a generator. Without one, each later filter would get its own copy of the
    # whole decoding when the optimizer pushes it down.
    return inline(array(struct(*fields, fault.alias("fault"))))


def _cast_fields(opened: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the columns that the tokens of ``names`` convert to."""
    token = {name: get("tokens", position) for position, name in enumerate(names)}
    vehicle = token.pop("vehicle_id")
    numeric_id = when(vehicle.rlike(r"^-?[1-9]\d*\z"), vehicle)
    columns = {
        "vehicle_id": coalesce(json.as_string(vehicle), numeric_id),
        "timestamp_text": json.as_string(token.pop("timestamp")),
    }
    for name, value in token.items():
        convert = json.as_number if name in schemas.MEASURES else json.as_boolean
        columns[name] = convert(value)
    return (
        opened.withColumn("tokens", coalesce(split("plain", ","), array("fields.*")))
        .withColumns(columns)
        .withColumn("timestamp", clock.parse_timestamp(col("timestamp_text")))
        .transform(with_finite_measures)
    )


def _parse_payload(messages: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Add the payload's ``plain`` listing, or else its ``text`` and the ``fields`` in that."""
    raw = col("payload").cast("string")
    text = col("text")
    parses = {
        "parsed": json.parse_object(text, names),
        "other_value": when(~text.startswith("{"), json.parse_value(text)),
    }
    return (
        messages.withColumn(
            "plain",
            json.extract_tokens_fast_path(raw, schemas.READING, names or _FIELDS),
        )
        .withColumn("text", when(isnull("plain"), try_validate_utf8(raw)))
        .withColumns(parses)
        .withColumn("fields", json.get_object_tokens(col("parsed")))
        .withColumn("oversize", json.parse_oversize(text, col("fields")))
        .withColumn(
            "fields",
            coalesce("fields", json.get_oversize_tokens(col("oversize"), names)),
        )
    )
