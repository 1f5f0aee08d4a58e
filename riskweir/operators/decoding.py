"""Convert between topic payloads and typed columns. Malformed payloads never fail a job."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    length,
    lit,
    lower,
    map_entries,
    struct,
    to_json,
    try_element_at,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from riskweir import schemas
from riskweir.functions import json_values
from riskweir.functions.numbers import double_from_text, is_finite
from riskweir.operators.frames import with_pushdown_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_PARSERS_BY_TYPE = {
    schemas.STRING: json_values.any_text,
    schemas.DOUBLE: json_values.strict_amount,
    schemas.LONG: json_values.strict_long,
    schemas.BOOLEAN: json_values.strict_boolean,
}

# Schema that accepts every field of a JSON object, regardless of name or type.
JSON_MAP_TYPE = MapType(schemas.STRING, schemas.STRING)

# Random field name, so that a crafted payload cannot forge the end of its JSON envelope.
_END_SENTINEL = f"s{secrets.token_hex(6)}"


def with_json_fields(
    df: DataFrame, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse `text` into `fields`, which is null unless it is one valid JSON object matching `schema`.

    Spark's parser ignores anything after the first value. Wrapping the text as the first of exactly
    two array elements turns trailing content into a parse error.
    """
    if isinstance(schema, StructType):
        schema = schemas.struct(schema, **{_END_SENTINEL: schemas.STRING})
    envelope_schema = schemas.struct(
        **{_END_SENTINEL: ArrayType(schema)}, fault=schemas.STRING
    )
    wrapped = concat(
        lit(f'{{"{_END_SENTINEL}":['), text, lit(f',{{"{_END_SENTINEL}":""}}]}}')
    )
    items = f"fields.{_END_SENTINEL}"
    is_valid = f"fields.fault IS NULL AND size({items}) = 2 AND get({items}, 1)['{_END_SENTINEL}'] = ''"
    parsed = df.withColumn(
        "fields", from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn("fields", expr(f"if({is_valid}, get({items}, 0), NULL)"))


def with_json_values(df: DataFrame, text: Column, field_names: list[str]) -> DataFrame:
    """Extract the named JSON fields into `fields`, in the format the `json_values` parsers expect."""
    schema = schemas.struct(**dict.fromkeys(field_names, schemas.STRING))
    return with_json_fields(df, json_values.mark_strings(text), schema)


def payload_text() -> Column:
    """Return the `payload` bytes as a string, or null if they are not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def with_parsed_payload(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse the payload and add the schema's columns, `readable` and `fields`.

    Most payloads parse directly into the declared types. Only those that fail are parsed again,
    into `fields`, which preserves each value's original JSON type.
    """
    parsed = with_json_fields(messages, payload_text(), schema).withColumnRenamed(
        "fields", "typed"
    )
    parsed = with_json_values(
        parsed, when(col("typed").isNull(), payload_text()), schema.names
    )
    columns = {"readable": expr("typed IS NOT NULL OR fields IS NOT NULL")}
    for field in schema:
        fallback = _PARSERS_BY_TYPE[field.dataType](col(f"fields.{field.name}"))
        columns[field.name] = coalesce(f"typed.{field.name}", fallback)
    return parsed.withColumns(columns).drop("typed")


def has_wrong_type(name: str) -> Column:
    """Return whether the field's value in a parsed payload does not match its declared type."""
    return expr(f"{name} IS NULL AND fields.{name} IS NOT NULL")


def decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode each message's payload and add the schema's columns.

    A missing or mistyped field becomes null without affecting the others; a malformed payload
    makes all fields null. Names are case-sensitive, and duplicate keys use the last value.
    """
    return with_pushdown_barrier(
        with_parsed_payload(messages, schema).drop("readable", "fields"), *schema.names
    )


def validate_fraud_messages(messages: DataFrame) -> DataFrame:
    """Decode fraud messages and add a rejection `reason`, which is null for scorable messages."""
    schema = schemas.FRAUD_EVENT
    reason = (
        when(is_finite("amount"), None)
        .when(coalesce(length("payload"), lit(0)) == 0, "empty")
        .when(~col("readable"), "malformed")
        .when(col("amount").isNotNull(), "amount_not_finite")
        .when(has_wrong_type("amount"), "amount_type")
        .otherwise("amount_missing")
    )
    validated = with_parsed_payload(messages, schema).withColumn("reason", reason)
    return with_pushdown_barrier(
        validated.drop("readable", "fields"), *schema.names, "reason"
    )


def drop_valid_payloads(validated: DataFrame) -> DataFrame:
    """Null out `payload` on valid rows before caching, as only the quarantine needs the raw bytes."""
    return validated.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without `reason` and `payload`."""
    return validated.filter(col("reason").isNull()).drop("reason", "payload")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation and should be quarantined."""
    return validated.filter(col("reason").isNotNull())


def encode(df: DataFrame, schema: StructType) -> DataFrame:
    """Serialize the schema's columns into `value` as single-line JSON that round-trips via `decode`."""
    return df.withColumn("value", to_json(struct(*schema.names)))


def repair_fraud_messages(quarantined: DataFrame) -> DataFrame:
    """Re-parse quarantined messages leniently and return those with a finite amount.

    Lenient parsing accepts amounts sent as decimal strings and falls back to a case-insensitive
    match for missing fields. Only `amount_missing` and `amount_type` rejections are repairable.
    """
    schema = schemas.FRAUD_EVENT

    def get_field_value(name: str) -> Column:
        matches = F.filter(
            map_entries("fields"), lambda entry: lower(entry["key"]) == name
        )
        exact_matches = F.filter(matches, lambda entry: entry["key"] == name)
        return try_element_at(concat(matches, exact_matches), lit(-1))["value"]

    columns = {
        field.name: _PARSERS_BY_TYPE[field.dataType](get_field_value(field.name))
        for field in schema
    }
    columns["amount"] = double_from_text(get_field_value("amount"))
    repairable = quarantined.filter(col("reason").isin("amount_missing", "amount_type"))
    parsed = with_json_fields(
        repairable, json_values.mark_strings(payload_text()), JSON_MAP_TYPE
    )
    return with_pushdown_barrier(
        parsed.withColumns(columns).drop("fields"), *schema.names
    ).dropna(subset="amount")
