"""Data quality audits for issues that fixed schemas and append-only tables silently accept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    json_object_keys,
    lit,
    map_keys,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from riskweir import schemas
from riskweir.functions.event_time import utc_date
from riskweir.operators.decoding import (
    JSON_MAP_TYPE,
    has_wrong_type,
    payload_text,
    with_json_fields,
    with_parsed_payload,
)

_OUTCOMES = ("ok", "missing", "null", "wrong_type", "unreadable")


def _with_field_names(messages: DataFrame) -> DataFrame:
    """Add `names`, the top-level field names of each parseable payload."""
    parsed = with_json_fields(messages, payload_text(), JSON_MAP_TYPE)
    return parsed.withColumn("names", map_keys("fields")).drop("fields")


def _field_outcome(name: str) -> Column:
    # Reparse the payload only when the value is null, to distinguish a missing key from a JSON null.
    has_key = array_contains(json_object_keys(payload_text()), name)
    return (
        when(col(name).isNotNull(), "ok")
        .when(~col("readable"), "unreadable")
        .when(has_wrong_type(name), "wrong_type")
        .when(has_key, "null")
        .otherwise("missing")
    )


def field_quality(messages: DataFrame, schema: StructType) -> DataFrame:
    """Count messages per schema field by outcome: ok, missing, null, wrong type or unreadable."""
    outcome_counts = (
        with_parsed_payload(messages, schema)
        .groupBy(*(_field_outcome(name).alias(name) for name in schema.names))
        .count()
    )

    def sum_outcomes(name: str) -> Column:
        count_exprs = (
            f"ifnull(sum(if({name} = '{o}', count, 0)), 0) AS n_{o}" for o in _OUTCOMES
        )
        return expr(f"struct('{name}' AS field, {', '.join(count_exprs)})")

    return outcome_counts.agg(
        array(*map(sum_outcomes, schema.names)).alias("all")
    ).select(inline("all"))


def unknown_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return top-level fields not in the schema, with message counts and first and last seen dates."""
    unknown_names = array_except("names", lit(schema.names))
    arrival_date = utc_date(unix_millis("arrived_at"))
    return (
        _with_field_names(messages)
        .withColumn("field", explode(unknown_names))
        .groupBy("field")
        .agg(
            count("*").alias("n_messages"),
            F.min(arrival_date).alias("first_seen"),
            F.max(arrival_date).alias("last_seen"),
        )
    )


def find_duplicate_transactions(events: DataFrame) -> DataFrame:
    """Return duplicate transactions with their row count, variant count and a label conflict flag."""
    variants = events.filter(col("transaction_id").isNotNull()).groupBy(
        schemas.FRAUD_EVENT.names
    )
    has_label_conflict = bool_or("is_fraud") & ~bool_and("is_fraud")
    return (
        variants.count()
        .groupBy("transaction_id")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_variants"),
            coalesce(has_label_conflict, lit(False)).alias("label_conflict"),
        )
        .filter(col("n_rows") > 1)
    )
