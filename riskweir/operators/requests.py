"""Bulk processing of JSON scoring requests into validated features or predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    from_json,
    lit,
    posexplode_outer,
    regexp_replace,
    when,
)
from pyspark.sql.types import ArrayType

from riskweir import schemas
from riskweir.functions.features import (
    derived_features,
    feature_vector,
    placeholder_inputs,
)
from riskweir.functions.json_values import lenient_double, lenient_int, mark_nulls
from riskweir.functions.numbers import is_finite, round_score
from riskweir.functions.risk import blend_scores, is_anomaly
from riskweir.models.forests import RiskModel
from riskweir.operators.decoding import with_json_fields, with_json_values
from riskweir.operators.scoring import with_component_scores

# Defaults for inputs omitted from a request. A missing average defaults to the amount.
INPUT_DEFAULTS = {"amount": 0.0, "hour": 12, "day_of_week": 0, "tx_per_user_last_1h": 1}

_BATCH = schemas.struct(instances=ArrayType(schemas.STRING))
_NO_MODEL_ERROR = "no model is registered"


def _extract_single_instances(requests: DataFrame) -> DataFrame:
    body = col("body")
    return requests.filter(col("endpoint") == "single").select(
        "request_id",
        lit(0).alias("position"),
        when(~body.rlike(r"^\s*\{\s*\}"), body).alias("instance"),
    )


def _explode_batch_instances(requests: DataFrame) -> DataFrame:
    """Return one row per instance, or one row with a null position if a request has none."""
    # Array elements are parsed as text, so strings lose their quotes. Prepend a space to strings
    # that start with a brace to distinguish them from JSON objects.
    body = regexp_replace("body", r'"(?=\{|\\u007[bB])', '" ')
    batches = with_json_fields(
        requests.filter(col("endpoint") == "batch"), body, _BATCH
    )
    # An `instances` value of the wrong type fails the typed parse even if a later duplicate key
    # overrides it, so reparse those bodies.
    batches = batches.withColumnRenamed("fields", "typed")
    batches = with_json_values(batches, when(col("typed").isNull(), body), _BATCH.names)
    raw_json = col("fields.instances")
    reparsed = from_json(
        when(raw_json.startswith("["), raw_json), _BATCH["instances"].dataType
    )
    instances = posexplode_outer(coalesce("typed.instances", reparsed))
    exploded = batches.select("request_id", instances.alias("position", "instance"))
    instance = col("instance")
    return exploded.withColumn("instance", when(instance.startswith("{"), instance))


def _field_or_default(name: str, default: Column) -> Column:
    value = col(f"fields.{name}")
    convert = (
        lenient_int
        if schemas.MODEL_INPUT[name].dataType == schemas.INT
        else lenient_double
    )
    return when(value.isNotNull(), convert(value)).when(
        col("fields").isNotNull(), default
    )


def _validate_instances(instances: DataFrame) -> DataFrame:
    """Add the eight features and `error`. Rows with an error have a null or non-finite feature."""
    error = coalesce(
        when(col("fields").isNull(), "expected a JSON object of model inputs"),
        *(
            when(~is_finite(name), f"{name} is not a valid number")
            for name in schemas.FEATURES
        ),
    )
    return (
        with_json_values(
            instances, mark_nulls(col("instance")), schemas.MODEL_INPUT.names
        )
        .withColumns(
            {
                name: _field_or_default(name, lit(v))
                for name, v in INPUT_DEFAULTS.items()
            }
        )
        .withColumn(
            "avg_amount_last_24h",
            _field_or_default("avg_amount_last_24h", col("amount")),
        )
        .withColumns(derived_features())
        .select("request_id", "position", *schemas.FEATURES, error.alias("error"))
    )


def request_features(requests: DataFrame) -> DataFrame:
    """Return `valid` and the features (null if invalid) for each single or batch instance."""
    batch_instances = _explode_batch_instances(requests).filter(
        col("position").isNotNull()
    )
    is_valid = col("error").isNull()
    return _validate_instances(
        _extract_single_instances(requests).unionByName(batch_instances)
    ).select(
        "request_id",
        "position",
        is_valid.alias("valid"),
        *(when(is_valid, col(name)).alias(name) for name in schemas.FEATURES),
    )


def _score_instances(instances: DataFrame, model: RiskModel | None) -> DataFrame:
    scored = with_component_scores(
        _validate_instances(instances), model, feature_vector()
    )
    risk = blend_scores(col("rf_fraud_probability"), col("isolation_anomaly_score"))
    error = col("error") if model else coalesce("error", lit(_NO_MODEL_ERROR))
    return scored.withColumns({"risk_score": risk, "error": error})


def answer_single(requests: DataFrame, model: RiskModel | None) -> DataFrame:
    """Return each single request's risk score, anomaly flag and component scores, or an error."""
    return _score_instances(_extract_single_instances(requests), model).select(
        "request_id",
        "risk_score",
        is_anomaly(col("risk_score")).alias("is_anomaly"),
        round_score(col("rf_fraud_probability")).alias("rf_fraud_probability"),
        round_score(col("isolation_anomaly_score")).alias("isolation_anomaly_score"),
        "error",
    )


def answer_batch(requests: DataFrame, model: RiskModel | None) -> DataFrame:
    """Return the risk score and anomaly flag for each instance of each batch request.

    An invalid instance scores 0 with an error and does not affect the rest of the batch. A request
    with no instances yields one row at position -1 containing only an error.
    """
    is_instance = col("position").isNotNull()
    risk = when(is_instance, coalesce("risk_score", lit(0.0)))
    error = when(is_instance, col("error")).otherwise(
        "expected a non-empty instances array"
    )
    return _score_instances(_explode_batch_instances(requests), model).select(
        "request_id",
        coalesce("position", lit(-1)).alias("position"),
        risk.alias("risk_score"),
        is_anomaly(risk).alias("is_anomaly"),
        error.alias("error"),
    )


def with_request_body(events: DataFrame) -> DataFrame:
    """Keep events with a finite amount and a timestamp, adding a JSON `body` for remote scoring."""
    schema = schemas.MODEL_INPUT
    field_formats = [
        f'"{f.name}":{"%.2f" if f.dataType == schemas.DOUBLE else "%d"}' for f in schema
    ]
    values = placeholder_inputs()
    body = format_string(
        f"{{{','.join(field_formats)}}}", *(values[name] for name in schema.names)
    )
    valid_events = events.filter(is_finite("amount") & col("timestamp").isNotNull())
    return valid_events.withColumn("body", body)
