"""Tests for encoding, decoding and validating topic payloads. All payloads are synthetic."""

import json
import math
import random
import re
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweir import schemas
from riskweir.functions.numbers import is_finite
from riskweir.operators import decoding
from riskweir.operators.frames import create_local_df
from riskweir.operators.gaps import missing_ranges
from riskweir.plans import messages
from riskweir.sources.inputs import read_input
from riskweir.sources.topics import FolderTopic, KafkaTopic
from tests import awkward
from tests.support import (
    assert_same_rows,
    column,
    millis_to_datetime,
    message,
    collect_tuples,
)

_PUNCTUATION = ':"\\{}[], \n0-.en'


def _reject_json_constant(constant):
    raise ValueError(constant)


def _to_compact_json(value) -> str:
    def escape_unicode(match: re.Match) -> str:
        return json.dumps(match[0]).strip('"').upper().replace("U", "u")

    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return re.sub("[\U00010000-\U0010ffff]", escape_unicode, text)


def reference_decode(payload: str, schema) -> tuple:
    try:
        parsed = json.loads(payload, parse_constant=_reject_json_constant)
    except ValueError:
        parsed = None

    def cast_value(value, data_type):
        if data_type == schemas.STRING:
            return (
                value
                if value is None or isinstance(value, str)
                else _to_compact_json(value)
            )
        if data_type == schemas.DOUBLE:
            is_numeric = type(value) in (int, float) or value in (
                "NaN",
                "Infinity",
                "-Infinity",
            )
            return float(value) if is_numeric else None
        if data_type == schemas.LONG:
            return value if type(value) is int and -(2**63) <= value < 2**63 else None
        return value if type(value) is bool else None

    fields = parsed if isinstance(parsed, dict) else {}
    return tuple(cast_value(fields.get(field.name), field.dataType) for field in schema)


def assert_matches_reference_decoder(spark, payloads):
    schema = schemas.FRAUD_EVENT
    messages_df = create_local_df(
        spark, [message(*pair) for pair in enumerate(payloads)], schemas.MESSAGE
    )
    decoded_df = decoding.decode(messages_df, schema).select(
        decoding.payload_text(), *schema.names
    )
    assert_same_rows(
        decoded_df, [(text, *reference_decode(text, schema)) for text in payloads]
    )


_json_strings = st.text(_PUNCTUATION + "é\U0001f600", max_size=6)
_json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.sampled_from([1.5, "NaN", "7"])
    | _json_strings,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(_json_strings, children, max_size=2),
    max_leaves=4,
)
_json_objects = st.dictionaries(
    st.sampled_from(schemas.FRAUD_EVENT.names) | _json_strings, _json_values
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(_json_objects, min_size=15, max_size=15))
def test_decode_matches_reference_for_arbitrary_json(spark, documents):
    dump_options = (
        {},
        {"separators": (",", ":")},
        {"indent": "\t", "ensure_ascii": False},
    )
    assert_matches_reference_decoder(
        spark, [json.dumps(d, **options) for d in documents for options in dump_options]
    )


def test_decode_matches_reference_for_corrupted_payloads(spark):
    valid_payload = '{"user_id":"a:","x":{"amount":[1]},"amount": 25,"timestamp":17,"is_fraud":true}'
    corrupted_payloads = {
        valid_payload[:index] + replacement + valid_payload[index + n_dropped :]
        for index in range(len(valid_payload) + 1)
        for replacement in ("", *_PUNCTUATION)
        for n_dropped in (0, 1, len(valid_payload))
    }
    assert_matches_reference_decoder(spark, sorted(corrupted_payloads))


@pytest.mark.parametrize(
    "job, table",
    [
        (messages.publish_fraud_events, "fraud_events"),
        (messages.publish_payments, "payments"),
    ],
)
def test_published_messages_round_trip_as_single_line_json(
    spark, awkward_dir, job, table
):
    schema = read_input(spark, awkward_dir, table).schema
    published = collect_tuples(job(spark, awkward_dir))
    assert_same_rows([row[:-1] for row in published], awkward.INPUT_TABLES[table])
    for *row, value in published:
        assert repr(reference_decode(value, schema)) == repr(tuple(row))
        assert list(json.loads(value)) == [
            n for n, v in zip(schema.names, row) if v is not None
        ]
        assert "\n" not in value


def test_folder_topic_round_trips_published_messages(spark, tmp_path):
    events = [
        *awkward.INPUT_TABLES["fraud_events"],
        ('"\\\n\0', " ", 5e-324, -(2**63), False),
    ]
    events_df = create_local_df(spark, events, schemas.FRAUD_EVENT)
    topic = FolderTopic(str(tmp_path / "topic"))
    published_counts = [
        topic.publish(decoding.encode(events_df, events_df.schema)) for _ in range(2)
    ]

    assert published_counts == [len(events)] * 2
    assert len(set(column(topic.read(spark), "message_id"))) == sum(published_counts)
    decoded_df = decoding.decode(topic.read(spark), events_df.schema)
    assert_same_rows(decoded_df.select(events_df.columns), events * 2)


def test_kafka_stream_starts_at_latest_offset_and_batch_at_earliest(spark):
    # Mock a reader that returns one record with the schema of Spark's Kafka source.
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    reader = Mock()
    reader.load.return_value = spark.createDataFrame(
        [(None, b"{}", 3, 7, millis_to_datetime(5))], kafka_schema
    )
    session = Mock(read=reader, readStream=reader)
    topic = KafkaTopic("broker.invalid:9092", "events")

    for read, starting_offsets in (
        (topic.read_stream, "latest"),
        (topic.read, "earliest"),
    ):
        messages_df = read(session)
        options = reader.load.call_args.kwargs
        assert messages_df.schema.simpleString() == schemas.MESSAGE.simpleString()
        assert collect_tuples(messages_df) == [
            (3 * 2**40 + 7, 3, 7, millis_to_datetime(5), b"{}")
        ]
        assert (options["format"], options["subscribe"]) == ("kafka", "events")
        assert (options["startingOffsets"], options["failOnDataLoss"]) == (
            starting_offsets,
            "false",
        )


def test_validation_preserves_rejected_payloads(spark):
    records = [
        message(0, b"\xff\x00"),
        message(1, {"amount": 5}),
        message(2, {"amount": "NaN"}),
    ]
    validated_df = decoding.validate_fraud_messages(
        create_local_df(spark, records, schemas.MESSAGE)
    )
    validated_df = decoding.drop_valid_payloads(validated_df)
    assert_same_rows(
        decoding.filter_rejected(validated_df).select("payload", "reason", "amount"),
        [
            (b"\xff\x00", "malformed", None),
            (records[2][-1], "amount_not_finite", math.nan),
        ],
    )
    assert column(decoding.filter_accepted(validated_df), "message_id") == [1]


def test_accepted_and_quarantined_messages_are_both_stored(
    spark, warehouse, awkward_dir
):
    messages.quarantine_fraud_messages(spark, awkward_dir, warehouse)
    valid_df = messages.decode_fraud_messages(spark, awkward_dir).filter(
        is_finite("amount")
    )
    assert_same_rows(
        warehouse.table("accepted_events").read(), collect_tuples(valid_df)
    )
    rejected_df = read_input(spark, awkward_dir, "fraud_messages").join(
        valid_df, "message_id", "anti"
    )
    assert_same_rows(
        warehouse.table("quarantined_messages").read().drop("reason"),
        collect_tuples(rejected_df),
    )


def test_repair_prefers_exact_case_amount_field(spark):
    payloads = [
        '{"amount":"NaN","AMOUNT":5}',
        '{"amount":"2.5","AMOUNT":5}',
        '{"AMOUNT":5}',
    ]
    records = [
        message(message_id, payload) for message_id, payload in enumerate(payloads)
    ]
    validated_df = decoding.validate_fraud_messages(
        create_local_df(spark, records, schemas.MESSAGE)
    )
    repaired_df = decoding.repair_fraud_messages(decoding.filter_rejected(validated_df))
    assert_same_rows(repaired_df["message_id", "amount"], [(1, 2.5), (2, 5.0)])


def test_detects_gaps_across_block_boundaries(spark):
    rng = random.Random(2)
    boundaries = (
        0,
        64,
        128,
        2**22,
        2**23,
        5 * 2**22,
        2**43,
        3 * 2**43,
        -(2**43),
        2**62,
    )
    rows = [
        (group, boundary + delta)
        for group in range(12)
        for boundary in boundaries
        for delta in range(-3, 3)
        if rng.random() < (group + 1) / 12
    ]
    rows += [(12, seq) for seq in (*range(-200, 200), 2**63 - 1)]
    expected = [
        (group, low + 1, high - 1, high - low - 1)
        for (group, low), (next_group, high) in zip(sorted(rows), sorted(rows)[1:])
        if group == next_group and high - low > 1
    ]
    schema = schemas.struct(sender=schemas.INT, seq=schemas.LONG)
    sequence_df = create_local_df(spark, [*rows, *rows[:50], (0, None)], schema)
    assert_same_rows(missing_ranges(sequence_df, "seq", by=["sender"]), expected)
