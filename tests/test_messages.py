"""Tests for the message wire format and topics. All malformed payloads are synthetic test data."""

import json
import math
import random

import pytest

from tests.support import (
    MICROS_PER_SECOND,
    START_EPOCH_SECONDS,
    create_messages_df,
    payload,
    table,
    create_ticks_df,
    collect_sorted_tuples,
)
from tickwright.sources.messages import (
    decode_ticks,
    encode_ticks,
    parse_messages,
    select_rejected_messages,
)
from tickwright.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    split_by_offset_range,
    open_topic,
    to_kafka_records,
)

VALID_PAYLOAD = b'{"stock": "A", "price": 2.5, "timestamp": 1}'

EXPECTED_REJECT_REASONS = {
    VALID_PAYLOAD: None,
    b' {"timestamp":0,\n"x":{"price":"no"},"price":25e-1,"stock":"\\u0041"}\n': None,
    b'{"stock": "A", "price": 2.5, "timestamp": 1, "x": NaN, "seal": 1}': None,
    None: "EMPTY",
    b"": "EMPTY",
    b" ": "MALFORMED",
    b"null": "MALFORMED",
    b"12": "MALFORMED",
    b'""': "MALFORMED",
    VALID_PAYLOAD[:-1]: "MALFORMED",
    VALID_PAYLOAD + b" x": "MALFORMED",
    VALID_PAYLOAD + VALID_PAYLOAD: "MALFORMED",
    VALID_PAYLOAD + b"," + VALID_PAYLOAD: "MALFORMED",
    VALID_PAYLOAD + b',{"seal":0}]': "MALFORMED",
    b"[" + VALID_PAYLOAD + b"]": "MALFORMED",
    VALID_PAYLOAD.replace(b'"', b"'"): "MALFORMED",
    VALID_PAYLOAD.replace(b"A", b"\xff"): "MALFORMED",
    VALID_PAYLOAD.replace(b"A", b"\t"): "MALFORMED",
    VALID_PAYLOAD.replace(b"2.5", b"02.5"): "MALFORMED",
    VALID_PAYLOAD.replace(b"2.5", b"+INF"): "MALFORMED",
    VALID_PAYLOAD.replace(b"2.5", b"+Infinity"): "MALFORMED",
    VALID_PAYLOAD.replace(b"1}", b'1, "x": -INF}'): "MALFORMED",
    b"{}": "BAD_STOCK",
    VALID_PAYLOAD.replace(b"stock", b"Stock"): "BAD_STOCK",
    VALID_PAYLOAD.replace(b'"A"', b'""'): "BAD_STOCK",
    VALID_PAYLOAD.replace(b'"A"', b"12"): "BAD_STOCK",
    VALID_PAYLOAD.replace(b'"A"', b'["A"]'): "BAD_STOCK",
    VALID_PAYLOAD.replace(b"2.5", b'"2.5"'): "BAD_PRICE",
    VALID_PAYLOAD.replace(b"2.5", b"true"): "BAD_PRICE",
    VALID_PAYLOAD.replace(b"2.5", b"NaN"): "BAD_PRICE",
    VALID_PAYLOAD.replace(b"2.5", b"-Infinity"): "BAD_PRICE",
    VALID_PAYLOAD.replace(b"2.5", b"1e999"): "BAD_PRICE",
    VALID_PAYLOAD.replace(b"1}", b"1e10}"): "BAD_TIME",
    VALID_PAYLOAD.replace(b"1}", b"-0.5}"): "BAD_TIME",
    VALID_PAYLOAD.replace(b"1}", b"null}"): "BAD_TIME",
}


def reference_parse_payload(body):
    """Parse a payload with Python's JSON parser and return (reject reason, stock, price).

    The reason is None for a valid payload; stock and price are None for a rejected one.
    """
    if not body:
        return "EMPTY", None, None
    try:
        message = json.loads(body.decode(), parse_int=float)
        stock, price, epoch_seconds = (
            message.get(name) for name in ("stock", "price", "timestamp")
        )
    except (ValueError, AttributeError):
        return "MALFORMED", None, None
    if not (isinstance(stock, str) and stock):
        return "BAD_STOCK", None, None
    if not (isinstance(price, float) and math.isfinite(price)):
        return "BAD_PRICE", None, None
    if not (isinstance(epoch_seconds, float) and 0 <= epoch_seconds < 1e10):
        return "BAD_TIME", None, None
    return None, stock, price


def test_rejected_messages_include_reason_and_original_payload(spark):
    parsed_df = parse_messages(create_messages_df(spark, EXPECTED_REJECT_REASONS))
    assert dict(
        collect_sorted_tuples(select_rejected_messages(parsed_df), "payload", "reason")
    ) == {body: reason for body, reason in EXPECTED_REJECT_REASONS.items() if reason}
    assert (
        collect_sorted_tuples(parsed_df.filter("reason IS NULL"), "stock", "price")
        == [("A", 2.5)] * 3
    )


def test_ignores_extra_fields_regardless_of_depth_or_string_content(spark):
    nested_json = b'[{"x":' * 100_000 + b"1" + b"}]" * 100_000
    extra_values = [
        nested_json,
        b"[" * 1200 + b"]" * 1200,
        b'["\\" +INF", 1e+2, Infinity]',
        b'"' + b"\\n" * 100_000 + b'"',
    ]
    bodies = [b'{"x":' + value + b"," + VALID_PAYLOAD[1:] for value in extra_values]
    bodies += [
        VALID_PAYLOAD.replace(b'"A"', nested_json),
        VALID_PAYLOAD.replace(b"2.5", nested_json),
        bodies[0].replace(b"}]", b"}", 1),
    ]
    bodies += [b'{"stock":' + b"[" * 1990]
    results = collect_sorted_tuples(
        parse_messages(create_messages_df(spark, bodies)), "msg_offset", "reason"
    )
    assert [reason for _, reason in results] == [None] * 4 + ["MALFORMED"] * 4


def test_parser_matches_reference_on_fuzzed_payloads(spark):
    rng = random.Random(3)
    seed_payloads = [
        payload("AB", -12.75, 0.5),
        b'{"x":[1,{"y":"\\n"}],"timestamp":1e3,"price":7,"stock":"\\"\xc3\x98"}',
    ]
    bodies = []
    for _ in range(20_000):
        body = bytearray(rng.choice(seed_payloads))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(body))
            body[pos : pos + rng.randint(0, 2)] = rng.choices(
                b'{}[]",:\\ \n.-+e01a\xff', k=rng.randint(0, 2)
            )
        bodies.append(bytes(body))
    valid_field_exprs = (
        "if(reason IS NULL, stock, NULL)",
        "if(reason IS NULL, price, NULL)",
    )
    results = collect_sorted_tuples(
        parse_messages(create_messages_df(spark, bodies)),
        "msg_offset",
        "reason",
        *valid_field_exprs,
    )
    assert [
        (body, row[1:])
        for body, row in zip(bodies, results, strict=True)
        if row[1:] != reference_parse_payload(body)
    ] == []


def test_ticks_round_trip_with_prices_rounded_to_two_decimals(spark, folder):
    stocks = [' "A", b ', "007", "Ø株\U0001f4c8", "a\\b\n"]
    ticks_df = create_ticks_df(
        spark,
        zip(
            stocks,
            (1.005, -2.675, 1e12, 0.004),
            (0.000001, 0.999999, 1, -START_EPOCH_SECONDS),
            strict=True,
        ),
    )
    topic = FolderTopic(folder)
    topic.publish(encode_ticks(ticks_df))
    decoded_df = decode_ticks(topic.retained(spark))
    preserved_columns = ("seq", "stock", "unix_micros(ts)")
    assert collect_sorted_tuples(
        decoded_df, *preserved_columns
    ) == collect_sorted_tuples(ticks_df, *preserved_columns)
    assert collect_sorted_tuples(decoded_df, "seq", "price") == [
        (0, 1.01),
        (1, -2.68),
        (2, 1e12),
        (3, 0),
    ]
    assert list(json.loads(topic.retained(spark).first().payload)) == [
        "stock",
        "price",
        "timestamp",
    ]


def test_open_topic_parses_uris():
    topic = open_topic("kafka://one:9092,two:9092/prices?maxOffsetsPerTrigger=500")
    assert topic.reader_options("latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "prices",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.writer_options()["topic"] == "prices"
    assert open_topic("kafka://") == KafkaTopic()
    assert open_topic("hdfs:///feed") == FolderTopic("hdfs:///feed")


def test_kafka_records_preserve_partition_and_offset(spark):
    rows = [
        (partition, offset, MICROS_PER_SECOND, VALID_PAYLOAD)
        for partition in (0, 1)
        for offset in (5, 6)
    ]
    records_df = table(
        spark, "partition int, offset bigint, timestamp timestamp, value binary", rows
    )
    ticks_df = decode_ticks(from_kafka_records(records_df))
    assert collect_sorted_tuples(ticks_df, "msg_partition", "seq") == [
        row[:2] for row in rows
    ]
    assert to_kafka_records(encode_ticks(ticks_df)).dtypes == [
        ("key", "string"),
        ("value", "binary"),
    ]


@pytest.mark.parametrize("count", [1, 3, 9])
def test_offset_ranges_cover_every_message_once_in_order(spark, count):
    batches = split_by_offset_range(
        create_messages_df(spark, [VALID_PAYLOAD] * 7, first_offset=-2), count
    )
    assert [
        offset
        for batch_df in batches
        for (offset,) in collect_sorted_tuples(batch_df, "msg_offset")
    ] == list(range(-2, 5))
