"""Tests for JSON message decoding and encoding. The malformed and wrongly typed messages are synthetic."""

from __future__ import annotations

import json
import math
import random
import re
from datetime import datetime

from tests.compare import assert_rows_equal
from tests.support import make_df, messages, get_formatted_plan
from tickmere.operators.messages import decode, encode, inspect
from tickmere.trades import TRADE_COLUMNS, TRADE_TYPES

INVALID_JSON_OBJECTS = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'""',
    b'"{}"',
    b"[]",
    b"[{}]",
    b"{",
    b'{"price":1,}',
    b"{'price':1}",
    b"{price:1}",
    b'{"price":NaN}',
    b'{"price":01}',
    b"{} {}",
    b"{},{}",
    b"{}]}",
    b"{} x",
    b'{"symbol":"a\nb"}',
    b'{"symbol":"a\n, "price":1}',
    b'{"symbol":"\\x"}',
    b'{"other":[1,}',
    b'{"symbol":[1 2]}',
    b'{"symbol":[}}',
    b'{"symbol":01}',
    b'{"symbol":1,2:3}',
    b'{"symbol":1},"x":1',
    b'{"other":' + b"[" * 1100 + b"," + b"]" * 1100 + b"}",
    b'{"symbol":"\xff"}',
    "{}".encode("utf-16"),
    b"\xef\xbb\xbf{}",
]
DEEP = "[" * 1100 + "]" * 1100
LONG_NUMBER = "9" * 1200
VERBATIM_JSON_VALUES = [
    "12345678901234567890.1",
    "12345678901234567890.2",
    "1e2",
    "12e4567",
    "-0",
    "1.50",
    LONG_NUMBER,
    DEEP,
]
FIELD_CASES = [
    *(("trade_id", text, text) for text in VERBATIM_JSON_VALUES),
    ("trade_id", '{ "a \\"]": [1.0, "\\\\"] }', '{"a \\"]":[1.0,"\\\\"]}'),
    ("trade_id", '"a", "trade\\u005fid": 1.10', "1.10"),
    *(
        ("volume", f'7, "{name}": {text}', 7)
        for name in ("ignored", "price")
        for text in (DEEP, LONG_NUMBER)
    ),
    ("trade_id", '" a\\u00e9\\n"', " aé\n"),
    ("trade_id", "12", "12"),
    ("trade_id", "true", "true"),
    ("trade_id", '{"a":[1,null]}', '{"a":[1,null]}'),
    ("trade_id", '"a", "trade_id": "b"', "b"),
    ("trade_id", '"a", "trade_id": null', None),
    ("symbol", 'null, "Symbol": "X", "inner": {"symbol": "Y"}', None),
    ("price", "5.14390e+02", 514.39),
    ("price", '"-1E2"', -100.0),
    ("price", "123456789012345678901234567890", 1.2345678901234568e29),
    *(
        ("price", text, None)
        for text in [
            "1e999",
            '"NaN"',
            '"1d"',
            '" 1"',
            '"1\\n"',
            '"+1"',
            '"1."',
            '""',
            "[1]",
        ]
    ),
    ("volume", "-2147483648", -(2**31)),
    ("volume", '"7"', 7),
    *(
        ("volume", text, None)
        for text in ["2147483648", "1.0", "1e2", '"07"', '"1.0"', "true"]
    ),
    (
        "trade_time",
        '"2025-03-09T02:30:59.999999999"',
        datetime(2025, 3, 9, 2, 30, 59, 999000),
    ),
    (
        "trade_time",
        '"1969-12-31T23:59:59.5"',
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ),
    ("trade_time", '"0001-01-01T00:00:00"', datetime.min),
    ("trade_time", "1741012954189", None),
    *(
        ("trade_time", f'"{text}"', None)
        for text in [
            "2025-02-29T00:00:00",
            "2025-03-03T24:00:00",
            "2025-03-03T23:59:60",
            "0000-01-01T00:00:00",
        ]
        + [
            "2025-03-03 10:00:00",
            "2025-03-03T10:00:00Z",
            "2025-03-03T10:00:00.",
            "2025-03-03T10:00:00.0123456789",
        ]
    ),
]


def _decoded(spark, payloads):
    messages_df = messages(
        spark, ((0, offset, value) for offset, value in enumerate(payloads))
    )
    return decode(messages_df, TRADE_TYPES, keep=["log_offset"])


def test_decode_drops_payloads_that_are_not_a_single_json_object(spark):
    assert_rows_equal(
        _decoded(spark, [b" \r\n\t{ }\n", *INVALID_JSON_OBJECTS]),
        [(0, None, None, None, None, None)],
    )


def test_fields_are_parsed_according_to_their_type(spark):
    payloads = [f'{{"{name}": {text}}}'.encode() for name, text, _ in FIELD_CASES]
    expected = [
        (offset, *(value if column == name else None for column in TRADE_COLUMNS))
        for offset, (name, _, value) in enumerate(FIELD_CASES)
    ]
    assert_rows_equal(_decoded(spark, payloads), expected)


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def _decode_in_python(value: bytes) -> tuple | None:
    try:
        fields = json.loads(value.decode(), parse_constant=_reject_json_constant)
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    price = fields.get("price")
    volume = fields.get("volume")
    if isinstance(volume, str) and re.fullmatch(r"-?(0|[1-9][0-9]*)", volume):
        volume = int(volume)
    return (
        float(price) if type(price) in (int, float) and math.isfinite(price) else None,
        volume if type(volume) is int and -(2**31) <= volume < 2**31 else None,
    )


def test_decode_matches_python_parser_on_fuzzed_messages(spark):
    rng = random.Random(1)
    valid_payload = b'{"trade_id": "a\\"b", "legs": [{"x": "y"}, null], "price": 12.5, "volume": "300", "symbol": {}}'
    payloads = []
    for _ in range(4000):
        position = rng.randrange(len(valid_payload) + 1)
        replacement = bytes(rng.choices(b'{}[]",:\\ \n01e.-\xc3', k=rng.randrange(2)))
        payloads.append(
            valid_payload[:position]
            + replacement
            + valid_payload[position + rng.randrange(3) :]
        )
    expected = [
        (offset, *row)
        for offset, row in enumerate(map(_decode_in_python, payloads))
        if row
    ]
    assert 1000 < len(expected) < 3000
    assert_rows_equal(
        _decoded(spark, payloads).select("log_offset", "price", "volume"), expected
    )


def test_each_message_is_parsed_once(spark, sample_dir):
    decoded_df = decode(
        spark.read.parquet(f"{sample_dir}/trade_messages.parquet"), TRADE_TYPES
    )
    assert (
        get_formatted_plan(decoded_df.filter("price > 1 AND symbol = 'X'")).count(
            "from_json"
        )
        == 1
    )


def test_encode_produces_plain_json_that_round_trips(spark):
    rows = [
        ('"\\é\U0001f600\x00', "", 1e21, -1, datetime(2025, 3, 9, 2, 30, 0, 120000)),
        (None, None, float("nan"), None, datetime(1970, 1, 1)),
    ]
    schema = ", ".join(f"{name} {type_name}" for name, type_name in TRADE_TYPES.items())
    encoded_df = encode(
        make_df(spark, *rows, columns=schema), "trade_id", TRADE_COLUMNS
    )
    first, second = encoded_df.collect()
    assert bytes(first.msg_key).decode() == rows[0][0] and second.msg_key is None
    assert json.loads(first.msg_value)["trade_time"] == "2025-03-09T02:30:00.120000"
    assert json.loads(second.msg_value) == dict.fromkeys(TRADE_COLUMNS) | {
        "trade_time": "1970-01-01T00:00:00"
    }
    assert_rows_equal(
        decode(encoded_df, TRADE_TYPES), [rows[0], (None, None, None, None, rows[1][4])]
    )


def test_only_dropped_messages_retain_raw_payload_for_quarantine(spark):
    findings_df = inspect(
        messages(spark, [(0, 0, b"\xff"), (0, 1, {"trade_id": "a"})]),
        TRADE_TYPES,
        "trade_id",
    )
    actual_df = findings_df.select(
        "log_offset", "msg_value", "dropped", "null_price", "key_mismatch"
    )
    assert_rows_equal(
        actual_df, [(0, b"\xff", True, False, False), (1, None, False, True, True)]
    )
