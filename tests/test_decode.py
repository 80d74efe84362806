"""The column-expression Avro decoder against golden payloads and a test-side encoder."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferryline.functions.avro import MESSAGE_SCHEMA, RecordSchema, decode_payload
from tests.avro_codec import encode

# Payloads produced by the Apache Avro Java library for record
# {id int, random int, data string}: (id, random, data, hex).
GOLDEN = [
    (1, 1, "a", "02020261"),
    (0, 2, "", "000400"),
    (63, 3, "abc", "7E0606616263"),
    (64, 1, "x", "8001020278"),
    (65, 1, "x", "8201020278"),
    (7, -1, "n", "0E01026E"),
    (8, 4, "o", "1008026F"),
    (9, 2, "é€", "12040AC3A9E282AC"),
    (2147483647, 3, "z", "FEFFFFFF0F06027A"),
    (-2147483648, 1, "z", "FFFFFFFF0F02027A"),
    (10, 300, "w", "14D8040277"),
    (11, 1, "a" * 64, "16028001" + "61" * 64),
]

# Irregular payloads: hex and the expected (ok, reason, trailing, data).
IRREGULAR = [
    ("", False, "varint", None, None),
    ("02", False, "varint", None, None),
    ("0202", False, "varint", None, None),
    ("02020A61", False, "short_string", None, None),
    ("020201", False, "negative_length", None, None),
    ("FFFFFFFFFF01020261", False, "varint", None, None),
    ("02020261FF", True, None, 1, "a"),
    ("020202FF", True, None, 0, "�"),
]


def _decode(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value binary")
    return {r["i"]: r for r in decode_payload(df).collect()}


def test_golden_payloads_decode(spark):
    rows = _decode(spark, [bytes.fromhex(h) for *_, h in GOLDEN])
    for i, (id_, random, data, _) in enumerate(GOLDEN):
        r = rows[i]
        assert r["ok"] and r["reason"] is None
        assert (r["id"], r["random"], r["data"], r["trailing"]) == (id_, random, data, 0)


def test_test_encoder_matches_golden_bytes():
    for id_, random, data, h in GOLDEN:
        assert encode(id_, random, data).hex().upper() == h


def test_irregular_payloads(spark):
    rows = _decode(spark, [bytes.fromhex(h) for h, *_ in IRREGULAR] + [None])
    for i, (_, ok, reason, trailing, data) in enumerate(IRREGULAR):
        r = rows[i]
        assert (r["ok"], r["reason"], r["trailing"], r["data"]) == (ok, reason, trailing, data)
    assert rows[len(IRREGULAR)]["reason"] == "null" and rows[len(IRREGULAR)]["ok"] is False


def test_fifth_byte_high_bits_are_dropped(spark):
    # 0x7F in the fifth byte carries bits beyond 32; they are dropped.
    rows = _decode(spark, [bytes.fromhex("FEFFFFFF7F0202") + b"a"])
    assert rows[0]["ok"] and rows[0]["id"] == 2147483647


ints = st.integers(min_value=-(2**31), max_value=2**31 - 1)
texts = st.text(max_size=300)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(ints, ints, texts), min_size=1, max_size=40))
def test_round_trip(spark, records):
    rows = _decode(spark, [encode(*r) for r in records])
    for i, (id_, random, data) in enumerate(records):
        r = rows[i]
        assert r["ok"], r
        assert (r["id"], r["random"], r["data"], r["trailing"]) == (id_, random, data, 0)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(max_size=24), min_size=1, max_size=40))
def test_arbitrary_bytes_never_fail_the_query(spark, payloads):
    rows = _decode(spark, payloads)
    for i, p in enumerate(payloads):
        r = rows[i]
        assert r["ok"] == (r["reason"] is None)
        if r["ok"]:
            assert 0 <= r["trailing"] <= len(p) - 3


def test_invalid_utf8_is_replaced_per_maximal_subpart(spark):
    raw = b"\xed\xa0\x80" + b"ok" + b"\xf0\x92\x80" + b"\xc3"
    payload = encode(1, 1, "")[:-1] + bytes([len(raw) * 2]) + raw
    rows = _decode(spark, [payload])
    assert rows[0]["data"] == raw.decode("utf-8", errors="replace")


def test_plan_keeps_the_fence_and_stays_small(spark):
    df = spark.createDataFrame([(bytes.fromhex("02020261"),)], "value binary")
    filtered = decode_payload(df).where(F.col("random") == 1)
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan
    assert len(plan) < 20000


def test_unsupported_schemas_are_rejected():
    with pytest.raises(ValueError):
        RecordSchema("x", (("a", "long"),))
    with pytest.raises(ValueError):
        MESSAGE_SCHEMA.field_type("randum")
