"""Reconciliation on small hand-worked cases and on injected faults."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferryline.operators import reconcile as V


def _tagged(spark, sent, received, topic="t"):
    rows = [(topic, 1, 0, i, v.encode()) for i, v in enumerate(sent)]
    rows += [(topic, -1, 1, i, v.encode()) for i, v in enumerate(received)]
    return spark.createDataFrame(rows, "topic string, w int, partition int, offset long, value binary")


# (sent, received, missing, unexpected, parity unmatched)
CASES = [
    (["a", "b"], ["b", "a"], 0, 0, 0),
    (["a", "b"], ["a"], 1, 0, 1),
    (["a"], ["a", "a"], 0, 1, 1),
    (["a"], ["b"], 1, 1, 2),
    (["a", "a"], [], 2, 0, 0),
    (["a"], ["a", "a", "a"], 0, 2, 0),
]


@pytest.mark.parametrize("sent,received,missing,unexpected,unmatched", CASES)
def test_small_cases(spark, sent, received, missing, unexpected, unmatched):
    counts = V.payload_counts(_tagged(spark, sent, received))
    m = V.multiset_summary(counts).first()
    p = V.parity_summary(counts).first()
    assert (m["missing"], m["unexpected"], m["verified"]) == (missing, unexpected, missing == unexpected == 0)
    assert p["unmatched"] == unmatched
    assert V.parity_unmatched(counts).count() == len({v for v in sent + received if (sent + received).count(v) % 2})


def test_running_verdict_example(spark):
    # sent a, sent b, received a, received b, received b
    rows = [("t", 1, 0, 0, b"a", 1), ("t", 1, 0, 1, b"b", 2), ("t", -1, 1, 0, b"a", 3),
            ("t", -1, 1, 1, b"b", 4), ("t", -1, 1, 2, b"b", 5)]
    df = spark.createDataFrame(rows, "topic string, w int, partition int, offset long, value binary, s long")
    df = df.withColumn("at", F.timestamp_seconds("s")).drop("s")
    out = V.running_verdict(df).orderBy("at").collect()
    assert [r["pending"] for r in out] == [1, 2, 1, 0, 1]
    assert [r["verified"] for r in out] == [False, False, False, True, False]


def test_running_verdict_orders_sent_before_received_at_equal_times(spark):
    rows = [("t", -1, 1, 0, b"a"), ("t", 1, 0, 0, b"a")]
    df = spark.createDataFrame(rows, "topic string, w int, partition int, offset long, value binary")
    df = df.withColumn("at", F.timestamp_seconds(F.lit(10)))
    out = {r["side"]: r["pending"] for r in V.running_verdict(df).collect()}
    assert out == {"sent": 1, "received": 0}


def test_injected_faults(spark):
    """Lose, misroute and duplicate known messages of a clean delivery."""
    payloads = [f"m{i}".encode() for i in range(300)]
    sent = [("t1" if i % 3 else "t2", 1, 0, i, p) for i, p in enumerate(payloads)]
    received = []
    for topic, _, _, i, p in sent:
        if topic == "t1" and i % 97 == 0:
            continue  # lost
        if topic == "t1" and i % 101 == 0:
            received.append(("t2", -1, 1, i, p))  # misrouted
            continue
        received.append((topic, -1, 1, i, p))
        if topic == "t2" and i % 89 == 0:
            received += [(topic, -1, 1, 1000 + i, p), (topic, -1, 1, 2000 + i, p)]  # two extra copies
    df = spark.createDataFrame(sent + received, "topic string, w int, partition int, offset long, value binary")
    counts = V.payload_counts(df)
    got = {r["topic"]: (r["missing"], r["unexpected"]) for r in V.multiset_summary(counts).collect()}
    lost = sum(1 for t, _, _, i, _ in sent if t == "t1" and i % 97 == 0)
    moved = sum(1 for t, _, _, i, _ in sent if t == "t1" and i % 97 and i % 101 == 0)
    extra = sum(2 for t, _, _, i, _ in sent if t == "t2" and i % 89 == 0)
    assert got["t1"] == (lost + moved, 0)
    assert got["t2"] == (0, moved + extra)
    parity = {r["topic"]: r["unmatched"] for r in V.parity_summary(counts).collect()}
    assert parity["t2"] == moved  # the extra pairs cancel


def test_one_byte_changes_pairs_only_single_substitutions(spark):
    missing = spark.createDataFrame([("t", 0, 1, b"hello world"), ("t", 0, 2, b"abcdef")], "topic string, partition int, offset long, value binary")
    unexpected = spark.createDataFrame(
        [("t", 1, 7, b"hello_world"), ("t", 1, 8, b"abcxyz"), ("u", 1, 9, b"hello worle")],
        "topic string, partition int, offset long, value binary",
    )
    pairs = V.one_byte_changes(missing, unexpected).collect()
    assert len(pairs) == 1
    p = pairs[0]
    assert (p["sent_offset"], p["received_offset"], p["position"], p["sent_byte"], p["received_byte"]) == (1, 7, 6, "20", "5F")


def test_altered_copies_are_paired_one_to_one(spark):
    # Made-up payloads: two equal ones and a third are lost; each arrival differs in one byte from one or more of them.
    sent = spark.createDataFrame([("t", 0, 0, b"abcdefghij"), ("t", 0, 1, b"abcdefghij"), ("t", 0, 2, b"xbcdefghij"), ("t", 0, 3, b"a")], "topic string, partition int, offset long, value binary")
    got = spark.createDataFrame([("t", 0, 0, b"abcdefghiX"), ("t", 0, 1, b"ybcdefghij"), ("t", 0, 2, b"zbcdefghij"), ("t", 0, 3, b"b"), ("t", 0, 4, b"abXXefghij"), ("u", 0, 0, b"a"), ("t", 0, 5, b"")], sent.schema)
    pairs = V.one_byte_changes(sent, got)
    found = {(r["sent_offset"], r["received_offset"], r["position"]) for r in pairs.collect()}
    values = {r["offset"]: bytes(r["value"]) for r in sent.collect()}, {r["offset"]: bytes(r["value"]) for r in got.where("topic = 't'").collect()}
    differing = {(i, j): [k + 1 for k in range(len(a)) if a[k] != b[k]] for i, a in values[0].items() for j, b in values[1].items() if len(a) == len(b)}
    assert found == {(*ij, d[0]) for ij, d in differing.items() if len(d) == 1}
    sides = (["topic", "sent_offset"], ["topic", "received_offset"])
    single = V.pair_off(pairs, sides, ["sent_offset", "received_offset"])
    assert sorted((r["sent_offset"], r["received_offset"]) for r in single.collect()) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert V.pair_off(pairs.where("false"), sides, ["sent_offset", "received_offset"]).count() == 0
