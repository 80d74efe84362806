"""Routing operators on small rows built here, including keys that skew, repeat or fail."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ferryline.functions.text import is_all_digits, is_legal_topic_name
from ferryline.operators import routing as R
from tests.avro_codec import encode


def _keyed(spark, keys):
    rows = [(i, k) for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, "offset long, route_key string").repartition(5)


def test_partition_by_key_keeps_equal_keys_together(spark):
    keys = ["1"] * 500 + ["2"] * 30 + [str(i) for i in range(100)] + [None] * 7
    out = R.partition_by_key(_keyed(spark, keys), 4).collect()
    tasks = defaultdict(set)
    for r in out:
        tasks[r["route_key"]].add(r["task"])
    assert all(len(t) == 1 for t in tasks.values())
    assert len(out) == len(keys)
    assert {r["task"] for r in out} <= set(range(4))


@pytest.mark.parametrize("n", [1, 3, 8])
def test_rebalance_is_even_whatever_the_skew(spark, n):
    keys = ["1"] * 900 + ["2"] * 3
    df = _keyed(spark, keys)
    out = R.rebalance(df, n)
    sizes = Counter(r["task"] for r in out.collect())
    assert sum(sizes.values()) == len(keys)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert len(sizes) == min(n, len(keys))
    parts = Counter(r["part"] for r in out.select(F.spark_partition_id().alias("part")).collect())
    assert sorted(parts.values()) == sorted(sizes.values())
    assert out.select("offset").distinct().count() == len(keys)


def test_clone_fanout_copies_every_row_to_each_branch(spark):
    df = _keyed(spark, ["1", "2", None])
    out = R.clone_fanout(df, 4).collect()
    assert Counter(r["branch"] for r in out) == {str(b): 3 for b in range(4)}
    with pytest.raises(ValueError):
        R.clone_fanout(df, 0)


def test_routing_classes_under_open_and_closed_routing(spark):
    payloads = [encode(1, 1, "a"), encode(2, 7, "b"), encode(3, -5, "c"), b"\x80", None, encode(4, 1, "d")]
    df = spark.createDataFrame(list(enumerate(payloads)), "offset long, value binary")
    closed = {r["offset"]: (r["status"], r["target_topic"]) for r in
              R.routing_classes(df, "random", "t", ["1", "2"], digit_check=True).collect()}
    assert closed == {
        0: (R.ROUTED, "t1"), 1: (R.DROPPED, None), 2: (R.BAD_KEY, None),
        3: (R.MALFORMED, None), 4: (R.MALFORMED, None), 5: (R.ROUTED, "t1"),
    }
    opened = {r["offset"]: (r["status"], r["target_topic"]) for r in
              R.routing_classes(df, "random", "t", None, digit_check=False).collect()}
    assert opened[1] == (R.ROUTED, "t7") and opened[2] == (R.ROUTED, "t-5")


def test_digit_check_is_whole_string(spark):
    cases = {"123": True, "0": True, "-1": False, "": False, "12\n": False, "1 2": False, "١٢": False, None: False}
    df = spark.createDataFrame([(k,) for k in cases], "k string")
    got = {r["k"]: r["ok"] for r in df.select("k", is_all_digits(F.col("k")).alias("ok")).collect()}
    assert got == cases


def test_legal_topic_names(spark):
    cases = {"random1": True, "lane_-5": True, "a.b-c_d": True, ".": False, "..": False, "": False,
             "a" * 249: True, "a" * 250: False, "txt_ok ": False, "txt_é": False, "x/y": False}
    df = spark.createDataFrame([(k,) for k in cases], "k string")
    got = {r["k"]: r["ok"] for r in df.select("k", is_legal_topic_name(F.col("k")).alias("ok")).collect()}
    assert got == cases


def test_declared_values_are_text_and_deduplicated():
    assert R.normalize_values(["1", "2", "1"]) == ("1", "2")
    assert R.normalize_values(None) is None
    with pytest.raises(ValueError):
        R.normalize_values([])
