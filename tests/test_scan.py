"""The chunked ordered scan equals window functions, whatever the chunking and skew."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ferryline.operators.scan import Scan, ordered_scan


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None])
        rows.append((g, bytes([rnd.randint(0, 2)]), i, rnd.randint(-5, 5), rnd.randint(0, 10**6)))
    return spark.createDataFrame(rows, "g string, b binary, o long, v long, m long")


@pytest.mark.parametrize("chunks", [1, 2, 5, 13])
def test_matches_windows(skewed, chunks):
    got = ordered_scan(skewed, ["g", "b"], ["o"], [Scan("sum", "v", "s"), Scan("max", "m", "mx"), Scan("lag", "o", "prev")], chunks)
    w = Window.partitionBy("g", "b").orderBy("o")
    exp = skewed.select("*", F.sum("v").over(w).alias("s"), F.max("m").over(w).alias("mx"), F.lag("o").over(w).alias("prev"))
    assert got.count() == skewed.count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_hot_group_is_split_over_chunks(skewed):
    ranged = skewed.repartitionByRange(8, "g", "b", "o")
    sizes = ranged.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in sizes) < 0.5 * skewed.count()


def test_rejects_unknown_scan():
    with pytest.raises(ValueError):
        Scan("median", "v", "x")


@pytest.fixture(scope="module")
def timed(spark):
    # Times on a coarse grid so that gaps equal to the limit and ties both occur.
    rnd = random.Random(11)
    rows, t = [], {"hot": 0, "a": 0, "b": 0}
    for i in range(5000):
        g = "hot" if rnd.random() < 0.75 else rnd.choice(["a", "b"])
        t[g] += rnd.choice([0, 1, 2, 3, 3, 4, 9])
        rows.append((g, i, t[g]))
    return spark.createDataFrame(rows, "g string, id long, at long")


@pytest.mark.parametrize("chunks", [1, 3, 7, 16])
@pytest.mark.parametrize("gap", [0, 3])
def test_session_scan_matches_windows(timed, chunks, gap):
    got = ordered_scan(timed, ["g"], ["at", "id"], [Scan("session", "at", "start", gap=gap)], chunks)
    w = Window.partitionBy("g").orderBy("at", "id")
    prev = F.lag("at").over(w)
    opens = prev.isNull() | (F.col("at") - prev > gap)
    flagged = timed.withColumn("o", F.when(opens, F.col("at")))
    exp = flagged.select("g", "id", "at", F.max("o").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("start"))
    assert got.count() == timed.count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_session_scan_needs_a_gap():
    with pytest.raises(ValueError):
        Scan("session", "at", "start")
    with pytest.raises(ValueError):
        Scan("sum", "v", "s", gap=3)


def test_small_arrow_batches(spark, timed, skewed):
    """State also carries across Arrow batches inside a chunk, including group changes at a batch edge."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "37")
    try:
        test_session_scan_matches_windows(timed, 5, 3)
        test_matches_windows(skewed, 5)
    finally:
        spark.conf.set(key, old)


def test_times_survive_a_change_of_the_clock(spark):
    """In New York, 2025-11-02 01:30 local time occurs twice."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = [1762061400_000000 + i * 1800_000000 for i in range(6)]  # from 05:30 UTC
        rows = spark.createDataFrame([("a", i, m) for i, m in enumerate(micros)], "g string, o long, us long")
        got = ordered_scan(rows.withColumn("at", F.timestamp_micros("us")), ["g"], ["o"], [Scan("sum", "o", "s")], 3)
        assert got.where(F.unix_micros("at") != F.col("us")).count() == 0 and got.count() == 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_empty_input(spark):
    rows = spark.createDataFrame([], "g string, o long")
    assert ordered_scan(rows, ["g"], ["o"], [Scan("sum", "o", "s"), Scan("lag", "o", "p")], 3).count() == 0
