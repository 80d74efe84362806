"""Traffic reports on small made-up logs, with ties and empty tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferryline.operators.metering import in_flight
from ferryline.plans import traffic
from ferryline.sources.tables import PROBE_SCHEMA
from ferryline.sources.topics import LOG_SCHEMA

SECOND = 1_000_000


def rows(df):
    times = [F.unix_seconds(f.name).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name) for f in df.schema]
    return sorted(map(tuple, df.select(*times).collect()))


def test_busiest_spans_start_at_any_record(spark):
    log = [("t", 0, 9), ("t", 50, 1), ("t", 70, 1), ("t", 109, 1), ("u", 0, None), ("u", 60, None), ("u", -30, None), ("u", -30, None)]
    frame = spark.createDataFrame([(t, s * SECOND, b) for t, s, b in log], "topic string, at_us long, size int")
    assert rows(traffic.busiest_spans(frame)) == [("t", 3, 50, 10, 0), ("u", 3, -30, 0, -30)]
    assert rows(traffic.busiest_spans(frame.where("false"))) == []


def test_silences_of_each_producer(spark, scratch):
    log = [("f", i, b"p", s) for i, s in enumerate([0, 1, 2, 9])] + [("f", 9, None, 20), ("f", 10, b"", 3), ("g", 0, b"p", 5), ("g", 1, b"p", 5)]
    frame = spark.createDataFrame(log + log[:2], "topic string, offset long, key binary, s long")
    columns = {"partition": F.lit(0), "value": F.lit(None).cast("binary"), "timestamp": F.timestamp_seconds("s"), "timestamp_type": F.lit(0)}
    frame.withColumns(columns).select(*LOG_SCHEMA.names).write.parquet(f"{scratch}/source_log.parquet")
    assert rows(traffic.producer_silences(spark, scratch)) == [
        ("f", b"", 1, None, None, None, 17 * SECOND), ("f", b"p", 4, SECOND, 7 * SECOND, 2, 11 * SECOND), ("g", b"p", 2, 0, 0, 5, 0)]


def test_messages_in_flight(spark):
    held = [(0, 1), (1, 5), (2, 3), (None, 4), (4, None), (9, 8)]
    probes = [("m", kind, at, 0, n) for n, span in enumerate(held) for kind, at in zip(("read", "written"), span) if at is not None]
    probes += [("m", "read", 3, 0, 1), ("m", "written", 4, 0, 1)]  # repeated reads and writes between the first and the last
    frame = spark.createDataFrame(probes, "consumer_id string, kind string, s long, src_partition int, src_offset long")
    frame = frame.withColumn("at", F.timestamp_seconds("s")).withColumn("src_topic", F.lit("f"))
    assert rows(in_flight(frame, cap=1)) == [("m", "f", 0, 3, SECOND, 4 * SECOND, 4 * SECOND, 2, 1, True)]
    assert rows(in_flight(spark.createDataFrame([], PROBE_SCHEMA))) == []
