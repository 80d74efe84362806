"""Streams over any source, across restarts, against batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferryline.operators import reconcile as V
from ferryline.streaming import changes, overdue, producers, relay, verify
from ferryline.streaming.common import run_to_end, write_routed


def bag(df):
    return sorted(map(str, df.collect()))


def test_relay_takes_any_stream_of_broker_records(spark, scratch):
    """A generated stream stands for a broker; its payloads are made up for the test."""
    def source():
        rows = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 50).option("numPartitions", 2).load()
        n = F.col("value")
        # id 0, random as a one-byte varint (odd bytes are negative), text "a"; every tenth payload is cut short.
        payload = F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(n % 7), 2, "0"), F.when(n % 10 == 9, F.lit("")).otherwise(F.lit("0261"))))
        return rows.select(F.lit("feed").alias("topic"), (n % 3).cast("int").alias("partition"), n.alias("offset"), F.lit(None).cast("binary").alias("key"),
                           payload.alias("value"), "timestamp", F.lit(0).alias("timestampType"))

    for _ in range(2):
        run_to_end(relay.start_relay(source(), relay.folder_sink(f"{scratch}/out"), relay.folder_sink(f"{scratch}/bad"), f"{scratch}/checkpoint", {"feed": "to_"}))
    out, bad = spark.read.parquet(f"{scratch}/out"), spark.read.parquet(f"{scratch}/bad")
    n = out.count() + bad.count()
    assert n >= 100 and n % 50 == 0
    good = [i for i in range(n) if i % 10 != 9 and i % 7 % 2 == 0]
    assert sorted((r["topic"], r["partition"]) for r in out.collect()) == sorted((f"to_{i % 7 // 2}", i % 3) for i in good)
    assert {r["offset"] for r in bad.collect()} == set(range(n)) - set(good)


@pytest.mark.parametrize("parity", [False, True])
def test_waiting_payloads_outlive_compaction_and_retries(spark, scratch, monkeypatch, parity):
    monkeypatch.setattr(verify, "COMPACT_EVERY", 2)
    # Made-up arrivals: topic, side, payload, in five batches.
    batches = [[("t", 1, b"a"), ("t", 1, b"b"), ("u", 1, None)], [("t", -1, b"a")], [("u", -1, None), ("t", 1, b"c"), ("t", 1, b"c")], [("t", -1, b"b"), ("t", -1, b"d")], [("u", 1, b"e")]]
    frames = [spark.createDataFrame(rows, "topic string, w int, value binary").withColumn("at", F.timestamp_seconds(F.lit(i))) for i, rows in enumerate(batches)]
    pending, board = f"{scratch}/pending", f"{scratch}/board"
    for i, frame in enumerate(frames):
        for _ in range(2):  # every batch runs again, as after a failure
            verify.apply_arrivals(spark, frame, i, pending, board, parity)
    arrivals = frames[0]
    for frame in frames[1:]:
        arrivals = arrivals.unionByName(frame)
    counts = V.payload_counts(arrivals)
    expected = (V.parity_unmatched if parity else V.multiset_unmatched)(counts).select("topic", "value")
    assert bag(verify.pending_table(spark, pending, parity).select("topic", "value")) == bag(expected)
    status = {r["topic"]: r["pending"] for r in verify.current_table(spark, board, verify.BOARD_STATE_SCHEMA).collect()}
    assert status == ({"t": 1, "u": 1} if parity else {"t": 3, "u": 1})


def test_overdue_alerts_follow_late_records(spark, scratch, monkeypatch):
    monkeypatch.setattr(changes, "COMPACT_EVERY", 2)
    board = overdue.OverdueBoard(spark, f"{scratch}/board", late_us=600_000_000)
    # Made-up copies: topic, side, offset, payload, minute; a row without a topic only tells the time.
    batches = [
        [("t", 1, 0, b"a", 0), ("t", 1, 1, b"a", 5), ("t", 1, 2, b"b", 0)],
        [("t", -1, 0, b"a", 12), ("t", -1, 0, b"a", 12)],  # delivers the first copy of a; b is overdue
        [(None, 1, 9, None, 16)],  # the second copy of a is overdue by now
        [("t", -1, 1, b"b", 3), ("t", -1, 2, b"a", 17)],  # b arrived in time, as its record shows late
    ]
    for i, rows in enumerate(batches):
        frame = spark.createDataFrame([(t, w, 0, o, v, m * 60) for t, w, o, v, m in rows], "topic string, w int, partition int, offset long, value binary, s long")
        for _ in range(2):  # every batch runs again, as after a failure
            board.apply(frame.select("topic", "w", "partition", "offset", "value", F.timestamp_seconds("s").alias("at")), i)
    alerts = spark.read.parquet(f"{scratch}/board/alerts")
    assert {(r["v"], r["change"], r["offset"]) for r in alerts.collect()} == {(1, "raised", 0), (1, "raised", 2), (2, "raised", 1), (3, "withdrawn", 2), (3, "closed", 1)}
    assert alerts.count() == 5
    minutes = board.overdue().select("offset", (F.unix_seconds("arrived_at") / 60).cast("int")).collect()
    assert sorted(map(tuple, minutes)) == [(0, 12), (1, 17)]


def test_newest_messages_do_not_depend_on_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(changes, "COMPACT_EVERY", 2)
    # Made-up messages: producer, partition, offset, second; ties go to the larger partition, then offset.
    rows = [(b"", 0, 1, 5), (b"p", 0, 7, 9), (b"p", 1, 2, 9), (b"p", 1, 3, 9), (b"p", 2, 9, 8), (b"", 0, 2, 4)]
    frames = [spark.createDataFrame([r], "producer binary, partition int, offset long, s long").select(
        F.lit("t").alias("topic"), "producer", "partition", "offset", F.timestamp_seconds("s").alias("timestamp"),
        F.lit(1).alias("id"), F.lit(2).alias("random"), F.lit("x").alias("data")) for r in rows]
    for name, order in (("forth", frames), ("back", frames[::-1])):
        table = producers.producer_table(spark, f"{scratch}/{name}")
        for i, frame in enumerate(order):
            for _ in range(2):
                table.append(frame, i)
        assert {(bytes(r["producer"]), r["partition"], r["offset"]) for r in table.read().collect()} == {(b"", 0, 1), (b"p", 1, 3)}


def test_routed_topics_have_few_files(spark, scratch):
    rows = spark.range(0, 400, 1, 8).select(F.col("id").alias("src_offset"), F.concat(F.lit("t"), F.col("id") % 3).alias("target_topic"))
    write_routed(rows, scratch, 0)
    written = spark.read.parquet(f"{scratch}/batch=0")
    assert bag(written.select(*rows.columns)) == bag(rows)
    assert len(written.inputFiles()) == 3
