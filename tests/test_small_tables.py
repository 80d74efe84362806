"""Batch jobs over a small hand-built folder of tables, against plain-Python brute force.

The logs hold the awkward cases on purpose: a hole in a partition's offsets,
a partition that does not start at 0, records stored twice, NULL and
truncated payloads, a negative key, payloads that differ only in invalid
UTF-8 bytes, lost, duplicated, altered and misrouted deliveries.  All
payloads are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ferryline.plans import audit, routing, verify
from ferryline.sources.topics import LOG_SCHEMA
from tests.avro_codec import decode, encode, zigzag_varint

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _raw(id_: int, random: int, data: bytes) -> bytes:
    return zigzag_varint(id_) + zigzag_varint(random) + zigzag_varint(len(data)) + data


def _source_rows():
    rows = []
    sensor0 = [encode(i, r, f"reading-{i}") for i, r in enumerate([1, 2, 3, 1, 0, 7, -5, 2, 3, 1])]
    sensor0[8] = b"\x80\x80"  # truncated varint
    sensor0[9] = None
    for off, v in enumerate(sensor0):
        if off == 4:
            continue  # a hole at offset 4
        rows.append(("sensor_feed", 0, off, b"gw-1", v, T0 + dt.timedelta(seconds=off), 0))
    rows.append(rows[2])  # offset 2 stored twice
    # Partition 1 starts at offset 2; two payloads differ only in one invalid byte.
    for off, v in [(2, _raw(50, 1, b"\xff")), (3, _raw(50, 1, b"\xfe")), (4, encode(51, 2, "x"))]:
        rows.append(("sensor_feed", 1, off, None, v, T0 + dt.timedelta(seconds=20 + off), 0))
    for off, r in enumerate([4, 5, 6]):
        rows.append(("ledger_feed", 0, off, None, encode(100 + off, r, "lane"), T0 + dt.timedelta(seconds=40 + off), 1))
    return rows


def _target_rows(source):
    sent = {}
    for topic, part, off, _, v, ts, _ in source:
        d = decode(v) if topic == "sensor_feed" else None
        if d is not None and d[1] in (1, 2, 3):
            sent[(part, off)] = (f"random{d[1]}", v, ts)
    rows = []
    offs = Counter()

    def put(topic, v, ts):
        rows.append((topic, 0, offs[topic], None, v, ts, 1))
        offs[topic] += 1

    for (part, off), (topic, v, ts) in sorted(sent.items()):
        if (part, off) == (0, 3):
            continue  # lost
        if (part, off) == (0, 7):
            put("random3", v, ts)  # misrouted: a random2 message in random3
            continue
        if (part, off) == (1, 4):
            put(topic, v[:-1] + b"y", ts)  # altered in transit
            continue
        put(topic, v, ts)
        if (part, off) == (0, 1):
            put(topic, v, ts)  # delivered twice
    rows.append(rows[0])  # a stored copy in the target log
    put("random7", encode(9, 7, "stray"), T0)
    return rows


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("tables"))
    source = _source_rows()
    target = _target_rows(source)
    schema = pa.schema([
        ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("key", pa.binary()),
        ("value", pa.binary()), ("timestamp", pa.timestamp("us")), ("timestamp_type", pa.int32()),
    ])
    for name, rows in (("source_log", source), ("target_log", target)):
        cols = list(zip(*rows))
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                       os.path.join(d, f"{name}.parquet"))
    config = {
        "consumer_id": "router_main", "source_topic": "sensor_feed", "target_prefix": "random",
        "field_name": "random", "value_set": "1,2,3", "verify": True, "performance": False,
        "broker_url": None, "coordinator_url": None, "coordinator_root": None, "local": True,
    }
    types = {"verify": pa.bool_(), "performance": pa.bool_(), "local": pa.bool_()}
    cfg_schema = pa.schema([(k, types.get(k, pa.string())) for k in config])
    pq.write_table(pa.table({k: pa.array([v], type=cfg_schema.field(k).type) for k, v in config.items()}),
                   os.path.join(d, "route_config.parquet"))
    return d, source, target


def _bag(df):
    return Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect())


def _once(rows):
    return {(r[0], r[1], r[2]): r for r in rows}


def test_schema_matches_the_log_schema(tables):
    d, _, _ = tables
    assert [f.name for f in pq.read_schema(os.path.join(d, "source_log.parquet"))] == [f.name for f in LOG_SCHEMA.fields]


def test_route_job(spark, tables):
    d, source, _ = tables
    expected = Counter()
    for (topic, part, off), r in _once(source).items():
        dec = decode(r[4]) if topic == "sensor_feed" else None
        if dec is not None and str(dec[1]).isdigit():
            expected[(part, off, f"random{dec[1]}", r[4])] += 1
    assert _bag(routing.route_job(spark, d)) == expected


def test_verify_job(spark, tables):
    d, source, target = tables
    sent, received = Counter(), Counter()
    for (topic, _, _), r in _once(source).items():
        dec = decode(r[4]) if topic == "sensor_feed" else None
        if dec is not None and dec[1] in (1, 2, 3):
            sent[(f"random{dec[1]}", r[4])] += 1
    for (topic, _, _), r in _once(target).items():
        if topic in ("random1", "random2", "random3"):
            received[(topic, r[4])] += 1
    expected = {}
    for t in ("random1", "random2", "random3"):
        keys = {v for (tt, v) in sent | received if tt == t}
        s = sum(sent[(t, v)] for v in keys)
        rcv = sum(received[(t, v)] for v in keys)
        missing = sum(max(sent[(t, v)] - received[(t, v)], 0) for v in keys)
        unexpected = sum(max(received[(t, v)] - sent[(t, v)], 0) for v in keys)
        expected[t] = (s, rcv, missing, unexpected, missing == unexpected == 0)
    got = {r["topic"]: tuple(r)[1:] for r in verify.verify_job(spark, d).collect()}
    assert got == expected
    assert got["random1"][2:4] == (1, 0)  # one lost
    assert got["random2"][2:4] == (2, 2)  # one misrouted away, one altered, one delivered twice
    assert got["random3"][2:4] == (0, 1)  # the misrouted arrival


def test_misrouted_and_altered(spark, tables):
    d, _, _ = tables
    mis = verify.misrouted_messages(spark, d).collect()
    assert {(r["topic"], r["expected_topic"]) for r in mis} == {("random3", "random2")}
    altered = verify.altered_payloads(spark, d).collect()
    assert len(altered) == 1


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 20])
def test_offset_gaps(spark, tables, block):
    d, source, target = tables
    expected = Counter()
    for log, rows in (("source_log", source), ("target_log", target)):
        present = {}
        for topic, part, off, *_ in rows:
            present.setdefault((topic, part), set()).add(off)
        for (topic, part), offs in present.items():
            missing = [o for o in range(max(offs) + 1) if o not in offs]
            start = None
            for o in missing + [None]:
                if start is None:
                    start = prev = o
                elif o is not None and o == prev + 1:
                    prev = o
                else:
                    expected[(log, topic, part, start, prev)] += 1
                    start = prev = o
    expected.pop(next((k for k in expected if k[3] is None), None), None)
    assert _bag(audit.offset_gaps(spark, d, block=block)) == expected
    assert expected[("source_log", "sensor_feed", 0, 4, 4)] == 1
    assert expected[("source_log", "sensor_feed", 1, 0, 1)] == 1


def test_offset_gaps_tasks_follow_the_rows(spark, tables, monkeypatch):
    d, source, target = tables
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 1)
    plan = audit.offset_gaps(spark, d)._jdf.queryExecution().toString()
    assert f"{max(len(source) + len(target) + 1, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM" in plan


def test_repeated_records(spark, tables):
    d, source, target = tables
    expected = Counter()
    for log, rows in (("source_log", source), ("target_log", target)):
        c = Counter((r[0], r[1], r[2]) for r in rows)
        for k, n in c.items():
            if n > 1:
                expected[(log, *k, n, True)] += 1
    assert _bag(audit.repeated_records(spark, d)) == expected


def test_text_collisions(spark, tables):
    d, _, _ = tables
    rows = verify.text_collisions(spark, d).collect()
    assert [(r["topic"], r["payloads"], r["records"]) for r in rows] == [("sensor_feed", 2, 2)]
    assert bytes(rows[0]["smallest"]) == _raw(50, 1, b"\xfe")


def test_topic_catalog(spark, tables):
    d, source, _ = tables
    got = {(r["topic"], r["partition"]): r for r in audit.topic_catalog(spark, d).where("log = 'source_log'").collect()}
    recs = _once(source)
    for (topic, part), r in got.items():
        mine = [v for k, v in recs.items() if k[:2] == (topic, part)]
        assert r["records"] == len(mine)
        assert r["bytes"] == sum(len(v[4]) for v in mine if v[4] is not None)
        assert r["null_values"] == sum(v[4] is None for v in mine)


def test_delivery_latency(spark, tables):
    d, source, target = tables
    sent, got = {}, {}
    for (topic, part, off), r in _once(source).items():
        dec = decode(r[4]) if topic == "sensor_feed" else None
        if dec is not None and dec[1] in (1, 2, 3):
            sent.setdefault((f"random{dec[1]}", r[4]), []).append((r[5], part, off))
    for (topic, part, off), r in _once(target).items():
        if topic in ("random1", "random2", "random3"):
            got.setdefault((topic, r[4]), []).append((r[5], part, off))
    per_topic = {}
    for key in set(sent) | set(got):
        s, g = sorted(sent.get(key, [])), sorted(got.get(key, []))
        t = per_topic.setdefault(key[0], {"lat": [], "us": 0, "ur": 0})
        t["lat"] += [(b[0] - a[0]).total_seconds() * 1000 for a, b in zip(s, g)]
        t["us"] += max(len(s) - len(g), 0)
        t["ur"] += max(len(g) - len(s), 0)
    rows = {r["topic"]: r for r in verify.delivery_latency(spark, d).collect()}
    assert set(rows) == set(per_topic)
    for topic, t in per_topic.items():
        r, lat = rows[topic], sorted(t["lat"])
        assert (r["paired"], r["unpaired_sent"], r["unpaired_received"]) == (len(lat), t["us"], t["ur"])
        if lat:
            assert r["max_ms"] == pytest.approx(max(lat))
            assert r["mean_ms"] == pytest.approx(sum(lat) / len(lat))
            assert r["p50_ms"] in [pytest.approx(x) for x in lat]
            assert lat[0] <= r["p50_ms"] <= r["p95_ms"] <= r["p99_ms"] <= lat[-1]
    # Unpaired copies are exactly what copy-for-copy reconciliation reports.
    verdict = {r["topic"]: (r["missing"], r["unexpected"]) for r in verify.verify_job(spark, d).collect()}
    assert {k: (r["unpaired_sent"], r["unpaired_received"]) for k, r in rows.items()} == verdict


def test_pair_copies_pairs_in_time_order(spark):
    from pyspark.sql import functions as F

    from ferryline.operators import reconcile as V

    # Payload "a" sent three times and received twice, late copies first in offset order.
    rows = [("t", 1, 0, 0, b"a", 10), ("t", 1, 0, 1, b"a", 20), ("t", 1, 0, 2, b"a", 30),
            ("t", -1, 0, 0, b"a", 25), ("t", -1, 0, 1, b"a", 12), ("t", -1, 0, 2, b"b", 40)]
    df = spark.createDataFrame(rows, "topic string, w int, partition int, offset long, value binary, s long")
    df = df.withColumn("at", F.timestamp_seconds("s")).drop("s")
    pairs = V.pair_copies(df).collect()
    timed = sorted(r["latency_ms"] for r in pairs if r["latency_ms"] is not None)
    assert timed == [2000.0, 5000.0]  # 10 -> 12 and 20 -> 25
    assert sum(r["received_at"] is None for r in pairs) == 1  # the copy sent at 30
    assert sum(r["sent_at"] is None for r in pairs) == 1  # "b" was never sent


def test_copy_preservation(spark, tables):
    d, source, target = tables
    sent, got = {}, {}
    for (topic, part, off), r in _once(source).items():
        dec = decode(r[4]) if topic == "sensor_feed" else None
        if dec is not None and dec[1] in (1, 2, 3):
            sent.setdefault((f"random{dec[1]}", r[4]), []).append((r[5], part, off, r[3]))
    for (topic, part, off), r in _once(target).items():
        if topic in ("random1", "random2", "random3"):
            got.setdefault((topic, r[4]), []).append((r[5], part, off, r[3]))
    expected = {}
    for key in set(sent) | set(got):
        t = expected.setdefault(key[0], [0, 0, 0])
        for a, b in zip(sorted(sent.get(key, [])), sorted(got.get(key, []))):
            t[0] += 1
            t[1] += a[1] != b[1]
            t[2] += a[3] != b[3]
    got_rows = {r["topic"]: [r["paired"], r["partition_changed"], r["key_changed"]]
                for r in verify.copy_preservation(spark, d).collect()}
    assert got_rows == expected
    assert sum(v[1] for v in expected.values()) > 0 and sum(v[2] for v in expected.values()) > 0


def test_loss_by_hour(spark, tables):
    d, source, target = tables
    sent, got = {}, {}
    for (topic, part, off), r in _once(source).items():
        dec = decode(r[4]) if topic == "sensor_feed" else None
        if dec is not None and dec[1] in (1, 2, 3):
            sent.setdefault((f"random{dec[1]}", r[4]), []).append((r[5], part, off))
    for (topic, part, off), r in _once(target).items():
        if topic in ("random1", "random2", "random3"):
            got.setdefault((topic, r[4]), []).append((r[5], part, off))
    expected = Counter()
    for key in set(sent) | set(got):
        s, g = sorted(sent.get(key, [])), sorted(got.get(key, []))
        for i in range(max(len(s), len(g))):
            at = (s[i] if i < len(s) else g[i])[0].replace(minute=0, second=0, microsecond=0)
            expected[(key[0], at, "sent")] += i < len(s)
            expected[(key[0], at, "missing")] += i < len(s) and i >= len(g)
            expected[(key[0], at, "unexpected")] += i >= len(s)
    rows = spark_rows_by_hour(verify.loss_by_hour(spark, d))
    assert rows == {k: v for k, v in expected.items() if v or k[2] == "sent"}
    assert sum(v for k, v in expected.items() if k[2] == "missing") > 0


def spark_rows_by_hour(df):
    out = {}
    for r in df.collect():
        hour = r["hour"].replace(tzinfo=None) if r["hour"].tzinfo else r["hour"]
        for c in ("sent", "missing", "unexpected"):
            if r[c] or c == "sent":
                out[(r["topic"], hour, c)] = r[c]
    return out
