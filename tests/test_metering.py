"""Meter reports against a record-by-record simulation and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ferryline.operators import metering as M
from ferryline.plans import metering as P

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "probe_id long, consumer_id string, kind string, at timestamp, size int, src_topic string, src_partition int, src_offset long"


def _probes(spark, rows):
    """rows: (probe_id, kind, microseconds after EPOCH, size, message offset)."""
    data = [(pid, "job", kind, EPOCH + dt.timedelta(microseconds=us), size, "src", 0, off) for pid, kind, us, size, off in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_meter_example(spark):
    rows = [(0, "read", 0, None, 0), (1, "read", 100_000, None, 1), (2, "read", 200_000, None, 2),
            (3, "written", 50_000, 10, 0), (4, "written", 250_000, 11, 1), (5, "written", 300_000, 11, 2)]
    out = M.meter_replay(_probes(spark, rows)).orderBy("at").collect()
    assert [(r["written"], round(r["records_per_s"], 2), round(r["bytes_per_s"], 2)) for r in out] == [(1, 20.0, 200.0), (3, 10.0, 106.67)]
    report = M.throughput(_probes(spark, rows)).first()
    assert (report["messages"], report["bytes"], report["elapsed_us"]) == (3, 32, 300_000)


def test_session_boundary(spark):
    rows = [(0, "written", 0, 1, 0), (1, "written", 30_000_000, 1, 1), (2, "written", 60_000_001, 1, 2)]
    s = M.sessions(_probes(spark, rows)).groupBy("session_start").count().orderBy("session_start").collect()
    assert [r["count"] for r in s] == [2, 1]


def _simulate(pdf: pd.DataFrame, gap_us: int = 30_000_000):
    """Record-by-record meter with its idle reset, per the documented rules."""
    out = []
    pdf = pdf.assign(rank=(pdf["kind"] != "read").astype(int)).sort_values(["consumer_id", "at_us", "rank", "probe_id"])
    for cid, g in pdf.groupby("consumer_id", sort=False):
        start = last = None
        reads = writes = total = sized = 0
        for r in g.itertuples():
            if r.kind == "read":
                start = r.at_us if start is None else start
                reads += 1
                continue
            if last is not None and r.at_us - last > gap_us:
                start = None
                reads -= writes
                writes = total = sized = 0
            writes += 1
            last = r.at_us
            if not pd.isna(r.size):
                total += int(r.size)
                sized += 1
            if writes == reads and start is not None:
                el = (r.at_us - start) / 1e6
                rps = writes / el if el > 0 else None
                bps = total / sized * rps if rps is not None and sized else None
                out.append((cid, r.probe_id, writes, rps, bps))
    return out


def _sessions_brute(pdf: pd.DataFrame, gap_us: int = 30_000_000):
    w = pdf[pdf["kind"] == "written"].sort_values(["consumer_id", "at_us", "probe_id"])
    res = {}
    for cid, g in w.groupby("consumer_id"):
        prev = start = None
        for r in g.itertuples():
            if prev is None or r.at_us - prev > gap_us:
                start = r.at_us
            res[r.probe_id] = start
            prev = r.at_us
    return res


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def table_probes(request, spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    probes = P.probes(spark, d)
    pdf = probes.withColumn("at_us", F.unix_micros("at")).drop("at").toPandas()
    return d, probes, pdf


def test_replay_matches_simulation(spark, table_probes):
    _, probes, pdf = table_probes
    expected = _simulate(pdf)
    got = [(r["consumer_id"], r["probe_id"], r["written"], r["records_per_s"], r["bytes_per_s"]) for r in M.meter_replay(probes).collect()]
    got, expected = sorted(got, key=lambda x: x[1]), sorted(expected, key=lambda x: x[1])
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    for g, e in zip(got, expected):
        assert g[3:] == pytest.approx(e[3:])


def test_sessions_match_brute_force(spark, table_probes):
    _, probes, pdf = table_probes
    expected = _sessions_brute(pdf)
    got = {r["probe_id"]: r["session_us"] for r in M.sessions(probes).select("probe_id", "session_us").collect()}
    assert got == expected


def test_caught_up_points_match_brute_force(spark, table_probes):
    _, probes, pdf = table_probes
    pdf = pdf.assign(rank=(pdf["kind"] != "read").astype(int)).sort_values(["consumer_id", "at_us", "rank", "probe_id"])
    expected = set()
    for cid, g in pdf.groupby("consumer_id"):
        bal = written = 0
        for r in g.itertuples():
            if r.kind == "read":
                bal += 1
            else:
                bal -= 1
                written += 1
                if bal == 0:
                    expected.add((r.probe_id, written))
    got = {(r["probe_id"], r["written"]) for r in M.caught_up_points(probes).collect()}
    assert got == expected


def test_throughput_laws(spark, table_probes):
    d, probes, pdf = table_probes
    report = P.measure_job(spark, d)
    writes = pdf[pdf["kind"] == "written"]
    totals = report.agg(F.sum("messages"), F.sum("bytes")).first()
    assert totals[0] == len(writes)
    assert totals[1] == int(writes["size"].fillna(0).sum())
    for r in report.collect():
        if r["records_per_s"] is not None:
            assert r["elapsed_us"] > 0
            assert r["records_per_s"] == pytest.approx(r["messages"] / (r["elapsed_us"] / 1e6))


def test_probe_totals_mean_is_exact(spark, table_probes):
    d, _, pdf = table_probes
    for r in P.probe_totals(spark, d).collect():
        w = pdf[(pdf["consumer_id"] == r["consumer_id"]) & (pdf["kind"] == "written")]
        assert r["writes"] == len(w)
        assert r["mean_size"] == pytest.approx(w["size"].dropna().mean())
