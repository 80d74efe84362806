"""Jobs that write: committed outputs, restarts, strict routing and repair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferryline.operators import reconcile as V
from ferryline.plans import routing, runs, verify
from ferryline.sources.outputs import JobFolder


def bag(df):
    return sorted(map(str, df.collect()))


def files(spark, path: str) -> int:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).count()


def test_a_second_full_run_changes_nothing(spark, tiny, scratch):
    out = f"{scratch}/out"
    first = runs.full_run_job(spark, tiny, out)
    report, written = bag(first), files(spark, out)
    assert report and first.where("NOT verified").count() == 0 and first.where("verified").count() > 0
    assert bag(runs.full_run_job(spark, tiny, out)) == report and files(spark, out) == written
    routed = routing.config_route_job(spark, tiny).groupBy("consumer_id", F.col("target_topic").alias("topic")).agg(F.count("*").alias("messages"))
    assert bag(first.select("consumer_id", "topic", "messages")) == bag(routed)


def test_a_run_cut_off_before_its_commit_is_repeated(spark, tiny, scratch, monkeypatch):
    out = f"{scratch}/out"
    with monkeypatch.context() as broken:
        broken.setattr(JobFolder, "commit", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError, match="lost"):
            routing.route_job(spark, tiny, out)
    assert bag(routing.route_job(spark, tiny, out)) == bag(routing.routed_records(spark, tiny))
    assert bag(routing.route_job(spark, tiny, out)) == bag(routing.routed_records(spark, tiny))


def test_routed_and_refused_records_are_all_records(spark, tiny, scratch):
    for job, statuses in ((routing.route_job, {"malformed", "bad_key"}), (routing.route_closed_job, {"malformed", "dropped"})):
        out = f"{scratch}/{job.__name__}"
        routed = job(spark, tiny, out).count()
        refused = routing.refused_records(spark, out)
        assert routed + refused.count() == routing.topic_scan(spark, tiny).count()
        assert {r["status"] for r in refused.select("status").distinct().collect()} == statuses
        assert refused.where("status = 'malformed' AND reason IS NULL").count() == 0


def test_resuming_twice_adds_nothing(spark, tiny, scratch):
    assert routing.resume_route_job(spark, tiny, out_dir=f"{scratch}/out").count() > 0
    again = routing.resume_route_job(spark, tiny, out_dir=f"{scratch}/out")
    assert again.count() == 0 and again.columns == ["src_partition", "src_offset", "target_topic", "value"]


def test_strict_routing_stops_at_the_first_bad_record(spark, tiny, scratch):
    report = runs.route_strict_job(spark, tiny, f"{scratch}/out")
    stops = report.select(F.col("partition").alias("src_partition"), "stopped_at")
    expected = routing.routed_records(spark, tiny).join(stops, "src_partition").where("stopped_at IS NULL OR src_offset < stopped_at").drop("stopped_at")
    written = spark.read.parquet(f"{scratch}/out/targets").drop("run")
    assert bag(written.select(*expected.columns)) == bag(expected)
    first = report.where("stopped_at IS NOT NULL").orderBy("partition").first()
    with pytest.raises(runs.BadRecordError, match=f"sensor_feed-{first['partition']} offset {first['stopped_at']}: bad {first['reason']}"):
        runs.route_strict_job(spark, tiny, fail=True)


def test_repaired_topics_verify(spark, tiny, scratch):
    actions = runs.target_repair_job(spark, tiny, f"{scratch}/out")
    counts = {(r["action"], r["topic"]): r["count"] for r in actions.groupBy("action", "topic").count().collect()}
    for row in verify.verify_all_topics(spark, tiny).collect():
        assert (row["missing"], row["unexpected"]) == (counts.get(("resend", row["topic"]), 0), counts.get(("remove", row["topic"]), 0))
    assert spark.read.parquet(f"{scratch}/out/status").where("NOT verified").count() == 0
    # The repaired topics, as another received side, need no repair.
    sent = verify.all_topics_tagged(spark, tiny, ("timestamp",)).withColumnRenamed("timestamp", "at").where(F.col("w") == V.SENT)
    repaired = spark.read.parquet(f"{scratch}/out/repaired")
    assert runs.repairs(V.tag_sides(sent, repaired, ("at",))).count() == 0


def test_digests_stand_for_payloads(spark, tiny):
    payloads = verify.all_topics_tagged(spark, tiny)
    assert bag(verify.all_topics_tagged(spark, tiny, digests=True)) == bag(payloads.withColumn("value", V.payload_hash("value")))


def test_the_last_copies_are_chosen(spark):
    # Made up for the test: payload a was sent three times and received once, b the other way round.
    rows = [("t", w, 0, o, p, at) for w, o, p, at in [(1, 0, b"a", 5), (1, 1, b"a", 9), (1, 2, b"a", 9), (-1, 0, b"a", 1), (1, 3, b"b", 1), (-1, 1, b"b", 7), (-1, 2, b"b", 3), (-1, 3, None, 3)]]
    tagged = spark.createDataFrame(rows, "topic string, w int, partition int, offset long, value binary, s long").withColumn("at", F.timestamp_seconds("s"))
    found = {(r["action"], r["offset"]) for r in runs.repairs(tagged).collect()}
    assert found == {("resend", 1), ("resend", 2), ("remove", 1), ("remove", 3)}


def test_rebuilt_sources_grow_without_renumbering(spark, tiny, scratch):
    out, tables = f"{scratch}/out", f"{scratch}/tables"
    log = routing.target_log(spark, tiny)
    middle = log.agg(F.timestamp_micros(F.avg(F.unix_micros("timestamp")).cast("long"))).first()[0]
    log.where(F.col("timestamp") < middle).write.parquet(f"{tables}/target_log.parquet")
    first = runs.source_rebuild_job(spark, tables, out)
    before, written = bag(first), files(spark, out)
    assert bag(runs.source_rebuild_job(spark, tables, out)) == before and files(spark, out) == written
    log.where(F.col("timestamp") >= middle).write.mode("append").parquet(f"{tables}/target_log.parquet")
    after = runs.source_rebuild_job(spark, tables, out)
    assert set(before) < set(bag(after))
    ends = after.groupBy("topic", "partition").agg(F.count("*").alias("n"), F.countDistinct("offset").alias("d"), F.max("offset").alias("m"))
    assert ends.where("n <> d OR m <> n - 1").count() == 0
    # The routing job sends the rebuilt records back to the topics where they were found.
    runs.rebuilt_log(spark, out).write.parquet(f"{tables}/source_log.parquet")
    spark.read.parquet(f"{tiny}/route_config.parquet").write.parquet(f"{tables}/route_config.parquet")
    routed = routing.routed_records(spark, tables).select(F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"), F.col("target_topic").alias("routed_to"))
    same = after.where("topic = 'sensor_feed'").join(routed, ["partition", "offset"]).groupBy((F.col("routed_to") == F.col("target_topic")).alias("same")).count()
    counts = {r["same"]: r["count"] for r in same.collect()}
    assert counts[True] > 10 * counts.get(False, 0)
