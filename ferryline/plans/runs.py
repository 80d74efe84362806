"""Jobs that run a router from end to end, stop it at a bad record, mend what it left behind, or rebuild its sources."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferryline.functions.avro import decode_payload
from ferryline.operators import reconcile as V
from ferryline.operators import routing as R
from ferryline.operators.joins import join_small
from ferryline.operators.scan import Scan, materialize, ordered_scan
from ferryline.plans.routing import config_validation, main_spec, source_log, target_log, valid_configs, with_config_keys
from ferryline.plans.sql_decode import SENSOR_DECODED_SQL
from ferryline.plans.verify import ALL_SIDES_SQL, OPEN_PREFIXES, all_topics_tagged
from ferryline.sources.outputs import JobFolder
from ferryline.sources.topics import LOG_SCHEMA, RECORD_ID, records_once, scan_topic

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("consumer_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)


class BadRecordError(ValueError):
    """A strict routing job met records that it cannot route."""


# ---------------------------------------------------------------- every configuration, end to end

def run_configurations(spark: SparkSession, tables_dir: str, folder: JobFolder) -> bool:
    """Route all new records under every valid configuration, write them and commit the positions.

    One pass writes ``targets``: routed payloads, and for each reading configuration the
    undecodable ones with their reason.  ``invalid`` has the other configurations and
    ``speed`` the records and bytes per second of those that ask for it.  Returns whether
    anything was new.
    """
    configs = valid_configs(spark, tables_dir)
    log = source_log(spark, tables_dir)
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    reads = configs.select("consumer_id", F.col("source_topic").alias("topic")).join(ends, "topic")
    spans = reads.join(folder.positions(), ["consumer_id", "topic", "partition"], "left").select(
        "consumer_id", "topic", "partition", F.coalesce("position", F.lit(0).cast("long")).alias("start"), "end")
    spans = materialize(spans.where("start < end"))
    if spans.isEmpty():
        return False

    started = time.monotonic()
    widest = spans.groupBy("topic", "partition").agg(F.min("start").alias("from"), F.max("end").alias("to"))
    new = join_small(log.select("topic", "partition", "offset", "value"), widest, ["topic", "partition"]).where("offset >= from AND offset < to")
    decoded = decode_payload(records_once(new, ["value"]))
    routed = with_config_keys(decoded.where("ok"), configs).select("consumer_id", "topic", "partition", "offset", "value", "target_topic", F.lit(None).cast("string").alias("reason"))
    readers = configs.select("consumer_id", F.col("source_topic").alias("topic"))
    refused = join_small(decoded.where(~F.col("ok")), readers, ["topic"]).select(
        "consumer_id", "topic", "partition", "offset", "value", F.lit(None).cast("string").alias("target_topic"), "reason")
    both = join_small(routed.unionByName(refused), spans, ["consumer_id", "topic", "partition"]).where("offset >= start AND offset < end")
    written = folder.write("targets", both.select(
        "consumer_id", F.when(F.col("reason").isNull(), R.ROUTED).otherwise(R.MALFORMED).alias("status"), F.col("target_topic").alias("topic"),
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "value", "reason"), ("consumer_id", "status"))
    seconds = time.monotonic() - started

    folder.write("invalid", config_validation(spark, tables_dir).where(~F.col("valid")).select("consumer_id", "reason"))
    measured = written.where(F.col("status") == R.ROUTED).join(F.broadcast(configs.where("performance").select("consumer_id")), "consumer_id")
    totals = measured.groupBy("consumer_id").agg(F.count("*").alias("records"), F.sum(F.octet_length("value")).alias("bytes"))
    folder.write("speed", totals.select("*", F.lit(seconds).alias("seconds"), (F.col("records") / seconds).alias("records_per_s"), (F.col("bytes") / seconds).alias("bytes_per_s")))
    folder.commit(spans.select("consumer_id", "topic", "partition", F.col("end").alias("position")))
    return True


def full_run_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route under every valid configuration, read the targets back, and verify them where asked.

    One row per configuration and target topic: ``messages``, ``bytes`` and ``verified``,
    which is null where verification is off or routing is open.  Sent payloads are taken from the
    source log anew, up to the committed positions, and compared copy for copy.
    """
    folder = JobFolder(spark, "full_run_job", out_dir)
    run_configurations(spark, tables_dir, folder)
    targets = folder.committed("targets", TARGET_SCHEMA).where(F.col("status") == R.ROUTED)
    topics = targets.groupBy("consumer_id", "topic").agg(F.count("*").alias("messages"), F.sum(F.octet_length("value")).cast("bigint").alias("bytes"))

    checked = valid_configs(spark, tables_dir).where(F.col("verify") & F.col("declared_values").isNotNull())
    log = records_once(source_log(spark, tables_dir), ["value"])
    sent = with_config_keys(decode_payload(log).where("ok"), checked)
    done = folder.positions()
    sent = join_small(sent, done, ["consumer_id", "topic", "partition"]).where("offset < position")
    sent = sent.select("consumer_id", F.col("target_topic").alias("topic"), "partition", "offset", V.payload_hash("value").alias("value"))
    received = join_small(targets, checked.select("consumer_id"), ["consumer_id"]).select(
        "consumer_id", "topic", F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"), V.payload_hash("value").alias("value"))
    keys = ("consumer_id", "topic")
    verdicts = V.multiset_summary(V.payload_counts(V.tag_sides(sent, received, ("consumer_id",)), keys), keys).select(*keys, "verified")
    return topics.join(verdicts, list(keys), "full").select(
        *keys, F.coalesce("messages", F.lit(0).cast("long")).alias("messages"), F.coalesce("bytes", F.lit(0).cast("long")).alias("bytes"), "verified")


# ---------------------------------------------------------------- strict routing

def route_strict_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, fail: bool = False) -> DataFrame:
    """Route each partition of the main source up to its first bad record, and report where it stopped.

    Writes the payloads before the bad record under their target topics, and nothing at or behind it.
    The report is written too; with ``fail`` the job then raises an error that names the bad records.
    """
    spec = main_spec(spark, tables_dir).as_open()
    log = scan_topic(source_log(spark, tables_dir), spec.source_topic, ["value"]).select("partition", "offset", "value")
    classes = R.routing_classes(log, spec.field, spec.prefix, None, digit_check=True)
    bad = F.when(F.col("status") == R.MALFORMED, "payload").when(F.col("status") == R.BAD_KEY, "key")
    judged = classes.select("partition", "offset", bad.alias("bad"))
    stops = judged.groupBy("partition").agg(F.min(F.when(F.col("bad").isNotNull(), F.col("offset"))).alias("stopped_at"))
    stops = materialize(stops)
    folder = JobFolder(spark, "route_strict_job", out_dir)
    before = join_small(classes, stops, ["partition"]).where(F.col("stopped_at").isNull() | (F.col("offset") < F.col("stopped_at")))
    targets = folder.write("targets", before.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "target_topic", "value"))

    counts = targets.groupBy(F.col("src_partition").alias("partition")).agg(F.count("*").alias("routed"))
    reasons = join_small(judged, stops, ["partition"]).where(F.col("offset") == F.col("stopped_at")).select("partition", F.col("bad").alias("reason"))
    report = stops.join(counts, "partition", "left").join(reasons, "partition", "left").select(
        "partition", F.coalesce("routed", F.lit(0).cast("long")).alias("routed"), "stopped_at", "reason")
    report = folder.write("report", report)
    if fail and (stopped := report.where("stopped_at IS NOT NULL").orderBy("partition").collect()):
        raise BadRecordError("; ".join(f"{spec.source_topic}-{r['partition']} offset {r['stopped_at']}: bad {r['reason']}" for r in stopped))
    return report


# ---------------------------------------------------------------- repair

def repairs(tagged: DataFrame) -> DataFrame:
    """The records to resend (missing copies) and to remove (surplus ones), so that both sides agree."""
    return V.unmatched_records(tagged).select(
        F.when(F.col("w") == V.SENT, "resend").otherwise("remove").alias("action"), "topic", "partition", "offset", "value", "at")


def target_repair_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resend missing copies and remove surplus ones, and write the repaired target topics.

    ``repaired`` holds the target records that stay and the resent ones, ``status`` the
    reconciliation of the repaired topics with their sources.
    """
    folder = JobFolder(spark, "target_repair_job", out_dir)
    tagged = all_topics_tagged(spark, tables_dir, ("timestamp",)).withColumnRenamed("timestamp", "at")
    actions = folder.write("actions", repairs(tagged))
    received = target_log(spark, tables_dir).withColumnRenamed("timestamp", "at").dropDuplicates([*RECORD_ID])  # lies as the next join needs it
    removed = actions.where("action = 'remove'").select("topic", "partition", "offset")
    kept = received.join(removed, ["topic", "partition", "offset"], "left_anti").select("topic", "partition", "offset", "value", "at", F.lit(False).alias("resent"))
    again = actions.where("action = 'resend'").select("topic", "partition", "offset", "value", "at", F.lit(True).alias("resent"))
    repaired = folder.write("repaired", kept.unionByName(again))
    sent = all_topics_tagged(spark, tables_dir, digests=True).where(F.col("w") == V.SENT)
    after = V.tag_sides(sent, repaired.withColumn("value", V.payload_hash("value")))
    folder.write("status", V.multiset_summary(V.payload_counts(after)))
    return actions.drop("at")


# ---------------------------------------------------------------- rebuilding lost sources

REBUILT_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("target_topic", T.StringType()), T.StructField("target_offset", T.LongType())])
REBUILDER = "source_rebuild"


def _source_of(topic: str) -> Column:
    """The source topic whose router prefix a target topic has, or NULL."""
    return F.coalesce(*[F.when(F.col(topic).startswith(prefix), source) for source, prefix in OPEN_PREFIXES.items()])


def rebuild_sources(found: DataFrame, ends: DataFrame) -> DataFrame:
    """Number the records of target topics as logs of the source topics that they came from.

    A partition's records are ordered by time, target topic and target offset, and numbered from
    its ``position`` in ``ends`` (``topic, partition, position``), or from 0.  Only record ids and times are
    sorted; payloads are shuffled once, to meet their new offsets.
    """
    ids = records_once(found, ["timestamp"]).select(
        _source_of("topic").alias("source_topic"), "topic", "partition", "offset", F.unix_micros("timestamp").alias("at_us"), F.lit(1).cast("long").alias("one"))
    placed = ordered_scan(ids, ["source_topic", "partition"], ["at_us", "topic", "offset"], [Scan("sum", "one", "place")])
    starts = ends.select(F.col("topic").alias("source_topic"), "partition", "position")
    placed = join_small(placed, starts, ["source_topic", "partition"], "left").select(
        *RECORD_ID, "source_topic", (F.coalesce("position", F.lit(0).cast("long")) + F.col("place") - 1).alias("new_offset"))
    return found.dropDuplicates([*RECORD_ID]).join(placed, [*RECORD_ID]).select(
        F.col("source_topic").alias("topic"), "partition", F.col("new_offset").alias("offset"), "key", "value", "timestamp", "timestamp_type",
        F.col("topic").alias("target_topic"), F.col("offset").alias("target_offset"))


def source_rebuild_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the source topics as rebuilt from their target topics, and return what ``out_dir`` then holds.

    Records that are there already keep their offsets, so a further run adds only new ones, after them.
    :func:`rebuilt_log` reads the result as a topic log.
    """
    folder = JobFolder(spark, "source_rebuild_job", out_dir)
    done = folder.committed("log", REBUILT_SCHEMA).select(F.col("target_topic").alias("topic"), "partition", F.col("target_offset").alias("offset"))
    found = target_log(spark, tables_dir).where(_source_of("topic").isNotNull()).join(done, [*RECORD_ID], "left_anti")
    if not found.isEmpty():
        rebuilt = folder.write("log", rebuild_sources(found, folder.positions()))
        ends = rebuilt.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("position"))
        folder.commit(ends.select(F.lit(REBUILDER).alias("consumer_id"), "topic", "partition", "position"))
    return folder.committed("log", REBUILT_SCHEMA).drop("timestamp_type")


def rebuilt_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rebuilt source topics in ``out_dir`` as a topic log, which routing jobs read once it is stored as ``source_log``."""
    return JobFolder(spark, "source_rebuild_job", out_dir).committed("log", REBUILT_SCHEMA).select(*LOG_SCHEMA.names)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ROUTE_STRICT_JOB_SQL = f"""WITH s AS {SENSOR_DECODED_SQL},
j AS (SELECT "partition", "offset", CASE WHEN NOT ok THEN 'payload' WHEN NOT regexp_full_match(route_key, '[0-9]+') THEN 'key' END AS bad FROM s),
f AS (SELECT "partition", min("offset") FILTER (WHERE bad IS NOT NULL) AS stopped_at FROM j GROUP BY 1)
SELECT f."partition", count(*) FILTER (WHERE stopped_at IS NULL OR "offset" < stopped_at)::BIGINT AS routed, stopped_at,
  max(bad) FILTER (WHERE "offset" = stopped_at) AS reason
FROM f JOIN j ON f."partition" = j."partition" GROUP BY f."partition", stopped_at"""

TARGET_REPAIR_JOB_SQL = f"""{ALL_SIDES_SQL},
n AS (SELECT *, sum(w) OVER (PARTITION BY topic, value) AS net,
  row_number() OVER (PARTITION BY topic, value, w ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS k FROM tagged)
SELECT CASE WHEN w = 1 THEN 'resend' ELSE 'remove' END AS action, topic, "partition", "offset", value
FROM n WHERE sign(net) = w AND k <= abs(net)"""

SOURCE_REBUILD_JOB_SQL = """WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key", value, "timestamp",
  CASE WHEN starts_with(topic, 'random') THEN 'sensor_feed' WHEN starts_with(topic, 'lane_') THEN 'ledger_feed' END AS source FROM target_log)
SELECT source AS topic, "partition", row_number() OVER (PARTITION BY source, "partition" ORDER BY "timestamp", topic, "offset") - 1 AS "offset",
  "key", value, "timestamp", topic AS target_topic, "offset" AS target_offset FROM r WHERE source IS NOT NULL"""
