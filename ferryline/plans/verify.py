"""Batch verification: reconcile source topics with the target topics they feed.

The sent side is a routing of the source log (records once, decodable,
declared key); the received side is the target log read back (records once,
whatever their content).  Both are tagged and counted per ``(topic, value)``
in one aggregation, from which all the reports below are filters or small
roll-ups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.functions.avro import decode_payload
from ferryline.functions.text import is_all_digits, status_line, topic_name, utf8_text
from ferryline.operators import reconcile as V
from ferryline.operators.joins import join_small
from ferryline.operators.scan import Scan, ordered_scan
from ferryline.operators.scan import materialize
from ferryline.plans.config import RouteSpec
from ferryline.plans.sql_decode import SENSOR_DECODED_SQL, decoded_sql
from ferryline.plans.routing import config_routing_keys, main_spec, source_log, target_log, valid_configs
from ferryline.sources.outputs import JobFolder
from ferryline.sources.topics import RECORD_ID, read_targets, records_once

# Open routing of both source topics: the prefix each one routes to.
OPEN_PREFIXES = {"sensor_feed": "random", "ledger_feed": "lane_"}


def sent_side(spark: SparkSession, tables_dir: str, spec: RouteSpec, columns: tuple[str, ...] = ()) -> DataFrame:
    """Source records routed by ``spec`` (closed): expected topic, partition, offset, value."""
    log = source_log(spark, tables_dir).where(F.col("topic") == F.lit(spec.source_topic))
    recs = records_once(log, ["value", *columns]).drop("topic")
    dec = decode_payload(recs).where("ok")
    key = F.col(spec.field).cast("string")
    routed = dec.where(key.isin(list(spec.values)))
    return routed.select(topic_name(spec.prefix, key).alias("topic"), "partition", "offset", "value", *columns)


def received_side(spark: SparkSession, tables_dir: str, topics: tuple[str, ...], columns: tuple[str, ...] = ()) -> DataFrame:
    """Target records of the named topics, each once, undecodable ones included."""
    return read_targets(target_log(spark, tables_dir), topics, ["value", *columns])


def main_tagged(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ()) -> DataFrame:
    spec = main_spec(spark, tables_dir)
    return V.tag_sides(sent_side(spark, tables_dir, spec, columns), received_side(spark, tables_dir, spec.target_topics, columns), columns)


def main_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent and received copies per (declared topic, payload) for the main router."""
    return V.payload_counts(main_tagged(spark, tables_dir))


def tag_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verifier's input: sent rows tagged +1, received rows tagged -1."""
    return main_tagged(spark, tables_dir).select("topic", "w", "partition", "offset", "value")


def write_verdicts(tagged: DataFrame, folder: JobFolder, keys: tuple[str, ...] = ("topic",), parity: bool = False) -> DataFrame:
    """Write the table ``unmatched`` of a verification and then ``status``, one row per topic, which is returned.

    Payloads are shuffled once, for ``unmatched``; the status takes what it has from there and
    adds the numbers of records on both sides.
    """
    counts = V.payload_counts(tagged, keys)
    unmatched = folder.write("unmatched", (V.parity_unmatched if parity else V.multiset_unmatched)(counts))
    totals = tagged.groupBy(*keys).agg(F.count(F.when(F.col("w") == V.SENT, 1)).alias("sent"), F.count(F.when(F.col("w") == V.RECEIVED, 1)).alias("received"))
    if parity:
        found = {"unmatched": F.count("*")}
    else:
        found = {"missing": F.sum(F.greatest("net", F.lit(0))), "unexpected": F.sum(F.greatest(-F.col("net"), F.lit(0)))}
    left = unmatched.groupBy(*[F.col(k).alias(f"of_{k}") for k in keys]).agg(*[c.cast("bigint").alias(k) for k, c in found.items()])
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    status = totals.join(left, same, "left").select(*keys, "sent", "received", *[F.coalesce(k, F.lit(0).cast("bigint")).alias(k) for k in found])
    verified = F.lit(True)
    for k in found:
        verified = verified & (F.col(k) == 0)
    return folder.write("status", status.withColumn("verified", verified))


def verify_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per declared topic: sent, received, missing, unexpected and verified; unmatched payloads are written beside it."""
    return write_verdicts(main_tagged(spark, tables_dir), JobFolder(spark, "verify_job", out_dir))


def verify_parity_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per declared topic in the mode where any two equal payloads cancel."""
    return write_verdicts(main_tagged(spark, tables_dir), JobFolder(spark, "verify_parity_job", out_dir), parity=True)


def reconcile_multiset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads whose sent and received copy counts differ, with the signed difference."""
    return V.multiset_unmatched(main_counts(spark, tables_dir)).select("topic", "value", "net")


def reconcile_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads left unmatched when equal copies cancel in pairs."""
    return V.parity_unmatched(main_counts(spark, tables_dir)).select("topic", "value", "copies")


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads received more often than sent, having been sent at least once."""
    c = main_counts(spark, tables_dir)
    return c.where((F.col("sent") >= 1) & (F.col("sent") < F.col("received"))).select(
        "topic", "value", "sent", "received", (F.col("received") - F.col("sent")).alias("extra")
    )


def parity_blind_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads pairwise cancelling passes although copy-for-copy matching fails them."""
    c = main_counts(spark, tables_dir)
    return c.where((F.col("sent") != F.col("received")) & ((F.col("sent") + F.col("received")) % 2 == 0)).select(
        "topic", "value", "sent", "received"
    )


def lost_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent records whose payload never appears in their expected topic."""
    spec = main_spec(spark, tables_dir)
    sent = sent_side(spark, tables_dir, spec, ("timestamp",))
    seen = received_side(spark, tables_dir, spec.target_topics).select("topic", "value").distinct()
    lost = sent.join(seen, ["topic", "value"], "left_anti")
    return lost.select("partition", "offset", F.col("topic").alias("expected_topic"), "timestamp")


def verify_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile on payload text instead of bytes and show the differences it hides."""
    tagged = main_tagged(spark, tables_dir)
    by_bytes = V.multiset_summary(V.payload_counts(tagged)).select("topic", F.col("missing").alias("byte_missing"))
    by_text = V.multiset_summary(V.payload_counts(tagged, value=utf8_text(F.col("value"))))
    joined = by_text.join(by_bytes, "topic", "left")
    return joined.select(
        "topic", "missing", "unexpected", "verified",
        F.greatest(F.coalesce(F.col("byte_missing"), F.lit(0)) - F.col("missing"), F.lit(0)).alias("hidden"),
    )


def all_topics_tagged(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = (), digests: bool = False) -> DataFrame:
    """Both source topics routed openly with the digit check, against the whole target log.

    With ``digests``, ``value`` is the payload's digest, taken before stored copies are removed, so that
    no payload is shuffled.
    """
    payload = V.payload_hash("value") if digests else F.col("value")
    log = source_log(spark, tables_dir).where(F.col("topic").isin(list(OPEN_PREFIXES)))
    dec = decode_payload(log.select(*RECORD_ID, "value", *columns)).where("ok")
    key = F.col("random").cast("string")
    prefix = F.lit(None).cast("string")
    for topic, p in OPEN_PREFIXES.items():
        prefix = F.when(F.col("topic") == topic, F.lit(p)).otherwise(prefix)
    sent = dec.where(is_all_digits(key)).select(topic_name(prefix, key).alias("topic"), "partition", "offset", payload.alias("value"), *columns)
    received = target_log(spark, tables_dir).select(*RECORD_ID, payload.alias("value"), *columns)
    return V.tag_sides(records_once(sent, ["value", *columns]), records_once(received, ["value", *columns]), columns)


def verify_all_topics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every target topic of both sources under open routing."""
    return write_verdicts(all_topics_tagged(spark, tables_dir), JobFolder(spark, "verify_all_topics", out_dir))


def config_verify_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verify every valid closed configuration that has verification switched on."""
    configs = valid_configs(spark, tables_dir).where(F.col("verify") & F.col("declared_values").isNotNull())
    sent = config_routing_keys(spark, tables_dir, configs).select(
        "consumer_id", F.col("target_topic").alias("topic"), "partition", "offset", "value"
    )
    wanted = configs.select("consumer_id", F.explode("target_topics").alias("topic")).distinct()
    names = wanted.select("topic").distinct()
    targets = records_once(join_small(target_log(spark, tables_dir), names, ["topic"], "left_semi"), ["value"])
    received = join_small(targets, wanted, ["topic"])
    tagged = V.tag_sides(sent, received, ("consumer_id",))
    return write_verdicts(tagged, JobFolder(spark, "config_verify_job", out_dir), ("consumer_id", "topic"))


# ---------------------------------------------------------------- target-log inspection

def _decoded_targets(spark: SparkSession, tables_dir: str, prefixes: tuple[str, ...]) -> DataFrame:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("topic").startswith(p)
    recs = records_once(target_log(spark, tables_dir).where(cond), ["value"])
    return decode_payload(recs).where("ok")


def misrouted_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target records whose key says they belong to another topic."""
    dec = _decoded_targets(spark, tables_dir, ("random",))
    key = F.col("random").cast("string")
    out = dec.select("topic", "partition", "offset", key.alias("route_key"), topic_name("random", key).alias("expected_topic"))
    return out.where(F.col("topic") != F.col("expected_topic"))


def misroute_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target records counted by expected and found topic."""
    dec = _decoded_targets(spark, tables_dir, ("random", "lane_"))
    prefix = F.when(F.col("topic").startswith("random"), F.lit("random")).otherwise(F.lit("lane_"))
    expected = topic_name(prefix, F.col("random").cast("string"))
    return dec.groupBy(expected.alias("expected_topic"), F.col("topic").alias("found_topic")).agg(
        F.count(F.lit(1)).alias("records")
    )


def altered_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unexpected target payloads that are one byte away from a missing source payload.

    Pairs each corrupted arrival with the source record it most likely came
    from, which tells corruption apart from a loss plus an unrelated arrival.
    Only records left over by copy-for-copy reconciliation take part, of every target
    topic of both sources.  Each arrival gets one source record and each source record one arrival:
    of the same partition if possible, then the earliest.
    """
    tagged = all_topics_tagged(spark, tables_dir, ("timestamp",)).withColumnRenamed("timestamp", "at")
    left = materialize(V.unmatched_records(tagged))
    pairs = V.one_byte_changes(left.where(F.col("w") == V.SENT).drop("w"), left.where(F.col("w") == V.RECEIVED).drop("w"))
    pairs = pairs.withColumns({"moved": F.col("sent_partition") != F.col("received_partition"), "uneven": F.col("sent_rank") != F.col("received_rank")})
    sent, received = [["topic", f"{side}_partition", f"{side}_offset"] for side in ("sent", "received")]
    return V.pair_off(pairs, (sent, received), ["moved", "uneven", *sent, *received]).select(
        "topic",
        F.col("received_partition").alias("partition"),
        F.col("received_offset").alias("offset"),
        F.col("sent_partition").alias("src_partition"),
        F.col("sent_offset").alias("src_offset"),
        "position", "sent_byte", "received_byte",
        F.col("received_value").alias("value"),
        F.col("sent_value").alias("src_value"),
    )


# ---------------------------------------------------------------- source-log inspection

def source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads sent in two or more distinct records of a source topic."""
    recs = records_once(source_log(spark, tables_dir).where(F.col("value").isNotNull()), ["value"])
    per_part = recs.groupBy("topic", "value", "partition").agg(F.count(F.lit(1)).alias("n"))
    out = per_part.groupBy("topic", "value").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("partitions")
    )
    return out.where(F.col("copies") >= 2)


def text_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payloads of a topic that are equal when read as text."""
    recs = records_once(source_log(spark, tables_dir).where(F.col("value").isNotNull()), ["value"])
    per_payload = recs.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("n"))
    texts = per_payload.withColumn("text", utf8_text(F.col("value")))
    out = texts.groupBy("topic", "text").agg(
        F.min("value").alias("smallest"),
        F.count(F.lit(1)).alias("payloads"),
        F.sum("n").cast("bigint").alias("records"),
    )
    return out.where(F.col("payloads") >= 2).select("topic", "smallest", "payloads", "records")


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared topic: how long copies took from the source to the target log.

    The k-th copy of a payload sent to a topic (by source timestamp) is paired
    with the k-th copy received there (by append time); latency is the
    difference.  Copies without a partner are counted, not timed.
    """
    tagged = main_tagged(spark, tables_dir, ("timestamp",)).withColumnRenamed("timestamp", "at")
    return V.latency_summary(V.pair_copies(tagged)).select(
        "topic", "paired", "unpaired_sent", "unpaired_received", "mean_ms", "p50_ms", "p95_ms", "p99_ms", "max_ms", "late"
    )


def copy_preservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared topic: delivered copies that kept or lost their source partition and key.

    The router promises to keep each message's partition number and producer
    key; copies are paired as in :func:`delivery_latency` and compared.
    """
    tagged = main_tagged(spark, tables_dir, ("timestamp", "key")).withColumnRenamed("timestamp", "at")
    pairs = V.pair_copies(tagged, ("partition", "key"))
    return V.preservation_summary(pairs).select("topic", "paired", "partition_changed", "key_changed")


def loss_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared topic and hour: messages sent, missing and unexpected.

    Copies are paired as in :func:`delivery_latency`; a missing copy falls in
    the hour it was sent, an unexpected one in the hour it arrived.
    """
    tagged = main_tagged(spark, tables_dir, ("timestamp",)).withColumnRenamed("timestamp", "at")
    return V.losses_by_hour(V.pair_copies(tagged)).select("topic", "hour", "sent", "missing", "unexpected")


def order_preservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target topic and partition: traced messages, how many were overtaken, and how far they fell behind.

    Only messages whose payload occurs once on each side, in the same partition, can be traced.
    """
    tagged = all_topics_tagged(spark, tables_dir).withColumn("value", V.payload_hash("value"))
    sides = {"sent": V.SENT, "received": V.RECEIVED}
    once = tagged.groupBy("topic", "value").agg(
        *[F.count(F.when(F.col("w") == w, 1)).alias(name) for name, w in sides.items()],
        *[F.max(F.when(F.col("w") == w, F.col(c))).alias(f"{name}_{c}") for name, w in sides.items() for c in ("partition", "offset")])
    traced = once.where("sent = 1 AND received = 1 AND sent_partition = received_partition").select(
        "topic", F.col("sent_partition").alias("partition"), "sent_offset", "received_offset")
    seen = ordered_scan(traced, ["topic", "partition"], ["received_offset"], [Scan("max", "sent_offset", "furthest")])
    behind = F.col("furthest") - F.col("sent_offset")
    return seen.groupBy("topic", "partition").agg(
        F.count("*").alias("traced"), F.count(F.when(behind > 0, 1)).alias("overtaken"), F.max(behind).alias("furthest"))


# ---------------------------------------------------------------- status board

def running_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending count and verdict of the topic after each arrival at the verifier."""
    tagged = main_tagged(spark, tables_dir, ("timestamp",)).withColumnRenamed("timestamp", "at")
    return V.running_verdict(tagged)


def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last verdict per declared topic: the time of its last arrival and whether it is verified.

    Arrivals are ordered by timestamp first, so the last one's time is the
    largest timestamp; after the last arrival every copy has been seen, so
    the verdict is the copy-for-copy verdict over all arrivals.
    """
    tagged = main_tagged(spark, tables_dir, ("timestamp",))
    last = tagged.groupBy("topic").agg(F.max("timestamp").alias("checked_at"))
    verdict = V.multiset_summary(V.payload_counts(tagged)).select("topic", "verified")
    return last.join(verdict, "topic").select("topic", "checked_at", "verified")


def status_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status board rendered as one text line per topic."""
    board = latest_status(spark, tables_dir)
    return board.select("topic", status_line(F.col("topic"), F.col("verified"), F.col("checked_at")).alias("line"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SIDES = f"""WITH s AS {SENSOR_DECODED_SQL},
sent AS (SELECT 'random' || route_key AS topic, "partition", "offset", value, "timestamp" FROM s
  WHERE ok AND route_key IN ('1', '2', '3')),
recv AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM target_log
  WHERE topic IN ('random1', 'random2', 'random3')),
tagged AS (SELECT topic, 1 AS w, "partition", "offset", value, "timestamp" FROM sent
  UNION ALL SELECT topic, -1, "partition", "offset", value, "timestamp" FROM recv),
counts AS (SELECT topic, value, count(*) FILTER (WHERE w = 1) AS sent, count(*) FILTER (WHERE w = -1) AS received
  FROM tagged GROUP BY topic, value)"""

TAG_SIDES_SQL = f"""{_SIDES} SELECT topic, w, "partition", "offset", value FROM tagged"""

VERIFY_JOB_SQL = f"""{_SIDES} SELECT topic, sum(sent)::BIGINT AS sent, sum(received)::BIGINT AS received,
  sum(greatest(sent - received, 0))::BIGINT AS missing, sum(greatest(received - sent, 0))::BIGINT AS unexpected,
  sum(greatest(sent - received, 0)) = 0 AND sum(greatest(received - sent, 0)) = 0 AS verified
FROM counts GROUP BY topic"""

VERIFY_PARITY_JOB_SQL = f"""{_SIDES} SELECT topic, sum(sent)::BIGINT AS sent, sum(received)::BIGINT AS received,
  sum((sent + received) % 2)::BIGINT AS unmatched, sum((sent + received) % 2) = 0 AS verified
FROM counts GROUP BY topic"""

RECONCILE_MULTISET_SQL = f"""{_SIDES} SELECT topic, value, (sent - received)::BIGINT AS net FROM counts WHERE sent <> received"""

RECONCILE_PARITY_SQL = f"""{_SIDES} SELECT topic, value, (sent + received)::BIGINT AS copies FROM counts
WHERE (sent + received) % 2 = 1"""

DUPLICATE_DELIVERIES_SQL = f"""{_SIDES} SELECT topic, value, sent::BIGINT AS sent, received::BIGINT AS received,
  (received - sent)::BIGINT AS extra FROM counts WHERE sent >= 1 AND sent < received"""

PARITY_BLIND_SPOTS_SQL = f"""{_SIDES} SELECT topic, value, sent::BIGINT AS sent, received::BIGINT AS received
FROM counts WHERE sent <> received AND (sent + received) % 2 = 0"""

LOST_MESSAGES_SQL = f"""{_SIDES} SELECT "partition", "offset", topic AS expected_topic, "timestamp" FROM sent
WHERE NOT EXISTS (SELECT 1 FROM recv WHERE recv.topic = sent.topic AND recv.value = sent.value)"""

LATEST_STATUS_SQL = f"""{_SIDES} SELECT t.topic, t.checked_at, v.verified FROM
  (SELECT topic, max("timestamp") AS checked_at FROM tagged GROUP BY topic) t
  JOIN (SELECT topic, bool_and(sent = received) AS verified FROM counts GROUP BY topic) v ON t.topic = v.topic"""

STATUS_LINES_SQL = f"""SELECT topic, 'Topic ' || topic || ' is ' || CASE WHEN verified THEN ' ' ELSE 'NOT ' END
  || 'VERIFIED at ' || strftime(timezone('UTC', checked_at), '%Y-%m-%d %H:%M:%S.')
  || lpad((microsecond(timezone('UTC', checked_at)) % 1000000 // 1000)::VARCHAR, 3, '0') AS line
FROM ({LATEST_STATUS_SQL})"""

RUNNING_VERDICT_SQL = f"""{_SIDES}, o AS (
  SELECT *, CASE WHEN w = 1 THEN 0 ELSE 1 END AS side_rank FROM tagged),
n AS (SELECT *, sum(w) OVER (PARTITION BY topic, value ORDER BY "timestamp", side_rank, "partition", "offset"
  ROWS UNBOUNDED PRECEDING) AS net FROM o),
p AS (SELECT *, sum(abs(net) - abs(net - w)) OVER (PARTITION BY topic ORDER BY "timestamp", side_rank, "partition", "offset"
  ROWS UNBOUNDED PRECEDING) AS pending FROM n)
SELECT topic, CASE WHEN w = 1 THEN 'sent' ELSE 'received' END AS side, "partition", "offset", "timestamp" AS at,
  pending::BIGINT AS pending, pending = 0 AS verified FROM p"""

ALL_SIDES_SQL = f"""WITH d AS (SELECT topic, "partition", "offset", value, "timestamp", random_val::INTEGER::VARCHAR AS route_key
  FROM {decoded_sql('(SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM source_log WHERE topic IN (\'sensor_feed\', \'ledger_feed\'))')} WHERE ok),
tagged AS (SELECT CASE WHEN topic = 'sensor_feed' THEN 'random' ELSE 'lane_' END || route_key AS topic, 1 AS w,
  "partition", "offset", value, "timestamp" FROM d WHERE regexp_full_match(route_key, '[0-9]+')
  UNION ALL SELECT topic, -1, "partition", "offset", value, "timestamp"
  FROM (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM target_log))"""

_ALL = f"""{ALL_SIDES_SQL},
counts AS (SELECT topic, value, count(*) FILTER (WHERE w = 1) AS sent, count(*) FILTER (WHERE w = -1) AS received
  FROM tagged GROUP BY topic, value)"""

# What a relay of both source topics hands to the broker.
RELAYED_SQL = f"""SELECT CASE WHEN topic = 'sensor_feed' THEN 'random' ELSE 'lane_' END || random_val::INTEGER::VARCHAR AS topic, "partition", "key", value
FROM {decoded_sql('(SELECT DISTINCT topic, "partition", "offset", "key", value FROM source_log WHERE topic IN (\'sensor_feed\', \'ledger_feed\'))')}
WHERE ok AND random_val >= 0"""

WAITING_SQL = f"SELECT topic, value FROM ({RECONCILE_PARITY_SQL})"

# Sent copies whose delivery took, or by now takes, more than ten minutes.
OVERDUE_SQL = f"""{_SIDES},
k AS (SELECT *, row_number() OVER (PARTITION BY topic, value, w ORDER BY "timestamp", "partition", "offset") AS k FROM tagged),
c AS (SELECT greatest((SELECT max("timestamp") FROM source_log), (SELECT max("timestamp") FROM target_log)) AS latest)
SELECT s.topic, s."partition", s."offset", s."timestamp" AS sent_at, r."timestamp" AS arrived_at
FROM k s CROSS JOIN c LEFT JOIN k r ON r.w = -1 AND r.topic = s.topic AND r.value = s.value AND r.k = s.k
WHERE s.w = 1 AND coalesce(r."timestamp", latest) - s."timestamp" > INTERVAL 10 MINUTE"""

ORDER_PRESERVATION_SQL = f"""{ALL_SIDES_SQL},
u AS (SELECT topic, "partition", w, "offset", value FROM tagged
  QUALIFY count(*) FILTER (WHERE w = 1) OVER (PARTITION BY topic, value) = 1 AND count(*) FILTER (WHERE w = -1) OVER (PARTITION BY topic, value) = 1),
p AS (SELECT a.topic, a."partition", a."offset" AS src, b."offset" AS dst FROM u a JOIN u b
  ON a.topic = b.topic AND a."partition" = b."partition" AND a.value IS NOT DISTINCT FROM b.value WHERE a.w = 1 AND b.w = -1),
m AS (SELECT *, max(src) OVER (PARTITION BY topic, "partition" ORDER BY dst) - src AS behind FROM p)
SELECT topic, "partition", count(*)::BIGINT AS traced, count(*) FILTER (WHERE behind > 0)::BIGINT AS overtaken, max(behind)::BIGINT AS furthest
FROM m GROUP BY topic, "partition" """

VERIFY_ALL_TOPICS_SQL = f"""{_ALL} SELECT topic, sum(sent)::BIGINT AS sent, sum(received)::BIGINT AS received,
  sum(greatest(sent - received, 0))::BIGINT AS missing, sum(greatest(received - sent, 0))::BIGINT AS unexpected,
  sum(greatest(sent - received, 0)) = 0 AND sum(greatest(received - sent, 0)) = 0 AS verified
FROM counts GROUP BY topic"""

_TARGETS_DECODED = decoded_sql('(SELECT DISTINCT topic, "partition", "offset", value FROM target_log)')

MISROUTED_MESSAGES_SQL = f"""SELECT topic, "partition", "offset", random_val::INTEGER::VARCHAR AS route_key,
  'random' || random_val::INTEGER::VARCHAR AS expected_topic FROM {_TARGETS_DECODED}
WHERE ok AND starts_with(topic, 'random') AND topic <> 'random' || random_val::INTEGER::VARCHAR"""

MISROUTE_MATRIX_SQL = f"""SELECT CASE WHEN starts_with(topic, 'random') THEN 'random' ELSE 'lane_' END
  || random_val::INTEGER::VARCHAR AS expected_topic, topic AS found_topic, count(*)::BIGINT AS records
FROM {_TARGETS_DECODED} WHERE ok AND (starts_with(topic, 'random') OR starts_with(topic, 'lane_')) GROUP BY 1, 2"""

SOURCE_DUPLICATES_SQL = """SELECT topic, value, count(*)::BIGINT AS copies, count(DISTINCT "partition")::BIGINT AS partitions
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM source_log WHERE value IS NOT NULL)
GROUP BY topic, value HAVING count(*) >= 2"""
