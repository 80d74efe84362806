"""Audits of topic logs and consumer positions.

These reports check the logs every reader depends on: stored copies of a
record, holes in a partition's offsets, per-partition extents, consumer
restart positions, commits that moved backwards and commits under ids no
configuration knows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferryline.functions.avro import decode_payload
from ferryline.operators.joins import join_small
from ferryline.operators.reconcile import payload_hash
from ferryline.operators.scan import Scan, ordered_scan
from ferryline.plans.routing import committed_positions, source_log, target_log
from ferryline.plans.sql_decode import decoded_sql
from ferryline.sources.tables import read_commits, read_configs, table_path
from ferryline.sources.topics import LOG_SCHEMA, RECORD_ID, records_once


def _both_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = source_log(spark, tables_dir).withColumn("log", F.lit("source_log"))
    tgt = target_log(spark, tables_dir).withColumn("log", F.lit("target_log"))
    return src.unionByName(tgt)


def repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids stored more than once, and whether all stored rows are identical.

    Identity is checked with a null-safe hash-free comparison: the number of
    distinct full rows in the group must be one.
    """
    logs = _both_logs(spark, tables_dir)
    cols = [f.name for f in LOG_SCHEMA.fields]
    rows = logs.groupBy("log", *cols).agg(F.count(F.lit(1)).alias("n"))
    out = rows.groupBy("log", *RECORD_ID).agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return out.where(F.col("copies") > 1).select(
        "log", "topic", "partition", "offset", "copies", (F.col("variants") == 1).alias("identical")
    )


# Offsets per block in offset_gaps.  Offsets are unique within a partition,
# so a block never holds more records than this, however hot the partition.
OFFSET_BLOCK = 1 << 17
ROWS_PER_TASK = 1 << 20


def offset_gaps(spark: SparkSession, tables_dir: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Every maximal range of missing offsets between 0 and a partition's largest offset.

    Offsets are cut into blocks of ``block`` consecutive values.  Inside a
    block, a hole lies between an offset and the previous present one; a
    window per block finds it, so one busy partition is spread over many tasks.
    A stored copy follows its own offset and so never shows a hole.
    Holes across block edges come from a summary of one row per block
    (its smallest and largest offset); a partition whose first offset is
    above 0 has a leading hole.  The log is shuffled once, over tasks whose number
    follows its rows: sizes after compression say little here, as offsets compress very well.
    """
    part = ["log", "topic", "partition"]
    logs = _both_logs(spark, tables_dir).select(*part, "offset", F.floor(F.col("offset") / block).alias("block"))
    tasks = max(spark.sparkContext.defaultParallelism, logs.count() // ROWS_PER_TASK + 1)
    present = logs.repartition(tasks, *part, "block")
    in_block = Window.partitionBy(*part, "block").orderBy("offset")
    prev = present.withColumn("prev", F.lag("offset").over(in_block))
    inner = prev.where(F.col("offset") - F.col("prev") > 1).select(
        *part, (F.col("prev") + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing")
    )
    blocks = present.groupBy(*part, "block").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    prev_high = F.lag("high").over(Window.partitionBy(*part).orderBy("block"))
    edges = blocks.withColumn("prev_high", prev_high)
    across = edges.where(F.col("low") - F.coalesce(F.col("prev_high"), F.lit(-1)) > 1).select(
        *part,
        (F.coalesce(F.col("prev_high"), F.lit(-1)) + 1).cast("bigint").alias("first_missing"),
        (F.col("low") - 1).alias("last_missing"),
    )
    return inner.unionByName(across)


def topic_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, offset and time range, bytes and NULL payloads per (log, topic, partition)."""
    logs = _both_logs(spark, tables_dir).select(
        "log", *RECORD_ID, "timestamp", F.octet_length("value").alias("size"), F.col("value").isNull().alias("is_null")
    )
    recs = logs.distinct()
    return recs.groupBy("log", "topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.when(F.col("is_null"), 1)).alias("null_values"),
    )


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumer's restart position per partition and its backlog to the log end."""
    commits = read_commits(spark, table_path(tables_dir, "offset_commits"))
    pos = committed_positions(commits)
    ends = source_log(spark, tables_dir).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))
    joined = pos.join(ends, ["topic", "partition"], "left")  # adaptive broadcast, as in offset_gaps
    end = F.coalesce(F.col("log_end"), F.lit(0)).cast("bigint")
    return joined.select(
        "consumer_id", "topic", "partition", "position", "committed_at",
        end.alias("log_end"), (end - F.col("position")).alias("backlog"),
    )


def offset_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a consumer's position backwards, with the records replayed.

    Each commit is compared with the one before it for the same consumer and
    partition, in commit-time order; the previous offset comes from the
    ordered scan, so one busy partition's commit history is split over many
    tasks instead of one window task.
    """
    commits = read_commits(spark, table_path(tables_dir, "offset_commits")).distinct().select(
        "consumer_id", "topic", "partition", "committed_at", "offset", F.unix_micros("committed_at").alias("at_us")
    )
    prev = ordered_scan(
        commits, ["consumer_id", "topic", "partition"], ["at_us", "offset"], [Scan("lag", "offset", "previous_offset")]
    )
    return prev.where(F.col("offset") < F.col("previous_offset")).select(
        "consumer_id", "topic", "partition", "committed_at", "offset", "previous_offset",
        (F.col("previous_offset") - F.col("offset")).alias("replayed"),
    )


def consumer_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commit with the source log's end at that moment and the consumer's lag behind it.

    The log end at a commit is one past the largest offset of the partition
    among records whose timestamp is not after the commit time (0 when there
    is none).  Records and commits of a topic partition are merged into one
    time-ordered sequence, records before commits at equal times, and the
    running maximum of ``offset + 1`` is read off at each commit.  The
    ordered scan spreads a busy partition over many tasks and the lookup
    never pairs commits with records.
    """
    none = F.lit(-(2**63))
    records = source_log(spark, tables_dir).select(
        "topic", "partition", F.unix_micros("timestamp").alias("at_us"), F.lit(0).alias("kind_rank"),
        "offset", (F.col("offset") + 1).alias("end"),
        F.lit(None).cast("string").alias("consumer_id"), F.lit(None).cast("timestamp").alias("committed_at"),
    ).where(F.col("at_us").isNotNull())
    commits = read_commits(spark, table_path(tables_dir, "offset_commits")).select(
        "consumer_id", "topic", "partition", "offset", "committed_at"
    ).distinct().select(
        "topic", "partition", F.unix_micros("committed_at").alias("at_us"), F.lit(1).alias("kind_rank"),
        "offset", none.alias("end"), "consumer_id", "committed_at",
    )
    merged = records.unionByName(commits)
    scanned = ordered_scan(merged, ["topic", "partition"], ["at_us", "kind_rank", "offset"], [Scan("max", "end", "seen_end")])
    log_end = F.when(F.col("seen_end") > 0, F.col("seen_end")).otherwise(F.lit(0)).cast("bigint")
    return scanned.where(F.col("kind_rank") == 1).select(
        "consumer_id", "topic", "partition", "committed_at", F.col("offset").alias("position"),
        log_end.alias("log_end"), (log_end - F.col("offset")).alias("lag"),
    )


def orphan_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer ids of the commit log that match no configuration exactly."""
    commits = read_commits(spark, table_path(tables_dir, "offset_commits")).distinct()
    configured = read_configs(spark, table_path(tables_dir, "route_config")).select("consumer_id").distinct()
    per_id = commits.groupBy("consumer_id").agg(F.count(F.lit(1)).alias("commits"))
    orphans = join_small(per_id, configured, ["consumer_id"], "left_anti")
    trimmed = configured.select(F.col("consumer_id").alias("trimmed_id"), F.lit(True).alias("trimmed_match"))
    stripped = F.regexp_replace(F.col("consumer_id"), r"^\s+|\s+$", "")
    out = join_small(orphans.withColumn("trimmed_id", stripped), trimmed, ["trimmed_id"], "left")
    return out.select("consumer_id", "commits", F.coalesce(F.col("trimmed_match"), F.lit(False)).alias("trimmed_match"))





def event_time_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source partition: how far records lie behind the latest timestamp before them.

    Percentiles are exact: the smallest delay that at least 99 % (99.9 %) of the records do not
    exceed.  They come from running counts over the different delays, so no partition is
    gathered in one task.
    """
    part = ["topic", "partition"]
    records = records_once(source_log(spark, tables_dir), ["timestamp"]).select(*part, "offset", F.unix_micros("timestamp").alias("at_us"))
    seen = ordered_scan(records, part, ["offset"], [Scan("max", "at_us", "latest")])
    delays = seen.groupBy(*part, (F.col("latest") - F.col("at_us")).alias("delay")).agg(F.count("*").alias("n"))
    ranked = ordered_scan(delays, part, ["delay"], [Scan("sum", "n", "up_to")])
    totals = ranked.groupBy(*part).agg(F.sum("n").alias("records"))
    held = ranked.join(totals, part)
    return held.groupBy(*part).agg(
        F.max("records").alias("records"),
        F.sum(F.when(F.col("delay") > 0, F.col("n")).otherwise(0)).alias("late"),
        F.min(F.when(F.col("up_to") * 100 >= F.col("records") * 99, F.col("delay"))).alias("p99_us"),
        F.min(F.when(F.col("up_to") * 1000 >= F.col("records") * 999, F.col("delay"))).alias("p999_us"),
        F.max("delay").alias("max_us"),
    )


def producer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source topic and producer: undecodable, unroutable and repeated messages.

    Records are first counted per payload digest, so a producer with very many records, such as
    those without a key, is summed in parts.
    """
    decoded = decode_payload(source_log(spark, tables_dir).select("topic", "partition", "offset", "key", "value"))
    small = decoded.select("topic", "partition", "offset", "key", "ok", (F.col("random") < 0).alias("negative"),
                           F.octet_length("value").alias("size"), payload_hash("value").alias("digest"))
    records = records_once(small, ["key", "ok", "negative", "size", "digest"])
    per_payload = records.groupBy("topic", "key", "digest").agg(
        F.count("*").alias("n"), F.count(F.when(~F.col("ok"), 1)).alias("malformed"),
        F.count(F.when(F.col("ok") & F.col("negative"), 1)).alias("bad_key"), F.sum("size").alias("bytes"))
    return per_payload.groupBy("topic", F.col("key").alias("producer")).agg(
        F.sum("n").alias("records"), F.sum("malformed").alias("malformed"), F.sum("bad_key").alias("bad_key"),
        F.sum(F.when(F.col("digest").isNotNull(), F.col("n") - 1).otherwise(0)).alias("repeats"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LOGS = """(SELECT 'source_log' AS log, * FROM source_log UNION ALL SELECT 'target_log' AS log, * FROM target_log)"""

REPEATED_RECORDS_SQL = f"""SELECT log, topic, "partition", "offset", count(*)::BIGINT AS copies,
  count(DISTINCT ("key", value, "timestamp", timestamp_type)) = 1 AS identical
FROM {_LOGS} GROUP BY log, topic, "partition", "offset" HAVING count(*) > 1"""

OFFSET_GAPS_SQL = f"""WITH o AS (SELECT DISTINCT log, topic, "partition", "offset" FROM {_LOGS}),
n AS (SELECT *, lead("offset") OVER (PARTITION BY log, topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT log, topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing FROM n WHERE nxt > "offset" + 1
UNION ALL
SELECT log, topic, "partition", 0, min("offset") - 1 FROM o GROUP BY log, topic, "partition" HAVING min("offset") > 0"""

TOPIC_CATALOG_SQL = f"""SELECT log, topic, "partition", count(*)::BIGINT AS records, min("offset") AS min_offset,
  max("offset") AS max_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes, count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values
FROM (SELECT DISTINCT log, topic, "partition", "offset", value, "timestamp" FROM {_LOGS}) GROUP BY log, topic, "partition\""""

RESUME_POSITIONS_SQL = """WITH c AS (SELECT *, row_number() OVER (PARTITION BY consumer_id, topic, "partition"
  ORDER BY committed_at DESC, "offset" DESC) AS k FROM offset_commits),
e AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM source_log GROUP BY topic, "partition")
SELECT c.consumer_id, c.topic, c."partition", c."offset" AS position, c.committed_at,
  coalesce(e.log_end, 0)::BIGINT AS log_end, (coalesce(e.log_end, 0) - c."offset")::BIGINT AS backlog
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition" WHERE k = 1"""

OFFSET_REGRESSIONS_SQL = """WITH c AS (SELECT DISTINCT * FROM offset_commits),
l AS (SELECT *, lag("offset") OVER (PARTITION BY consumer_id, topic, "partition" ORDER BY committed_at, "offset") AS previous_offset FROM c)
SELECT consumer_id, topic, "partition", committed_at, "offset", previous_offset, previous_offset - "offset" AS replayed
FROM l WHERE "offset" < previous_offset"""

ORPHAN_COMMITS_SQL = """WITH c AS (SELECT consumer_id, count(*)::BIGINT AS commits FROM (SELECT DISTINCT * FROM offset_commits) GROUP BY consumer_id)
SELECT consumer_id, commits,
  regexp_replace(consumer_id, '^\\s+|\\s+$', '', 'g') IN (SELECT consumer_id FROM route_config) AS trimmed_match
FROM c WHERE consumer_id NOT IN (SELECT consumer_id FROM route_config)"""

CONSUMER_LAG_HISTORY_SQL = """WITH c AS (SELECT DISTINCT consumer_id, topic, "partition", "offset", committed_at FROM offset_commits),
e AS (SELECT c.*, coalesce((SELECT max(s."offset") + 1 FROM source_log s WHERE s.topic = c.topic
  AND s."partition" = c."partition" AND s."timestamp" <= c.committed_at), 0) AS log_end FROM c)
SELECT consumer_id, topic, "partition", committed_at, "offset" AS position, log_end::BIGINT AS log_end,
  (log_end - "offset")::BIGINT AS lag FROM e"""

EVENT_TIME_LATENESS_SQL = """WITH r AS (SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") AS at_us FROM source_log),
d AS (SELECT topic, "partition", max(at_us) OVER (PARTITION BY topic, "partition" ORDER BY "offset") - at_us AS delay FROM r)
SELECT topic, "partition", count(*)::BIGINT AS records, count(*) FILTER (WHERE delay > 0)::BIGINT AS late,
  quantile_disc(delay, 0.99)::BIGINT AS p99_us, quantile_disc(delay, 0.999)::BIGINT AS p999_us, max(delay)::BIGINT AS max_us
FROM d GROUP BY topic, "partition" """

PRODUCER_REPORT_SQL = f"""SELECT topic, "key" AS producer, count(*)::BIGINT AS records, count(*) FILTER (WHERE NOT ok)::BIGINT AS malformed,
  count(*) FILTER (WHERE ok AND random_val < 0)::BIGINT AS bad_key, (count(value) - count(DISTINCT value))::BIGINT AS repeats,
  coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes
FROM {decoded_sql('(SELECT DISTINCT topic, "partition", "offset", "key", value FROM source_log)')} GROUP BY topic, "key" """
