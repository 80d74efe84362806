"""Reports on traffic: peaks of target topics, producers that fall silent, and topics that routers share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferryline.functions.avro import decode_payload
from ferryline.operators.joins import join_small
from ferryline.operators.scan import Scan, ordered_scan, ranked_values
from ferryline.plans.routing import CONFIG_ROUTE_JOB_SQL, source_log, target_log, valid_configs, with_config_keys
from ferryline.sources.topics import records_once

MINUTE_US = 60_000_000


def busiest_spans(records: DataFrame, span_us: int = MINUTE_US) -> DataFrame:
    """Per topic, the most records and the most bytes within ``span_us``, and when each such span first starts.

    ``records`` has ``topic, at_us, size``.  A span starts at a record and leaves its end out.  Time is cut
    into blocks as long as a span, so a span lies within its own block and the next one: every record
    is also handed to the block before its own, and no window is larger than two blocks of a topic.
    """
    totals = records.groupBy("topic", "at_us").agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("size"))
    own = F.floor(F.col("at_us") / span_us)
    placed = totals.select("*", own.alias("own"), F.explode(F.array(own, own - 1)).alias("block"))
    ahead = Window.partitionBy("topic", "block").orderBy("at_us").rangeBetween(0, span_us - 1)
    spans = placed.select("topic", "own", "block", "at_us", F.sum("n").over(ahead).alias("n"), F.sum("size").over(ahead).alias("size"))

    def first_of_most(amount: str) -> Column:
        return F.max(F.struct(amount, (-F.col("at_us")).alias("before"))).alias(amount)

    peaks = spans.where("own = block").groupBy("topic").agg(first_of_most("n"), first_of_most("size"))
    return peaks.select(
        "topic", F.col("n.n").alias("peak_messages"), F.timestamp_micros(-F.col("n.before")).alias("messages_from"),
        F.col("size.size").alias("peak_bytes"), F.timestamp_micros(-F.col("size.before")).alias("bytes_from"))


def peak_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target topic's busiest minute in messages and in bytes, starting at any record."""
    sized = target_log(spark, tables_dir).select("topic", "partition", "offset", F.unix_micros("timestamp").alias("at_us"), F.octet_length("value").alias("size"))
    return busiest_spans(records_once(sized, ["at_us", "size"]))


def producer_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source topic and producer: its usual and longest interval between records, and how long it has been quiet.

    Producers are the records' keys; records without one only tell how far the topic's time has come.
    """
    who = ["topic", "producer"]
    log = source_log(spark, tables_dir).select("topic", "partition", "offset", F.col("key").alias("producer"), F.unix_micros("timestamp").alias("at_us"))
    latest = log.groupBy("topic").agg(F.max("at_us").alias("latest"))
    records = records_once(log.where("producer IS NOT NULL"), ["producer", "at_us"])
    seen = ordered_scan(records, who, ["at_us", "partition", "offset"], [Scan("lag", "at_us", "previous")])
    totals = seen.groupBy(*who).agg(F.count("*").alias("records"), F.max("at_us").alias("last"))
    pauses = seen.where("previous IS NOT NULL").select(*who, (F.col("at_us") - F.col("previous")).alias("pause"), "previous")
    ranked = ranked_values(pauses, who, "pause", F.min("previous").alias("since"))
    usual = ranked.groupBy(*who).agg(
        F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col("pause"))).alias("usual_us"), F.max("pause").alias("longest_us"),
        F.max(F.when(F.col("up_to") == F.col("total"), F.col("since"))).alias("since"))
    return join_small(totals.join(usual, who, "left"), latest, ["topic"]).select(
        *who, "records", "usual_us", "longest_us", F.timestamp_micros("since").alias("silent_from"), (F.col("latest") - F.col("last")).alias("quiet_us"))


def target_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target topics that several configurations write to, or that a configuration reads as its source.

    Records are first counted per set of configurations that send them to a topic, so a topic's consumers
    are put together from a few sets and not from all its records.
    """
    configs = valid_configs(spark, tables_dir)
    decoded = decode_payload(source_log(spark, tables_dir).select("topic", "partition", "offset", "value")).where("ok")
    routed = with_config_keys(decoded, configs).select("target_topic", "topic", "partition", "offset", "consumer_id")
    senders = routed.groupBy("target_topic", "topic", "partition", "offset").agg(F.array_sort(F.collect_set("consumer_id")).alias("senders"))
    sets = senders.groupBy("target_topic", "senders").agg(F.count("*").alias("records"))
    topics = sets.groupBy(F.col("target_topic").alias("topic")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("senders")))).alias("consumers"),
        F.sum("records").alias("records"), F.sum(F.col("records") * F.size("senders")).alias("writes"))
    sources = configs.select(F.col("source_topic").alias("topic"), F.lit(True).alias("read")).distinct()
    marked = join_small(topics, sources, ["topic"], "left").withColumn("is_source", F.coalesce("read", F.lit(False)))
    return marked.where((F.size("consumers") > 1) | F.col("is_source")).select("topic", "consumers", "records", "writes", "is_source")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PEAK_MINUTES_SQL = """WITH r AS (SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") AS i, coalesce(octet_length(value), 0) AS size FROM target_log),
m AS (SELECT topic, i, count(*) OVER w AS n, sum(size) OVER w AS b FROM r
  WINDOW w AS (PARTITION BY topic ORDER BY i RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING)),
t AS (SELECT topic, max(n) AS n, max(b) AS b FROM m GROUP BY topic)
SELECT topic, t.n::BIGINT AS peak_messages, make_timestamp(min(i) FILTER (WHERE m.n = t.n)) AS messages_from,
  t.b::BIGINT AS peak_bytes, make_timestamp(min(i) FILTER (WHERE m.b = t.b)) AS bytes_from
FROM m JOIN t USING (topic) GROUP BY topic, t.n, t.b"""

PRODUCER_SILENCES_SQL = """WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" AS producer, epoch_us("timestamp") AS i FROM source_log),
l AS (SELECT topic, max(i) AS latest FROM r GROUP BY topic),
p AS (SELECT *, lag(i) OVER (PARTITION BY topic, producer ORDER BY i, "partition", "offset") AS j FROM r WHERE producer IS NOT NULL),
m AS (SELECT *, max(i - j) OVER (PARTITION BY topic, producer) AS longest FROM p)
SELECT topic, producer, count(*)::BIGINT AS records, quantile_disc(i - j, 0.5)::BIGINT AS usual_us, max(longest)::BIGINT AS longest_us,
  make_timestamp(min(j) FILTER (WHERE i - j = longest)) AS silent_from, (max(latest) - max(i))::BIGINT AS quiet_us
FROM m JOIN l USING (topic) GROUP BY topic, producer"""

TARGET_CONFLICTS_SQL = f"""WITH r AS (SELECT c.source_topic, w.* FROM ({CONFIG_ROUTE_JOB_SQL}) w JOIN route_config c USING (consumer_id)),
s AS (SELECT source_topic FROM route_config WHERE field_name IN ('id', 'random', 'data') AND target_prefix IS NOT NULL)
SELECT target_topic AS topic, list_sort(list(DISTINCT consumer_id)) AS consumers, count(DISTINCT (source_topic, src_partition, src_offset))::BIGINT AS records,
  count(*)::BIGINT AS writes, target_topic IN (SELECT source_topic FROM s) AS is_source
FROM r GROUP BY target_topic HAVING count(DISTINCT consumer_id) > 1 OR is_source"""
