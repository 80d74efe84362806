"""Batch routing jobs and the reports built on them.

All jobs read the source topic log once, filter it to the source topic at
the Parquet scan, count stored copies of a record once and decode each
payload once.  When a report does not need the payload bytes, the decode runs
before deduplication and only the small derived columns are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferryline.functions.avro import MESSAGE_SCHEMA, decode_payload
from ferryline.functions.text import is_all_digits, is_legal_topic_name, topic_name
from ferryline.operators import routing as R
from ferryline.operators.joins import join_small
from ferryline.operators.scan import materialize
from ferryline.plans.config import RouteSpec, load_spec, validate_configs
from ferryline.plans.sql_decode import SENSOR_DECODED_SQL, decoded_sql
from ferryline.sources.outputs import JobFolder
from ferryline.sources.tables import read_commits, read_configs, table_path
from ferryline.sources.topics import read_log, read_targets, records_once, scan_topic

MAIN_ROUTER = "router_main"
RESUMING_ROUTER = "open_router"


def source_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, "source_log"))


def target_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, "target_log"))


def main_spec(spark: SparkSession, tables_dir: str) -> RouteSpec:
    """The main router's configuration: sensor_feed on random to 'random' + key."""
    return load_spec(spark, tables_dir, MAIN_ROUTER)


def _with_field_keys(decoded: DataFrame) -> DataFrame:
    """One row per decodable record and field, with that field's routing text."""
    pairs = [F.struct(F.lit(f).alias("field"), (F.col(f).cast("string")).alias("route_key")) for f in MESSAGE_SCHEMA.field_names]
    return decoded.where("ok").select("*", F.inline(F.array(*pairs)))


# ---------------------------------------------------------------- scans

def topic_scan(spark: SparkSession, tables_dir: str, topic: str = "sensor_feed") -> DataFrame:
    """One topic's records, each once, exactly as stored."""
    return scan_topic(source_log(spark, tables_dir), topic).select(
        "partition", "offset", "key", "value", "timestamp", "timestamp_type"
    )


def target_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main router's declared target topics read back, each record once."""
    spec = main_spec(spark, tables_dir)
    return read_targets(target_log(spark, tables_dir), spec.target_topics, ["value", "timestamp"]).select(
        "topic", "partition", "offset", "value", "timestamp"
    )


# ---------------------------------------------------------------- decoding

def decode_messages(spark: SparkSession, tables_dir: str, topic: str = "sensor_feed") -> DataFrame:
    """Typed rows of a topic's payloads, with ``ok`` false for undecodable ones."""
    recs = scan_topic(source_log(spark, tables_dir), topic, ["value"])
    return decode_payload(recs).select("partition", "offset", "ok", "id", "random", "data", "trailing")


def decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every source topic whose payload does not decode, with the first reason."""
    decoded = decode_payload(source_log(spark, tables_dir).select("topic", "partition", "offset", "value"))
    bad = decoded.where(~F.col("ok")).select(
        "topic", "partition", "offset", "reason", F.octet_length("value").alias("size")
    )
    return records_once(bad, ["reason", "size"])


def extract_route_key(spark: SparkSession, tables_dir: str, topic: str = "sensor_feed") -> DataFrame:
    """Each decodable record's fields as routing text next to the untouched payload."""
    recs = scan_topic(source_log(spark, tables_dir), topic, ["value"])
    return _with_field_keys(decode_payload(recs)).select("field", "partition", "offset", "route_key", "value")


def validate_route_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable sensor_feed records whose key is not all ASCII digits."""
    spec = main_spec(spark, tables_dir)
    return _route_keys(spark, tables_dir, spec).where(~is_all_digits(F.col("route_key")))


# ---------------------------------------------------------------- routing

def route_classes(spark: SparkSession, tables_dir: str, spec: RouteSpec, digit_check: bool) -> DataFrame:
    """Every record of the spec's source topic, once, classified for routing."""
    recs = scan_topic(source_log(spark, tables_dir), spec.source_topic, ["value"]).select("partition", "offset", "value")
    return R.routing_classes(recs, spec.field, spec.prefix, spec.values, digit_check)


def _routed_output(classes: DataFrame) -> DataFrame:
    return classes.where(F.col("status") == R.ROUTED).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "target_topic", "value"
    )


def route_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target topic for every decodable record, negative keys included."""
    spec = main_spec(spark, tables_dir)
    return R.route_open(_route_keys(spark, tables_dir, spec), spec.prefix)


def routed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the main router routes, openly and with the digit check."""
    return _routed_output(route_classes(spark, tables_dir, main_spec(spark, tables_dir).as_open(), digit_check=True))


OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("route_key", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("target_topic", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def run_route(spark: SparkSession, tables_dir: str, spec: RouteSpec, digit_check: bool, folder: JobFolder,
              positions: DataFrame | None = None) -> bool:
    """Route what a consumer has not processed yet, write it, then commit its new positions.

    One pass over the new records writes ``routes``: routed payloads under their target topic,
    and malformed, non-digit and undeclared ones with their status and reason, each status in a folder
    of its own.  Target topics are a column, since open routing may name very many.
    ``positions`` (``partition, position``) apply until the folder holds the consumer's own.  Returns whether there was anything new.
    """
    log = source_log(spark, tables_dir).where(F.col("topic") == F.lit(spec.source_topic))
    own = folder.positions().where((F.col("consumer_id") == F.lit(spec.consumer_id)) & (F.col("topic") == F.lit(spec.source_topic)))
    own = own.select("partition", F.col("position").alias("own"))
    ends = log.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    if positions is not None:
        own = own.join(positions, "partition", "full").select("partition", F.coalesce("own", "position").alias("own"))
    spans = ends.join(own, "partition", "left").select("partition", F.coalesce("own", F.lit(0).cast("long")).alias("start"), "end")
    spans = materialize(spans.where("start < end"))
    if spans.isEmpty():
        return False
    new = join_small(log.select("topic", "partition", "offset", "value"), spans, ["partition"]).where("offset >= start AND offset < end")
    classes = R.routing_classes(records_once(new, ["value"]).drop("topic"), spec.field, spec.prefix, spec.values, digit_check)
    folder.write("routes", classes.select(*OUTPUT_SCHEMA.names), ("status",))
    folder.commit(spans.select(F.lit(spec.consumer_id).alias("consumer_id"), F.lit(spec.source_topic).alias("topic"), "partition", F.col("end").alias("position")))
    return True


def route_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Open routing with the digit check: writes the main router's targets and quarantine.

    Returns the routed records in ``out_dir`` (by default a new folder).  A further run there adds only records that are new.
    """
    folder = JobFolder(spark, "route_job", out_dir)
    run_route(spark, tables_dir, main_spec(spark, tables_dir).as_open(), True, folder)
    return _routed_output(folder.committed("routes", OUTPUT_SCHEMA))


def target_partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routed target topic: partitions used, records, and the busiest partition's share.

    Routed copies keep their source partition number, so this shows how a
    hot key's topic loads its partitions.  Two aggregations, the first with
    map-side partial counts, so a hot topic never gathers in one task.
    """
    routed = routed_records(spark, tables_dir).select("target_topic", "src_partition")
    per_part = routed.groupBy("target_topic", "src_partition").agg(F.count(F.lit(1)).alias("n"))
    return per_part.groupBy("target_topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("n").cast("bigint").alias("records"),
        F.max("n").alias("busiest_records"),
    ).withColumn("busiest_share", F.col("busiest_records") / F.col("records"))


def route_closed_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Closed routing to the declared topics only; records with other keys are written as dropped."""
    folder = JobFolder(spark, "route_closed_job", out_dir)
    run_route(spark, tables_dir, main_spec(spark, tables_dir), False, folder)
    return _routed_output(folder.committed("routes", OUTPUT_SCHEMA))


def refused_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records that the routing runs of a folder did not route, with status and reason."""
    found = JobFolder(spark, "", out_dir).committed("routes", OUTPUT_SCHEMA)
    return found.where(F.col("status") != R.ROUTED).drop("target_topic")


def filter_by_value(spark: SparkSession, tables_dir: str, field: str = "random", match: str = "1",
                    target_topic: str = "random1", out_dir: str | None = None) -> DataFrame:
    """Payloads whose field text equals ``match``, sent unchanged to a fixed topic."""
    recs = scan_topic(source_log(spark, tables_dir), "sensor_feed", ["value"]).select("partition", "offset", "value")
    keyed = R.extract_route_key(recs, field)
    kept = R.filter_by_value(keyed, match).select("partition", "offset", F.lit(target_topic).alias("topic"), "value")
    return JobFolder(spark, "filter_by_value", out_dir).write("targets", kept)


def clone_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record copied to one branch per declared value plus the original."""
    spec = main_spec(spark, tables_dir)
    recs = scan_topic(source_log(spark, tables_dir), spec.source_topic, ["value"]).select("partition", "offset", "value")
    return R.clone_fanout(recs, len(spec.values) + 1).select("branch", "partition", "offset", "value")


def partition_by_key(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Routed records hash-partitioned so that equal keys share a task."""
    classes = route_classes(spark, tables_dir, main_spec(spark, tables_dir).as_open(), digit_check=True)
    routed = classes.where(F.col("status") == R.ROUTED).select("partition", "offset", "route_key")
    return R.partition_by_key(routed, n).select("partition", "offset", "route_key", "task")


def rebalance(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Every record dealt evenly over ``n`` tasks whatever the key skew."""
    recs = scan_topic(source_log(spark, tables_dir), "sensor_feed", []).select("partition", "offset")
    return R.rebalance(recs, n).select("partition", "offset", "task")


# ---------------------------------------------------------------- traffic reports

def _decoded_small(spark: SparkSession, tables_dir: str, topic: str, fields: Sequence[str] = MESSAGE_SCHEMA.field_names) -> DataFrame:
    """The needed fields of a topic's records with payload size instead of payload, each record once.

    Decoding before deduplication keeps the payload bytes out of the shuffle.
    """
    log = source_log(spark, tables_dir).where(F.col("topic") == F.lit(topic)).select("topic", "partition", "offset", "value")
    dec = decode_payload(log).select(
        "topic", "partition", "offset", "ok", *fields, F.octet_length("value").alias("size")
    )
    return records_once(dec, ["ok", *fields, "size"])


def _route_keys(spark: SparkSession, tables_dir: str, spec: RouteSpec) -> DataFrame:
    """The key of every decodable record of the spec's source topic."""
    dec = _decoded_small(spark, tables_dir, spec.source_topic, [spec.field]).where("ok")
    return dec.select("partition", "offset", F.col(spec.field).cast("string").alias("route_key"))


def key_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, bytes and share of decodable traffic per routing key value."""
    dec = _decoded_small(spark, tables_dir, "sensor_feed", ["random"]).where("ok").select(
        F.col("random").cast("string").alias("route_key"), "size"
    )
    per_key = dec.groupBy("route_key").agg(F.count(F.lit(1)).alias("records"), F.sum("size").cast("bigint").alias("bytes"))
    total = dec.select(F.count(F.lit(1))).scalar()
    return per_key.select("route_key", "records", "bytes", (F.col("records") / total).alias("share"))


def _routed_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """route_job's routed records as (target_topic, size), payload bytes left behind."""
    spec = main_spec(spark, tables_dir)
    dec = _decoded_small(spark, tables_dir, spec.source_topic, [spec.field]).where("ok")
    key = F.col(spec.field).cast("string")
    return dec.where(is_all_digits(key)).select(topic_name(spec.prefix, key).alias("target_topic"), "size")


def topic_message_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes each target topic receives from route_job."""
    return _routed_sizes(spark, tables_dir).groupBy("target_topic").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("size").cast("bigint").alias("bytes")
    )


def hot_topics_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k busiest target topics of route_job, ties by name in binary order.

    The top-k runs distributed (each partition keeps its best k before the
    merge), so only k rows per partition travel.
    """
    top = topic_message_stats(spark, tables_dir).orderBy(F.desc("messages"), F.asc("target_topic")).limit(k)
    w = Window.orderBy(F.desc("messages"), F.asc("target_topic"))
    return top.select(F.row_number().over(w).alias("rank"), "target_topic", "messages", "bytes")


def _field_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(field, target_topic) per decodable record under open routing on each field."""
    dec = _decoded_small(spark, tables_dir, "sensor_feed")
    return _with_field_keys(dec).select("field", topic_name("random", F.col("route_key")).alias("target_topic"))


def illegal_topic_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic names open routing on each field would create but a broker refuses."""
    named = _field_topics(spark, tables_dir)
    return named.where(~is_legal_topic_name(F.col("target_topic"))).groupBy("field", "target_topic").agg(
        F.count(F.lit(1)).alias("records")
    )


def field_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics created, records, busiest topic and illegal names per routing field."""
    per_topic = _field_topics(spark, tables_dir).groupBy("field", "target_topic").agg(F.count(F.lit(1)).alias("n"))
    return per_topic.groupBy("field").agg(
        F.count(F.lit(1)).alias("topics"),
        F.sum("n").cast("bigint").alias("records"),
        F.max("n").alias("largest"),
        F.count(F.when(~is_legal_topic_name(F.col("target_topic")), 1)).alias("illegal_topics"),
    )


def routing_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of both source topics as routed, dropped, bad_key or malformed.

    Closed routing on random with the digit check; each topic has its own
    declared values, applied in the same single pass over the log.
    """
    declared = {"sensor_feed": ["1", "2", "3"], "ledger_feed": ["4", "5"]}
    log = source_log(spark, tables_dir).where(F.col("topic").isin(list(declared))).select("topic", "partition", "offset", "value")
    dec = decode_payload(log).select(
        "topic", "partition", "offset", "ok", F.col("random").cast("string").alias("route_key"),
        F.octet_length("value").alias("size"),
    )
    recs = records_once(dec, ["ok", "route_key", "size"])
    values = F.lit(None).cast("array<string>")
    for topic, vals in declared.items():
        values = F.when(F.col("topic") == topic, F.array(*[F.lit(v) for v in vals])).otherwise(values)
    status = (
        F.when(~F.col("ok"), F.lit(R.MALFORMED))
        .when(~is_all_digits(F.col("route_key")), F.lit(R.BAD_KEY))
        .when(~F.array_contains(values, F.col("route_key")), F.lit(R.DROPPED))
        .otherwise(F.lit(R.ROUTED))
    )
    c = recs.withColumn("status", status)
    return c.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("status") == R.ROUTED, 1)).alias("routed"),
        F.count(F.when(F.col("status") == R.DROPPED, 1)).alias("dropped"),
        F.count(F.when(F.col("status") == R.BAD_KEY, 1)).alias("bad_key"),
        F.count(F.when(F.col("status") == R.MALFORMED, 1)).alias("malformed"),
        F.coalesce(F.sum(F.when(F.col("status") == R.ROUTED, F.col("size"))), F.lit(0)).cast("bigint").alias("routed_bytes"),
    )


def dropped_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values closed routing drops, with the records and bytes each loses."""
    spec = main_spec(spark, tables_dir)
    dec = _decoded_small(spark, tables_dir, spec.source_topic, [spec.field]).where("ok")
    key = F.col(spec.field).cast("string")
    return dec.where(~key.isin(list(spec.values))).groupBy(key.alias("route_key")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("size").cast("bigint").alias("bytes")
    )


def route_vs_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected against actual messages and bytes per target topic."""
    prefixes = {"sensor_feed": "random", "ledger_feed": "lane_"}
    log = source_log(spark, tables_dir).where(F.col("topic").isin(list(prefixes))).select("topic", "partition", "offset", "value")
    dec = decode_payload(log).select(
        "topic", "partition", "offset", "ok", F.col("random").cast("string").alias("route_key"),
        F.octet_length("value").alias("size"),
    )
    recs = records_once(dec, ["ok", "route_key", "size"]).where(F.col("ok") & is_all_digits(F.col("route_key")))
    prefix = F.when(F.col("topic") == "sensor_feed", F.lit(prefixes["sensor_feed"])).otherwise(F.lit(prefixes["ledger_feed"]))
    expected = recs.groupBy(topic_name(prefix, F.col("route_key")).alias("topic")).agg(
        F.count(F.lit(1)).alias("expected_messages"), F.sum("size").cast("bigint").alias("expected_bytes")
    )
    actual = (
        records_once(target_log(spark, tables_dir).select("topic", "partition", "offset", F.octet_length("value").alias("size")), ["size"])
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("actual_messages"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("actual_bytes"))
    )
    joined = expected.join(actual, "topic", "full_outer")
    return joined.select(
        "topic",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("expected_messages", "expected_bytes", "actual_messages", "actual_bytes")],
    )


# ---------------------------------------------------------------- consumer positions

def committed_positions(commits: DataFrame) -> DataFrame:
    """Restart position per (consumer_id, topic, partition): the latest commit's offset.

    The latest ``committed_at`` wins, ties to the larger offset, so a later
    reset moves the position back.
    """
    return commits.groupBy("consumer_id", "topic", "partition").agg(
        F.max_by(F.struct("offset", "committed_at"), F.struct("committed_at", "offset")).alias("c")
    ).select("consumer_id", "topic", "partition", F.col("c.offset").alias("position"), F.col("c.committed_at").alias("committed_at"))


def resume_route_job(spark: SparkSession, tables_dir: str, consumer_id: str = RESUMING_ROUTER, out_dir: str | None = None) -> DataFrame:
    """Route and write the records that the stopped consumer has not processed yet, and return them.

    The first run starts at the consumer's latest commits, and at 0 in partitions it never
    committed.  Later runs in the same ``out_dir`` start where the one before ended, so an
    immediate second run returns nothing.  Routing is open, with no digit check.
    """
    spec = load_spec(spark, tables_dir, consumer_id).as_open()
    commits = read_commits(spark, table_path(tables_dir, "offset_commits")).where(
        (F.col("consumer_id") == F.lit(consumer_id)) & (F.col("topic") == F.lit(spec.source_topic))
    )
    folder = JobFolder(spark, "resume_route_job", out_dir)
    before = committed_positions(commits).select("partition", "position")
    if not run_route(spark, tables_dir, spec, False, folder, before):
        return _routed_output(spark.createDataFrame([], OUTPUT_SCHEMA))
    return _routed_output(folder.own("routes", OUTPUT_SCHEMA))


# ---------------------------------------------------------------- configuration-driven routing

def config_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every configuration row."""
    v = validate_configs(read_configs(spark, table_path(tables_dir, "route_config")))
    return v.select("consumer_id", "valid", "reason", "mode", "declared_values", "target_topics")


def valid_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_configs(read_configs(spark, table_path(tables_dir, "route_config"))).where("valid")


def config_routing_keys(spark: SparkSession, tables_dir: str, configs: DataFrame) -> DataFrame:
    """Decodable records of each configuration's source topic with that configuration's key.

    Every source record is decoded once, whatever the number of
    configurations reading its topic; the configurations are a small side
    table joined on the source topic (broadcast behind a size check).
    """
    topics = configs.select("source_topic").distinct()
    log = source_log(spark, tables_dir).select("topic", "partition", "offset", "value")
    recs = records_once(join_small(log, topics.withColumnRenamed("source_topic", "topic"), ["topic"], "left_semi"), ["value"])
    return with_config_keys(decode_payload(recs).where("ok"), configs)


def with_config_keys(dec: DataFrame, configs: DataFrame) -> DataFrame:
    """Decoded records under every configuration that reads and routes them."""
    cfg = configs.select(
        F.col("source_topic").alias("topic"), "consumer_id", "target_prefix", "field_name", "declared_values"
    )
    joined = join_small(dec, cfg, ["topic"])
    key = (
        F.when(F.col("field_name") == "id", F.col("id").cast("string"))
        .when(F.col("field_name") == "random", F.col("random").cast("string"))
        .otherwise(F.col("data"))
    )
    keyed = joined.withColumn("route_key", key)
    matches = F.col("declared_values").isNull() | F.array_contains(F.col("declared_values"), F.col("route_key"))
    return keyed.where(matches).withColumn("target_topic", F.concat(F.col("target_prefix"), F.col("route_key")))


def config_route_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Routed records under every valid configuration, written with their payloads."""
    routed = config_routing_keys(spark, tables_dir, valid_configs(spark, tables_dir))
    targets = JobFolder(spark, "config_route_job", out_dir).write(
        "targets", routed.select("consumer_id", "partition", "offset", "target_topic", "value"), ("consumer_id",))
    return targets.select(
        "consumer_id", F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "target_topic"
    )



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over the tables
# registered as views under their names; tests compare both.

_S = f"WITH s AS {SENSOR_DECODED_SQL}"
_DIGITS = "regexp_full_match(route_key, '[0-9]+')"

TOPIC_SCAN_SQL = """SELECT DISTINCT "partition", "offset", "key", value, "timestamp", timestamp_type
FROM source_log WHERE topic = 'sensor_feed'"""

TARGET_READBACK_SQL = """SELECT DISTINCT topic, "partition", "offset", value, "timestamp"
FROM target_log WHERE topic IN ('random1', 'random2', 'random3')"""

DECODE_ERRORS_SQL = f"""SELECT topic, "partition", "offset", reason, size
FROM {decoded_sql('(SELECT DISTINCT topic, "partition", "offset", value FROM source_log)')} WHERE NOT ok"""

VALIDATE_ROUTE_KEY_SQL = f"""{_S} SELECT "partition", "offset", route_key FROM s WHERE ok AND NOT {_DIGITS}"""

ROUTE_OPEN_SQL = f"""{_S} SELECT "partition", "offset", route_key, 'random' || route_key AS target_topic FROM s WHERE ok"""

ROUTE_JOB_SQL = f"""{_S} SELECT "partition" AS src_partition, "offset" AS src_offset,
  'random' || route_key AS target_topic, value FROM s WHERE ok AND {_DIGITS}"""

TARGET_PARTITION_SKEW_SQL = f"""WITH r AS ({ROUTE_JOB_SQL}),
p AS (SELECT target_topic, src_partition, count(*) AS n FROM r GROUP BY ALL)
SELECT target_topic, count(*)::BIGINT AS partitions, sum(n)::BIGINT AS records, max(n)::BIGINT AS busiest_records,
  max(n) / sum(n) AS busiest_share FROM p GROUP BY target_topic"""

ROUTE_CLOSED_JOB_SQL = f"""{_S} SELECT "partition" AS src_partition, "offset" AS src_offset,
  'random' || route_key AS target_topic, value FROM s WHERE ok AND route_key IN ('1', '2', '3')"""

FILTER_BY_VALUE_SQL = f"""{_S} SELECT "partition", "offset", 'random1' AS topic, value FROM s WHERE ok AND route_key = '1'"""

CLONE_FANOUT_SQL = """SELECT b::VARCHAR AS branch, "partition", "offset", value
FROM (SELECT DISTINCT "partition", "offset", value FROM source_log WHERE topic = 'sensor_feed') r, range(4) t(b)"""

KEY_DISTRIBUTION_SQL = f"""{_S} SELECT route_key, count(*)::BIGINT AS records, sum(size)::BIGINT AS bytes,
  count(*) / (SELECT count(*) FROM s WHERE ok) AS share FROM s WHERE ok GROUP BY route_key"""

TOPIC_MESSAGE_STATS_SQL = f"""{_S} SELECT 'random' || route_key AS target_topic, count(*)::BIGINT AS messages,
  sum(size)::BIGINT AS bytes FROM s WHERE ok AND {_DIGITS} GROUP BY 1"""

HOT_TOPICS_TOP_K_SQL = f"""SELECT row_number() OVER (ORDER BY messages DESC, target_topic)::INTEGER AS rank,
  target_topic, messages, bytes FROM ({TOPIC_MESSAGE_STATS_SQL}) ORDER BY messages DESC, target_topic LIMIT 10"""

_BOTH = decoded_sql('(SELECT DISTINCT topic, "partition", "offset", value FROM source_log WHERE topic IN (\'sensor_feed\', \'ledger_feed\'))')

ROUTING_ACCOUNTING_SQL = f"""WITH d AS (SELECT topic, size, ok, random_val::INTEGER::VARCHAR AS route_key FROM {_BOTH}),
c AS (SELECT topic, size, CASE WHEN NOT ok THEN 'malformed' WHEN NOT {_DIGITS} THEN 'bad_key'
  WHEN (topic = 'sensor_feed' AND route_key IN ('1', '2', '3')) OR (topic = 'ledger_feed' AND route_key IN ('4', '5'))
  THEN 'routed' ELSE 'dropped' END AS status FROM d)
SELECT topic, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE status = 'routed')::BIGINT AS routed,
  count(*) FILTER (WHERE status = 'dropped')::BIGINT AS dropped,
  count(*) FILTER (WHERE status = 'bad_key')::BIGINT AS bad_key,
  count(*) FILTER (WHERE status = 'malformed')::BIGINT AS malformed,
  coalesce(sum(size) FILTER (WHERE status = 'routed'), 0)::BIGINT AS routed_bytes
FROM c GROUP BY topic"""

DROPPED_BY_KEY_SQL = f"""{_S} SELECT route_key, count(*)::BIGINT AS records, sum(size)::BIGINT AS bytes
FROM s WHERE ok AND route_key NOT IN ('1', '2', '3') GROUP BY route_key"""

ROUTE_VS_READBACK_SQL = f"""WITH d AS (SELECT topic, size, random_val::INTEGER::VARCHAR AS route_key FROM {_BOTH} WHERE ok),
e AS (SELECT CASE WHEN topic = 'sensor_feed' THEN 'random' ELSE 'lane_' END || route_key AS topic,
  count(*) AS m, sum(size) AS b FROM d WHERE {_DIGITS} GROUP BY 1),
a AS (SELECT topic, count(*) AS m, coalesce(sum(octet_length(value)), 0) AS b
  FROM (SELECT DISTINCT topic, "partition", "offset", value FROM target_log) GROUP BY topic)
SELECT coalesce(e.topic, a.topic) AS topic, coalesce(e.m, 0)::BIGINT AS expected_messages,
  coalesce(e.b, 0)::BIGINT AS expected_bytes, coalesce(a.m, 0)::BIGINT AS actual_messages,
  coalesce(a.b, 0)::BIGINT AS actual_bytes FROM e FULL OUTER JOIN a ON e.topic = a.topic"""

RESUME_ROUTE_JOB_SQL = f"""{_S}, p AS (
  SELECT "partition", "offset" AS position FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, "offset" DESC) AS k
    FROM offset_commits WHERE consumer_id = 'open_router' AND topic = 'sensor_feed') WHERE k = 1)
SELECT s."partition" AS src_partition, s."offset" AS src_offset, 'open_' || route_key AS target_topic, value
FROM s LEFT JOIN p ON s."partition" = p."partition" WHERE ok AND s."offset" >= coalesce(p.position, 0)"""

CONFIG_ROUTE_JOB_SQL = f"""WITH cfg AS (SELECT consumer_id, source_topic, target_prefix, field_name, value_set FROM route_config
  WHERE field_name IN ('id', 'random', 'data') AND target_prefix IS NOT NULL),
vals AS (SELECT DISTINCT consumer_id, unnest(string_split(value_set, ',')) AS v FROM cfg WHERE value_set IS NOT NULL),
r AS (SELECT topic, "partition", "offset", id_val::INTEGER::VARCHAR AS id_text,
  random_val::INTEGER::VARCHAR AS random_text, data_hex
  FROM {decoded_sql('(SELECT DISTINCT topic, "partition", "offset", value FROM source_log)')} WHERE ok),
k AS (SELECT c.consumer_id, c.target_prefix, c.field_name, c.value_set, r.* FROM cfg c JOIN r ON r.topic = c.source_topic)
SELECT k.consumer_id, "partition" AS src_partition, "offset" AS src_offset, target_prefix || vals.v AS target_topic
FROM k JOIN vals ON vals.consumer_id = k.consumer_id
  AND ((field_name = 'id' AND id_text = vals.v) OR (field_name = 'random' AND random_text = vals.v)
       OR (field_name = 'data' AND data_hex = hex(encode(vals.v))))
UNION ALL
SELECT consumer_id, "partition", "offset", target_prefix || CASE WHEN field_name = 'id' THEN id_text ELSE random_text END
FROM k WHERE value_set IS NULL AND field_name IN ('id', 'random')"""
