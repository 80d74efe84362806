"""Continuous reconciliation of a source topic with its declared target topics.

Both logs arrive as streams.  The verifier keeps a table of the payloads that still wait
for a partner.  It is log-structured: every micro-batch sums its own arrivals per topic and
payload and appends the sums as changes, and every ``COMPACT_EVERY`` batches the changes
are folded into a new base, which leaves out what has cancelled.  Nothing expires, so a partner that
arrives many batches later still cancels its payload.  All of it is plain aggregation and
joins; a micro-batch looks up only the payloads it brings.

In the copy-for-copy mode a payload's number is the copies sent minus those received.  In the
parity mode any two equal payloads cancel, whichever side they came from, and the number is the
count of arrivals modulo two.

The status board, one row per topic with its pending count, is written as a version per
batch.  A retried batch reads only what earlier batches wrote and replaces its own outputs, so
it changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ferryline.functions.avro import decode_payload
from ferryline.functions.text import topic_name
from ferryline.operators import reconcile as V
from ferryline.plans.config import RouteSpec
from ferryline.streaming.common import latest_version, read_log_stream, read_version, records_once_stream, versions, write_version

COMPACT_EVERY = 16

PENDING_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("value", T.BinaryType()), T.StructField("net", T.LongType())]
)
BOARD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("checked_at", T.TimestampType()),
        T.StructField("verified", T.BooleanType()),
    ]
)
BOARD_STATE_SCHEMA = T.StructType(BOARD_SCHEMA.fields + [T.StructField("pending", T.LongType())])


def arrivals_stream(spark: SparkSession, source_path: str, target_path: str, spec: RouteSpec,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Sent and received records as one stream of ``topic, w, value, at``, each record once."""
    src = read_log_stream(spark, source_path, max_files_per_trigger).where(F.col("topic") == F.lit(spec.source_topic))
    src = records_once_stream(src).select("partition", "offset", "value", "timestamp")
    dec = decode_payload(src).where("ok")
    key = F.col(spec.field).cast("string")
    sent = dec.where(key.isin(list(spec.values))).select(
        topic_name(spec.prefix, key).alias("topic"), F.lit(V.SENT).alias("w"), "value", F.col("timestamp").alias("at")
    )
    tgt = read_log_stream(spark, target_path, max_files_per_trigger).where(F.col("topic").isin(list(spec.target_topics)))
    received = records_once_stream(tgt).select("topic", F.lit(V.RECEIVED).alias("w"), "value", F.col("timestamp").alias("at"))
    return sent.unionByName(received)


def _settled(net: Column, parity: bool) -> Column:
    """What is left of a payload's summed arrivals."""
    return F.pmod(net, F.lit(2)).cast("bigint") if parity else net


def pending_table(spark: SparkSession, path: str, parity: bool = False, before: int | None = None,
                  keys: DataFrame | None = None) -> DataFrame:
    """Payloads that wait for a partner, with their number ``net``.

    ``before`` leaves out that batch and later ones; ``keys`` (``topic, value``) restricts the look-up to
    those payloads.
    """
    base = latest_version(spark, f"{path}/base", before)
    later = [v for v in versions(spark, f"{path}/changes") if (base is None or v > base) and (before is None or v < before)]
    parts = [read_version(spark, f"{path}/changes", v, PENDING_SCHEMA) for v in later]
    if base is not None:
        parts.append(read_version(spark, f"{path}/base", base, PENDING_SCHEMA))
    if not parts:
        return spark.createDataFrame([], PENDING_SCHEMA)
    rows = reduce(DataFrame.unionByName, parts)
    if keys is not None:
        wanted = keys.select(F.col("topic").alias("t"), F.col("value").alias("v"))
        rows = rows.join(wanted, (F.col("topic") == F.col("t")) & F.col("value").eqNullSafe(F.col("v")), "left_semi")
    summed = rows.groupBy("topic", "value").agg(F.sum("net").alias("net"))
    return summed.select("topic", "value", _settled(F.col("net"), parity).alias("net")).where("net <> 0")


def apply_arrivals(spark: SparkSession, arrivals: DataFrame, batch_id: int, pending_path: str, board_path: str, parity: bool = False) -> None:
    """Add one batch of arrivals (``topic, w, value, at``) to the pending table and the board."""
    weight = F.lit(1).cast("bigint") if parity else F.col("w").cast("bigint")
    changes = arrivals.groupBy("topic", "value").agg(F.sum(weight).alias("net"), F.max("at").alias("at")).persist()
    try:
        before = pending_table(spark, pending_path, parity, batch_id, changes)
        write_version(changes.select(*PENDING_SCHEMA.names), f"{pending_path}/changes", batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            write_version(pending_table(spark, pending_path, parity, batch_id + 1), f"{pending_path}/base", batch_id)

        old = before.select(F.col("topic").alias("t"), F.col("value").alias("v"), F.col("net").alias("was"))
        both = changes.join(old, (F.col("topic") == F.col("t")) & F.col("value").eqNullSafe(F.col("v")), "left")
        was = F.coalesce("was", F.lit(0).cast("bigint"))
        delta = both.groupBy("topic").agg(
            F.sum(F.abs(_settled(was + F.col("net"), parity)) - F.abs(was)).alias("delta"), F.max("at").alias("batch_at"))
        board_v = latest_version(spark, board_path, before=batch_id)
        board = (
            read_version(spark, board_path, board_v, BOARD_STATE_SCHEMA)
            if board_v is not None
            else spark.createDataFrame([], BOARD_STATE_SCHEMA)
        )
        pending = F.coalesce("pending", F.lit(0).cast("bigint")) + F.coalesce("delta", F.lit(0).cast("bigint"))
        write_version(board.join(delta, "topic", "full").select(
            "topic", F.greatest("batch_at", "checked_at").alias("checked_at"), (pending == 0).alias("verified"), pending.alias("pending")), board_path, batch_id)
    finally:
        changes.unpersist()


def start_verify_stream(spark: SparkSession, source_path: str, target_path: str, pending_path: str,
                        board_path: str, checkpoint_path: str, spec: RouteSpec,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        parity: bool = False) -> StreamingQuery:
    """Reconcile continuously, copy for copy or in the parity mode; see the module docstring.

    Read the payloads that wait with :func:`pending_table` from ``pending_path``, and
    the board with :func:`current_table` from ``board_path``.
    """
    stream = arrivals_stream(spark, source_path, target_path, spec, max_files_per_trigger)
    w = stream.writeStream.foreachBatch(lambda b, i: apply_arrivals(spark, b, i, pending_path, board_path, parity)).option(
        "checkpointLocation", checkpoint_path)
    return (w.trigger(availableNow=True) if available_now else w).start()


def current_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version of a versioned table such as the board (empty before the first batch)."""
    v = latest_version(spark, path)
    return read_version(spark, path, v, schema) if v is not None else spark.createDataFrame([], schema)
