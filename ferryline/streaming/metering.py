"""Streaming throughput reports over probes that arrive late and repeated.

Probes are deduplicated by probe id across batches (state keyed by probe
id) and appended to a probe table, one folder per batch.  Late probes can
merge, split or extend bursts, so after every batch the report is
recomputed from the accumulated probes and written as a new version; once
all probes are in, the latest version equals the batch report.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ferryline.operators import metering as M
from ferryline.operators import routing as R
from ferryline.plans.config import RouteSpec
from ferryline.sources.tables import PROBE_SCHEMA
from ferryline.streaming.common import (
    read_batches,
    read_log_stream,
    read_probe_stream,
    records_once_stream,
    write_batch,
    write_routed,
    write_version,
)

TIMING_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("read_at", T.TimestampType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def start_measure_stream(spark: SparkSession, probe_path: str, store_path: str, report_path: str,
                         checkpoint_path: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the per-burst report up to date while probes stream in."""
    probes = read_probe_stream(spark, probe_path, max_files_per_trigger).dropDuplicates(["probe_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*[f.name for f in PROBE_SCHEMA.fields]), store_path, batch_id)
        seen = read_batches(spark, store_path).select(*[f.name for f in PROBE_SCHEMA.fields])
        write_version(M.throughput(seen), report_path, batch_id)

    w = probes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_path)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_live_measure(spark: SparkSession, source_path: str, routed_path: str, timing_path: str,
                       checkpoint_path: str, spec: RouteSpec, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Route a topic while timing this run: one timing row per micro-batch.

    ``read_at`` is when the batch's records were taken from the source and
    ``written_at`` when the sink write returned; messages and bytes are the
    batch's routed records.  :func:`live_report` turns the timings into
    bursts and rates.  Times are only as fine as a micro-batch.
    """
    log = read_log_stream(spark, source_path, max_files_per_trigger).where(F.col("topic") == F.lit(spec.source_topic))
    recs = records_once_stream(log).select("partition", "offset", "value")
    classes = R.routing_classes(recs, spec.field, spec.prefix, spec.values, digit_check=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        read_at = time.time()
        routed = batch.where(F.col("status") == R.ROUTED).select(
            F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "value", "target_topic"
        ).persist()
        try:
            write_routed(routed, routed_path, batch_id)
            written_at = time.time()
            totals = routed.agg(F.count(F.lit(1)).alias("m"), F.sum(F.octet_length("value")).alias("b")).first()
        finally:
            routed.unpersist()
        row = [(batch_id, _ts(read_at), _ts(written_at), int(totals["m"]), int(totals["b"] or 0))]
        write_batch(spark.createDataFrame(row, TIMING_SCHEMA), timing_path, batch_id)

    w = classes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_path)
    return (w.trigger(availableNow=True) if available_now else w).start()


def _ts(seconds: float):
    import datetime as _dt

    return _dt.datetime.fromtimestamp(seconds, tz=_dt.timezone.utc)


def live_report(timings: DataFrame, gap_us: int = M.IDLE_GAP_US) -> DataFrame:
    """Bursts of micro-batches split where writes are more than the idle gap apart."""
    as_probes = timings.select(
        F.col("batch_id").alias("probe_id"), F.lit("live").alias("consumer_id"), F.lit(M.WRITTEN).alias("kind"),
        F.col("written_at").alias("at"), F.col("bytes").cast("bigint").alias("size"),
        F.lit("batch").alias("src_topic"), F.lit(0).alias("src_partition"), F.col("batch_id").alias("src_offset"),
        "messages", "read_at",
    )
    s = M.sessions(as_probes, gap_us)
    per = s.groupBy("session_start").agg(
        F.min("read_at").alias("first_read"), F.max("at").alias("last_write"),
        F.sum("messages").cast("bigint").alias("messages"), F.sum("size").cast("bigint").alias("bytes"),
    )
    elapsed_s = (F.unix_micros("last_write") - F.unix_micros("first_read")) / F.lit(1_000_000.0)
    return per.select(
        "session_start", "first_read", "last_write", "messages", "bytes",
        F.when(elapsed_s > 0, F.col("messages") / elapsed_s).alias("records_per_s"),
        F.when(elapsed_s > 0, F.col("bytes") / elapsed_s).alias("bytes_per_s"),
    )
