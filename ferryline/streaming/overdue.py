"""Alerts for messages that have not reached their target topic in time, while both logs stream in.

Within a topic and payload, the k-th received copy delivers the k-th sent one, in time order.  Logs arrive in any
order, so a record may still change which copy delivers which.  Three tables therefore
outlive the batches: every copy seen (a digest stands for its payload), the delivery of every sent copy, and the
latest time seen in either log.  A batch pairs anew only the payloads that it brings; a copy
without a delivery becomes overdue as time moves on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ferryline.functions.avro import decode_payload
from ferryline.functions.text import topic_name
from ferryline.operators import reconcile as V
from ferryline.plans.config import RouteSpec
from ferryline.streaming.changes import ChangeTable
from ferryline.streaming.common import write_version

SENT_ID = ["topic", "partition", "offset"]
COPY_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("w", T.IntegerType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("at", T.TimestampType()),
    ]
)
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
CLOCK_SCHEMA = T.StructType([T.StructField("now_us", T.LongType())])


def _last_delivery(rows: DataFrame) -> DataFrame:
    last = F.max(F.struct("batch", "sent_at", "arrived_at")).alias("last")
    return rows.groupBy(*SENT_ID).agg(last).select(*SENT_ID, "last.*")


@dataclass(frozen=True)
class OverdueBoard:
    """The tables of one job under ``path``; ``late_us`` is the time that a delivery may take."""

    spark: SparkSession
    path: str
    late_us: int = V.LATE_AFTER_US

    @property
    def copies(self) -> ChangeTable:
        return ChangeTable(self.spark, f"{self.path}/copies", COPY_SCHEMA, DataFrame.distinct)

    @property
    def deliveries(self) -> ChangeTable:
        return ChangeTable(self.spark, f"{self.path}/deliveries", DELIVERY_SCHEMA, _last_delivery)

    @property
    def clock(self) -> ChangeTable:
        return ChangeTable(self.spark, f"{self.path}/clock", CLOCK_SCHEMA, lambda rows: rows.agg(F.max("now_us").alias("now_us")))

    def overdue(self, before: int | None = None) -> DataFrame:
        """Sent copies delivered too late or, by the latest time seen, not yet (``arrived_at`` is NULL)."""
        now = self.clock.read(before).agg(F.max("now_us")).first()[0]
        until = F.coalesce(F.unix_micros("arrived_at"), F.lit(now).cast("long"))
        return self.deliveries.read(before).where(until - F.unix_micros("sent_at") > self.late_us).select(*SENT_ID, "sent_at", "arrived_at")

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Take in one batch of :func:`copies_of` and write the alerts that it raises, closes and withdraws."""
        records = records.persist()
        try:
            self.clock.append(records.agg(F.max(F.unix_micros("at")).alias("now_us")), batch_id)
            new = records.where("topic IS NOT NULL AND value IS NOT NULL")
            self.copies.append(new, batch_id)
            known = self.copies.read(batch_id + 1).join(new.select("topic", "value").distinct(), ["topic", "value"], "left_semi")
            pairs = V.pair_copies(known, ("partition", "offset")).where("sent_at IS NOT NULL")
            self.deliveries.append(pairs.select(
                "topic", F.col("sent_partition").alias("partition"), F.col("sent_offset").alias("offset"), F.lit(batch_id).cast("long").alias("batch"),
                "sent_at", F.col("received_at").alias("arrived_at")), batch_id)
        finally:
            records.unpersist()
        was = self.overdue(batch_id).select(*SENT_ID, F.col("sent_at").alias("was_sent"), F.col("arrived_at").alias("had_arrived"))
        both = was.join(self.overdue(batch_id + 1), SENT_ID, "full")
        change = F.when(F.col("was_sent").isNull(), "raised").when(F.col("sent_at").isNull(), "withdrawn").when(
            ~F.col("arrived_at").eqNullSafe(F.col("had_arrived")), F.when(F.col("arrived_at").isNull(), "reopened").otherwise("closed"))
        alerts = both.select(change.alias("change"), *SENT_ID, F.coalesce("sent_at", "was_sent").alias("sent_at"), "arrived_at")
        write_version(alerts.where("change IS NOT NULL"), f"{self.path}/alerts", batch_id)


def copies_of(source: DataFrame, target: DataFrame, spec: RouteSpec) -> DataFrame:
    """Records of both logs as sent and received copies; ``topic`` is NULL for those that only tell the time."""
    key = F.col(spec.field).cast("string")
    routed = (F.col("topic") == F.lit(spec.source_topic)) & F.col("ok") & key.isin(list(spec.values))

    def side(log: DataFrame, topic, w: int) -> DataFrame:
        return log.select(topic.alias("topic"), F.lit(w).alias("w"), "partition", "offset", V.payload_hash("value").alias("value"), F.col("timestamp").alias("at"))

    sent = side(decode_payload(source), F.when(routed, topic_name(spec.prefix, key)), V.SENT)
    return sent.unionByName(side(target, F.when(F.col("topic").isin(list(spec.target_topics)), F.col("topic")), V.RECEIVED))


def start_overdue_alerts(source: DataFrame, target: DataFrame, spec: RouteSpec, board: OverdueBoard, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Watch two streams of topic-log records; alerts are written per batch under ``alerts`` in the board's folder."""
    stream = copies_of(source, target, spec).writeStream.foreachBatch(board.apply).option("checkpointLocation", checkpoint_path)
    return (stream.trigger(availableNow=True) if available_now else stream).start()
