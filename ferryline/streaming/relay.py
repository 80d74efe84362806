"""Relay of broker records from source topics to their target topics, as a stream.

The source is any stream with the columns of a broker source, and the sink any function that
takes a micro-batch of broker records; ``folder_sink`` and ``broker_sink`` are given.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferryline.functions.avro import decode_payload
from ferryline.functions.text import is_all_digits, topic_name
from ferryline.operators.routing import BAD_KEY
from ferryline.sources.topics import from_kafka_frame
from ferryline.streaming.common import records_once_stream, write_batch

Sink = Callable[[DataFrame, int], None]
BROKER_COLUMNS = ["topic", "partition", "key", "value"]  # what a broker sink takes


def folder_sink(path: str) -> Sink:
    """Micro-batches as Parquet, one folder per batch, so a batch that runs again replaces its own rows."""
    return lambda records, batch_id: write_batch(records, path, batch_id)


def broker_sink(bootstrap_servers: str, options: Mapping[str, str] | None = None) -> Sink:
    """Micro-batches to a broker, each record to the topic and partition that it names.

    A batch that runs again after a failure is sent again: the broker gets every record at least once.
    """
    def send(records: DataFrame, _: int) -> None:
        records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).options(**(options or {})).save()

    return send


def start_relay(source: DataFrame, sink: Sink, quarantine: Sink, checkpoint_path: str, prefixes: Mapping[str, str],
                field: str = "random", available_now: bool = True) -> StreamingQuery:
    """Relay every record of the topics in ``prefixes`` to the topic named prefix plus key.

    Partition number, key and payload stay as they are.  Undecodable payloads and keys that are not all
    digits go to ``quarantine`` with a reason.  Copies of a record are relayed once, whenever they arrive.
    """
    if "timestampType" in source.columns:
        source = from_kafka_frame(source)
    prefix = F.lit(None).cast("string")
    for topic, text in prefixes.items():
        prefix = F.when(F.col("topic") == topic, F.lit(text)).otherwise(prefix)
    records = records_once_stream(source.where(F.col("topic").isin(list(prefixes)))).select("topic", "partition", "offset", "key", "value")
    decoded = decode_payload(records)
    route_key = F.when(F.col("ok"), F.col(field).cast("string"))
    judged = decoded.select(
        F.col("topic").alias("source_topic"), "partition", "offset", "key", "value",
        F.when(~F.col("ok"), F.col("reason")).when(~is_all_digits(route_key), F.lit(BAD_KEY)).alias("reason"), topic_name(prefix, route_key).alias("topic"))

    def relay(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink(batch.where("reason IS NULL").select(*BROKER_COLUMNS), batch_id)
            quarantine(batch.where("reason IS NOT NULL").select("source_topic", "partition", "offset", "reason", "key", "value"), batch_id)
        finally:
            batch.unpersist()

    writer = judged.writeStream.foreachBatch(relay).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
