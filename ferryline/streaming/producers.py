"""Each producer's newest message, kept in a table while the source topics stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ferryline.functions.avro import decode_payload
from ferryline.streaming.changes import ChangeTable

NEWEST_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("producer", T.BinaryType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("random", T.IntegerType()),
        T.StructField("data", T.StringType()),
    ]
)


def newest_messages(messages: DataFrame) -> DataFrame:
    """One message per topic and producer: the latest by time, then partition, then offset."""
    newest = F.max(F.struct("timestamp", "partition", "offset", "id", "random", "data")).alias("newest")
    return messages.groupBy("topic", "producer").agg(newest).select("topic", "producer", "newest.*").select(*NEWEST_SCHEMA.names)


def producer_table(spark: SparkSession, path: str) -> ChangeTable:
    return ChangeTable(spark, path, NEWEST_SCHEMA, newest_messages)


def start_producer_state(log: DataFrame, path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``path`` up to date with a stream of topic-log records.

    Records without a key or with an undecodable payload do not count.  The newest of a set of messages does not depend on
    their order or number of copies, so batches may arrive late, split or twice.  Read the table with
    ``producer_table(spark, path).read()``.
    """
    table = producer_table(log.sparkSession, path)
    decoded = decode_payload(log.where("key IS NOT NULL")).where("ok").withColumn("producer", F.col("key")).select(*NEWEST_SCHEMA.names)
    stream = decoded.writeStream.foreachBatch(lambda batch, i: table.append(newest_messages(batch), i)).option("checkpointLocation", checkpoint_path)
    return (stream.trigger(availableNow=True) if available_now else stream).start()
