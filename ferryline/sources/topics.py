"""Topic logs as DataFrames.

A topic log is a table of raw broker records with the columns of a Kafka
consumer record: ``topic, partition, offset, key, value, timestamp,
timestamp_type``.  ``(topic, partition, offset)`` identifies a record; a log
may store a record more than once, always as an exact copy, so every reader
counts it once.

Logs are read with a fixed schema (no inference), and readers select the
columns they need before deduplicating, so only those columns reach the
shuffle.  Deduplication is a ``distinct`` over the record id plus the needed
columns: copies are identical, so this equals keeping one row per id, and it
plans as a hash aggregate with map-side partial deduplication (keeping one
row per id with ``dropDuplicates`` plans a sort aggregate when the other
columns are strings or bytes).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_ID = ("topic", "partition", "offset")

LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet-backed topic log (file, folder, or ``topic=`` partitioned folder)."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def records_once(log: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per record id with the requested columns; stored copies collapse."""
    cols = list(RECORD_ID) + [c for c in columns if c not in RECORD_ID]
    return log.select(*cols).distinct()


def scan_topic(log: DataFrame, topic: str, columns: Sequence[str] = ("key", "value", "timestamp", "timestamp_type")) -> DataFrame:
    """Records of one topic, each once.  The topic filter reaches the Parquet scan."""
    return records_once(log.where(F.col("topic") == F.lit(topic)), columns)


def read_targets(log: DataFrame, topics: Iterable[str], columns: Sequence[str] = ("value", "timestamp")) -> DataFrame:
    """Records of the named target topics, each once, payloads untouched."""
    names = sorted(set(topics))
    return records_once(log.where(F.col("topic").isin(names)), columns)


def write_topics(df: DataFrame, path: str, topic_col: str = "topic", mode: str = "append") -> None:
    """File-backed topic sink: one ``topic=<name>`` folder per target topic."""
    df.write.mode(mode).partitionBy(topic_col).parquet(path)


def kafka_source_options(bootstrap_servers: str, topics: Iterable[str], starting_offsets: str = "earliest",
                         max_offsets_per_trigger: int | None = None, consumer_group: str | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` equivalent to a topic-log scan.

    Needs the spark-sql-kafka package on the classpath.  The resulting frame's
    ``timestampType`` column corresponds to ``timestamp_type`` here (see
    :func:`from_kafka_frame`).
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(sorted(set(topics))),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if consumer_group is not None:
        opts["kafka.group.id"] = consumer_group
    return opts


def from_kafka_frame(df: DataFrame) -> DataFrame:
    """Rename a Kafka source frame to the topic-log columns."""
    return df.select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        F.col("timestampType").alias("timestamp_type"),
    )
