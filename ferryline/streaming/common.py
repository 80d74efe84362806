"""Shared pieces of the streaming jobs: sources, per-batch outputs and table versions.

Every streaming job here runs with a checkpoint folder of its own, so a
restart continues where the last committed micro-batch ended.  Outputs are
written from ``foreachBatch`` into a folder named by the batch id and
overwritten on a retry, which makes each batch's effect idempotent: a batch
that is run again after a failure replaces its own output instead of adding
to it.  Small tables that a batch rewrites as a whole (the status board, throughput
reports) are kept as versions, one per batch id; a batch reads the latest
version below its own id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ferryline.sources.tables import PROBE_SCHEMA
from ferryline.sources.topics import LOG_SCHEMA, RECORD_ID

BATCH_COL = "batch"
VERSION_COL = "v"


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None) -> DataStreamReader:
    r = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of topic-log Parquet files as a stream, with the fixed log schema.

    ``max_files_per_trigger`` bounds the records admitted per micro-batch;
    when each landed file holds at most N records of a partition, one file
    per trigger admits at most N records per partition.
    """
    return _reader(spark, LOG_SCHEMA, max_files_per_trigger).parquet(path)


def read_probe_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _reader(spark, PROBE_SCHEMA, max_files_per_trigger).parquet(path)


def records_once_stream(log: DataFrame, log_name: str | None = None) -> DataFrame:
    """Drop stored copies of a record across all batches (state keyed by record id).

    No watermark: a copy may arrive any time later and still adds nothing.
    The state holds one entry per record id, so large streams should use the
    RocksDB state store provider.
    """
    keys = list(RECORD_ID) if log_name is None else [log_name, *RECORD_ID]
    return log.dropDuplicates(keys)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``path/batch=<id>``, replacing an earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")


# Offsets whose records of one topic go to one file.  A busy topic has several ranges, so no task writes all of it.
FILE_OFFSETS = 1 << 20


def write_routed(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's routed records under their target topics, few files per topic.

    ``df`` has ``target_topic`` and ``src_offset``.  Without the shuffle every task would open a file for
    each topic that it meets.
    """
    together = df.repartition("target_topic", F.floor(F.col("src_offset") / FILE_OFFSETS))
    write_batch(together, path, batch_id, ("target_topic",))


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write a table version under ``path/v=<version>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{VERSION_COL}={version}")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions present under ``path`` (folders ``v=<n>`` with a success marker)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{VERSION_COL}="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest complete version, optionally only among versions below ``before``."""
    vs = [v for v in versions(spark, path) if before is None or v < before]
    return vs[-1] if vs else None


def read_version(spark: SparkSession, path: str, version: int, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{VERSION_COL}={version}")


def has_batches(spark: SparkSession, path: str) -> bool:
    """True once at least one per-batch output exists under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    return any(st.isDirectory() and st.getPath().getName().startswith(f"{BATCH_COL}=") for st in fs.listStatus(hpath))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All per-batch outputs under ``path`` as one table (without the batch column)."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    df = r.option("basePath", path).parquet(f"{path.rstrip('/')}/{BATCH_COL}=*")
    return df.drop(BATCH_COL)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
