"""Side tables: consumer position commits, routing configurations and meter probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("consumer_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("consumer_id", T.StringType()),
        T.StructField("source_topic", T.StringType()),
        T.StructField("target_prefix", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("value_set", T.StringType()),
        T.StructField("verify", T.BooleanType()),
        T.StructField("performance", T.BooleanType()),
        T.StructField("broker_url", T.StringType()),
        T.StructField("coordinator_url", T.StringType()),
        T.StructField("coordinator_root", T.StringType()),
        T.StructField("local", T.BooleanType()),
    ]
)

PROBE_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("consumer_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("src_topic", T.StringType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def read_configs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CONFIG_SCHEMA).parquet(path)


def read_probes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROBE_SCHEMA).parquet(path)


def probes_once(probes: DataFrame) -> DataFrame:
    """One row per probe; probes stored twice are exact copies."""
    return probes.distinct()
