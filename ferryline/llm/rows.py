"""Keeping a caller's columns apart from an operator's own, and reading tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def column(name: str) -> Column:
    """A column by its literal name, dots included."""
    return F.col(f"`{name.replace('`', '``')}`")


def packed(df: DataFrame, **own: Column) -> DataFrame:
    """The caller's columns as one struct ``row``, beside the operator's own columns.

    Names inside the struct cannot clash with names that an operator uses.
    """
    return df.select(F.struct(*[column(c) for c in df.columns]).alias("row"), *[c.alias(k) for k, c in own.items()])


def unpacked(df: DataFrame, columns: list[str], **own: Column) -> DataFrame:
    """The caller's columns again, with the operator's results.

    A result replaces a caller's column of the same name.
    """
    kept = [F.col("row").getField(c).alias(c) for c in columns if c.lower() not in {k.lower() for k in own}]
    return df.select(*kept, *[c.alias(k) for k, c in own.items()])


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, the one of ``spark.checkpoint.dir``, which every machine of a cluster shares.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read from there, so a lost executor costs nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, as a compressed Parquet table: for large tables that are read several times."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
