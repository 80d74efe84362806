"""Output folders of batch jobs that run again and again.

A run writes its tables into folders of its own and commits at the end: one small table
that names the run and holds the job's new positions.  Readers see committed runs
only.  So a run that was cut off leaves nothing behind that counts, and can simply be
repeated; and nothing that an earlier run wrote is ever replaced or deleted.  One run at
a time may write to a folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ferryline.streaming.common import latest_version, read_version, versions, write_version

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("consumer_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("position", T.LongType()),
    ]
)


def new_folder(spark: SparkSession, job: str) -> str:
    """A new folder for a job's outputs, beside the session's checkpoints, which all machines share."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return f"{context.getCheckpointDir()}/{job}-{uuid.uuid4().hex}"


class JobFolder:
    """One run's view of a job's output folder (a new folder where none is given)."""

    def __init__(self, spark: SparkSession, job: str, path: str | None = None):
        self.spark = spark
        self.path = (path or new_folder(spark, job)).rstrip("/")
        self.run = uuid.uuid4().hex

    def _commits(self) -> str:
        return f"{self.path}/commits"

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write one of this run's tables and return it as read back."""
        folder = f"{self.path}/{name}/run={self.run}"
        df.write.partitionBy(*partition_by).parquet(folder)
        return self.own(name, df.schema)

    def own(self, name: str, schema: T.StructType) -> DataFrame:
        """A table that this run wrote."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}/run={self.run}").select(*schema.names)

    def positions(self) -> DataFrame:
        """Committed positions per consumer and source partition: the next offset to read."""
        version = latest_version(self.spark, self._commits())
        if version is None:
            return self.spark.createDataFrame([], POSITION_SCHEMA).drop("run")
        return read_version(self.spark, self._commits(), version, POSITION_SCHEMA).drop("run")

    def commit(self, moved: DataFrame) -> None:
        """Make this run's tables count, together with the positions that it moved."""
        kept = self.positions().join(moved, ["consumer_id", "topic", "partition"], "left_anti")
        rows = kept.unionByName(moved.select(*kept.columns))
        rows = self.spark.createDataFrame([(self.run, None, None, None, None)], POSITION_SCHEMA).unionByName(rows, allowMissingColumns=True)
        write_version(rows, self._commits(), (latest_version(self.spark, self._commits()) or 0) + 1)

    def committed(self, name: str, schema: T.StructType) -> DataFrame:
        """A table's rows from all committed runs."""
        runs = [row["run"] for v in versions(self.spark, self._commits())
                for row in read_version(self.spark, self._commits(), v, POSITION_SCHEMA).where("run IS NOT NULL").collect()]
        if not runs:
            return self.spark.createDataFrame([], schema)
        parts = [self.spark.read.schema(schema).parquet(f"{self.path}/{name}/run={run}").select(*schema.names) for run in runs]
        return reduce(DataFrame.unionByName, parts)
