"""Tables that a stream keeps up to date by appending changes.

Every micro-batch writes its own rows, and every ``COMPACT_EVERY`` batches the table is folded into a new
base, so a reader opens few folders.  A batch that runs again replaces its own rows and changes nothing else.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ferryline.streaming.common import latest_version, versions, write_version

COMPACT_EVERY = 16


@dataclass(frozen=True)
class ChangeTable:
    """A table of ``schema`` at ``path``; ``fold`` turns its rows from all batches, folded before or not, into the table."""

    spark: SparkSession
    path: str
    schema: T.StructType
    fold: Callable[[DataFrame], DataFrame]

    def read(self, before: int | None = None) -> DataFrame:
        """The table as it stands, or as it stood before a batch."""
        base = latest_version(self.spark, f"{self.path}/base", before)
        later = [v for v in versions(self.spark, f"{self.path}/changes") if (base is None or v > base) and (before is None or v < before)]
        folders = [f"{self.path}/changes/v={v}" for v in later] + ([] if base is None else [f"{self.path}/base/v={base}"])
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.fold(self.spark.read.schema(self.schema).parquet(*folders)).select(*self.schema.names)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        write_version(rows.select(*self.schema.names), f"{self.path}/changes", batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0 and batch_id not in versions(self.spark, f"{self.path}/base"):
            write_version(self.read(batch_id + 1), f"{self.path}/base", batch_id)
