"""Running values over ordered groups that may be arbitrarily large.

A window function ``partitionBy(group).orderBy(...)`` sends each group to a
single task.  With a handful of groups (two measuring jobs, three target
topics) that is a handful of tasks for the whole table, and one hot group
sets the running time.  ``ordered_scan`` computes the same running values
with work spread evenly over ``chunks`` tasks, in Spark's own functions:

1. The rows are range-partitioned on ``(group..., order...)``, so a hot group
   is split across many chunks, and every row gets its place in that order.
   This is stored once (see ``materialize``).
2. Window functions over ``(chunk, group)`` give the running values inside
   each chunk.
3. A table with one row per chunk holds the running values of the chunk's last
   group; combined in chunk order it tells what each chunk continues.  It is
   broadcast: its size is bounded by the number of chunks, not by the data.

All columns pass through untouched, times included.  They are all shuffled, so
callers hand over keys and numbers, and hashes instead of payloads.

Supported scans, all over non-NULL BIGINT inputs, inclusive of the row:
``sum`` (running total), ``max`` (running maximum), ``lag`` (the
previous row's value in the group, NULL on a group's first row) and
``session`` (over a time column: the time of the row that opened the row's
session, where a row opens one when it is its group's first or comes more
than ``gap`` after the previous row).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PLACE, _CHUNK = "__place", "__chunk"
ROW_BITS = 33  # monotonically_increasing_id() counts rows in the lower 33 bits


@dataclass(frozen=True)
class Scan:
    """One running value: ``kind`` of ``source`` within the group, written to ``target``."""

    kind: str
    source: str
    target: str
    gap: int | None = None  # session scans only: the largest gap inside a session

    def __post_init__(self) -> None:
        if self.kind not in ("sum", "max", "lag", "session"):
            raise ValueError(f"unknown scan {self.kind!r}; use 'sum', 'max', 'lag' or 'session'")
        if (self.kind == "session") != (self.gap is not None):
            raise ValueError("a gap is given for session scans, and only for them")
        if self.gap is not None and self.gap < 0:
            raise ValueError("the session gap cannot be negative")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder (the session's ``spark.checkpoint.dir``) the rows
    are written there and read back: a reliable checkpoint, which survives a
    lost executor without recomputation.  Without one, the rows are persisted
    to executor memory and disk instead, and a lost block is recomputed.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _same_group(group: list[str], prefix: str) -> Column:
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(prefix + c))
    return same


def ordered_scan(df: DataFrame, group: Sequence[str], order: Sequence[str], scans: Sequence[Scan],
                 chunks: int | None = None) -> DataFrame:
    """Add running ``scans`` per ``group`` in ``order`` (which must be unique within a group)."""
    group, order, scans = list(group), list(order), list(scans)
    if not group:
        raise ValueError("ordered_scan needs at least one group column")
    if chunks is None:
        chunks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = group + order
    placed = materialize(
        df.repartitionByRange(chunks, *keys).sortWithinPartitions(*keys).withColumn(_PLACE, F.monotonically_increasing_id())
    ).withColumn(_CHUNK, F.shiftright(_PLACE, ROW_BITS))

    # Each chunk's last row, and beside each chunk the last row of the one before it.
    last_places = placed.groupBy(_CHUNK).agg(F.max(_PLACE).alias(_PLACE))
    by_chunk = Window.orderBy(_CHUNK)
    sources = sorted({s.source for s in scans if s.kind in ("lag", "session")})
    ends = placed.join(F.broadcast(last_places.select(_PLACE)), _PLACE, "left_semi").select(
        _CHUNK, *[F.col(c).alias("__end_" + c) for c in group], *[F.col(c).alias("__at_" + c) for c in sources])
    ends = materialize(ends)
    before = ends.select(
        _CHUNK, F.lag(F.lit(True)).over(by_chunk).alias("__follows"),
        *[F.lag("__end_" + c).over(by_chunk).alias("__prev_" + c) for c in group],
        *[F.lag("__at_" + c).over(by_chunk).alias("__before_" + c) for c in sources])

    local = Window.partitionBy(_CHUNK, *group).orderBy(_PLACE)
    rows = placed.join(F.broadcast(before), _CHUNK, "left")
    continues = F.coalesce(F.col("__follows"), F.lit(False)) & _same_group(group, "__prev_")
    rows = rows.withColumn("__continues", continues)
    for c in sources:
        previous = F.coalesce(F.lag(c).over(local), F.when(F.col("__continues"), F.col("__before_" + c)))
        rows = rows.withColumn("__previous_" + c, previous)

    # Times ascend within a group, so a session's start is the running maximum of its openers.
    totals: dict[str, tuple[str, Column]] = {}
    for s in scans:
        if s.kind == "session":
            previous = F.col("__previous_" + s.source)
            opener = F.when(previous.isNull() | (F.col(s.source) - previous > s.gap), F.col(s.source))
            totals[s.target] = ("max", opener.cast("bigint"))
        elif s.kind in ("sum", "max"):
            totals[s.target] = (s.kind, F.col(s.source).cast("bigint"))
    functions = {"sum": F.sum, "max": F.max}

    if totals:
        in_last_group = rows.join(F.broadcast(ends.select(_CHUNK, *[F.col("__end_" + c) for c in group])), _CHUNK).where(
            _same_group(group, "__end_"))
        parts = in_last_group.groupBy(_CHUNK, *["__end_" + c for c in group]).agg(
            *[functions[kind](value).alias("__part_" + t) for t, (kind, value) in totals.items()])
        run = Window.partitionBy(*["__end_" + c for c in group]).orderBy(_CHUNK)
        running = parts.select(_CHUNK, *[functions[kind]("__part_" + t).over(run).alias("__run_" + t) for t, (kind, _) in totals.items()])
        carried = running.select(_CHUNK, *[F.col("__run_" + t) for t in totals])
        following = ends.select(F.lag(_CHUNK).over(by_chunk).alias("__from"), F.col(_CHUNK).alias("__to"))
        carried = following.join(carried, F.col("__from") == F.col(_CHUNK)).select(
            F.col("__to").alias(_CHUNK), *["__run_" + t for t in totals])
        rows = rows.join(F.broadcast(carried), _CHUNK, "left")

    results = []
    for s in scans:
        if s.kind == "lag":
            results.append(F.col("__previous_" + s.source).cast("bigint").alias(s.target))
            continue
        kind, value = totals[s.target]
        inside = functions[kind](value).over(local)
        carry = F.when(F.col("__continues"), F.col("__run_" + s.target))
        whole = F.greatest(inside, carry) if kind == "max" else inside + F.coalesce(carry, F.lit(0))
        results.append(whole.alias(s.target))
    return rows.select(*df.columns, *results)


def ranked_values(df: DataFrame, group: Sequence[str], value: str, *extra: Column) -> DataFrame:
    """The different values of a BIGINT column per group, with counts that give exact quantiles.

    ``n`` rows have the value, ``up_to`` rows have it or a smaller one, and the group has ``total`` rows.
    So the smallest value that at least 99 % of the rows do not exceed is the smallest with
    ``up_to * 100 >= total * 99``.  ``extra`` aggregates are added per value.
    """
    group = list(group)
    counted = df.groupBy(*group, value).agg(F.count("*").alias("n"), *extra)
    ranked = ordered_scan(counted, group, [value], [Scan("sum", "n", "up_to")])
    return ranked.join(ranked.groupBy(*group).agg(F.sum("n").alias("total")), group)
