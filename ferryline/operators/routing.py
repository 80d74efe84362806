"""Routing: choose a target topic per message from one decoded field.

Routing is a narrow transformation: decode, compute the key text and the
target name, filter.  It needs no shuffle, so a routing query is a single
stage that scales with the number of input splits.  The destination is a
column, so one query serves any number of target topics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferryline.functions.avro import MESSAGE_SCHEMA, RecordSchema, decode_payload, field_text
from ferryline.functions.text import is_all_digits, topic_name
from ferryline.operators.scan import ROW_BITS, materialize

# Classes of routing_classes(), one per record.
ROUTED = "routed"
DROPPED = "dropped"
BAD_KEY = "bad_key"
MALFORMED = "malformed"


def normalize_values(values: Sequence[str] | None) -> tuple[str, ...] | None:
    """Declared values as matched: exact texts, repeats removed, order kept.

    ``None`` means open routing.  An empty list is rejected: it would route
    nothing while looking configured.
    """
    if values is None:
        return None
    out: list[str] = []
    for v in values:
        if not isinstance(v, str):
            raise TypeError(f"declared values are texts, got {v!r}")
        if v not in out:
            out.append(v)
    if not out:
        raise ValueError("closed routing needs at least one declared value")
    return tuple(out)


def split_value_set(value_set: str | None) -> tuple[str, ...] | None:
    """A comma-separated value list as typed: split at every comma, untrimmed."""
    if value_set is None:
        return None
    return normalize_values(value_set.split(","))


def with_route_key(df: DataFrame, field: str, value_col: str = "value",
                   schema: RecordSchema = MESSAGE_SCHEMA) -> DataFrame:
    """Decode the payload and add ``route_key``, the field as text.

    Keeps every input row; ``ok`` and ``reason`` tell whether it decoded.
    """
    schema.field_type(field)  # fails before the query starts on an unknown field
    return decode_payload(df, value_col, schema).withColumn("route_key", F.when(F.col("ok"), field_text(field, schema)))


def extract_route_key(df: DataFrame, field: str, value_col: str = "value",
                      schema: RecordSchema = MESSAGE_SCHEMA) -> DataFrame:
    """Decodable rows only, with ``route_key`` next to the untouched payload."""
    return with_route_key(df, field, value_col, schema).where(F.col("ok"))


def route_open(keyed: DataFrame, prefix: str, key_col: str = "route_key") -> DataFrame:
    """Every keyed row goes to ``prefix + key``, declared or not."""
    return keyed.withColumn("target_topic", topic_name(prefix, F.col(key_col)))


def route_closed(keyed: DataFrame, prefix: str, values: Sequence[str], key_col: str = "route_key") -> DataFrame:
    """Only rows whose key text equals a declared value; the rest have no branch."""
    declared = list(normalize_values(values))
    return route_open(keyed.where(F.col(key_col).isin(declared)), prefix, key_col)


def routing_classes(df: DataFrame, field: str, prefix: str, values: Sequence[str] | None,
                    digit_check: bool, value_col: str = "value",
                    schema: RecordSchema = MESSAGE_SCHEMA) -> DataFrame:
    """Classify every record once: routed, dropped, bad_key or malformed.

    Adds ``route_key``, ``target_topic`` (routed rows only), ``status`` and
    ``reason`` (decode failure).  Routed, dropped and quarantined outputs are
    filters of this one frame, so they always add up to the input.
    """
    declared = normalize_values(values)
    keyed = with_route_key(df, field, value_col, schema)
    key = F.col("route_key")
    status = F.when(~F.col("ok"), F.lit(MALFORMED))
    if digit_check:
        status = status.when(~is_all_digits(key), F.lit(BAD_KEY))
    if declared is not None:
        status = status.when(~key.isin(list(declared)), F.lit(DROPPED))
    status = status.otherwise(F.lit(ROUTED))
    out = keyed.withColumn("status", status)
    return out.withColumn("target_topic", F.when(F.col("status") == ROUTED, topic_name(prefix, key)))


def filter_by_value(keyed: DataFrame, match: str, key_col: str = "route_key") -> DataFrame:
    """Rows whose key text equals ``match`` exactly, code point for code point."""
    return keyed.where(F.col(key_col) == F.lit(match))


def clone_fanout(df: DataFrame, n: int) -> DataFrame:
    """Copy every row to ``n`` branches labelled '0' to 'n-1'."""
    if n < 1:
        raise ValueError("clone_fanout needs at least one branch")
    cols = df.columns
    fanned = df.select(F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("__branch"), *cols)
    return fanned.select(F.col("__branch").cast("string").alias("branch"), *cols)


def partition_by_key(df: DataFrame, n: int, key_col: str = "route_key") -> DataFrame:
    """Hash-partition into ``n`` tasks by key and tag each row with its task."""
    if n < 1:
        raise ValueError("partition_by_key needs at least one task")
    return df.repartition(n, key_col).withColumn("task", F.spark_partition_id())


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows over ``n`` tasks so that each gets floor(N/n) or ceil(N/n) rows.

    The rows are stored once with their places, so a repeated task deals them the same way.  Each
    stored partition deals its rows in turn, starting where the partitions before it stopped; the starting
    points come from per-partition row counts (one row per partition, broadcast).
    """
    if n < 1:
        raise ValueError("rebalance needs at least one task")
    placed = materialize(df.withColumn("__place", F.monotonically_increasing_id()))
    part = F.shiftright("__place", ROW_BITS).alias("__part")
    counts = placed.groupBy(part).agg(F.count("*").alias("__n"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    row = F.col("__place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    dealt = placed.select("*", part).join(F.broadcast(starts), "__part").select(*df.columns, ((F.col("__start") + row) % n).cast("int").alias("task"))
    return dealt.repartitionById(n, F.col("task"))
