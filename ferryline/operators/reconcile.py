"""Reconciliation of sent and received messages, payload for payload.

Sent messages are tagged ``w = +1`` for the topic they should reach and
received messages ``w = -1`` for the topic they were found in.  Counting the
copies of each ``(topic, value)`` on both sides answers every question the
verifier asks, independently of arrival order:

* copy-for-copy (multiset) reconciliation leaves ``max(s - t, 0)`` missing
  and ``max(t - s, 0)`` unexpected copies of a payload sent ``s`` and
  received ``t`` times;
* pairwise cancelling, where any two equal payloads cancel whichever side
  they came from, leaves ``(s + t) mod 2``.

The count is one hash aggregation on ``(topic, value)`` with map-side
partial aggregation, so even a payload that makes up a large share of the
traffic collapses to one row per map task before the shuffle.  Payloads are
compared as bytes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.operators.scan import Scan, materialize, ordered_scan

SENT = 1
RECEIVED = -1


def payload_hash(value: Column | str) -> Column:
    """A payload's SHA-256 digest, which stands for it where rows are sorted or shuffled; NULL stays NULL."""
    return F.unhex(F.sha2(value, 256))


def tag_sides(sent: DataFrame, received: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Union of sent rows (``w = 1``) and received rows (``w = -1``), duplicates kept.

    Both inputs have ``topic, partition, offset, value`` plus ``extra``
    columns; ``topic`` is the expected topic for sent rows and the topic a
    received row was found in.
    """
    cols = ["topic", "partition", "offset", "value", *extra]
    return sent.select(F.lit(SENT).alias("w"), *cols).unionByName(received.select(F.lit(RECEIVED).alias("w"), *cols))


def payload_counts(tagged: DataFrame, keys: tuple[str, ...] = ("topic",), value: Column | str = "value") -> DataFrame:
    """Sent and received copies per ``(keys..., value)``."""
    v = F.col(value) if isinstance(value, str) else value
    return tagged.groupBy(*keys, v.alias("value")).agg(
        F.count(F.when(F.col("w") == SENT, 1)).alias("sent"),
        F.count(F.when(F.col("w") == RECEIVED, 1)).alias("received"),
    )


def multiset_unmatched(counts: DataFrame) -> DataFrame:
    """Payloads whose copy counts differ, with ``net = sent - received``."""
    return counts.where(F.col("sent") != F.col("received")).withColumn("net", F.col("sent") - F.col("received"))


def parity_unmatched(counts: DataFrame) -> DataFrame:
    """Payloads left over when equal copies cancel in pairs: an odd total."""
    return counts.withColumn("copies", F.col("sent") + F.col("received")).where(F.col("copies") % 2 == 1)


def multiset_summary(counts: DataFrame, keys: tuple[str, ...] = ("topic",)) -> DataFrame:
    """Per key: sent, received, missing, unexpected, verified (both zero)."""
    diff = F.col("sent") - F.col("received")
    out = counts.groupBy(*keys).agg(
        F.sum("sent").cast("bigint").alias("sent"),
        F.sum("received").cast("bigint").alias("received"),
        F.sum(F.greatest(diff, F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(-diff, F.lit(0))).cast("bigint").alias("unexpected"),
    )
    return out.withColumn("verified", (F.col("missing") == 0) & (F.col("unexpected") == 0))


def parity_summary(counts: DataFrame, keys: tuple[str, ...] = ("topic",)) -> DataFrame:
    """Per key: sent, received, unmatched (odd totals), verified (none unmatched)."""
    out = counts.groupBy(*keys).agg(
        F.sum("sent").cast("bigint").alias("sent"),
        F.sum("received").cast("bigint").alias("received"),
        F.sum((F.col("sent") + F.col("received")) % 2).cast("bigint").alias("unmatched"),
    )
    return out.withColumn("verified", F.col("unmatched") == 0)


def unmatched_records(tagged: DataFrame) -> DataFrame:
    """Single records that copy-for-copy reconciliation leaves over, with their ``rank`` among those of their payload.

    ``tagged`` has ``topic, w, partition, offset, value, at``.  Of a payload sent ``s`` and
    received ``t`` times, the last ``|s - t|`` records of the larger side are chosen, by
    time, then partition and offset.  Only unmatched payloads are ranked, and the ranking spreads
    even one payload's copies over many tasks.
    """
    hashed = tagged.withColumn("digest", payload_hash("value"))
    counts = hashed.groupBy("topic", "digest").agg(F.sum("w").alias("net")).where("net <> 0")
    surplus = hashed.join(counts.withColumnsRenamed({"topic": "t", "digest": "d"}), (F.col("topic") == F.col("t")) & F.col("digest").eqNullSafe(F.col("d")))
    surplus = surplus.where(F.signum("net") == F.col("w")).select(
        "topic", "digest", "w", "partition", "offset", "value", "net", (-F.unix_micros("at")).alias("latest"),
        (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"), F.lit(1).cast("long").alias("one"))
    ranked = ordered_scan(surplus, ["topic", "digest"], ["latest", "p", "o"], [Scan("sum", "one", "rank")])
    return ranked.where(F.col("rank") <= F.abs("net")).select(
        "w", "topic", "partition", "offset", "value", F.timestamp_micros(-F.col("latest")).alias("at"), "rank")


BLOCKS = 8


def one_byte_changes(missing: DataFrame, unexpected: DataFrame) -> DataFrame:
    """Pairs of a missing and an unexpected payload of one topic that differ in exactly one byte.

    Both inputs have ``topic`` and ``value`` plus identifying columns.  Payloads are cut
    into ``BLOCKS`` blocks, and each is joined on a digest of all its blocks but one: a changed byte
    leaves the digest without its own block as it was.  So candidates agree outside one
    block, and are then checked byte for byte.
    """
    def without_blocks(df: DataFrame, side: str) -> DataFrame:
        base = df.select(*[F.col(c).alias(f"{side}_{c}") for c in df.columns if c != "topic"], "topic")
        v = F.col(f"{side}_value")
        n = F.octet_length(v)
        base = base.select("*", n.alias("len"), F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("part"))
        start, end = [F.floor(n * (F.col("part") + i) / BLOCKS).cast("int") for i in (0, 1)]
        rest = F.concat(F.substring(v, F.lit(1), start), F.substring(v, end + 1, n))
        return base.where(end > start).withColumn("block", payload_hash(rest))

    m = without_blocks(missing, "sent")
    u = without_blocks(unexpected, "received")
    pairs = m.join(u, ["topic", "part", "len", "block"]).drop("part", "block").distinct()
    sv, rv = F.col("sent_value"), F.col("received_value")
    positions = F.sequence(F.lit(1), F.col("len"))
    differing = F.filter(positions, lambda i: F.substring(sv, i, 1) != F.substring(rv, i, 1))
    checked = pairs.withColumn("__diff", differing).where(F.size("__diff") == 1)
    pos = F.element_at(F.col("__diff"), 1)
    return checked.select(
        "*",
        pos.alias("position"),
        F.hex(F.substring(sv, pos, 1)).alias("sent_byte"),
        F.hex(F.substring(rv, pos, 1)).alias("received_byte"),
    ).drop("__diff", "len")


def pair_off(pairs: DataFrame, sides: tuple[list[str], list[str]], order: list[str]) -> DataFrame:
    """Of candidate pairs, those that use each record of either side at most once, the first in ``order`` going first.

    ``order`` has to tell all pairs apart.  In each round, pairs that come first for both of their records are
    taken, and all others of these records drop out.  The very first pair is always taken, so the rounds end.
    """
    rest, taken = materialize(pairs.withColumn("__order", F.struct(*order))), []
    while not rest.isEmpty():
        firsts = [rest.groupBy(*side).agg(F.min("__order").alias("__order")).select("__order") for side in sides]
        taken.append(materialize(rest.join(firsts[0], "__order", "left_semi").join(firsts[1], "__order", "left_semi")))
        for side in sides:
            rest = rest.join(taken[-1].select(*side), side, "left_anti")
        rest = materialize(rest)
    return reduce(DataFrame.unionByName, taken, rest).select(*pairs.columns)


def running_verdict(arrivals: DataFrame) -> DataFrame:
    """Pending messages of the topic after each arrival, and whether it is verified then.

    ``arrivals`` has ``topic, w, partition, offset, value, at``.  Within a
    topic arrivals are ordered by time, sent before received, then partition
    and offset.  After an arrival of weight ``w`` the payload's running net
    ``n`` changes the topic's pending count by ``|n| - |n - w|``; pending is
    the running sum of those changes.  Both running sums use the ordered
    scan, so neither a hot payload nor a hot topic lands in one task.
    """
    a = arrivals.select(
        "topic", F.col("w").cast("bigint").alias("w"), "partition", "offset", "at", F.unix_micros("at").alias("at_us"),
        F.when(F.col("w") == SENT, 0).otherwise(1).alias("side_rank"), payload_hash("value").alias("value"),
    )
    order = ["at_us", "side_rank", "partition", "offset"]
    net = ordered_scan(a, ["topic", "value"], order, [Scan("sum", "w", "net")])
    step = net.withColumn("change", (F.abs(F.col("net")) - F.abs(F.col("net") - F.col("w"))).cast("bigint")).drop("value")
    pending = ordered_scan(step, ["topic"], order, [Scan("sum", "change", "pending")])
    return pending.select(
        "topic",
        F.when(F.col("w") == SENT, F.lit("sent")).otherwise(F.lit("received")).alias("side"),
        "partition", "offset", "at", "pending", (F.col("pending") == 0).alias("verified"),
    )


LATE_AFTER_US = 10 * 60 * 1_000_000  # a delivery slower than ten minutes counts as late


def pair_copies(tagged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Pair the k-th sent copy of a payload with its k-th received copy, in time order.

    ``tagged`` has ``topic, w, partition, offset, value, at`` plus the
    ``carry`` columns.  Copies of one ``(topic, value)`` on one side are
    ranked by ``(at, partition, offset)`` with the ordered scan, so a payload
    sent or received very many times is spread over many tasks; the two sides
    are then joined one-to-one on ``(topic, value, rank)``, which never
    produces more rows than its inputs.  The result has one row per copy:
    ``sent_at`` or ``received_at`` is NULL for a copy without a partner, and
    each carried column appears as ``sent_<name>`` and ``received_<name>``.
    """
    base = ["topic", "value", "w", "partition", "offset"]
    a = tagged.select(
        "topic", payload_hash("value").alias("value"), F.col("w").cast("int").alias("w"), "partition", "offset",
        F.unix_micros("at").alias("at_us"), F.lit(1).cast("bigint").alias("one"), *[c for c in carry if c not in base],
    )
    ranked = ordered_scan(a, ["topic", "value", "w"], ["at_us", "partition", "offset"], [Scan("sum", "one", "k")])

    def side(w: int, name: str) -> DataFrame:
        return ranked.where(F.col("w") == w).select(
            "topic", "value", "k", F.col("at_us").alias(f"{name}_us"), *[F.col(c).alias(f"{name}_{c}") for c in carry]
        )

    pairs = side(SENT, "sent").join(side(RECEIVED, "received"), ["topic", "value", "k"], "full_outer")
    return pairs.select(
        "topic", "k",
        F.timestamp_micros("sent_us").alias("sent_at"),
        F.timestamp_micros("received_us").alias("received_at"),
        ((F.col("received_us") - F.col("sent_us")) / F.lit(1000.0)).alias("latency_ms"),
        *[F.col(f"{n}_{c}") for c in carry for n in ("sent", "received")],
    )


def preservation_summary(pairs: DataFrame) -> DataFrame:
    """Per topic: paired copies and those whose partition or producer key changed on the way.

    ``pairs`` comes from :func:`pair_copies` carrying ``partition`` and ``key``;
    keys compare NULL-safely, so a NULL key kept as NULL counts as kept.
    """
    paired = F.col("sent_at").isNotNull() & F.col("received_at").isNotNull()
    moved = paired & ~F.col("sent_partition").eqNullSafe(F.col("received_partition"))
    rekeyed = paired & ~F.col("sent_key").eqNullSafe(F.col("received_key"))
    return pairs.groupBy("topic").agg(
        F.count(F.when(paired, 1)).alias("paired"),
        F.count(F.when(moved, 1)).alias("partition_changed"),
        F.count(F.when(rekeyed, 1)).alias("key_changed"),
    )


def losses_by_hour(pairs: DataFrame) -> DataFrame:
    """Per topic and hour: copies sent, sent copies never received, and received copies never sent.

    A sent copy counts in the hour it was sent and an unexpected copy in the
    hour it arrived (hours in UTC), so a burst of losses shows as one hour.
    """
    hour_us = F.lit(3_600_000_000)

    def utc_hour(ts: str) -> Column:
        return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)

    hour = F.coalesce(utc_hour("sent_at"), utc_hour("received_at"))
    return pairs.groupBy("topic", hour.alias("hour")).agg(
        F.count("sent_at").alias("sent"),
        F.count(F.when(F.col("received_at").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("sent_at").isNull(), 1)).alias("unexpected"),
    )


def latency_summary(pairs: DataFrame, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    """Per topic: paired and unpaired copies and the delivery latency distribution.

    Percentiles come from ``percentile_approx``, a mergeable sketch with
    partial aggregation, so no topic's latencies are gathered in one task.
    """
    lat = F.col("latency_ms")
    return pairs.groupBy("topic").agg(
        F.count(lat).alias("paired"),
        F.count(F.when(F.col("received_at").isNull(), 1)).alias("unpaired_sent"),
        F.count(F.when(F.col("sent_at").isNull(), 1)).alias("unpaired_received"),
        F.avg(lat).alias("mean_ms"),
        F.percentile_approx(lat, 0.5).alias("p50_ms"),
        F.percentile_approx(lat, 0.95).alias("p95_ms"),
        F.percentile_approx(lat, 0.99).alias("p99_ms"),
        F.max(lat).alias("max_ms"),
        F.count(F.when(lat > late_after_us / 1000.0, 1)).alias("late"),
    )
