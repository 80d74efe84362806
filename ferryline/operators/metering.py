"""Throughput metering over read and write probes.

A measuring run records a probe when a message is taken from the source
(``read``) and when the sink call for it returns (``written``).  Bursts of
traffic are sessions of writes: a write more than the idle gap after the
previous write of the same job opens a new session; a gap of exactly the
idle time stays inside.  Per session the meter reports messages, bytes and
the rates ``messages / (last write - first read)`` and
``mean size * records per second``, with an exact mean and 64-bit counts.

Ordered running values (previous write, session start, read/write balance)
use :func:`ferryline.operators.scan.ordered_scan`, so one busy job does not
end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.operators.scan import Scan, ordered_scan, ranked_values

READ = "read"
WRITTEN = "written"
IDLE_GAP_US = 30_000_000
_NONE = -(2**63)  # running-max sentinel: no session start seen yet
MESSAGE = ("src_topic", "src_partition", "src_offset")


def with_micros(probes: DataFrame) -> DataFrame:
    return probes.withColumn("at_us", F.unix_micros("at"))


def sessions(probes: DataFrame, gap_us: int = IDLE_GAP_US) -> DataFrame:
    """Written probes with ``session_start``: the time of their session's first write.

    Writes are ordered by time, ties by probe id.  A write opens a session
    when it is the job's first or comes more than ``gap_us`` after the
    previous write.
    """
    writes = with_micros(probes.where(F.col("kind") == WRITTEN))
    started = ordered_scan(
        writes, ["consumer_id"], ["at_us", "probe_id"], [Scan("session", "at_us", "session_us", gap=gap_us)]
    )
    return started.withColumn("session_start", F.timestamp_micros("session_us"))


def first_reads(probes: DataFrame) -> DataFrame:
    """Earliest read time per (consumer_id, message)."""
    reads = probes.where(F.col("kind") == READ)
    return reads.groupBy("consumer_id", *MESSAGE).agg(F.min("at").alias("read_at"))


def throughput(probes: DataFrame, gap_us: int = IDLE_GAP_US) -> DataFrame:
    """One report row per session of each measuring job."""
    s = sessions(probes, gap_us)
    joined = s.join(first_reads(probes), ["consumer_id", *MESSAGE], "left")
    per = joined.groupBy("consumer_id", "session_start").agg(
        F.max("at").alias("last_write"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.count("size").alias("sized"),
        F.min("read_at").alias("first_read"),
    )
    elapsed = F.unix_micros("last_write") - F.unix_micros("first_read")
    per = per.withColumn("elapsed_us", elapsed)
    mean = F.try_divide(F.col("bytes"), F.col("sized"))
    usable = (F.col("elapsed_us") > 0) & F.col("first_read").isNotNull() & mean.isNotNull()
    rps = F.when(usable, F.col("messages") / (F.col("elapsed_us") / F.lit(1_000_000.0)))
    return per.select(
        "consumer_id", "session_start", "last_write", "messages",
        F.coalesce(F.col("bytes"), F.lit(0).cast("bigint")).alias("bytes"),
        "first_read", "elapsed_us",
        rps.alias("records_per_s"),
        F.when(usable, mean * rps).alias("bytes_per_s"),
    )


def burst_profile(probes: DataFrame, step_us: int = 1_000_000, gap_us: int = IDLE_GAP_US) -> DataFrame:
    """Writes and bytes per ``step_us`` interval since the start of each burst.

    The whole-burst rate hides warm-up and tail; this splits every burst into
    fixed intervals counted from its first write (interval 0 holds writes in
    ``[start, start + step)``).  It is one aggregation on top of the session
    assignment, with partial aggregation before the shuffle.
    """
    s = sessions(probes, gap_us)
    step = F.floor((F.col("at_us") - F.unix_micros("session_start")) / F.lit(step_us)).cast("bigint")
    return s.groupBy("consumer_id", "session_start", step.alias("interval")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def probe_order(probes: DataFrame) -> DataFrame:
    """Probes with the meter's order keys: time, reads before writes, probe id."""
    return with_micros(probes).withColumn("kind_rank", F.when(F.col("kind") == READ, 0).otherwise(1))


def balances(probes: DataFrame) -> DataFrame:
    """Running reads minus writes and running writes, per job in meter order."""
    p = probe_order(probes).withColumn("delta", F.when(F.col("kind") == READ, 1).otherwise(-1).cast("bigint")).withColumn(
        "is_write", (F.col("kind") == WRITTEN).cast("bigint")
    )
    return ordered_scan(
        p, ["consumer_id"], ["at_us", "kind_rank", "probe_id"],
        [Scan("sum", "delta", "balance"), Scan("sum", "is_write", "written")],
    )


def caught_up_points(probes: DataFrame) -> DataFrame:
    """Writes after which the job has written exactly as many messages as it has read."""
    b = balances(probes)
    return b.where((F.col("kind") == WRITTEN) & (F.col("balance") == 0)).select("consumer_id", "probe_id", "at", "written")


def meter_replay(probes: DataFrame, gap_us: int = IDLE_GAP_US) -> DataFrame:
    """The reports a single-process meter with an idle reset would print.

    The meter's counters satisfy ``reads - writes`` = all reads minus all
    writes so far, so it reports exactly where the running balance is zero.
    After a reset it counts writes, bytes and sized writes from the opening
    write of the session, and its start time is the first read after that
    write (for the first session, the first read of all).  It reports only
    once that start is set.
    """
    s = sessions(probes, gap_us)
    s = s.withColumn("one", F.lit(1).cast("bigint")).withColumn(
        "size0", F.coalesce(F.col("size"), F.lit(0)).cast("bigint")
    ).withColumn("sized1", F.col("size").isNotNull().cast("bigint"))
    running = ordered_scan(
        s, ["consumer_id", "session_us"], ["at_us", "probe_id"],
        [Scan("sum", "one", "in_session"), Scan("sum", "size0", "total"), Scan("sum", "sized1", "sized")],
    ).select("probe_id", "consumer_id", "session_us", "in_session", "total", "sized")

    # Attach each read to the session of the latest write before it.
    opened = s.select("probe_id", "session_us")
    merged = probe_order(probes).join(opened, "probe_id", "left").withColumn(
        "mark", F.coalesce(F.col("session_us"), F.lit(_NONE))
    ).withColumn("delta", F.when(F.col("kind") == READ, 1).otherwise(-1).cast("bigint"))
    scanned = ordered_scan(
        merged, ["consumer_id"], ["at_us", "kind_rank", "probe_id"],
        [Scan("sum", "delta", "balance"), Scan("max", "mark", "current_us")],
    )
    firsts = s.groupBy("consumer_id").agg(F.min("session_us").alias("first_us"))
    reads = scanned.where(F.col("kind") == READ).join(firsts, "consumer_id", "left")
    read_session = F.when(F.col("current_us") == _NONE, F.col("first_us")).otherwise(F.col("current_us"))
    starts = reads.groupBy("consumer_id", read_session.alias("session_us")).agg(F.min("at_us").alias("start_us"))

    points = scanned.where((F.col("kind") == WRITTEN) & (F.col("balance") == 0)).select("consumer_id", "probe_id", "at", "at_us", "session_us")
    out = points.join(running.drop("consumer_id", "session_us"), "probe_id").join(starts, ["consumer_id", "session_us"], "left")
    out = out.where(F.col("start_us").isNotNull() & (F.col("start_us") <= F.col("at_us")))
    elapsed_s = (F.col("at_us") - F.col("start_us")) / F.lit(1_000_000.0)
    rps = F.when(elapsed_s > 0, F.col("in_session") / elapsed_s)
    bps = F.when((elapsed_s > 0) & (F.col("sized") > 0), F.col("total") / F.col("sized") * rps)
    return out.select(
        "consumer_id", "probe_id", "at", F.col("in_session").alias("written"),
        rps.alias("records_per_s"), bps.alias("bytes_per_s"),
    )


def probe_totals(probes: DataFrame) -> DataFrame:
    """Reads, writes, first read, last write, written bytes and exact mean size per job."""
    is_read, is_write = F.col("kind") == READ, F.col("kind") == WRITTEN
    out = probes.groupBy("consumer_id").agg(
        F.count(F.when(is_read, 1)).alias("reads"),
        F.count(F.when(is_write, 1)).alias("writes"),
        F.min(F.when(is_read, F.col("at"))).alias("first_read"),
        F.max(F.when(is_write, F.col("at"))).alias("last_write"),
        F.sum(F.when(is_write, F.col("size"))).cast("bigint").alias("bytes"),
        F.count(F.when(is_write, F.col("size"))).alias("sized"),
    )
    return out.select(
        "consumer_id", "reads", "writes", "first_read", "last_write",
        F.coalesce(F.col("bytes"), F.lit(0).cast("bigint")).alias("bytes"),
        F.try_divide(F.col("bytes"), F.col("sized")).alias("mean_size"),
    )


def unmatched_probes(probes: DataFrame) -> DataFrame:
    """Messages read but never written, written without a read, and with both, per job."""
    per_msg = probes.groupBy("consumer_id", *MESSAGE).agg(
        F.max((F.col("kind") == READ).cast("int")).alias("r"),
        F.max((F.col("kind") == WRITTEN).cast("int")).alias("w"),
    )
    return per_msg.groupBy("consumer_id").agg(
        F.count(F.when((F.col("r") == 1) & (F.col("w") == 0), 1)).alias("read_only"),
        F.count(F.when((F.col("r") == 0) & (F.col("w") == 1), 1)).alias("write_only"),
        F.count(F.when((F.col("r") == 1) & (F.col("w") == 1), 1)).alias("both"),
    )


IN_FLIGHT_CAP = 5_000


def in_flight(probes: DataFrame, cap: int = IN_FLIGHT_CAP) -> DataFrame:
    """How long a router holds the messages of each source partition, and how many at once.

    A message is held from its earliest read to its latest write, both instants included.
    Those without one of the two, or written before they were read, are left out.
    The number held is a running sum over arrivals and departures, in time order.
    """
    part = ["consumer_id", "src_topic", "src_partition"]
    spans = with_micros(probes).groupBy("consumer_id", *MESSAGE).agg(
        F.min(F.when(F.col("kind") == READ, F.col("at_us"))).alias("start"),
        F.max(F.when(F.col("kind") == WRITTEN, F.col("at_us"))).alias("end"),
    ).where("start <= end")
    held = ranked_values(spans.select(*part, (F.col("end") - F.col("start")).alias("held")), part, "held")
    times = held.groupBy(*part).agg(
        F.max("total").alias("messages"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col("held"))).alias("p50_us"),
        F.min(F.when(F.col("up_to") * 100 >= F.col("total") * 99, F.col("held"))).alias("p99_us"),
        F.max("held").alias("max_us"),
    )
    moves = spans.select(*part, F.inline(F.array(
        F.struct(F.col("start").alias("instant"), F.lit(1).alias("change")),
        F.struct((F.col("end") + 1).alias("instant"), F.lit(-1).alias("change")))))
    moves = moves.groupBy(*part, "instant").agg(F.sum("change").alias("change"))
    load = ordered_scan(moves, part, ["instant"], [Scan("sum", "change", "load")])
    top = load.groupBy(*part).agg(F.max(F.struct("load", (-F.col("instant")).alias("before"))).alias("top"))
    return times.join(top, part).select(
        *part, "messages", "p50_us", "p99_us", "max_us", F.col("top.load").alias("peak"),
        F.timestamp_micros(-F.col("top.before")).alias("peak_at"), (F.col("top.load") > cap).alias("over_cap"))
