"""Batch throughput reports over the probe table of measuring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferryline.operators import metering as M
from ferryline.sources.outputs import JobFolder
from ferryline.sources.tables import probes_once, read_probes, table_path


def probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probes of all measuring runs, each probe once."""
    return probes_once(read_probes(spark, table_path(tables_dir, "meter_probes")))


def measure_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-burst throughput of each measuring job, written as a report."""
    return JobFolder(spark, "measure_job", out_dir).write("report", M.throughput(probes(spark, tables_dir)))


def idle_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every written probe with the start of its burst."""
    return M.sessions(probes(spark, tables_dir)).select("consumer_id", "probe_id", "at", "session_start")


def caught_up_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes at which a job has written as many messages as it has read."""
    return M.caught_up_points(probes(spark, tables_dir))


def meter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The throughput reports of a meter with an idle reset, replayed in time order."""
    return M.meter_replay(probes(spark, tables_dir))


def burst_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and bytes written in each second of every burst of each measuring job."""
    return M.burst_profile(probes(spark, tables_dir)).select(
        "consumer_id", "session_start", "interval", "messages", "bytes"
    )


def probe_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe counts, extremes and exact mean written size per measuring job."""
    return M.probe_totals(probes(spark, tables_dir))


def unmatched_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with only a read, only a write, or both, per measuring job."""
    return M.unmatched_probes(probes(spark, tables_dir))


def in_flight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time that messages are held, and the most held at once, per measuring job and source partition."""
    return M.in_flight(probes(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_P = "WITH p AS (SELECT DISTINCT * FROM meter_probes)"

PROBE_TOTALS_SQL = f"""{_P} SELECT consumer_id, count(*) FILTER (WHERE kind = 'read')::BIGINT AS reads,
  count(*) FILTER (WHERE kind = 'written')::BIGINT AS writes,
  min("at") FILTER (WHERE kind = 'read') AS first_read, max("at") FILTER (WHERE kind = 'written') AS last_write,
  coalesce(sum(size) FILTER (WHERE kind = 'written'), 0)::BIGINT AS bytes,
  avg(size) FILTER (WHERE kind = 'written') AS mean_size
FROM p GROUP BY consumer_id"""

UNMATCHED_PROBES_SQL = f"""{_P}, m AS (SELECT consumer_id, src_topic, src_partition, src_offset,
  bool_or(kind = 'read') AS r, bool_or(kind = 'written') AS w FROM p GROUP BY ALL)
SELECT consumer_id, count(*) FILTER (WHERE r AND NOT w)::BIGINT AS read_only,
  count(*) FILTER (WHERE w AND NOT r)::BIGINT AS write_only, count(*) FILTER (WHERE r AND w)::BIGINT AS both
FROM m GROUP BY consumer_id"""

_SESSIONS = f"""{_P}, w AS (SELECT *, lag("at") OVER (PARTITION BY consumer_id ORDER BY "at", probe_id) AS prev FROM p WHERE kind = 'written'),
s AS (SELECT *, max(CASE WHEN prev IS NULL OR epoch_us("at") - epoch_us(prev) > 30000000 THEN "at" END)
  OVER (PARTITION BY consumer_id ORDER BY "at", probe_id ROWS UNBOUNDED PRECEDING) AS session_start FROM w)"""

IDLE_SESSIONS_SQL = f"""{_SESSIONS} SELECT consumer_id, probe_id, "at", session_start FROM s"""

BURST_PROFILE_SQL = f"""{_SESSIONS} SELECT consumer_id, session_start,
  floor((epoch_us("at") - epoch_us(session_start)) / 1000000)::BIGINT AS "interval",
  count(*)::BIGINT AS messages, coalesce(sum(size), 0)::BIGINT AS bytes
FROM s GROUP BY ALL"""

MEASURE_JOB_SQL = f"""{_SESSIONS},
r AS (SELECT consumer_id, src_topic, src_partition, src_offset, min("at") AS read_at FROM p WHERE kind = 'read' GROUP BY ALL),
g AS (SELECT s.consumer_id, session_start, max("at") AS last_write, count(*) AS messages, sum(size) AS bytes,
  count(size) AS sized, min(read_at) AS first_read
  FROM s LEFT JOIN r ON s.consumer_id = r.consumer_id AND s.src_topic = r.src_topic
    AND s.src_partition = r.src_partition AND s.src_offset = r.src_offset GROUP BY s.consumer_id, session_start),
e AS (SELECT *, epoch_us(last_write) - epoch_us(first_read) AS elapsed_us, bytes / sized AS mean FROM g)
SELECT consumer_id, session_start, last_write, messages::BIGINT AS messages, coalesce(bytes, 0)::BIGINT AS bytes,
  first_read, elapsed_us,
  CASE WHEN elapsed_us > 0 AND mean IS NOT NULL THEN messages / (elapsed_us / 1e6) END AS records_per_s,
  CASE WHEN elapsed_us > 0 AND mean IS NOT NULL THEN mean * messages / (elapsed_us / 1e6) END AS bytes_per_s
FROM e"""

CAUGHT_UP_POINTS_SQL = f"""{_P}, b AS (SELECT *,
  sum(CASE WHEN kind = 'read' THEN 1 ELSE -1 END) OVER o AS balance,
  sum(CASE WHEN kind = 'written' THEN 1 ELSE 0 END) OVER o AS written
  FROM p WINDOW o AS (PARTITION BY consumer_id ORDER BY "at", CASE WHEN kind = 'read' THEN 0 ELSE 1 END, probe_id
    ROWS UNBOUNDED PRECEDING))
SELECT consumer_id, probe_id, "at", written::BIGINT AS written FROM b WHERE kind = 'written' AND balance = 0"""

IN_FLIGHT_REPORT_SQL = f"""{_P}, m AS (SELECT consumer_id, src_topic, src_partition, src_offset,
  epoch_us(min("at") FILTER (WHERE kind = 'read')) AS a, epoch_us(max("at") FILTER (WHERE kind = 'written')) AS b
  FROM p GROUP BY ALL HAVING a <= b),
t AS (SELECT consumer_id, src_topic, src_partition, count(*)::BIGINT AS messages, quantile_disc(b - a, 0.5)::BIGINT AS p50_us,
  quantile_disc(b - a, 0.99)::BIGINT AS p99_us, max(b - a)::BIGINT AS max_us FROM m GROUP BY ALL),
e AS (SELECT consumer_id, src_topic, src_partition, a AS i, 1 AS d FROM m
  UNION ALL SELECT consumer_id, src_topic, src_partition, b + 1, -1 FROM m),
l AS (SELECT consumer_id, src_topic, src_partition, i, sum(d) OVER (PARTITION BY consumer_id, src_topic, src_partition ORDER BY i) AS n FROM e),
k AS (SELECT DISTINCT * FROM l QUALIFY row_number() OVER (PARTITION BY consumer_id, src_topic, src_partition ORDER BY n DESC, i) = 1)
SELECT consumer_id, src_topic, src_partition, messages, p50_us, p99_us, max_us, n::BIGINT AS peak, make_timestamp(i) AS peak_at, n > 5000 AS over_cap
FROM t JOIN k USING (consumer_id, src_topic, src_partition)"""
