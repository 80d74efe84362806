"""Reference SQL (DuckDB dialect) that decodes the message payloads independently.

The queries' reference SQL in the plan modules build on ``decoded_sql``: a
subquery that adds, for each row of a relation with a ``value`` BLOB column,
``ok``, ``id``, ``random`` (decoded ints), ``data_hex`` (the string bytes as
hex), ``trailing``, ``reason`` and ``size``.  It reads bytes from ``hex(value)``
two hex digits at a time, so it shares no code with the Spark decoder.
"""

from __future__ import annotations


def _byte(pos: str, k: int) -> str:
    """Byte at 0-based position ``pos + k`` as an INTEGER, NULL past the end."""
    return f"(CASE WHEN ({pos}) + {k} < n THEN ('0x' || substr(h, 2 * (({pos}) + {k}) + 1, 2))::INTEGER END)"


def _varint(pos: str, name: str) -> str:
    """Columns ``<name>_len`` (NULL when malformed) and ``<name>_val`` for the varint at ``pos``."""
    b = [_byte(pos, k) for k in range(5)]
    length = "CASE " + " ".join(f"WHEN {b[k]} < 128 THEN {k + 1}" for k in range(5)) + " END"
    raw = " + ".join(
        f"(CASE WHEN {k + 1} <= ({length}) THEN ({b[k]} & 127)::BIGINT << {7 * k} ELSE 0 END)" for k in range(5)
    )
    u = f"(({raw}) & 4294967295)"
    val = f"(CASE WHEN ({u}) & 1 = 0 THEN ({u}) >> 1 ELSE -(({u}) >> 1) - 1 END)"
    return f"{length} AS {name}_len, CASE WHEN ({length}) IS NOT NULL THEN {val} END AS {name}_val"


def decoded_sql(relation: str) -> str:
    """A subquery over ``relation`` with the decoded record columns appended."""
    return f"""(
  SELECT *,
    coalesce(ok_id AND ok_random AND ok_len AND len_val >= 0 AND n - (p3 + len_len) >= len_val, false) AS ok,
    CASE WHEN value IS NULL THEN 'null'
         WHEN NOT ok_id OR NOT ok_random OR NOT ok_len THEN 'varint'
         WHEN len_val < 0 THEN 'negative_length'
         WHEN n - (p3 + len_len) < len_val THEN 'short_string' END AS reason,
    CASE WHEN ok_id AND ok_random AND ok_len AND len_val >= 0 AND n - (p3 + len_len) >= len_val
         THEN substr(h, 2 * (p3 + len_len) + 1, 2 * len_val) END AS data_hex,
    CASE WHEN ok_id AND ok_random AND ok_len AND len_val >= 0 AND n - (p3 + len_len) >= len_val
         THEN n - (p3 + len_len) - len_val END AS "trailing"
  FROM (
    SELECT *, coalesce(len_len IS NOT NULL, false) AS ok_len
    FROM (
      SELECT *, {_varint("p3", "len")}
      FROM (
        SELECT *, coalesce(random_len IS NOT NULL, false) AS ok_random,
               CASE WHEN random_len IS NOT NULL THEN id_len + random_len END AS p3
        FROM (
          SELECT *, {_varint("id_len", "random")}
          FROM (
            SELECT *, coalesce(id_len IS NOT NULL, false) AS ok_id
            FROM (
              SELECT *, {_varint("0", "id")}
              FROM (SELECT *, hex(value) AS h, coalesce(octet_length(value), 0) AS n, octet_length(value) AS size FROM {relation})
            )
          )
        )
      )
    )
  )
)"""


SENSOR_RECORDS_SQL = """(SELECT DISTINCT "partition", "offset", value, "timestamp" FROM source_log WHERE topic = 'sensor_feed')"""

# Decodable sensor_feed records with id, random and the routing key as text.
SENSOR_DECODED_SQL = f"""(SELECT "partition", "offset", value, "timestamp", size, ok, reason, "trailing",
  CASE WHEN ok THEN id_val::INTEGER END AS id, CASE WHEN ok THEN random_val::INTEGER END AS random,
  CASE WHEN ok THEN random_val::INTEGER::VARCHAR END AS route_key
  FROM {decoded_sql(SENSOR_RECORDS_SQL)})"""
