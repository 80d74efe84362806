"""Text helpers: topic names, key checks, payload text and report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string match of one or more ASCII digits.  \A and \z anchor at the
# very ends; '$' would also accept a trailing line break.
DIGITS_PATTERN = r"\A[0-9]+\z"

# Broker rule for topic names: 1 to 249 characters, each an ASCII letter,
# digit, '.', '_' or '-', and neither '.' nor '..'.
LEGAL_TOPIC_PATTERN = r"\A[A-Za-z0-9._-]{1,249}\z"

_MICROS_PER_DAY = 86_400_000_000


def topic_name(prefix: Column | str, key: Column) -> Column:
    """Target topic: the prefix followed directly by the key text."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(p, key)


def is_all_digits(key: Column) -> Column:
    """True when the key is one or more ASCII digits and nothing else."""
    return F.coalesce(key.rlike(DIGITS_PATTERN), F.lit(False))


def is_legal_topic_name(name: Column) -> Column:
    """True when a broker would accept ``name`` as a topic name."""
    return name.rlike(LEGAL_TOPIC_PATTERN) & ~name.isin(".", "..")


def utf8_text(value: Column) -> Column:
    """All bytes of a payload read as UTF-8, each maximal invalid subsequence as U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, milliseconds truncated.

    Built from the epoch microseconds so that the session time zone does not
    matter.
    """
    us = F.unix_micros(ts)
    days = F.floor(us / F.lit(_MICROS_PER_DAY)).cast("int")
    rem = us - days.cast("bigint") * F.lit(_MICROS_PER_DAY)
    return F.format_string(
        "%s %02d:%02d:%02d.%03d",
        F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"),
        (rem / F.lit(3_600_000_000)).cast("bigint"),
        (rem % F.lit(3_600_000_000) / F.lit(60_000_000)).cast("bigint"),
        (rem % F.lit(60_000_000) / F.lit(1_000_000)).cast("bigint"),
        (rem % F.lit(1_000_000) / F.lit(1000)).cast("bigint"),
    )


def status_line(topic: Column, verified: Column, at: Column) -> Column:
    """``Topic <t> is [NOT ]VERIFIED at <time>``; a verified topic keeps a single space."""
    return F.concat(
        F.lit("Topic "),
        topic,
        F.lit(" is "),
        F.when(verified, F.lit(" ")).otherwise(F.lit("NOT ")),
        F.lit("VERIFIED at "),
        utc_text(at),
    )
