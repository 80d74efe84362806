"""Text expressions shared by the operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything in ASCII but digits and lower-case letters separates words.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text: runs of digits, a-z and non-ASCII characters, after ``ascii_lower``."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_GAP), "")


def hex_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)
