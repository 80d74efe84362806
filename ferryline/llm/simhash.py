"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

The 64 bits are cut into three segments.  If two fingerprints differ in at most four
bits, then two of the segments differ in at most one bit each, or one segment is
equal and the others differ in two.  The first case is found through the perfect Golay
code of 23 bits: every word is within three bits of exactly one codeword, so words that
differ in one bit have a codeword in common among those within four bits, of which
there are at most six.  The second case is found through equal parts.  Fingerprints
that share such a key are compared in full.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm.components import components
from ferryline.llm.rows import column, stored, table
from ferryline.llm.text import ascii_lower

MOST_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, bits
GOLAY_GENERATOR = 0b101011100011
HASHES_AT_ONCE = 1 << 18
PRINTS_AT_ONCE = 1000  # each has up to 126 keys


def _syndrome(word: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words by the code's generator polynomial."""
    word = word.copy()
    for bit in range(22, 10, -1):
        word ^= ((word >> bit) & 1) * (GOLAY_GENERATOR << (bit - 11))
    return word


@cache
def _errors_by_syndrome() -> np.ndarray:
    """For each syndrome the error patterns of at most four bits, the smallest first, -1 where there are fewer."""
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        patterns = np.array([sum(1 << i for i in bits) for bits in itertools.combinations(range(23), weight)])
        for pattern, s in zip(patterns.tolist(), _syndrome(patterns).tolist(), strict=True):
            found[s].append(pattern)
    return np.array([p + [-1] * (6 - len(p)) for p in found])


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Numbers of the codewords within four bits of each word, the closest first, -1 where there are under six."""
    errors = _errors_by_syndrome()[_syndrome(words)]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> 11, -1)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (BIGINT) of every row.

    Words are separated by white space, after A-Z were put in lower case.  A text of fewer
    words than ``shingle`` is one shingle; one without words, or null, has fingerprint zero.
    """
    low = ascii_lower(F.coalesce(column(text), F.lit("")))
    split = docs.select(column(doc_id).alias("doc_id"), F.array_remove(F.split(low, r"[\x20\x09-\x0D]+"), "").alias("words"))
    size = F.size("words")

    def shingle_hash(i):
        return F.xxhash64(F.concat_ws(" ", *[F.get("words", i + j) for j in range(shingle)]))

    hashes = (
        F.when(size >= shingle, F.transform(F.sequence(F.lit(0), size - shingle), shingle_hash))
        .when(size > 0, F.array(F.xxhash64(F.concat_ws(" ", "words"))))
        .otherwise(F.array().cast("array<bigint>"))
    )

    @F.pandas_udf("bigint")
    def majority(column: pd.Series) -> pd.Series:
        def of(values) -> int:
            ones = np.zeros(64, np.int64)
            for start in range(0, len(values), HASHES_AT_ONCE):
                part = np.ascontiguousarray(values[start:start + HASHES_AT_ONCE], "<i8").view(np.uint8)
                ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
            return int(np.packbits(2 * ones > len(values), bitorder="little").view("<i8")[0])

        return column.map(of)

    return split.select("doc_id", majority(hashes).alias("fingerprint"))


def key_frames(prints: np.ndarray) -> Iterator[pd.DataFrame]:
    """The rows of ``candidate_keys`` for some fingerprints, few at a time."""
    def frame(kind: int, key: np.ndarray, fingerprint: np.ndarray, asks: bool) -> pd.DataFrame:
        return pd.DataFrame({"kind": np.full(len(key), kind, np.int8), "key": key, "fingerprint": fingerprint, "asks": asks})

    for start in range(0, len(prints), PRINTS_AT_ONCE):
        own = prints[start:start + PRINTS_AT_ONCE]
        parts = [(own >> first) & ((1 << bits) - 1) for first, bits in SEGMENTS]
        near = [near_codewords(p) for p in parts]
        for n, (i, j) in enumerate(itertools.combinations(range(3), 2)):
            both = (near[i][:, :, None] << 12 | near[j][:, None, :]).reshape(len(own), 36)
            real = ((near[i] >= 0)[:, :, None] & (near[j] >= 0)[:, None, :]).reshape(len(own), 36)
            at, which = np.nonzero(real)
            yield frame(n, both[at, which], own[at], True)
            yield frame(n, both[:, 0], own, False)
        for i, cut in itertools.product(range(3), range(3)):
            piece = (parts[(i + 1) % 3] >> (7 * cut)) & (127 if cut < 2 else 255)
            for asks in (True, False):
                yield frame(3 + 3 * i + cut, parts[i] << 8 | piece, own, asks)


def candidate_keys(prints: DataFrame) -> DataFrame:
    """Keys under which near fingerprints meet: ``kind``, ``key``, ``fingerprint``, ``asks``.

    A row that asks looks for rows of its key that don't.
    """
    def keys(batches):
        for batch in batches:
            yield from key_frames(batch["fingerprint"].to_numpy(np.int64))

    return prints.select("fingerprint").mapInPandas(keys, "kind tinyint, key bigint, fingerprint bigint, asks boolean")


def near_fingerprints(prints: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """All pairs ``a`` < ``b`` of different fingerprints that differ in at most ``max_bits`` bits, each once."""
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}")
    keys = candidate_keys(prints)
    asking = keys.where("asks").select("kind", "key", F.col("fingerprint").alias("x"))
    known = keys.where("not asks").select("kind", "key", F.col("fingerprint").alias("y"))
    met = asking.join(known, ["kind", "key"]).where((F.col("x") != F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits))
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                    max_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits (0 to
    4); the component is the smallest id reachable over links.  Equal fingerprints, as of
    copies, count once in the search, so a group of copies costs no more than one text.
    Rows with a null id get a component too, by the ids that are not null.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle))
    once = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = components(near_fingerprints(once, max_bits)).withColumnRenamed("node", "fingerprint")
    once = once.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = once.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = once.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    written = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", written.alias("fingerprint"), "component_id")
