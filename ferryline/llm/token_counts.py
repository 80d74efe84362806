"""Token counts of texts of any length, in bounded memory.

A long text is encoded in overlapping chunks.  In every overlap the places of the tokens
of both chunks are compared, and the text is spliced at a place where both have the same
token before a cut that no token can reach over (see ``vocabulary``).  What stands behind
such a cut is encoded the same in the chunk and in the whole text.  An overlap without
one is widened until it has one, at most to the whole of the chunk before.

In shorter texts each different word is encoded once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm.rows import column, packed, table, unpacked
from ferryline.llm.vocabulary import Encoder, Vocabulary, read_vocabulary

CHUNK, OVERLAP = 32_768, 256  # characters
KEPT_WORDS = 400_000
LONGEST_KEPT_WORD = 64  # characters
TEXTS_AT_ONCE = 250
TOKEN_LIMIT = 2048
CUT_BEFORE = " \t\r\n"


def splice(text: str, left: list[tuple[int, int]], right: list[tuple[int, int]], spaces: str) -> int | None:
    """The last place where two encodings of one text can be joined, if any.

    Both hold places of tokens in ``text``.  They fit together at the end of a token that
    both have, in front of white space.
    """
    shared = set(right)
    for token in reversed(left):
        end = token[1]
        if end < len(text) and token in shared and text[end] in spaces and not text[end - 1].isspace():
            return end
    return None


def count_in_chunks(encoder: Encoder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of a text, encoded chunk by chunk."""
    spaces = " " if encoder.sentencepiece else CUT_BEFORE
    counted, start, end = 0, 0, chunk  # tokens before ``start`` are counted

    def places(first: int, last: int) -> list[tuple[int, int]]:
        """Places in the whole text.  A space is left out where the library adds its own."""
        skipped = int(encoder.sentencepiece and 0 < first < len(text) and text[first] == " ")
        return [(max(first + skipped + a, first), first + skipped + b) for a, b in encoder.places(text[first + skipped:last])]

    left = places(start, end)
    while end < len(text):
        wide = overlap
        while True:
            first = max(end - wide, start)
            following = end + (chunk if first > start else max(chunk, end - start))  # so that long words take few rounds
            right = places(first, following)
            if first == start:  # widened to the whole chunk
                cut = start
                break
            if (cut := splice(text[:end], left, right, spaces)) is not None:
                break
            wide *= 4
        counted += sum(a < cut for a, _ in left) if cut > start else 0
        # Encoded again from the cut on, only the tokens behind it are left.
        left = [p for p in right if p[0] >= cut] if cut > start else right
        start, end = cut, following
    return counted + len(left)


class WordCounter:
    """Counts the tokens of texts word by word and remembers the words of a task."""

    def __init__(self, encoder: Encoder):
        self.encoder, self.known = encoder, {}

    def count(self, texts: list[str]) -> list[int]:
        cut = [self.encoder.words(t) if len(t) <= CHUNK else None for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = list({w for words in cut if words for w in words if w not in self.known})
        counts = dict(zip(new, map(len, self.encoder.encode_words(new)), strict=True))
        long = {w: counts[w] for w in new if len(w) > LONGEST_KEPT_WORD}
        self.known.update(counts)
        totals = [count_in_chunks(self.encoder, t) if words is None else sum(map(self.known.__getitem__, words))
                  for t, words in zip(texts, cut, strict=True)]
        for word in long:
            del self.known[word]
        return totals


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of a text, without special tokens around it; 0 for a null or empty text."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = WordCounter(vocabulary.encoder())
        for texts in batches:
            parts = (texts.iloc[i:i + TEXTS_AT_ONCE].fillna("").tolist() for i in range(0, len(texts), TEXTS_AT_ONCE))
            yield pd.Series([n for part in parts for n in counter.count(part)], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every document.

    Null and empty texts have no bytes and no tokens.  Every row gets its own count, also
    rows that repeat; an empty table stays empty.  Existing columns of those names are
    replaced, all others are kept.  Nothing is shuffled.
    """
    content = F.coalesce(column(text), F.lit(""))
    counted = packed(docs, n_bytes=F.octet_length(content).cast("long"), n_tokens=token_count(column(text), vocabulary))
    return unpacked(counted, docs.columns, n_bytes=F.col("n_bytes"), n_tokens=F.col("n_tokens"), over_limit=F.col("n_tokens") > limit)


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, to see which ones exceed a model's context."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary()).select("doc_id", "n_bytes", "n_tokens", "over_limit")
