"""Licence notices by a positional index of their rare words.

The index lists the rarest words of every notice, by how few documents hold them, with
their places in it.  Where such a word stands in a document, the place that the whole
notice would have follows.  Only places that several rare words agree on are verified: the key
phrase has to stand there word for word, and enough other words.  A notice of which ``m`` words may
be missing has ``m + AGREEING`` words in the index, so enough of them always agree and no place is lost.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm.notices import NOTICES, PHRASES, Notice
from ferryline.llm.rows import column, packed, table, unpacked
from ferryline.llm.text import words


WORD = re.compile(r"[a-z0-9]+")  # of notices, which are plain ASCII
AGREEING = 2  # rare words that have to agree on a notice's place


def document_counts(docs: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, int]:
    """In how many documents each word of a short list stands."""
    held = F.array_intersect(words(column(text)), F.array(*map(F.lit, vocabulary)))
    counted = docs.select(F.explode_outer(held).alias("word")).where("word is not null").groupBy("word").count()
    return {r["word"]: r["count"] for r in counted.collect()}  # no more rows than the list has words


def find_notices(docs: DataFrame, notices: list[Notice], text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of (notice, start, share), to every document.

    ``notice`` is the number in ``notices``, ``start`` its place in words from 0, ``share``
    the part of its words that stand in place.  Every place is listed.  A null or empty text has
    none.  Existing columns of those names are replaced.
    """
    wordings = []
    for notice in notices:
        all_words, key = WORD.findall(notice.text.lower()), WORD.findall(notice.key.lower())
        key_at = next(i for i in range(len(all_words)) if all_words[i:i + len(key)] == key)
        wordings.append((all_words, key_at, key, math.ceil(notice.share * len(all_words))))
    counts = document_counts(docs, sorted({w for all_words, *_ in wordings for w in all_words}), text)
    index: dict[str, list[tuple[int, int]]] = {}
    agreeing = []
    for number, (all_words, _, _, least) in enumerate(wordings):
        rarest = sorted(range(len(all_words)), key=lambda i: (counts.get(all_words[i], 0), i))[:len(all_words) - least + AGREEING]
        agreeing.append(min(AGREEING, len(all_words), least))
        for at in rarest:
            index.setdefault(all_words[at], []).append((number, at))

    @F.pandas_udf("array<struct<notice:int,start:int,share:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        def of(found):
            found = list(found)
            votes = Counter((i - at, number) for i, w in enumerate(found) if w in index for number, at in index[w])
            places = []
            for start, number in sorted(place for place, n in votes.items() if n >= agreeing[place[1]]):
                all_words, key_at, key, least = wordings[number]
                if start + key_at < 0 or found[start + key_at:start + key_at + len(key)] != key:
                    continue
                same = sum(0 <= start + i < len(found) and found[start + i] == w for i, w in enumerate(all_words))
                if same >= least:
                    places.append({"notice": number, "start": start, "share": same / len(all_words)})
            return places

        return texts.map(of)

    split = packed(docs, words=words(column(text)))
    return unpacked(split, docs.columns, n_words=F.size("words"), notices=scan(F.col("words")))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    every = PHRASES + NOTICES
    found = find_notices(table(spark, tables_dir, "documents").select("doc_id", "text"), every)
    labels = F.array(*[F.lit(n.label) for n in every])
    base = F.filter("notices", lambda n: n["notice"] < len(PHRASES))

    def named(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda n: F.get(labels, n["notice"])))), ",")

    starts = F.transform("base", lambda n: n["start"].cast("long"))
    return found.withColumn("base", base).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), named(F.col("base")).alias("base_labels"),
        named(F.col("notices")).alias("labels"), F.coalesce(F.array_max(F.col("notices.share")), F.lit(0.0)).alias("score"))
