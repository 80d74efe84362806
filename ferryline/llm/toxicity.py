"""Toxic passages by maximum-scoring segments of token log-odds.

A token's score says how much likelier it is in a toxic passage than elsewhere, from
document counts smoothed by a Dirichlet prior.  A linear scan of a text finds every
segment whose score cannot be raised by growing or shrinking it.  Scores of this kind
reach S by chance about n exp(-S) times in n words, so the segments of a text are
added up as extreme values and turned into a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm.rows import column, packed, stored, table, unpacked

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
STEMS = (6, 5, 4)  # letters of word beginnings that stand in for unknown words
TOXIC_SHARE = 0.1  # of the words in a toxic passage that are toxic themselves
LEAST_Z = 3.0
LEAST_EVIDENCE, MOST_EVIDENCE = -10.0, 30.0
REMEMBERED_WORDS = 50_000  # the first ones met, so the frequent ones are among them
TOXIC_FROM = 0.3
PASSAGE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
FOUND = pa.struct([("evidence", pa.float64()), ("passages", pa.list_(PASSAGE))])


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of the tokens that mark toxic text, and how evidence becomes a probability."""

    scores: dict[str, float]
    intercept: float = -3.0
    slope: float = 1.0


class _WordScores(dict):
    """Scores of words; one that is not listed has that of its longest listed beginning, or none."""

    def __init__(self, scores: dict[str, float]):
        super().__init__(scores)
        self.scores = scores

    def __missing__(self, word: str) -> float:
        stems = (self.scores.get(word[:n] + "*") for n in STEMS if len(word) >= n)
        score = next((s for s in stems if s is not None), 0.0)
        if len(self) < REMEMBERED_WORDS:
            self[word] = score
        return score


def segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), for the places and scores of toxic words.

    Every other word lowers a segment a little.  Each hit extends the last earlier
    segment that started lower and ended lower, if there is one.  Each segment is linked to the one before it
    that started lower, so the search passes over any segment once and the scan is linear.
    """
    loss = -math.log(1 - TOXIC_SHARE)
    # Start, end, total before it, total after it, and the last earlier segment that started lower (or -1).
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for at, score in hits:
        before = total - loss * (at - last)
        total, last = before + score, at + 1
        start, rest = at, len(found)
        earlier = rest - 1
        while earlier >= 0:
            if found[earlier][2] < before:
                if found[earlier][3] >= total:
                    break
                start, before, rest = found[earlier][0], found[earlier][2], earlier
            earlier = found[earlier][4]
        found[rest:] = [(start, at + 1, before, total, earlier)]
    return [(start, end, after - before) for start, end, before, after, _ in found]


def evidence(n_words: int, found: list[tuple[int, int, float]]) -> float:
    """Minus the logarithm of how many such segments chance would bring in a text of this length."""
    if not found:
        return LEAST_EVIDENCE
    best = max(s for *_, s in found)
    total = best + math.log(sum(math.exp(s - best) for *_, s in found))
    return min(max(total - math.log(n_words + 1), LEAST_EVIDENCE), MOST_EVIDENCE)


def toxic_passages(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``passages`` and ``evidence`` to every document.

    ``passages`` are the segments unlikely to come by chance, as (start, end, score) in
    words from 0.  A null or empty text has no passages and the lowest evidence,
    not an empty score.  Existing columns of those names are replaced.
    """
    @F.arrow_udf("evidence double, passages array<struct<start:int,end:int,score:double>>")
    def scan(texts: pa.Array) -> pa.Array:
        scores, rows = _WordScores(model.scores), []
        for text in texts:  # one at a time becomes a Python object
            words = WORD.findall((text.as_py() or "").lower())
            found = segments([(i, s) for i, s in enumerate(map(scores.__getitem__, words)) if s])
            passages = [{"start": a, "end": b, "score": s} for a, b, s in found if s > math.log(len(words) + 1)]
            rows.append({"evidence": evidence(len(words), found), "passages": passages})
        return pa.array(rows, FOUND)

    scanned = packed(docs, found=scan(column(text)))
    odds = F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * F.col("found.evidence")))
    return unpacked(scanned, docs.columns, toxicity=1 / (1 + odds), passages=F.col("found.passages"), evidence=F.col("found.evidence"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_per_label: int = 10_000, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Learn a model from labelled documents: ``labels`` holds their ids and labels, 1 or 0.

    At most ``max_per_label`` documents of each label are read, chosen by a hash of their
    id, so the model's size and the time to fit it are bounded.  Without any toxic or
    any other documents the model finds nothing.  Ids or labels that are null are left out.
    """
    known = labels.select(column(doc_id).alias("id"), column(label).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)").distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({})
    chosen = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("id"), "id").limit(max_per_label) for t in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most twice max_per_label rows
    sample = stored(docs.select(column(doc_id).alias("id"), column(text).alias("text")).join(chosen, "id").select("text", "toxic"))

    @F.pandas_udf("array<string>")
    def tokens(texts: pd.Series) -> pd.Series:
        def of(text):
            words = set(WORD.findall((text or "").lower()))
            return list(words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
        return texts.map(of, na_action=None)

    counts = sample.select("toxic", F.explode_outer(tokens("text")).alias("token")).where("token is not null")
    counts = stored(counts.groupBy("token").agg(F.sum("toxic").alias("y1"), F.sum(1 - F.col("toxic")).alias("y0")))
    n1, n0 = counts.agg(F.sum("y1"), F.sum("y0")).first()
    if not n1 or not n0:
        return ToxicityModel({})
    prior = n1 / (n1 + n0)
    a1, a0 = F.col("y1") + prior, F.col("y0") + (1 - prior)  # the prior is one document, split as all are
    odds = F.log(a1 / n1) - F.log(a0 / n0)
    marked = counts.where("y1 >= 2").select("token", odds.alias("odds"), (odds / F.sqrt(1 / a1 + 1 / a0)).alias("z"))
    marked = marked.where(F.col("z") > LEAST_Z).collect()  # bounded by the sample's words
    model = ToxicityModel({r["token"]: math.log(1 - TOXIC_SHARE + TOXIC_SHARE * math.exp(r["odds"])) for r in marked})

    seen = np.array(toxic_passages(sample, model).select("evidence", "toxic").collect(), float).reshape(-1, 2)
    return ToxicityModel(model.scores, *_fit_line(seen[:, 0], seen[:, 1], sizes))


def _fit_line(x: np.ndarray, y: np.ndarray, sizes: dict[int, int]) -> tuple[float, float]:
    """Intercept and slope of a logistic regression, each label weighted as often as it occurs."""
    weight = np.where(y == 1, sizes[1] / max(1, (y == 1).sum()), sizes[0] / max(1, (y == 0).sum()))
    weight /= weight.mean()
    rows, line = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 0.1 * line
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2)
        line = line + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(line[0]), float(max(line[1], 0.0))


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, from which nothing is learned."""
    return F.crc32(column(doc_id).cast("string")) % 4 == 2


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of the labelled documents that are not held out."""
    return fit_toxicity(docs, labels.where(~held_out()))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept from the model."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxic_passages(docs, learn(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
