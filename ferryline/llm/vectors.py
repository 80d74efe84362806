"""Near-duplicate embeddings by best-filter search.

A filter is a direction; a vector belongs to the few that it points to most.  Vectors close
to one another share filters with high probability.  The directions of a code are all
combinations of two short random lists, one for each half of the dimensions, so the best filters of a
vector are read off two short lists of scores instead of being tried one by one.  Several
independent codes are used: as many as it takes for sample pairs at the limit to meet.

Vectors that share a filter are compared through copies rounded to one byte a number.
The rounding error of each is known, and pairs that it leaves undecided are compared in full.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm.components import components
from ferryline.llm.rows import column, packed, stored, table, unpacked
from ferryline.operators.joins import join_small

BEST_FILTERS = 4  # of each vector in each code
VECTORS_PER_FILTER = 512
MOST_COMPARED = 2048  # vectors of a filter in one part; larger filters are compared part by part
LEAST_RECALL = 0.99
SAMPLE_PAIRS = 2000
FLOAT_ERROR = 1e-5  # more than single precision loses in a product of two unit vectors


@lru_cache(maxsize=256)
def product_code(size: int, per_half: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Two lists of ``per_half`` directions, for the halves of vectors of ``size`` numbers."""
    random = np.random.default_rng([size, per_half, number + 1])  # zero would repeat the numbers of the sample pairs
    return _directions(random, per_half, size // 2), _directions(random, per_half, size - size // 2)


def _directions(random: np.random.Generator, count: int, width: int) -> np.ndarray:
    rows = random.standard_normal((count, width))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def best_filters(units: np.ndarray, per_half: int, number: int) -> np.ndarray:
    """The filters of one code that each unit vector points to most, a row for each vector."""
    left, right = product_code(units.shape[1], per_half, number)
    half, most = left.shape[1], min(BEST_FILTERS, per_half)
    a, b = units[:, :half] @ left.T, units[:, half:] @ right.T
    best_a, best_b = np.argsort(-a, 1, kind="stable")[:, :most], np.argsort(-b, 1, kind="stable")[:, :most]
    scores = np.take_along_axis(a, best_a, 1)[:, :, None] + np.take_along_axis(b, best_b, 1)[:, None]
    filters = (best_a[:, :, None] * per_half + best_b[:, None]).reshape(len(units), most * most)
    best = np.argsort(-scores.reshape(filters.shape), 1, kind="stable")[:, :BEST_FILTERS]
    return np.take_along_axis(filters, best, 1)


@lru_cache(maxsize=64)
def codes_needed(size: int, per_half: int, min_cosine: float) -> int:
    """How many codes it takes until ``LEAST_RECALL`` of random pairs at ``min_cosine`` share a filter."""
    random = np.random.default_rng([size, per_half])
    a = _directions(random, SAMPLE_PAIRS, size)
    across = random.standard_normal(a.shape)
    across -= (across * a).sum(1, keepdims=True) * a
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-12)
    b = min_cosine * a + math.sqrt(max(1 - min_cosine ** 2, 0)) * across
    met, number = np.zeros(SAMPLE_PAIRS, bool), 0
    while met.mean() < LEAST_RECALL:
        met |= (best_filters(a, per_half, number)[:, :, None] == best_filters(b, per_half, number)[:, None]).any((1, 2))
        number += 1
    return number


def rounded(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors in whole numbers up to 127, the scale of each, and the length of what rounding changed."""
    scale = (np.abs(units).max(1) / 127).astype(np.float32)
    whole = np.rint(units / scale[:, None]).clip(-127, 127).astype(np.int8)
    return whole, scale, np.linalg.norm(units - whole * scale[:, None].astype(float), axis=1)


def _close_pairs(part: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Pairs of a part, or of two parts with one another, that may reach ``min_cosine``, and whether they surely do."""
    part = part.sort_values("part", kind="stable")
    ids, error = part["id"].to_numpy(), part["error"].to_numpy()
    units = np.frombuffer(b"".join(part["whole"]), np.int8).reshape(len(part), -1) * part["scale"].to_numpy(np.float32)[:, None]
    first = int((part["part"] == part["low"]).sum())
    alone = part["low"].iloc[0] == part["high"].iloc[0]
    found = []
    for start in range(0, first, 256):
        rows = slice(start, min(start + 256, first))
        others = slice(start if alone else first, len(part))
        cosines = units[rows] @ units[others].T
        unsure = error[rows, None] + error[others] + error[rows, None] * error[others] + FLOAT_ERROR
        i, j = np.nonzero(cosines + unsure >= min_cosine)
        i, j, sure = i + start, j + others.start, (cosines - unsure >= min_cosine)[i, j]
        new = (i < j)
        found.append((i[new], j[new], sure[new]))
    i, j, sure = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, int), np.empty(0, int), np.empty(0, bool))
    a, b = ids[i], ids[j]
    return pd.DataFrame({"a": np.where(a < b, a, b), "b": np.where(a < b, b, a), "sure": sure})


def link_vectors(vectors: DataFrame, min_cosine: float = 0.9, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every vector.

    Two vectors are linked if their cosine is ``min_cosine`` or more; ``n_links`` counts the
    others linked directly, ``component_id`` is the smallest id reachable over links, and ``kept``
    marks the vector with that id.  Pairs are found through shared filters, so about one in a hundred at the
    limit can be missed, fewer above it, and none below it is linked.  Equal vectors are compared once.  Vectors that
    are null, empty or zero, or hold null or non-finite numbers, link with nothing; so do
    vectors of different length.  Existing columns of those names are replaced.
    """
    value = column(vector).cast("array<double>")
    unfit = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = packed(vectors, id=column(vec_id), vector=F.when(~unfit & F.exists(value, lambda x: x != 0), value))
    once = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                  .where("first is not null"))
    per_half = math.ceil(math.sqrt(BEST_FILTERS * once.count() / VECTORS_PER_FILTER)) or 1
    id_type = once.schema["first"].dataType.simpleString()

    def placed(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                units = np.stack(part["vector"])
                units = units / np.abs(units).max(1, keepdims=True)
                units = units / np.linalg.norm(units, axis=1, keepdims=True)
                whole, scale, error = rounded(units)
                own = pd.DataFrame({"size": size, "id": part["first"].to_numpy(), "whole": [w.tobytes() for w in whole], "scale": scale, "error": error})
                for code in range(codes_needed(size, per_half, min_cosine)):
                    for filters in best_filters(units, per_half, code).T:
                        yield own.assign(code=code, filter=filters)

    members = once.select("first", "vector").mapInPandas(
        placed, f"size int, code int, filter bigint, id {id_type}, whole binary, scale float, error double")
    place = ["size", "code", "filter"]
    large = stored(members.groupBy(place).agg(F.ceil(F.count("*") / MOST_COMPARED).cast("int").alias("parts")).where("parts > 1"))
    dealt = join_small(members, large, place, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select(*place, "id", "whole", "scale", "error", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    close = dealt.groupBy(*place, "low", "high").applyInPandas(lambda part: _close_pairs(part, min_cosine), f"a {id_type}, b {id_type}, sure boolean")
    close = stored(close.groupBy("a", "b").agg(F.max("sure").alias("sure")))

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        def unit(x):
            x = x / np.abs(x).max()
            return x / np.linalg.norm(x)
        return pd.Series([float(unit(x) @ unit(y)) for x, y in zip(a, b, strict=True)], dtype=float)

    ends = [once.select(F.col("first").alias(end), F.col("vector").alias(f"vector_{end}")) for end in ("a", "b")]
    undecided = close.where("not sure").join(ends[0], "a").join(ends[1], "b")
    decided = undecided.where(cosine("vector_a", "vector_b") >= min_cosine).select("a", "b")
    links = stored(close.where("sure").select("a", "b").union(decided))

    both = links.union(links.select("b", "a"))
    copies = once.select(F.col("first").alias("b"), "copies")
    near = both.join(copies, "b").groupBy("a").agg(F.sum("copies").alias("near")).withColumnRenamed("a", "first")
    groups = components(links).withColumnRenamed("node", "first")
    known = once.join(near, "first", "left").join(groups, "first", "left").select(
        F.col("vector").alias("known"), (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    linked = rows.join(stored(known), F.col("vector") == F.col("known"), "left")
    component = F.coalesce("component_id", "id")
    return unpacked(linked, vectors.columns, n_links=F.coalesce("n_links", F.lit(0).cast("long")), component_id=component,
                    kept=F.col("id").eqNullSafe(component))


def vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return link_vectors(table(spark, tables_dir, "embeddings").select("vec_id", "embedding")).select("vec_id", "n_links", "component_id", "kept")
