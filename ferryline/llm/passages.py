"""Passages that documents repeat from earlier ones, word for word or nearly so.

Documents that share passages share seeds: hashes of a few words at fixed distances, kept
or not by their value alone, so that changed words nearby do not matter.  Each seed of a
document is matched with the first document that holds it, so a passage that thousands share
costs each of them one match.  That first document may hold only a fragment of the passage;
so hashes of windows as long as the shortest passage are matched in the same way, wherever
all seeds of a window are shared.  The matches of two documents that stand in the same order in both form
chains, found with a Fenwick tree under a cost for the gaps between them.  Chains are
aligned word by word, and their parts that agree well enough are the passages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferryline.llm.rows import column, table, written
from ferryline.llm.text import words

SEED_PLACES = (0, 1, 3, 5, 6)  # of a seed's words; some seed fits between changes even if every fifth word is changed
SEED_WORDS = SEED_PLACES[-1] + 1
SEED_SHARE = 4  # one hash in so many is a seed
MATCH_SPACING = 32  # words of a run of matching windows that are told by its first and last match
GAP_COST = 1 / 60  # of a seed's worth, for each word between two seeds in either document
MARGIN = 64  # words around a chain in which its ends are looked for
MOST_DROP = 40  # of the score, before a passage is taken to have ended
MISMATCH_COST = 4  # matches that one mismatch takes away: passages agree in four words of five at least


def seeds(values: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of a text given its words' hashes, and their places; any ``min_words`` consecutive words hold one."""
    runs = len(values) - SEED_WORDS + 1
    if runs <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    whole = np.zeros(runs, np.uint64)
    for i in SEED_PLACES:
        whole = (whole ^ values[i:i + runs].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        whole ^= whole >> np.uint64(29)
    places = np.nonzero(whole % np.uint64(SEED_SHARE) == 0)[0]
    width = max(min_words - SEED_WORDS + 1, 1)
    bounds = np.concatenate([[-1], places, [runs]])
    bare = [np.lib.stride_tricks.sliding_window_view(whole[a + 1:b], width).argmin(1) + np.arange(b - a - width) + a + 1
            for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b - a > width] if (np.diff(bounds) > width).any() else []
    places = np.unique(np.concatenate([places, *bare]))
    return whole[places].view(np.int64), places


def far_apart(keys: np.ndarray, places: np.ndarray, least: int) -> np.ndarray:
    """Marks each key's places that are ``least`` words or more after the last marked one.

    Copies of a passage within a document are at least its length apart, unless they overlap.
    """
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]])
    marked, last = np.ones(len(keys), bool), 0
    for i in np.nonzero(same)[0].tolist():
        if not same[i - 1]:
            last = places[order[i - 1]]
        if places[order[i]] - last < least:
            marked[order[i]] = False
        else:
            last = places[order[i]]
    return marked


def shared_windows(values: np.ndarray, shared: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the windows of ``min_words`` words whose seeds are all ``shared``."""
    count = len(values) - min_words + 1
    if count <= 0 or min_words < SEED_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keys, places = seeds(values, min_words)
    own = np.zeros(len(values) + 1, np.int64)
    own[places[~np.isin(keys, shared)] + 1] = 1
    own = np.cumsum(own)
    at = np.arange(count)
    at = at[own[at + min_words - SEED_WORDS + 1] == own[at]]
    base = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse = np.cumprod(np.full(len(values), pow(base, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values.view(np.uint64) * powers)])
    windows = ((sums[at + min_words] - sums[at]) * inverse[at]).view(np.int64)
    marked = far_apart(windows, at, min_words)
    return windows[marked], at[marked]


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Splits matches (place here, place there) into chains that rise in both places, the best first."""
    matches = sorted(set(matches), key=lambda m: (m[0], -m[1]))
    rank = {y: i + 1 for i, y in enumerate(sorted({y for _, y in matches}))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)  # best (score with gaps added back, match) up to a rank
    scores, before = [], []
    for number, (x, y) in enumerate(matches):
        best, i = (0.0, -1), rank[y] - 1
        while i > 0:
            best, i = max(best, tree[i]), i & (i - 1)
        gained = best[0] - GAP_COST * (x + y)
        joined = best[1] >= 0 and gained > 0
        scores.append(1 + gained if joined else 1.0)
        before.append(best[1] if joined else -1)
        entry, i = (scores[-1] + GAP_COST * (x + y), number), rank[y]
        while i < len(tree):
            tree[i], i = max(tree[i], entry), i + (i & -i)
    used, found = set(), []
    for end in sorted(range(len(matches)), key=lambda n: -scores[n]):
        chain = []
        while end >= 0 and end not in used:
            used.add(end)
            chain.append(matches[end])
            end = before[end]
        if chain:
            found.append(chain[::-1])
    return found


def _steps(a: np.ndarray, b: np.ndarray, at: int, other: int) -> np.ndarray:
    """Aligns two stretches with at most one gap: rows of (place in a, place in b, whether they match)."""
    short = min(len(a), len(b))
    left, right = a[:short] == b[:short], a[len(a) - short:] == b[len(b) - short:]
    cut = int(np.argmax(np.concatenate([[0], np.cumsum(left)]) + right.sum() - np.concatenate([[0], np.cumsum(right)])))
    i = np.arange(short)
    here = np.stack([at + i[:cut], other + i[:cut], left[:cut]], 1)
    gap = abs(len(a) - len(b))
    g = np.arange(gap)
    skipped = np.stack([at + cut + (g if len(a) > short else 0 * g), other + cut + (g if len(b) > short else 0 * g), 0 * g], 1)
    there = np.stack([at + len(a) - short + i[cut:], other + len(b) - short + i[cut:], right[cut:]], 1)
    return np.concatenate([here, skipped, there])


def align(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]], least: int) -> list[tuple[int, int, int, int, float]]:
    """Passages along a chain: (start, end) in ``a`` and ``b``, and the share of words that agree."""
    if np.isin(a, b).sum() * (MISMATCH_COST + 1) < MISMATCH_COST * least:
        return []  # too few words in common, in whatever order
    # Between matches at the same distance there is no gap to place.
    chain = [chain[0], *(m for last, m in zip(chain, chain[1:], strict=False) if m[0] - m[1] != last[0] - last[1])]
    lead = min(*chain[0], MARGIN)
    (x, y), rows = (chain[0][0] - lead, chain[0][1] - lead), []
    for next_x, next_y in chain:
        rows.append(_steps(a[x:next_x], b[y:next_y], x, y))
        x, y = next_x, next_y
    tail = min(len(a) - x, len(b) - y)
    steps = np.concatenate([*rows, _steps(a[x:x + tail], b[y:y + tail], x, y)])

    same = np.concatenate([[0], steps[:, 2], [0]])
    starts, ends = np.nonzero(np.diff(same) == 1)[0], np.nonzero(np.diff(same) == -1)[0]
    found, run = [], 0
    while run < len(starts):
        score = matches = best = best_matches = 0
        last, stop = run, int(starts[run])
        for other in range(run, len(starts)):
            score -= MISMATCH_COST * int(starts[other] - stop)
            if score < 0 or best - score > MOST_DROP:
                break
            stop = int(ends[other])
            score += stop - int(starts[other])
            matches += stop - int(starts[other])
            if score >= best:
                best, best_matches, last = score, matches, other
        (x0, y0, _), (x1, y1, _) = steps[starts[run]], steps[ends[last] - 1]
        if min(x1 - x0, y1 - y0) + 1 >= least:
            found.append((int(x0), int(x1) + 1, int(y0), int(y1) + 1, best_matches / int(ends[last] - starts[run])))
        run = last + 1
    return found


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that also stand in an earlier document.

    One row for each: ``doc_id``, ``start``, ``end`` (words from 0, end exclusive), ``other_id``,
    ``other_start``, ``other_end`` and ``similarity``, the share of aligned words that
    agree, 0.8 or more.  ``other_id`` is smaller than ``doc_id``.  A document without an id can't be named and is
    left out; rows that share an id count as one document, with the text that sorts last.
    Null and short texts have no passages.  Other columns are not read.
    """
    texts = docs.select(column(doc_id).alias("id"), column(text).alias("text")).where("id is not null")
    id_type = texts.schema["id"].dataType.simpleString()

    def placed(ids: pd.Series, found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        key, at = (np.concatenate([np.empty(0, np.int64), *part]) for part in ([f[0] for f in found], [f[1] for f in found]))
        return pd.DataFrame({"id": ids.repeat([len(f[0]) for f in found]).to_numpy(), "key": key, "at": at.astype(np.int32)})

    def seeds_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, places = seeds(values, min_words)
        marked = far_apart(keys, places, min_words)
        return keys[marked], places[marked]

    def of_texts(batches):
        for batch in batches:
            yield placed(batch["id"], [seeds_of(np.asarray(v, np.int64)) for v in batch["words"]])

    def of_windows(batches):
        for batch in batches:
            yield placed(batch["id"], [shared_windows(np.asarray(v, np.int64), np.asarray(s, np.int64), min_words)
                                       for v, s in zip(batch["words"], batch["shared"], strict=True)])

    def with_first(keys: DataFrame) -> DataFrame:
        """Each place of a key that several documents hold, with its first place in the first of them."""
        same = Window.partitionBy("key")
        first, last = F.min(F.struct("id", "at")).over(same), F.max("id").over(same)
        held = keys.select("key", "id", "at", first.alias("first"), last.alias("last")).where("first.id <> last")
        return held.select("key", "id", "at", F.col("first.id").alias("other"), F.col("first.at").alias("other_at"))

    placed_type = f"id {id_type}, key bigint, at int"
    hashed = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    hits = written(with_first(texts.select("id", hashed.alias("words")).mapInPandas(of_texts, placed_type)))

    # Texts of the documents concerned, each sent to where its chains are.
    shared = hits.groupBy("id").agg(F.collect_set("key").alias("shared"))
    wanted = written(texts.join(shared, "id").groupBy("id").agg(F.max("text").alias("text"), F.first("shared").alias("shared")))

    windows = wanted.select("id", hashed.alias("words"), "shared").mapInPandas(of_windows, placed_type)
    runs = with_first(windows).where("id > other").groupBy("id", "other", F.expr("at - other_at"), F.expr(f"at div {MATCH_SPACING}"))
    ends = runs.agg(F.min(F.struct("at", "other_at")).alias("from"), F.max(F.struct("at", "other_at")).alias("to"))
    matches = hits.where("id > other").select("id", "other", "at", "other_at").union(
        ends.select("id", "other", F.explode(F.array("from", "to")).alias("match")).select("id", "other", "match.at", "match.other_at"))

    @F.pandas_udf("array<array<bigint>>")
    def chained(matches: pd.Series) -> pd.Series:
        def of(packed: np.ndarray) -> list[np.ndarray]:
            found = chains(list(zip((packed >> 32).tolist(), (packed & 0xFFFFFFFF).tolist(), strict=True)))
            return [np.array([x << 32 | y for x, y in chain]) for chain in found]
        return matches.map(of)

    # Both places of a match in one number, which takes workers far less memory than a struct.
    both_places = F.shiftleft(F.col("at").cast("long"), 32).bitwiseOR(F.col("other_at").cast("long"))
    pairs = matches.groupBy("id", "other").agg(F.collect_list(both_places).alias("matches"))
    found = written(pairs.select("id", "other", F.explode_outer(chained("matches")).alias("chain")).where("chain is not null"))

    def stretch(place: str):
        ends = [F.get("chain", F.lit(0)), F.element_at("chain", -1)]
        first, last = ((F.shiftright(e, 32) if place == "here" else e.bitwiseAND(F.lit(0xFFFFFFFF))).cast("int") for e in ends)
        start = F.greatest(first - MARGIN, F.lit(0))
        return start.alias(f"{place}_from"), F.slice(F.col(place), start + 1, last - start + SEED_WORDS + MARGIN).alias(place)

    short = F.transform(words(F.col("text")), lambda w: F.hash(w))
    # Renamed alike, so that Spark shuffles these words once for both.
    here = wanted.select(F.col("id").alias("this"), short.alias("here"))
    there = wanted.select(F.col("id").alias("other"), short.alias("there"))
    cut = found.join(here, F.col("id") == F.col("this")).select("id", "other", "chain", *stretch("here"))
    cut = cut.join(there, "other").select("id", "other", "chain", "here_from", "here", *stretch("there"))

    def aligned(batches):
        names = ["doc_id", "start", "end", "other_id", "other_start", "other_end", "similarity"]
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                chain = [((c >> 32) - r.here_from, (c & 0xFFFFFFFF) - r.there_from) for c in r.chain.tolist()]
                for a, b, c, d, share in align(np.asarray(r.here), np.asarray(r.there), chain, min_words):
                    rows.append((r.id, a + r.here_from, b + r.here_from, r.other, c + r.there_from, d + r.there_from, share))
            yield pd.DataFrame(rows, columns=names)

    return cut.mapInPandas(aligned, f"doc_id {id_type}, start int, end int, other_id {id_type}, other_start int, other_end int, similarity double").distinct()


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least fifty words that a document repeats from an earlier one."""
    return repeated_passages(table(spark, tables_dir, "documents"))
