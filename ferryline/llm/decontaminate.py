"""Finding benchmark passages in documents with a prefix-filtered set join.

An item's text is cut into windows of consecutive words.  A document contains a window
only if it contains all its shingles (runs of three words), so it is enough to look for
the one that is rarest in the documents: the prefix of the window's shingles in order of
rarity.  Where it stands, the window's place in the document follows; bounds on that
place and on the document's length drop most candidates, and the rest are
compared word for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm.rows import column, packed, stored, table, unpacked
from ferryline.llm.text import hex_digest, words
from ferryline.operators.joins import join_small

SHINGLE = 3
WINDOW_BROADCAST_ROWS = 200_000
CANDIDATE_ID_BROADCAST_ROWS = 1_000_000


def shingles(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Each run of consecutive ``words`` of the given sizes: all columns but ``words``, with ``size``, ``at`` and ``token``."""
    def of_size(size: int) -> DataFrame:
        runs = F.transform(F.sequence(F.lit(0), F.size("words") - size),
                           lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(size)]))
        # The outer generator keeps the planner from testing the whole expression in a filter first.
        cut = texts.select("*", F.lit(size).alias("size"), F.posexplode_outer(F.when(F.size("words") >= size, runs)).alias("at", "token"))
        return cut.drop("words").where("token is not null")

    return reduce(DataFrame.unionByName, map(of_size, sizes))


def item_windows(items: DataFrame, window: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The different windows of the items: ``window`` (its text), ``words`` and ``items``, the ids as text.

    An item of fewer words than ``window``, but not none, is one window.
    """
    whole = items.select(column(item_id).cast("string").alias("item"), words(column(text)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    cut = whole.select("item", F.explode(F.transform(starts, lambda s: F.slice("all", s, window))).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item").alias("items")).withColumn("window", F.array_join("words", " "))


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to every document.

    ``n_hit`` counts the words inside any occurrence of a window of ``window`` item words,
    ``items`` lists the ids of the items with such windows, sorted as text, and
    ``contaminated`` says whether there are any.  A null or empty text has no words.
    Documents that share an id, or have none, are each searched; items that share a text
    are all listed, an item with a null id counts hits but is not listed.  Existing columns of
    those names are replaced.
    """
    cuts = stored(item_windows(items, window))
    sizes = [r[0] for r in cuts.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()] or [SHINGLE]  # at most three
    lengths = cuts.select("window", "items", F.size("words").alias("length"), "words")
    of_windows = stored(shingles(lengths, sizes).where(F.col("size") == F.least("length", F.lit(SHINGLE))))
    texts = docs.select(column(doc_id).alias("key"), words(column(text)).alias("words"))
    of_docs = shingles(texts.select("key", F.size("words").alias("n_words"), "words"), sizes)

    wanted = stored(of_windows.select("token").distinct())
    uses = join_small(of_docs.select("token"), wanted, ["token"], max_rows=WINDOW_BROADCAST_ROWS)
    counts = stored(uses.groupBy("token").agg(F.count("*").alias("uses")))
    rarest = (
        of_windows.join(counts, "token", "left")
        .groupBy("window", "items", "length")
        .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "token", F.col("at").alias("offset"))).alias("first"))
        .where("first.uses > 0")  # the others occur nowhere
        .select("window", "items", "length", "first.token", "first.offset")
    )
    start = F.col("at") - F.col("offset")
    candidates = (
        join_small(of_docs, stored(rarest), ["token"], max_rows=WINDOW_BROADCAST_ROWS)
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .groupBy(F.col("key").alias("found_key"))
        .agg(F.collect_set(F.struct(start.alias("start"), "length", "window", "items")).alias("candidates"))
    )
    candidates = stored(candidates)

    # Only documents with candidates meet them; the others keep their place in their partition.
    rows = packed(docs, key=column(doc_id))
    ids = candidates.select("found_key", F.lit(True).alias("suspect"))
    same = F.col("key").eqNullSafe(F.col("found_key"))
    flagged = join_small(rows, ids, same, "left", CANDIDATE_ID_BROADCAST_ROWS).drop("found_key")
    suspects = flagged.where("suspect").join(candidates, same).select("row", "candidates")
    clean = flagged.where("suspect is null").select("row", F.array().cast(candidates.schema["candidates"].dataType).alias("candidates"))
    searched = suspects.unionByName(clean).withColumn("words", words(F.col("row").getField(text)))

    found = searched.select("row", F.size("words").cast("long").alias("n_words"), F.filter(
        "candidates", lambda c: F.array_join(F.slice("words", c["start"] + 1, c["length"]), " ") == c["window"]).alias("found"))
    inside = F.flatten(F.transform("found", lambda c: F.sequence(c["start"], c["start"] + c["length"] - 1)))
    hits = F.size(F.array_distinct(inside)).cast("long")
    named = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda c: c["items"]))))
    return unpacked(found, docs.columns, n_words=F.col("n_words"), n_hit=hits, items=named, contaminated=F.size("found") > 0)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and a digest of the items it holds."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_items(docs, table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        hex_digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated")
