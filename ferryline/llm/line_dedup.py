"""Removal of boilerplate lines by their frequency within a site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm.rows import column, packed, stored, table, unpacked
from ferryline.operators.joins import join_small


def drop_boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.1,
                           min_pages: int = 5) -> DataFrame:
    """Drop the lines that stand on more than ``max_ratio`` of their site's different pages.

    A line also has to stand on ``min_pages`` of them, or on a site of few pages every
    line would count as boilerplate.  Lines are compared exactly; blank ones always
    stay.  Copies of a page count once, near copies included, or many copies of a text would
    make boilerplate of all its lines: pages are told apart by their ``signature``.  Pages without a site form one site.  A null text stays null and an empty one empty.  ``dropped_lines`` counts
    the lines removed from the page; it and the new text replace columns of those
    names, and all other columns stay.

    A page holds a site's lines L times on average, so at most L / ``max_ratio`` lines
    of a site can exceed the ratio: that list is short however large the site is, and
    can be sent to its pages as one row.
    """
    pages = packed(docs, site=F.coalesce(column(site).cast("string"), F.lit("")))
    page_text = F.col("row").getField(text)
    lines = F.split(page_text, "\n")
    line_keys = F.array_distinct(F.transform(lines, _line_key))
    signed = pages.select("site", signature(page_text).alias("page"), line_keys.alias("lines"))  # once per page, not per line
    different = stored(signed.select("site", "page", F.explode_outer("lines").alias("line")).distinct())
    totals = different.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    boilerplate = (
        different.groupBy("site", "line").agg(F.count("*").alias("on_pages"))
        .where((F.col("on_pages") >= min_pages) & F.col("line").isNotNull())
        .join(totals, "site")
        .where(F.col("on_pages") > max_ratio * F.col("pages"))
        .groupBy("site").agg(F.collect_list("line").alias("boilerplate"))
    )
    marked = join_small(pages, stored(boilerplate), ["site"], "left")
    marked = marked.withColumn("lines", F.when(F.col("boilerplate").isNotNull(), lines))
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("boilerplate", _line_key(line)), F.lit(False)))
    marked = marked.select("row", F.size("lines").alias("before"), kept.alias("kept"))
    cut = F.coalesce(F.when(F.col("kept").isNotNull(), F.col("before") - F.size("kept")), F.lit(0))
    return unpacked(marked, docs.columns, **{
        text: F.when(cut > 0, F.array_join("kept", "\n")).otherwise(page_text),
        "dropped_lines": cut,
    })


def signature(text: Column) -> Column:
    """The smallest hash of a text's pairs of neighbouring words.

    Different texts hardly ever share it.  Two near copies do if the pair stands in both, so
    with one word in twenty changed about nine copies in ten have the same.
    """
    words = F.split(F.coalesce(text, F.lit("")), r"\s+")
    return F.array_min(F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b)))


def _line_key(line: Column) -> Column:
    """64-bit hash of a line; null for a blank one."""
    return F.when(F.trim(line) != "", F.xxhash64(line))


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs)
