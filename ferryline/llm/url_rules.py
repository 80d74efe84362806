"""URL filtering by host and path rules, as a sort-merge range join.

A host written backwards, label by label (``net.example.m.``), turns "this host
and all its subdomains" into an interval of strings that start with the rule's
reversed host.  Such intervals are nested or disjoint.  Rules and urls are sorted
together; a sweep along that order keeps the stack of open rules, one slot for each
number of host labels, because two open rules of equal depth would be disjoint.  Each
url then looks only at its own stack.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferryline.llm.rows import column, packed, table, unpacked
from ferryline.llm.text import ascii_lower

RULE_SCHEMA = "verdict string, host string, path string"

# Site sections that a crawl keeps out or lets in: verdict, host, start of the path.
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def url_host(url: Column) -> Column:
    """The host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The path: what follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``m.example.net`` as ``net.example.m.``: a host's subdomains start with its own key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    A rule ``(verdict, host, path)`` fits its host and all subdomains if the url's
    path starts with the rule's.  The longest fitting rule wins, written as host
    plus path; of equal rules with different verdicts the alphabetically last one
    ("block" before "allow") wins.  Without a fitting rule ``rule`` is null and the
    verdict is ``default``.  A url that is null or has no ``://`` has an empty host and
    path and fits no rule.  Rules with a null or empty host are ignored; a null path is
    an empty one.  Repeated pages each keep their row.  Result columns replace columns
    of the same name in ``pages``.

    A top-level domain can hold most pages, so its pages are dealt over as many
    shards as the session has shuffle partitions, and its rules go to every shard.
    """
    spark = pages.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = (
        rules.where("host <> ''")
        .select("verdict", ascii_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
        .select(reversed_host(F.col("host")).alias("key"), F.size(F.split("host", r"\.")).alias("depth"),
                F.struct(F.length(F.concat("host", "path")).alias("length"), "path",
                         F.concat("host", "path").alias("rule"), "verdict").alias("entry"))
        .groupBy("key", "depth").agg(F.collect_set("entry").alias("entries"))
    )
    depths = [r[0] for r in known.select("depth").distinct().orderBy("depth").collect()]  # at most 127 labels

    hashed = [column(f.name) for f in pages.schema if "map<" not in f.dataType.simpleString()]
    urls = packed(pages, host=url_host(column(url)), path=url_path(column(url)), shard=F.pmod(F.xxhash64(*hashed), F.lit(shards)))
    urls = urls.withColumn("key", reversed_host(F.col("host")))
    dealt = known.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    both = urls.unionByName(dealt, allowMissingColumns=True).withColumn("top", F.substring_index("key", ".", 1))

    # Rules sort before urls of the same key, since their depth is not null.
    order = Window.partitionBy("top", "shard").orderBy("key", F.col("depth").asc_nulls_last())
    sweep = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = F.struct("key", "entries")
    slots = {d: F.last(F.when(F.col("depth") == d, opened), ignorenulls=True).over(sweep) for d in depths}
    swept = both.select("*", *[c.alias(f"slot{d}") for d, c in slots.items()]).where("depth is null")

    def fitting(slot: Column) -> Column:
        still_open = F.col("key").startswith(slot["key"])
        return F.when(still_open, F.filter(slot["entries"], lambda e: F.col("path").startswith(e["path"])))

    fits = [F.coalesce(fitting(F.col(f"slot{d}")), F.array()) for d in depths]
    best = F.array_max(reduce(F.concat, fits)) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")
    judged = swept.withColumn("best", best)
    return unpacked(judged, pages.columns, host=F.col("host"), path=F.col("path"), rule=F.col("best.rule"),
                    verdict=F.coalesce("best.verdict", F.lit(default)))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every crawled page by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, RULE_SCHEMA)
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
