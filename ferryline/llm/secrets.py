"""Secret scanning through a trigram inverted index.

Every text that matches a pattern contains certain trigrams.  They are derived from
the pattern once, as alternatives of trigrams that must all occur.  The index holds,
for each of those trigrams, the documents that contain it; intersecting these postings
leaves few candidate documents for each rule, and only they are searched with
the pattern.  A pattern without mandatory trigrams is searched in every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm.rows import column, packed, stored, table, unpacked
from ferryline.llm.text import hex_digest
from ferryline.operators.joins import join_small

CANDIDATE_BROADCAST_ROWS = 500_000
MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and how long the given group has to be at least."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = [
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, min_length=12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
]
MORE_RULES = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("bearer", r"(?i)bearer\x20+[A-Za-z0-9+/_.=-]{20,}"),
    SecretRule("login_url", r"[a-z][a-z0-9+.-]{1,15}://[^\s/:@]+:[^\s/:@]{3,}@"),
]


def trigram_alternatives(pattern: str) -> set[frozenset[str]]:
    """Sets of lower-case trigrams; a lower-cased text that matches contains all of one set.

    Empty if the pattern has no mandatory trigrams.
    """
    clauses = [c for c in _clauses(re._parser.parse(pattern)) if all(c)]
    if not clauses:
        return set()
    whole = [frozenset()]
    for clause in sorted(clauses, key=len):
        if len(whole) * len(clause) <= MOST_ALTERNATIVES:  # leaving a clause out only adds candidates
            whole = [a | b for a in whole for b in clause]
    return {a for a in whole if a and not any(b < a for b in whole)}


def _clauses(items) -> list[set[frozenset[str]]]:
    """What a match needs: one alternative of every clause."""
    clauses, run = [], {""}

    def end_run():
        clauses.append({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run})

    for op, value in items:
        exact = _strings([(op, value)])
        if exact is not None and len(run) * len(exact) <= MOST_ALTERNATIVES:
            run = {a + b for a in run for b in exact}
            continue
        end_run()
        run = exact if exact is not None else {""}
        if exact is None and str(op) == "SUBPATTERN":
            clauses += _clauses(value[-1])
        elif exact is None and str(op) == "MAX_REPEAT" and value[0] > 0:
            clauses += _clauses(value[2])
    end_run()
    return clauses


def _strings(items) -> set[str] | None:
    """All strings that match, in lower case, or None if they are many."""
    whole = {""}
    for op, value in items:
        op, found = str(op), None
        if op == "LITERAL":
            found = {chr(value).lower()}
        elif op == "SUBPATTERN":
            found = _strings(value[-1])
        elif op == "BRANCH":
            branches = [_strings(b) for b in value[1]]
            found = None if None in branches else set().union(*branches)
        elif op == "IN" and len(value) <= 4 and all(str(o) == "LITERAL" for o, _ in value):
            found = {chr(v).lower() for _, v in value}
        elif op == "MAX_REPEAT" and tuple(value[:2]) == (0, 1):
            once = _strings(value[2])
            found = None if once is None else once | {""}
        if found is None or len(whole) * len(found) > MOST_ALTERNATIVES:
            return None
        whole = {a + b for a in whole for b in found}
    return whole


def candidate_rules(docs: DataFrame, rules: list[SecretRule], doc_id: str, text: str) -> DataFrame:
    """The documents that hold all trigrams of some rule: ``key`` and its ``candidates``, rule kinds."""
    queries = [(rule.kind, n, len(grams), gram)
               for rule in rules
               for n, grams in enumerate(sorted(map(sorted, trigram_alternatives(rule.pattern))))
               for gram in grams]
    grams = sorted({q[-1] for q in queries})
    low = docs.select(column(doc_id).alias("key"), F.lower(column(text)).alias("text"))
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(g)), F.lit(g)) for g in grams]))
    postings = low.select("key", F.explode(present).alias("gram"))
    wanted = docs.sparkSession.createDataFrame(queries, "kind string, alternative int, needed int, gram string")
    return (
        postings.join(F.broadcast(wanted), "gram")
        .groupBy("key", "kind", "alternative", "needed").agg(F.count("*").alias("found"))
        .where("found >= needed")  # a repeated document can only add candidates
        .groupBy("key").agg(F.collect_set("kind").alias("candidates"))
    )


def spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Places of a rule's leftmost matches, as an array of (start, order, end, kind).

    The matches and the pieces of text between them alternate, so their lengths add
    up to the places, counted in code points.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    secret = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("found"), secret.alias("secret"))
    kind = "struct<at:int,spans:array<struct<start:int,order:int,end:int,kind:string>>>"

    def step(done, part):
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        more = F.when(F.length(part["secret"]) >= rule.min_length, F.concat(done["spans"], F.array(span)))
        return F.struct(F.coalesce(end, start).alias("at"), F.coalesce(more, done["spans"]).alias("spans")).cast(kind)

    start = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(kind)
    return F.aggregate(parts, start, step, lambda done: done["spans"])


def find_secrets(docs: DataFrame, rules: list[SecretRule], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``secrets`` to every document: an array of (start, order, end, kind) by start, then rule order.

    Places count code points from 0; the end is exclusive.  Matches of one rule do not
    overlap; those of different rules may.  A null or empty text has none.  Documents that
    share an id, or have none, are each searched.  An existing column ``secrets`` is replaced.
    """
    indexed = {r.kind for r in rules if trigram_alternatives(r.pattern)}
    searched = packed(docs, key=column(doc_id))
    whole = F.coalesce(F.col("row").getField(text), F.lit(""))
    if indexed:
        found = stored(candidate_rules(docs, [r for r in rules if r.kind in indexed], doc_id, text))
        found = found.withColumnRenamed("key", "found_key")
        searched = join_small(searched, found, F.col("key").eqNullSafe(F.col("found_key")), "left", CANDIDATE_BROADCAST_ROWS)
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    every = []
    for order, rule in enumerate(rules):
        own = spans(whole, rule, order)
        every.append(F.when(F.array_contains("candidates", rule.kind), own).otherwise(none) if rule.kind in indexed else own)
    return unpacked(searched, docs.columns, secrets=F.array_sort(reduce(F.concat, every)))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, all places, and a digest of the base ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, BASE_RULES + MORE_RULES).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def written(places):
        return F.array_join(F.transform(places, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        hex_digest(written(base)).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
