"""The steps of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from ferryline.llm import line_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def page(rng: random.Random, lines: int = 40) -> list[str]:
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(10)) for _ in range(lines)]


def near_copies(rng: random.Random, n: int, changes: int) -> list[str]:
    """Copies of a page with ``changes`` words changed, each in other places."""
    lines, copies = page(rng), []
    for _ in range(n):
        words = [line.split() for line in lines]
        for _ in range(changes):
            words[rng.randrange(len(words))][rng.randrange(10)] = f"x{rng.randrange(10**6)}"
        copies.append("\n".join(map(" ".join, words)))
    return copies


@pytest.mark.parametrize("changes", [1, 13])
def test_near_copies_keep_their_text(spark, changes):
    rng = random.Random(1)
    copies = near_copies(rng, 20, changes)
    docs = documents(spark, [c + "\nfooter" for c in copies] + ["\n".join([*page(rng), "footer"]) for _ in range(80)])
    cleaned = pipeline.without_boilerplate(spark, docs, "")
    assert cleaned.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert [texts[i] for i in range(20)] == copies and not any("footer" in t for t in texts.values())
    kept = {r["doc_id"]: r["text"] for r in pipeline.without_near_duplicates(spark, cleaned, "").collect()}
    assert set(range(20, 100)) <= set(kept) and kept[0] == copies[0]
    assert changes > 1 or len(kept) == 81


def brute_cleaned(pages: list[str], ratio: float, least: int) -> list[str]:
    held: dict[str, set[str]] = {}
    for text in pages:
        for line in text.split("\n"):
            held.setdefault(line, set()).add(text)
    common = {line for line, on in held.items() if line.strip() and len(on) >= least and len(on) > ratio * len(set(pages))}
    return ["\n".join(line for line in text.split("\n") if line not in common) for text in pages]


def test_lines_go_as_by_brute_force(spark):
    rng = random.Random(2)
    pages = ["\n".join([*page(rng, 3), *rng.sample([f"menu {i}" for i in range(12)], rng.randrange(5)), "", page(rng, 1)[0]]) for _ in range(60)]
    pages += pages[:15]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate_lines(documents(spark, pages), max_ratio=0.15).collect()}
    assert [got[i] for i in range(len(pages))] == brute_cleaned(pages, 0.15, 5)


def test_documents_with_benchmark_passages_go(spark, scratch):
    item = " ".join(page(random.Random(3), 2))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, ["clean words", f"before {item} after", None])
    assert {r["doc_id"] for r in pipeline.without_benchmarks(spark, docs, scratch).collect()} == {0, 2}


def test_encoded_documents_decode(spark):
    rows = pipeline.as_tokens(spark, documents(spark, ["two words", None]), "").orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [2, 0] and rows[0]["decoded"].replace("</w>", "").split() == ["two", "words"]
