"""Token counts and the alignment of two tokenizers, against whole encodings and brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from ferryline.llm import alignment, token_counts
from ferryline.llm.vocabulary import read_vocabulary

SCHEMA = "doc_id long, text string, n_tokens string, block string"
TEXTS = ["", None, "   ", "a", "One two  three,\n\tfour's 5 ", "no-break\xa0 space \x1c, end", "x" * 9000, "中文。" * 900 + " end", "▁low line ▁", "<|endoftext|> <s> <0x41>",
         "é ́ combining", " ".join(f"word{i % 700}" for i in range(9000)), "One two", "One two", "two One"]
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


def table_of(spark, texts):
    return spark.createDataFrame([(i, t, "mine", "mine") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_whole_encodings(spark, name):
    vocabulary = read_vocabulary(name=name)
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(table_of(spark, TEXTS), vocabulary, limit=1000).collect()}
    for i, text in enumerate(TEXTS):
        n = len(vocabulary.encoder().encode([text or ""])[0])
        assert (rows[i]["n_tokens"], rows[i]["n_bytes"], rows[i]["over_limit"]) == (n, len((text or "").encode()), n > 1000)
        assert rows[i]["block"] == "mine"
    assert token_counts.count_tokens(table_of(spark, TEXTS).limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize(("chunk", "overlap"), [(40, 5), (64, 16), (300, 8)])
def test_spliced_chunks_equal_whole_encodings(name, chunk, overlap):
    encoder = read_vocabulary(name=name).encoder()
    for text in filter(None, TEXTS):
        assert token_counts.count_in_chunks(encoder, text, chunk, overlap) == len(encoder.encode([text])[0]), text[:40]


def brute_alignment(texts: list[str | None]) -> list[tuple]:
    a, b = (read_vocabulary(name=name).encoder(plain_specials=True) for name in FILES[1:])
    bytes_a, bytes_b = alignment.token_bytes(a), alignment.token_bytes(b)
    found, holders = [], defaultdict(set)
    for number, text in enumerate(texts):
        whole = (" " + text).encode() if text else b""
        ids_a, ids_b = (a.encode([" " + text])[0], b.encode([text])[0]) if text else ([], [])
        if b"".join(bytes_a[i] for i in ids_a) != whole or b"".join(bytes_b[i] for i in ids_b) != whole:
            ids_a, ids_b = [], []
        owner_a = [k for k, i in enumerate(ids_a) for _ in bytes_a[i]]
        owner_b = [k for k, i in enumerate(ids_b) for _ in bytes_b[i]]
        links = [(ids_a[k], ids_b[m]) for k, m in sorted(set(zip(owner_a, owner_b, strict=True)))]
        groups, last = [], 0
        for end in range(1, len(owner_a) + 1):
            if end == len(owner_a) or owner_a[end] != owner_a[end - 1] and owner_b[end] != owner_b[end - 1]:
                sides = [[str(ids[k]) for k in sorted(set(owner[last:end]))] for ids, owner in ((ids_a, owner_a), (ids_b, owner_b))]
                groups.append("|".join(map(",".join, sides)))
                last = end
        for pair in links:
            holders[pair].add(number)
        found.append((len(ids_a), len(ids_b), groups if ids_a else [], links))
    most = defaultdict(int)
    for (left, _), held in holders.items():
        most[left] = max(most[left], len(held))
    return [(n_a, n_b, len(groups), len(links), sum(len(holders[p]) == most[p[0]] for p in links), sum(len(holders[p]) for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in found]


@pytest.mark.parametrize("block", [30, 6_000_000])
def test_alignment_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARACTERS", block)
    vocabularies = [read_vocabulary(name=name) for name in FILES[1:]]
    rows = alignment.align_tokens(table_of(spark, TEXTS).repartition(3), *vocabularies).collect()
    got = {r["row"]["doc_id"]: tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")) for r in rows}
    assert got == dict(enumerate(brute_alignment(TEXTS)))
    assert alignment.align_tokens(table_of(spark, TEXTS).limit(0), *vocabularies).count() == 0
