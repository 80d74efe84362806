"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

A link is a token of A and a token of B whose bytes overlap in a text.  For every pair of
ids an inverted index holds the documents where the pair is linked, as compressed bitmaps:
documents are numbered within blocks, and of each block a pair has one bitmap of the
documents with a link, and a further one for every binary digit of the number of more
links there (its planes).  A bitmap with few bits is stored as a list of its places.

Blocks hold different documents, so the union of a pair's bitmaps has as many bits as
its blocks have together.  That number is the pair's document count.  The postings then
carry the counts back: block by block, every bit adds its pair's count to its document.

No token reaches over white space, so both encodings are cut at the same places, and each
different word of a block is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ferryline.llm.rows import column, table, written
from ferryline.llm.vocabulary import SPACE_PIECE, SPACED_WORD, Encoder, Vocabulary, read_vocabulary

BLOCK_CHARACTERS = 6_000_000
KEPT_WORDS = 400_000
BLOCK_TEXTS = 65_536  # so that a place in a block has 16 bits
ID_BITS = 32

COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
PAIRS = "a int, b int, plane int, dense boolean, bits binary, documents long"


def byte_level_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(encoder: Encoder) -> list[bytes]:
    """The bytes of every token id of a vocabulary."""
    library = encoder.library
    if encoder.sentencepiece:
        return [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else
                library.id_to_piece(i).replace(SPACE_PIECE, " ").encode("utf-8") for i in range(library.get_piece_size())]
    byte_of, tokens = byte_level_characters(), library.get_vocab(with_added_tokens=True)
    found = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        found[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode("utf-8")
    return found


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` with ``counts[i]`` values each, one after another."""
    if not len(counts):
        return np.zeros(0, np.int64)
    ends = np.cumsum(counts)
    return np.arange(ends[-1]) + np.repeat(starts - ends + counts, counts)


class Side:
    """One tokenizer's tokens of a list of words: ids, and first and last bytes."""

    def __init__(self, encoder: Encoder, sizes: np.ndarray, words: list[str]):
        ids = encoder.encode_words(words)
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64)
        self.per_word = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ends = np.cumsum(sizes[self.ids])
        self.starts = self.ends - sizes[self.ids]


class Aligner:
    """Aligns texts block by block, and remembers the words of a task."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.encoders = [v.encoder(plain_specials=True) for v in (a, b)]
        self.bytes = [token_bytes(e) for e in self.encoders]
        self.sizes = [np.fromiter(map(len, t), np.int64, len(t)) for t in self.bytes]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}  # -1: not held exactly by the tokens of both
        self.groups: list[str] = []  # of each word, as text
        self.counts = np.zeros((4, 0), np.int64)  # of each word: tokens of A and B, groups, links
        self.codes = np.zeros(0, np.int64)  # different pairs of ids
        self.pairs = np.zeros(0, np.int64)  # the linked pairs of each word, as places in ``codes``

    def _faithful(self, words: list[str]) -> list[str]:
        """The words whose tokens hold exactly their bytes in both vocabularies."""
        encoded = [e.encode_words(words) for e in self.encoders]
        return [w for w, *ids in zip(words, *encoded, strict=True)
                if all(b"".join([held[i] for i in word]) == w.encode("utf-8") for held, word in zip(self.bytes, ids, strict=True))]

    def learn(self, words: list[str]) -> None:
        """Encode and align new words."""
        sides = [Side(e, s, words) for e, s in zip(self.encoders, self.sizes, strict=True)]
        whole = "".join(words).encode("utf-8")
        if any(b"".join([held[i] for i in side.ids.tolist()]) != whole for held, side in zip(self.bytes, sides, strict=True)):
            self.number.update(dict.fromkeys(words, -1))
            words = self._faithful(words)
            sides = [Side(e, s, words) for e, s in zip(self.encoders, self.sizes, strict=True)]
        a, b = sides
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))

        # All words in a row: groups end where tokens of both end, which every word does.
        word_ends = a.ends[np.cumsum(a.per_word) - 1]
        group_ends = np.intersect1d(a.ends, b.ends, assume_unique=True)
        to_a, to_b = np.searchsorted(a.ends, group_ends) + 1, np.searchsorted(b.ends, group_ends) + 1
        groups_to = np.searchsorted(group_ends, word_ends) + 1
        text_a, text_b = list(map(str, a.ids.tolist())), list(map(str, b.ids.tolist()))
        groups, i, j = [], 0, 0
        for k, m in zip(to_a.tolist(), to_b.tolist(), strict=True):
            groups.append(f"{text_a[i] if k - i == 1 else ','.join(text_a[i:k])}|{text_b[j] if m - j == 1 else ','.join(text_b[j:m])}")
            i, j = k, m
        i = 0
        for k in groups_to.tolist():
            self.groups.append(groups[i] if k - i == 1 else ";".join(groups[i:k]))
            i = k

        # Tokens of B that overlap each token of A.
        first = np.searchsorted(b.ends, a.starts, side="right")
        partners = np.searchsorted(b.starts, a.ends, side="left") - first
        pairs = np.repeat(a.ids << ID_BITS, partners) | b.ids[spread(first, partners)]
        links_to = np.cumsum(partners)[np.cumsum(a.per_word) - 1]
        counts = [a.per_word, b.per_word, np.diff(groups_to, prepend=0), np.diff(links_to, prepend=0)]
        self.counts = np.concatenate([self.counts, counts], axis=1)
        codes = np.union1d(self.codes, pairs)
        self.pairs = np.concatenate([np.searchsorted(codes, self.codes)[self.pairs], np.searchsorted(codes, pairs)])
        self.codes = codes

    def align(self, texts: list[str | None]) -> tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]:
        """Counts of each text, and the block's postings."""
        if len(self.number) > KEPT_WORDS:
            self.forget()
        cut = [SPACED_WORD.findall(" " + t) if t else [] for t in texts]
        if new := list({w for text in cut for w in text if w not in self.number}):
            self.learn(new)
        numbers = [np.fromiter(map(self.number.__getitem__, text), np.int64, len(text)) for text in cut]
        numbers = [n if not len(n) or n.min() >= 0 else n[:0] for n in numbers]
        sums = np.array([self.counts[:, n].sum(axis=1) for n in numbers], np.int64).reshape(-1, 4)
        groups = self.groups
        digests = [hashlib.sha256(";".join([groups[w] for w in n.tolist()]).encode()).hexdigest() if len(n) else "" for n in numbers]
        counts = pa.RecordBatch.from_arrays([*[pa.array(column_) for column_ in sums.T.copy()], pa.array(digests, pa.string())],
                                            names=["n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        return counts, postings(numbers, self.codes, self.pairs, self.counts[3])


def postings(numbers: list[np.ndarray], codes: np.ndarray, pairs: np.ndarray, links: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The bitmaps of every pair in a block, whose texts are lists of word numbers.

    ``links`` has the number of ``pairs`` of each word, which are places in ``codes``.
    """
    first_link = np.cumsum(links) - links
    # Word by word and text by text, how often a word occurs there.
    size = max(len(first_link), 1)
    occurrences = np.concatenate([n + size * place for place, n in enumerate(numbers)]) if numbers else np.zeros(0, np.int64)
    occurrences, repeats = np.unique(occurrences, return_counts=True)
    word, place = occurrences % size, occurrences // size
    per_occurrence = links[word]
    keys = pairs[spread(first_link[word], per_occurrence)] * BLOCK_TEXTS + np.repeat(place, per_occurrence)
    weights = np.repeat(repeats, per_occurrence)
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    starts = np.nonzero(np.diff(keys, prepend=-1))[0]
    keys, times = keys[starts], np.add.reduceat(weights, starts) if len(starts) else weights

    plane = 0
    while len(keys):
        # Plane 0 has all documents; the others have the binary digits of how many more links there are.
        held = keys if plane == 0 else keys[(times - 1) >> (plane - 1) & 1 == 1]
        if len(held):
            yield from bitmaps(codes, held, plane, len(numbers))
        plane += 1
        if not ((times - 1) >> (plane - 1)).any():
            return


def bitmaps(codes: np.ndarray, keys: np.ndarray, plane: int, texts: int) -> Iterator[pa.RecordBatch]:
    """One row per pair in ``keys``, with its places as a list or, where that is shorter, as bits."""
    of_pair, place = keys // BLOCK_TEXTS, (keys % BLOCK_TEXTS).astype("<u2")
    starts = np.nonzero(np.diff(of_pair, prepend=-1))[0]
    held = np.diff(starts, append=len(keys))
    dense = held * 16 > texts
    sparse_places = place[~np.repeat(dense, held)]
    lengths = held[~dense]
    offsets = np.concatenate([[0], np.cumsum(lengths * 2)]).astype(np.int32)
    listed = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(sparse_places)])
    packed = []
    for start, n in zip(starts[dense].tolist(), held[dense].tolist(), strict=True):
        bits = np.zeros(texts, bool)
        bits[place[start:start + n]] = True
        packed.append(np.packbits(bits).tobytes())
    for which, bits in ((~dense, listed), (dense, pa.array(packed, pa.binary()))):
        code = codes[of_pair[starts[which]]]
        if len(code):
            yield pa.RecordBatch.from_arrays([
                pa.array((code >> ID_BITS).astype(np.int32)), pa.array((code & (1 << ID_BITS) - 1).astype(np.int32)),
                pa.array(np.full(len(code), plane, np.int32)), pa.array(np.full(len(code), bool(which is dense))), bits,
                pa.array(held[which])], names=["a", "b", "plane", "dense", "bits", "documents"])


def places_of(bits: pa.Array, dense: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all bitmaps one after another, and the number of the bitmap that each belongs to."""
    found, owners = [], []
    listed = np.nonzero(~dense)[0]
    if len(listed):
        held = [bits[i].as_py() for i in listed.tolist()]
        found.append(np.frombuffer(b"".join(held), "<u2").astype(np.int64))
        owners.append(np.repeat(listed, np.fromiter(map(len, held), np.int64, len(held)) // 2))
    for i in np.nonzero(dense)[0].tolist():
        places = np.nonzero(np.unpackbits(np.frombuffer(bits[i].as_py(), np.uint8)))[0]
        found.append(places)
        owners.append(np.full(len(places), i))
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(found or empty), np.concatenate(owners or empty)


def _index(docs: DataFrame, a: Vocabulary, b: Vocabulary, text: str) -> DataFrame:
    """Both the documents' counts and the pairs' postings, from one pass over the texts."""
    kept = [c for c in docs.columns if c != text]
    row = T.StructType([docs.schema[c] for c in kept])
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("place", T.IntegerType()), T.StructField("row", row)])
    for field in [*T._parse_datatype_string(COUNTS).fields, *T._parse_datatype_string(PAIRS).fields]:
        schema.add(field)
    arrow = to_arrow_schema(schema)

    def whole(n: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in arrow], schema=arrow)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
        rows, size = [], 0
        for batch in batches:
            content = batch.column("text")
            lengths = np.array([len(t.as_py() or "") for t in content])
            start = 0
            while start < len(batch):
                room = np.searchsorted(np.cumsum(lengths[start:]), BLOCK_CHARACTERS - size, side="right")
                n = int(min(max(room, 0 if rows else 1), BLOCK_TEXTS - sum(map(len, rows)), len(batch) - start))
                if n:
                    rows.append(batch.slice(start, n))
                    size += int(lengths[start:start + n].sum())
                    start += n
                if start < len(batch):
                    yield pa.Table.from_batches(rows).combine_chunks()
                    rows, size = [], 0
        if rows:
            yield pa.Table.from_batches(rows).combine_chunks()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a, b)
        for i, block in enumerate(blocks(batches)):
            number = pa.scalar((TaskContext.get().partitionId() << 32) + i, pa.int64())
            counts, pairs = aligner.align(block.column("text").to_pylist())
            n = len(counts)
            yield whole(n, block=pa.repeat(number, n), place=pa.array(range(n), pa.int32()), row=block.column("row").combine_chunks(),
                        **{name: counts.column(name) for name in counts.schema.names})
            for batch in pairs:
                yield whole(len(batch), block=pa.repeat(number, len(batch)), **{name: batch.column(name) for name in batch.schema.names})

    return docs.select(F.struct(*[column(c) for c in kept]).alias("row"), column(text).alias("text")).mapInArrow(index, schema)


def align_tokens(docs: DataFrame, a: Vocabulary, b: Vocabulary, text: str = "text") -> DataFrame:
    """Align the tokens of ``a`` and ``b`` in every document, and score links by the whole corpus.

    ``docs`` needs a column besides the text; the result has those columns in ``row``, and
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``, ``n_best`` (links to the
    partner that their token of A has in most documents, ties included) and ``count_sum``
    (the documents of each link's pair, summed over links).  A text that is null, empty or
    not held exactly by the tokens of both has none, and gets zeros.  Repeated rows count as documents of their own; an empty
    table stays empty.
    """
    index = written(_index(docs, a, b, text))
    pairs = index.where(F.col("plane").isNotNull())
    counts = pairs.where("plane = 0").groupBy("a", "b").agg(F.sum("documents").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    scored = pairs.select(F.col("block").alias("of_block"), "a", "b", "plane", "dense", "bits").join(counts, ["a", "b"]).select("of_block", "plane", "dense", "bits", "count", "best")
    results = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    documents = index.where(F.col("place").isNotNull()).select("block", "place", "row", *results)
    schema = T.StructType(documents.schema.fields[2:] + [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def add_scores(texts: pa.Table, postings_: pa.Table) -> pa.Table:
        n = len(texts)
        sums = np.zeros((2, n), np.int64)
        for batch in postings_.to_batches(max_chunksize=50_000):
            place, owner = places_of(batch.column("bits"), batch.column("dense").to_numpy(zero_copy_only=False).astype(bool))
            times = 1 << np.maximum(batch.column("plane").to_numpy().astype(np.int64) - 1, 0)
            best = batch.column("best").to_numpy(zero_copy_only=False).astype(np.int64) * times
            np.add.at(sums[0], place, best[owner])
            np.add.at(sums[1], place, (batch.column("count").to_numpy() * times)[owner])
        places = texts.column("place").to_numpy()
        return texts.drop_columns(["block", "place"]).append_column("n_best", pa.array(sums[0][places])).append_column("count_sum", pa.array(sums[1][places]))

    return documents.groupBy("block").cogroup(scored.groupBy("of_block")).applyInArrow(add_scores, schema)


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align a byte-level and a sentence-piece vocabulary over every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = align_tokens(docs, read_vocabulary(name="byte_bpe_50k.json"), read_vocabulary(name="piece_bpe_32k.model"))
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
