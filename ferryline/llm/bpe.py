"""BPE encoding and decoding that encodes repeated words once.

A task remembers the token ids of the words that it has met, and puts those of a text together.
Where a vocabulary has no tokens for white space, words are told apart without it, and a
comma or full stop behind a word is encoded by itself, so there are fewer different words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm.rows import column, packed, table, unpacked
from ferryline.llm.vocabulary import BARE_WORD, Encoder, Vocabulary, marks_apart, read_vocabulary

LONG_TEXT, WORDS_AT_ONCE = 1_000_000, 100_000  # characters, words
KEPT_BYTES = 60_000_000  # of words that a task remembers
WORD_BYTES = 180  # that a remembered word takes besides its characters and ids
TEXTS_AT_ONCE = 250  # so that a worker holds few texts as Python objects
ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}


class ChunkEncoder:
    """Encodes texts as the tokenizer does, chunk by chunk, and remembers words within bounds."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self.word = BARE_WORD if encoder.bare else encoder.word
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}  # forgotten next, but for the words that are met again
        self.word_bytes = 0

    def _remember(self, words: dict[str, bytes]) -> None:
        self.words.update(words)
        self.word_bytes += WORD_BYTES * len(words) + sum(map(len, words)) + sum(map(len, words.values()))

    def _encode_new(self, words: set[str]) -> None:
        known = {word: self.earlier[word] for word in words if word in self.earlier}
        new = [word for word in words if word not in known]
        ids = [np.array(i, "<u4").tobytes() for i in self.encoder.encode_words(new)]
        self._remember(known | dict(zip(new, ids, strict=True)))

    def _learn(self, words: set[str]) -> None:
        """Encode words that are not known yet; marks behind a word are encoded by themselves if they may be."""
        if not self.encoder.bare:
            return self._encode_new(words)
        parts = {word: marks_apart(word) for word in words}
        self._encode_new({part for cut in parts.values() for part in cut if part not in self.words})
        self._remember({word: self.words[cut[0]] + self.words[cut[1]] for word, cut in parts.items() if len(cut) == 2})

    def _chunks(self, text: str) -> Iterable[Sequence[str]]:
        """The words of a text; those of a long one come a part at a time."""
        if len(text) <= LONG_TEXT:
            return [self.word.findall(text)]
        return batched((found[self.word.groups] or "" for found in self.word.finditer(text)), WORDS_AT_ONCE)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        results = []
        for text in texts:
            ids = []
            for words in self._chunks(" " + text if self.encoder.sentencepiece and text else text):
                if self.word_bytes > KEPT_BYTES / 2:
                    self.earlier, self.words, self.word_bytes = self.words, {}, 0
                if new := set(words).difference(self.words):
                    self._learn(new)
                ids.append(b"".join(map(self.words.__getitem__, words)))
            results.append(b"".join(ids))
        return results

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included."""
        return self.encoder.decode(np.frombuffer(ids, "<u4"))


def _frames(encoder: ChunkEncoder, texts: pd.Series, names: Sequence[str], result: Callable[[bytes, str], tuple]) -> Iterator[pd.DataFrame]:
    """The results of a batch, given back a few texts at a time, so that a worker never holds those of all."""
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        encoded = encoder.encode(texts.iloc[i:i + TEXTS_AT_ONCE].fillna("").tolist())
        yield pd.DataFrame([result(ids, encoder.decode(ids)) for ids in encoded], columns=names)


def _per_text(text: Column, vocabulary: Vocabulary, schema: str, result: Callable[[bytes, str], tuple]) -> Column:
    """Encode and decode every text once; ``result`` makes the fields of ``schema`` of its ids and its decoded text."""
    names, types = zip(*[(field.split()[0], ARROW_TYPES[field.split()[1]]) for field in schema.split(", ")], strict=True)

    @F.arrow_udf(schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(vocabulary.encoder())  # what it remembers ends with the task
        for texts in batches:
            for i in range(0, len(texts), TEXTS_AT_ONCE):  # only these become Python objects
                for found in _frames(encoder, texts.slice(i, TEXTS_AT_ONCE).to_pandas(), names, result):
                    yield pa.StructArray.from_arrays([pa.array(found[n], t) for n, t in zip(names, types, strict=True)], names)

    return encode(text)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the text that they decode to, to every document.

    Null and empty texts have no ids and decode to an empty text; texts may be of any
    length.  Repeated rows stay, and an empty table stays empty.  Existing columns of
    those names are replaced.
    """
    both = _per_text(column(text), vocabulary, "ids array<int>, decoded string", lambda ids, back: (np.frombuffer(ids, "<i4"), back))
    return unpacked(packed(docs, own=both), docs.columns, token_ids=F.col("own.ids"), decoded=F.col("own.decoded"))


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text they decode to."""
    def digests(ids: bytes, back: str) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back.encode("utf-8")).hexdigest()

    found = _per_text(F.col("text"), vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
    return docs.select("doc_id", found.alias("own")).select("doc_id", "own.*")


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return token_digests(table(spark, tables_dir, "documents"), read_vocabulary())
