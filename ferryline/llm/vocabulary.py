"""Public tokenizer files, and where a text may be cut without changing its tokens.

A ``.json`` file belongs to the tokenizers library, a ``.model`` file to sentencepiece.
In both, no token reaches from a character that is not white space over the white space
behind it, so a text can be cut there and its words, each with the white space in front
of it, encoded by themselves.  A file for which this does not hold is refused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np

# A word with the white space before it.  There is no cut behind other kinds of white space.
WORD = re.compile(r"[ \t\r\n]*[^ \t\r\n]+(?:(?<=\s)[ \t\r\n]+[^ \t\r\n]*)*|[ \t\r\n]+")
# The same words without the white space before them.
BARE_WORD = re.compile(r"[ \t\r\n]*([^ \t\r\n]+(?:(?<=\s)[ \t\r\n]+[^ \t\r\n]*)*)|[ \t\r\n]+")
MARKS = ".,;:!?"
MARKED = re.compile(rf"[A-Za-z][{MARKS}]")
SPACED_WORD = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]*)*| +")  # the same, cut at spaces only
MARKED_PROBE = "\nA.b, it's; Été: no!? e.g.\tx,y "
PROBE = "Two  words,\n\tit's 31 Été — …\r\n中文 x　y  end "
SPACE_PIECE = "▁"


def marks_apart(word: str) -> tuple[str, ...]:
    """A word that ends in a letter and marks, as two parts; any other word as it is."""
    stem = word.rstrip(MARKS)
    return (stem, word[len(stem):]) if len(stem) < len(word) and MARKED.match(word, len(stem) - 1) else (word,)


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file; small enough to travel with a task."""

    content: bytes
    sentencepiece: bool

    def encoder(self, plain_specials: bool = False) -> Encoder:
        """An encoder, made once per Python worker; ``plain_specials`` takes special tokens' strings as text."""
        return _encoder(self, plain_specials)


def read_vocabulary(path: str | None = None, name: str = "word_bpe_49k.json") -> Vocabulary:
    """The tokenizer file at ``path``, by default the file ``name`` in the folder of TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / name
    return Vocabulary(file.read_bytes(), file.suffix == ".model")


class Encoder:
    """One interface to both libraries: token ids of texts, and their places in a text."""

    def __init__(self, vocabulary: Vocabulary, plain_specials: bool):
        self.sentencepiece = vocabulary.sentencepiece
        if self.sentencepiece:
            from sentencepiece import SentencePieceProcessor
            self.library = SentencePieceProcessor(model_proto=vocabulary.content)
            self.word = SPACED_WORD
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
            from tokenizers import Tokenizer
            self.library = Tokenizer.from_str(vocabulary.content.decode("utf-8"))
            self.library.encode_special_tokens = plain_specials
            self.library.no_truncation()
            self.library.no_padding()
            self.word = WORD
        if [i for ids in self.encode_words(self.words(PROBE)) for i in ids] != self.encode([PROBE])[0]:
            raise ValueError("tokens of this vocabulary reach over white space")
        self.bare, self.pieces = self._bare(), self._pieces()

    def _bare(self) -> bool:
        """Whether white space leaves no trace in the tokens, and no token reaches from a letter to a mark behind it."""
        if self.sentencepiece or any(map(MARKED.search, self.library.get_vocab())):
            return False
        parts = [p for word in BARE_WORD.findall(PROBE + MARKED_PROBE) for p in marks_apart(word)]
        return [i for ids in self.encode(parts) for i in ids] == self.encode([PROBE + MARKED_PROBE])[0]

    def _pieces(self) -> np.ndarray | None:
        """The text of each token id, if the library only puts spaces between them."""
        if self.sentencepiece or self.library.decoder is not None:
            return None
        size = max(self.library.get_vocab().values()) + 1
        return np.array([self.library.decode([i], skip_special_tokens=False) for i in range(size)], object)

    def words(self, text: str) -> list[str]:
        """The words of a text, which can be encoded by themselves."""
        return self.word.findall(" " + text if self.sentencepiece and text else text)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of whole texts."""
        if self.sentencepiece:
            return self.library.encode(texts, num_threads=1)
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: Iterable[str]) -> list[list[int]]:
        """Token ids of words that ``words`` returned."""
        words = list(words)
        if not self.sentencepiece:
            return self.encode(words)
        # The library puts a space before each text, except before an empty one.
        ids = self.encode([w[1:] for w in words])
        return [i if w != " " else [self.library.piece_to_id(SPACE_PIECE)] for w, i in zip(words, ids, strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        if self.pieces is not None:
            return " ".join(self.pieces[ids].tolist())
        if self.sentencepiece:
            return self.library.decode(ids.tolist())
        return self.library.decode(ids.tolist(), skip_special_tokens=False)

    def places(self, text: str) -> list[tuple[int, int]]:
        """First and last place of each token in the text, the last one exclusive."""
        if self.sentencepiece:
            pieces = self.library.encode(text, return_type="proto").pieces  # with places in bytes
            starts = np.frombuffer(text.encode("utf-8"), np.uint8) & 0xC0 != 0x80
            characters = [0, *np.cumsum(starts).tolist()]
            return [(characters[p.begin], characters[p.end]) for p in pieces]
        return self.library.encode(text, add_special_tokens=False).offsets


@lru_cache(maxsize=4)
def _encoder(vocabulary: Vocabulary, plain_specials: bool) -> Encoder:
    return Encoder(vocabulary, plain_specials)
