"""Encode texts to byte-pair tokens and back, long texts in parallel pieces.

A long text is cut at white space, which no token crosses. A stretch that is
long without any is halved until its pieces are short. These are encoded in
parallel and joined pairwise up the tree. Around each join a window is encoded
anew and widened until it agrees, token for token, with both sides; at the
latest when it covers them whole. So ids equal those of encoding at once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters up to which a text is encoded at once.
LEAF = 1 << 15
#: Words whose tokens a Python process remembers, also while it waits for other work, and the longest of them; a matter of speed and memory only.
REMEMBERED, LONGEST_WORD = 1 << 17, 64
#: Whether a word has only letters up to U+00FF, whose lower case and composed form are the same everywhere.
PLAIN = re.compile("[A-Za-zªµºÀ-ÖØ-öø-ÿ]+").fullmatch
#: The characters that stand for bytes without a visible character of their own, as far as such letters have them.
HIDDEN = {128 + i: 290 + i for i in range(33)} | {173: 323}
#: Characters on either side of a join in the first window.
WINDOW = 128
#: Pieces of a long text that are encoded in parallel, to bound a task's memory.
TOGETHER = 8


class WordTokens(dict):
    """The packed token ids of words, worked out when a word is first looked up.

    These tokenizers lower-case words and part letters from marks, so marks
    behind a word are looked up apart, and plain letters go straight to the model.
    Each time half of the room is full, words not met since the last time are forgotten.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__({"": b""})
        self._tokenizer, self._model, self._older = tokenizer, tokenizer.model, {}

    def __missing__(self, word: str) -> bytes:
        found = self._older.pop(word, None)
        if found is None:
            found = self._look_up(word)
        if 2 * len(self) > REMEMBERED:
            self._older = dict(self)
            self.clear()
        if len(word) <= LONGEST_WORD:
            self[word] = found
        return found

    def _look_up(self, word: str) -> bytes:
        letters = word.rstrip(punctuation)
        if letters != word and letters.isalpha():
            return self[letters] + self[word[len(letters) :]]
        if PLAIN(word):
            signs = word.lower() if word.isascii() else word.lower().encode().decode("latin-1").translate(HIDDEN)
            return array("I", [t.id for t in self._model.tokenize(signs)]).tobytes()
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()


class WordEncoder:
    """A tokenizer that remembers the tokens of words it has met.

    White space ends a token for the tokenizers meant here, so a text's tokens
    are those of its words in order. Words stand between blanks or line feeds.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._words = WordTokens(self.tokenizer)
        # without a decoder, a text is its tokens with blanks between them
        self._names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())] if self.tokenizer.decoder is None else []
        if None in self._names:
            self._names = []

    def ids(self, text: str) -> bytes:
        """The packed token ids of a text."""
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))

    def text(self, ids: bytes) -> str:
        """The text of packed token ids, special tokens included."""
        found = np.frombuffer(ids, "<u4")
        if len(found) and found.max() < len(self._names):
            return " ".join(map(self._names.__getitem__, found.tolist()))
        return self.tokenizer.decode(found.tolist(), skip_special_tokens=False)

    def spans(self, text: str, parts: list[tuple[int, int]]) -> list[np.ndarray]:
        """The tokens of each part of a text as rows of (id, start, end), places counted in the whole text.

        The tokenizer works on ``TOGETHER`` parts in parallel.
        """
        out = []
        for i in range(0, len(parts), TOGETHER):
            some = parts[i : i + TOGETHER]
            for (low, _), found in zip(some, self.tokenizer.encode_batch([text[a:b] for a, b in some], add_special_tokens=False), strict=True):
                tokens = np.array([found.ids, *zip(*found.offsets, strict=True)] if found.ids else [[]] * 3, np.int32).T
                out.append(tokens + np.array([0, low, low], np.int32))
        return out


@cache
def load_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one per Python process."""
    return WordEncoder(path)


def _between(tokens: np.ndarray, low: int, high: int) -> np.ndarray:
    """Tokens that lie whole between two characters; starts never decrease."""
    part = tokens[np.searchsorted(tokens[:, 1], low) : np.searchsorted(tokens[:, 1], high)]
    return part[part[:, 2] <= high]


def join(text: str, left: np.ndarray, right: np.ndarray, low: int, cut: int, high: int, encoder: WordEncoder, window: int = WINDOW) -> np.ndarray:
    """Tokens of text[low:high] from those of text[low:cut] and text[cut:high]."""
    while True:
        a, b = max(low, cut - window), min(high, cut + window)
        middle = encoder.spans(text, [(a, b)])[0]
        # the outer quarter of a window may differ because its own edge cuts words
        near = window // 4
        start, end = low, high
        if a > low:
            both = _between(left, a + near, cut - near), _between(middle, a + near, cut - near)
            start = int(both[0][len(both[0]) // 2, 1]) if len(both[0]) and np.array_equal(*both) else -1
        if b < high:
            both = _between(right, cut + near, b - near), _between(middle, cut + near, b - near)
            end = int(both[0][len(both[0]) // 2, 1]) if len(both[0]) and np.array_equal(*both) else -1
        if start >= 0 and end >= 0:
            keep = middle[(middle[:, 1] >= start) & ((middle[:, 1] < end) | (b == high))]
            return np.concatenate([left[left[:, 1] < start] if a > low else left[:0], keep, right[right[:, 1] >= end] if b < high else right[:0]])
        window *= 2


def encode_long(text: str, encoder: WordEncoder, leaf: int = LEAF, window: int = WINDOW) -> np.ndarray:
    """Token ids of a text of any length, its pieces encoded in parallel."""
    pieces = 1
    while len(text) > leaf * pieces:
        pieces *= 2
    cuts = [len(text) * i // pieces for i in range(pieces + 1)]
    parts = encoder.spans(text, list(zip(cuts, cuts[1:], strict=False)))
    while len(parts) > 1:
        parts = [join(text, parts[i], parts[i + 1], cuts[i], cuts[i + 1], cuts[i + 2], encoder, window) for i in range(0, len(parts), 2)]
        cuts = cuts[::2]
    return parts[0][:, 0]


def _stretches(text: str) -> Iterator[str]:
    """A text cut behind white space into parts of up to ``LEAF`` characters; longer ones have white space at their end only."""
    low = 0
    while len(text) - low > LEAF:
        cut = max(text.rfind(c, low, low + LEAF) for c in " \n")
        if cut < 0:
            cut = min((at for c in " \n" if (at := text.find(c, low + LEAF)) >= 0), default=len(text) - 1)
        yield text[low : cut + 1]
        low = cut + 1
    yield text[low:]


def _packed(text: str, encoder: WordEncoder) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit integers."""
    return b"".join(encoder.ids(part) if len(part) <= LEAF else encode_long(part, encoder).astype("<u4").tobytes() for part in _stretches(text))


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with a binary column ``into``: each text's token ids, packed as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a tokenizer file that every executor has. No
    special tokens are added. Null and empty texts get no tokens.
    """

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        found = load_encoder(tokenizer)
        return pd.Series([_packed(t or "", found) for t in texts], dtype=object)

    return docs.withColumn(into, ids(F.col(text_col)))


def decode(tokens: DataFrame, tokenizer: str, ids_col: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with a column ``into``: the text of its packed token ids, special tokens included; null ids give an empty text."""

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        found = load_encoder(tokenizer)
        return pd.Series([found.text(t or b"") for t in ids], dtype=object)

    return tokens.withColumn(into, text(F.col(ids_col)))


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
