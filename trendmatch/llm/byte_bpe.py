"""Byte-level byte-pair encoding and decoding in linear time.

Byte-pair encoding merges the neighbouring tokens with the lowest rank again and
again.  The same tokens come out of one pass over the text: take the longest token that matches, check
that the merges would keep it and the token before it apart, and otherwise try the next shorter match
or step back.  Whether two tokens may stand side by side depends on these two alone, so the
answers are kept.

Bytes are read as Latin-1 characters, which lets an Aho-Corasick automaton find
the matches of all tokens at once.  It runs over the reversed text with reversed tokens, where the longest
match that ends at a place is the longest one that starts there.

The token ids of a text are kept as little-endian unsigned 32-bit numbers.  A
null text has none, like an empty one.  No string counts as a special token.
"""

from __future__ import annotations

import base64
from array import array

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.llm.common import batch_function

#: How the public rank files expect a text to be split before it is encoded.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MOST_PIECES, _MOST_PAIRS, _LONG_PIECE, _LISTED_PIECE = 1 << 19, 1 << 20, 100, 1 << 16
_NEVER = 1 << 62


class _Known(dict):
    """Keeps the answers of ``find``, up to ``most`` of them; keys that ``keep`` turns down are asked anew."""

    def __init__(self, find, most: int, keep=lambda key: True):
        super().__init__()
        self.find, self.most, self.keep = find, most, keep

    def __missing__(self, key):
        value = self.find(key)
        if self.keep(key):
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


class BytePairs:
    """Encodes and decodes by ``ranks``: token bytes to id, lower ids merging first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.texts = {rank: text for text, rank in self.ranks.items()}
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for text, rank in self.ranks.items():
            self.automaton.add_word(text[::-1], rank)
        self.automaton.make_automaton()
        self.shorter_: dict[int, int] = {}
        self.halves_: dict[int, tuple[int, int] | None] = {}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.packed = {rank: int(rank).to_bytes(4, "little") for rank in self.bytes}
        self.fits = _Known(lambda pair: self._apart(*pair, _NEVER), _MOST_PAIRS)
        self.pieces = _Known(self._piece, _MOST_PIECES, lambda piece: len(piece) <= _LONG_PIECE)

    def __reduce__(self):
        return BytePairs, (self.bytes_to_rank(), self.pattern.pattern)

    def bytes_to_rank(self) -> dict[bytes, int]:
        return {token: rank for rank, token in self.bytes.items()}

    def shorter(self, token: int) -> int:
        """The longest other token that ``token`` starts with, or -1."""
        if token not in self.shorter_:
            text = self.texts[token]
            self.shorter_[token] = next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1)
                                         if text[:n] in self.ranks), -1)
        return self.shorter_[token]

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None if no merge does."""
        if token not in self.halves_:
            text, left, found = self.texts[token], self.shorter(token), None
            while left >= 0 and found is None:
                right = self.ranks.get(text[len(self.texts[left]):], _NEVER)
                if left < token and right < token and self._apart(left, right, token):
                    found = left, right
                left = self.shorter(left)
            self.halves_[token] = found
        return self.halves_[token]

    def _apart(self, left: int, right: int, before: int) -> bool:
        """Whether no merge ranked under ``before`` crosses the border of two tokens.

        The merges that made the two are taken back, the latest first; at each
        state the tokens on both sides of the border must not have been next.
        """
        while True:
            if self.ranks.get(self.texts[left] + self.texts[right], _NEVER) < before:
                return False
            a, b = self.halves(left), self.halves(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and left > right:
                before, left = left, a[1]
            else:  # of two merges of one rank the left one came first, and one at the border before the right one
                before, right = right + 1, b[0]

    def merge(self, piece: bytes) -> list[int]:
        """The tokens of one piece of text."""
        text = piece.decode("latin-1")
        if text in self.ranks:
            return [self.ranks[text]]
        size = len(text)
        # by the number of bytes after a match's start; of those at one place the longest comes first, and has to win
        if size <= _LISTED_PIECE:
            longest = dict([*self.automaton.iter(text[::-1])][::-1]).get
        else:  # a list of all matches would take several hundred bytes for each one of the text
            matches = array("q", [-1]) * size
            for place, found in self.automaton.iter(text[::-1]):
                if matches[place] < 0:
                    matches[place] = found
            longest = lambda place, _: matches[place]
        dead = set()  # places from which no encoding goes on
        sizes, fits = self.sizes, self.fits
        tokens: list[int] = []
        at, token = 0, longest(size - 1, -1)
        while at < size:
            while token >= 0:
                end = at + sizes[token]
                if end not in dead and (not tokens or fits[tokens[-1], token]):
                    break
                token = self.shorter(token)
            if token >= 0:
                tokens.append(token)
                at = end
                token = longest(size - 1 - at, -1)
            elif tokens:
                dead.add(at)
                last = tokens.pop()
                at -= sizes[last]
                token = self.shorter(last)
            else:
                raise ValueError("the ranks lack some single bytes")
        return tokens

    def _piece(self, piece: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.merge(piece.encode("utf-8", "replace"))))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base 64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def token_ids(docs: DataFrame, pairs: BytePairs, text_col: str = "text") -> Column:
    """A column with the token ids of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([*map(shared.value.encode, texts)], dtype=object)

    return batch_function(docs, of, "binary")(F.coalesce(F.col(text_col), F.lit("")))


def decoded_bytes(docs: DataFrame, pairs: BytePairs, ids_col: str) -> Column:
    """A column with the bytes that token ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def of(ids: pd.Series) -> pd.Series:
        return pd.Series([*map(shared.value.decode, ids)], dtype=object)

    return batch_function(docs, of, "binary")(ids_col)


def round_trip(docs: DataFrame, pairs: BytePairs, text_col: str = "text") -> Column:
    """A column with the token ids of each whole text (``ids``) and the bytes that these decode to (``decoded``).

    Both come from one call: Spark would encode a text again for a decoding in a call of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def of(texts: pd.Series) -> pd.DataFrame:
        ids = [*map(shared.value.encode, texts)]
        return pd.DataFrame({"ids": ids, "decoded": [*map(shared.value.decode, ids)]}, dtype=object)

    return batch_function(docs, of, "ids binary, decoded binary")(F.coalesce(F.col(text_col), F.lit("")))
