"""Rules that turn down texts for their form: too few words, word runs that repeat, and texts that compress too well or too badly.

Repetitive texts compress far better than prose, and encoded or random data hardly at all.  Short texts
compress worse than long ones whatever they say, so each length has its own band of allowed
ratios (compressed size / size).  A text is turned down if it lies outside the band as a whole, or if
chunks that do hold more than ``MOST_OUTSIDE`` of its bytes: a long text can hide much of either kind.

Words are parted by ASCII white space.  A missing text has no words, like an empty one, and both are turned down.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.llm.common import batch_function, text_bytes

#: The lowest and highest ratio for texts of at least so many bytes; shorter ones say too little.
BANDS = ((128, 0.35, 1.0), (512, 0.25, 0.85), (2048, 0.2, 0.75), (8192, 0.15, 0.7), (65536, 0.1, 0.7))
CHUNK, MOST_OUTSIDE, LEVEL = 8192, 0.25, 3
RUN = 5  # words
_SPACE, _SYMBOLS, _INSIDE = b"\t\n\v\f\r ", b"#*$%&|<>", bytes(range(0x80, 0xC0))  # bytes within a character come after its first
_FACTORS = np.random.default_rng(12).integers(1, 1 << 63, RUN, np.uint64) * 2 + 1
_MOST_WORDS = 1 << 19


class _Numbers(dict):
    """A number for each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MOST_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_numbers = _Numbers()


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in runs of ``RUN`` words that the text holds more than once."""
    n = len(words) - RUN + 1
    if n < 2:
        return 0
    numbers = np.fromiter(map(_numbers.__getitem__, words), np.uint64, len(words))
    runs = sum(numbers[k:k + n] * factor for k, factor in enumerate(_FACTORS))
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, int)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    starts[again] += 1
    starts[again + RUN] -= 1
    return int((np.cumsum(starts) > 0).sum())


def outside_band(size: int, packed: int) -> bool:
    """Whether ``size`` bytes that compress to ``packed`` are too repetitive or too random."""
    low, high = next(((a, b) for least, a, b in reversed(BANDS) if size >= least), (0.0, np.inf))
    return not low * size <= packed <= high * size


def share_outside(text: bytes, packer: zstandard.ZstdCompressor) -> float:
    """The share of a text's bytes in chunks outside the bands."""
    chunks = [text[k:k + CHUNK] for k in range(0, len(text), CHUNK)]
    return sum(len(c) for c in chunks if outside_band(len(c), len(packer.compress(c)))) / max(len(text), 1)


def measures(text: bytes, packer: zstandard.ZstdCompressor) -> tuple:
    """What the rules look at in one whole text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    packed = len(packer.compress(text))
    return (len(words), len(text.translate(None, _SPACE + _INSIDE)), len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), packed / max(len(text), 1), outside_band(len(text), packed),
            share_outside(text, packer) if len(text) > CHUNK else 0.0)


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, "
            "outside boolean, share_outside double")


def measures_column(docs: DataFrame, text_col: str = "text") -> Column:
    """A column with the ``MEASURES`` of each text."""
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def of(texts: pd.Series) -> pd.DataFrame:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        return pd.DataFrame([measures(t, packer) for t in texts], columns=names)

    return batch_function(docs, of, MEASURES)(text_bytes(text_col))


def too_few_or_repeated(found: Column, least_words: int = 10, most_repeated: int = 20) -> Column:
    """Whether a text has under ``least_words`` words, or over ``most_repeated`` percent of them in repeated runs."""
    return (found["n_words"] < least_words) | (100 * found["n_repeat_words"] > most_repeated * found["n_words"])


def within_bands(found: Column) -> Column:
    """Whether a text compresses as prose does, as a whole and in its chunks."""
    return ~found["outside"] & (found["share_outside"] <= MOST_OUTSIDE)
