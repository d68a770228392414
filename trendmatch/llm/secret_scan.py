"""Secrets in texts: fixed patterns, and a small network for what they miss.

The patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  Every other run of twelve and more characters is a candidate as well if it has a digit or
follows an assignment sign, unless it is surely harmless: words and numbers in prose, dates, paths and names in addresses.  A
convolutional network reads each candidate with the signs around it; it learns to tell the
patterns' findings from harmless runs, and nothing from the candidates, which may be either.  The words
before a finding are hidden from it, as other secrets follow other words.  Its output is calibrated to a
probability.  The threshold for each kind of candidate finds the asked share of the known secrets; as
other secrets look less like them, it is the lowest one that lets no further harmless run pass.

Offsets count characters, the end excluded.  Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.llm.common import batch_function
from trendmatch.llm.quality import isotonic

KINDS = ("assign", "access", "hex", "model")
HARMLESS = "harmless"
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# What follows an assignment sign, with the same characters as in the patterns, or any other run.  There, signs of
# equality count only as padding at the end, so that a name before a value isn't part of it.
_LONG_RUN = re.compile(r"""[:=]\x20*["']?(?!//)([A-Za-z0-9+/_.=-]{12,})"""
                       r"""|(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{12,}(?:==(?![A-Za-z0-9+/_."'=-])|=(?![\x20A-Za-z0-9+/_."'=-]))?)""")
_DIGIT = re.compile(r"[0-9]")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T_-][0-9]{2,6}(?:-[0-9]{2}){0,2}Z?)?")
_WORDS = re.compile(r"[+/_-]*(?:[A-Z]?[a-z]+|[A-Z]{1,10}|[0-9]+)(?:[+/_-]+(?:[A-Z]?[a-z]+|[A-Z]{1,10}|[0-9]+))*[+/_-]*")
# Possessive: a run of separators is never parted, which would take exponentially long.
_NAMES = re.compile(r"[/_-]*+[A-Z]?[a-z]*[0-9]{0,4}(?:[/_-]++[A-Z]?[a-z]*[0-9]{0,4})*")
_MOST_DIGITS = 19  # of card and telephone numbers; recovery keys have more
_WORD = re.compile(r"[^\W_]+")
BEFORE, AFTER = 24, 8
PIECE = 256  # characters that the network reads at a time


def base_findings(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all pattern matches, by start and then kind as listed."""
    found = []
    lowered = text.lower()
    if any(w in lowered for w in _ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def context(text: str, start: int, end: int) -> str:
    """The whole candidate between what surrounds it, of fixed lengths; each word before it becomes one letter."""
    before = _WORD.sub("a", text[max(start - 2 * BEFORE, 0):start])[-BEFORE:]
    return before.rjust(BEFORE, "\0") + text[start:end] + text[end:end + AFTER].ljust(AFTER, "\0")


def known_context(text: str, start: int, end: int, kind: str) -> str | None:
    """The context of a pattern's finding without what the pattern knows it by; None for a number, which may be harmless."""
    if kind == "assign":
        return context(text, _ASSIGN.match(text, start, end).start(2), end)
    if kind == "access":
        before = text[max(start - 2 * BEFORE, 0):start]
        return context(before + text[start + 4:end + AFTER], len(before), len(before) + end - start - 4)
    return None if text[start:end].isdigit() else context(text, start, end)


def is_harmless(text: str, start: int, end: int, assigned: bool) -> bool:
    """Whether a long run is surely no secret; after an assignment sign, words and numbers can be one."""
    run = text[start:end]
    if _DATE.fullmatch(run):
        return True
    if sum(map(str.isdigit, run)) > _MOST_DIGITS:
        return False
    if run.count("/") > 1 and _NAMES.fullmatch(run):
        return True
    return not assigned and bool(_WORDS.fullmatch(run) or text[end:end + 1] == "@" and _NAMES.fullmatch(run))


def findings(text: str) -> list[dict]:
    """The patterns' findings, other candidates (``model``) and harmless runs of a text.

    ``secret`` says what the network learns from one: true, false, or null for nothing.
    """
    base, found = base_findings(text), []
    for a, b, kind in base:
        seen = known_context(text, a, b, kind)
        found.append({"start": a, "end": b, "kind": kind, "secret": None if seen is None else True, "context": seen})
    n = 0
    spans = sorted((a, b) for a, b, _ in base)
    for m in _LONG_RUN.finditer(text):
        assigned = m[1] is not None
        start, end = m.span(1 if assigned else 2)
        while n < len(spans) and spans[n][1] <= start:
            n += 1
        if any(a < end and b > start for a, b in spans[n:n + 3]) or not _WORD.search(m[0]):
            continue
        harmless = is_harmless(text, start, end, assigned)
        if harmless or assigned or _DIGIT.search(m[0]):
            found.append({"start": start, "end": end, "kind": HARMLESS if harmless else "model",
                          "secret": False if harmless else None, "context": context(text, start, end)})
    return found


FINDINGS = "array<struct<start: int, end: int, kind: string, secret: boolean, context: string>>"


def findings_column(docs: DataFrame, text_col: str = "text") -> Column:
    """A column with the candidates of each whole text."""
    return batch_function(docs, lambda texts: pd.Series([*map(findings, texts)], dtype=object), FINDINGS)(
        F.coalesce(F.col(text_col), F.lit("")))


_CODES = np.full(128, 5, np.uint8)
for _code, _letters in enumerate(("\0", " \t\r\n", "0123456789", "abcdef", "ABCDEF", "", "ghijklmnopqrstuvwxyz",
                                  "GHIJKLMNOPQRSTUVWXYZ", "=", ":", "\"'", "+/_-", ".,;")):
    _CODES[[ord(c) for c in _letters]] = _code
_N_SHAPES = 13
_FILLED = _N_SHAPES + 26  # beyond the end of a piece
_N_CODES = _FILLED + 1


def encode(contexts: list[str], overlap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of PIECE characters that cover each context, and the context that each piece is of.

    Neighbouring pieces share ``overlap`` characters.  Each character has two codes: its class, and which letter it is in
    either case (or the class again).
    """
    cut = [(x[k:k + PIECE], n) for n, x in enumerate(contexts) for k in range(0, max(len(x) - overlap, 1), PIECE - overlap)]
    longest = max((len(x) for x, _ in cut), default=0)
    points = np.frombuffer("".join(x.ljust(longest, "\0") for x, _ in cut).encode("utf-32-le"), np.uint32)
    points = np.minimum(points, 127).astype(np.uint8).reshape(len(cut), longest)
    letter = (points | 32) - 97
    shapes = _CODES[points]
    codes = np.stack([shapes, np.where(letter < 26, letter + _N_SHAPES, shapes)], axis=2)
    codes[np.arange(longest) >= np.array([len(x) for x, _ in cut], int)[:, None]] = _FILLED
    return codes, np.array([n for _, n in cut], int)


ODDS, BINS = 20, 1000


@dataclass
class SecretNetwork:
    """One convolution over characters, the maximum over all places, and a linear layer."""

    taps: np.ndarray  # width x codes x filters
    bias: np.ndarray
    out: np.ndarray
    shift: float = 0.0
    knots: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    levels: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    thresholds: dict[str, float] = field(default_factory=dict)

    def peaks(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter, and where it is."""
        places = codes.shape[1] - len(self.taps) + 1
        answers = sum(tap[codes[:, t:t + places, c]] for t, tap in enumerate(self.taps) for c in (0, 1)) + self.bias
        answers[codes[:, len(self.taps) - 1:, 0] == _FILLED] = -np.inf
        at = answers.argmax(axis=1)
        return np.maximum(np.take_along_axis(answers, at[:, None], axis=1)[:, 0], 0), at

    def raw(self, contexts: list[str]) -> np.ndarray:
        """The log odds before calibration."""
        peaks = np.zeros((len(contexts), len(self.out)))
        order = sorted(range(len(contexts)), key=lambda i: len(contexts[i]))  # pieces of like lengths need little padding
        while order:
            most = max(2 ** 20 // max(len(contexts[order[-1]]), 4096), 1)
            rows, order = np.array(order[-most:]), order[:-most]
            codes, of = encode([contexts[i] for i in rows], len(self.taps) - 1)
            for j in range(0, len(codes), 256):
                np.maximum.at(peaks, rows[of[j:j + 256]], self.peaks(codes[j:j + 256])[0])
        return np.clip(peaks @ self.out + self.shift, -ODDS, ODDS)

    def probability(self, contexts: list[str]) -> np.ndarray:
        return np.interp(self.raw(contexts), self.knots, self.levels)

    def bins(self, contexts: list[str]) -> np.ndarray:
        """Each finding's step of the log odds, from 0 to BINS."""
        return np.round((self.raw(contexts) / ODDS + 1) / 2 * BINS).astype(int)

    def calibrate(self, counts: pd.DataFrame, recall: float) -> None:
        """Set the curve and thresholds from the numbers of secrets and harmless runs (``secret``, ``harmless``) by ``bin`` and ``kind``.

        Without either nothing is set, and nothing is added to the patterns' findings.
        """
        if not len(counts) or not counts["secret"].sum() or not counts["harmless"].sum():
            return
        steps = counts.groupby("bin")[["secret", "harmless"]].sum()
        at = (steps.index.to_numpy() / BINS * 2 - 1) * ODDS
        self.knots, self.levels = isotonic(at, steps["secret"].to_numpy(float), steps.sum(axis=1).to_numpy(float))
        scores = np.interp((counts["bin"].to_numpy() / BINS * 2 - 1) * ODDS, self.knots, self.levels)
        self.thresholds = thresholds(scores, *(counts[c].to_numpy() for c in ("kind", "secret", "harmless")), recall)


def shape(context_: str) -> str:
    """The kind of candidate that a threshold is for: digits only, hexadecimal, or mixed."""
    inside = context_[BEFORE:-AFTER]
    return "digits" if inside.isdigit() else "hex" if not inside.strip("0123456789abcdefABCDEF") else "mixed"


def thresholds(scores: np.ndarray, kinds: np.ndarray, secret: np.ndarray, harmless: np.ndarray, recall: float) -> dict[str, float]:
    """The least probability that counts, by kind, from the numbers of secrets and harmless runs at each score."""
    found = {}
    for kind in ("digits", "hex", "mixed"):
        known, others = ((n > 0) & (kinds == kind) if n[kinds == kind].any() else n > 0 for n in (secret, harmless))
        order = np.argsort(scores[known])
        missed = np.cumsum(secret[known][order])
        high = scores[known][order][np.searchsorted(missed, (1 - recall) * missed[-1], side="right")]
        passed_by = scores[others & (scores < high)]
        # never below an even chance, however many more that would find
        found[kind] = max(float(np.nextafter(passed_by.max(), 1) if len(passed_by) else high), 0.5)
    return found


def train(contexts: list[str], labels: list[bool], recall: float = 0.99, seed: int = 5, **settings) -> SecretNetwork:
    """Train on labelled findings; every fourth one only calibrates and sets the thresholds."""
    order, y = np.random.default_rng(seed).permutation(len(labels)), np.array(labels, bool)
    held, taught = order[::4], order[np.arange(len(y)) % 4 > 0]
    net = learn([contexts[i] for i in taught], y[taught], seed=seed, **settings)
    seen = [contexts[i] for i in held]
    net.calibrate(pd.DataFrame({"bin": net.bins(seen), "kind": [*map(shape, seen)], "secret": y[held] * 1, "harmless": ~y[held] * 1}), recall)
    return net


def learn(contexts: list[str], labels: list[bool], filters: int = 24, width: int = 5, epochs: int = 12, rate: float = 0.01,
          seed: int = 5) -> SecretNetwork:
    """Fit the weights, both classes counting the same in all; of each context the first PIECE characters teach."""
    rng = np.random.default_rng(seed)
    net = SecretNetwork(rng.normal(0, 0.2, (width, _N_CODES, filters)), np.zeros(filters), rng.normal(0, 0.3, filters))
    codes, y = encode([c[:PIECE] for c in contexts])[0], np.array(labels, float)
    if not 0 < y.sum() < len(y):
        return net
    order = np.arange(len(y))
    weights = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    values = [net.taps, net.bias, net.out, np.zeros(1)]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    step = 0
    for _ in range(epochs):
        rng.shuffle(order)
        for k in range(0, len(order), 64):
            rows = order[k:k + 64]
            peaks, at = net.peaks(codes[rows])
            net.shift = float(values[3][0])
            error = (1 / (1 + np.exp(-np.clip(peaks @ net.out + net.shift, -30, 30))) - y[rows]) * weights[rows] / len(rows)
            back = error[:, None] * net.out * (peaks > 0)
            slopes = [np.zeros_like(net.taps), back.sum(axis=0), error @ peaks, np.array([error.sum()])]
            for t in range(width):
                for c in (0, 1):
                    np.add.at(slopes[0][t], (codes[rows[:, None], at + t, c], np.arange(filters)), back)
            step += 1
            for v, slope, m, s in zip(values, slopes, first, second):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope ** 2 - s)
                v -= rate * m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    net.shift = float(values[3][0])
    return net


def train_on_findings(found: DataFrame, findings_col: str = "findings", most: int = 6000, recall: float = 0.99,
                      **settings) -> SecretNetwork:
    """Train on the findings of ``found``: what the patterns match against what is surely harmless.

    ``most`` bounds how many of either the weights are fitted on; which ones depends on their characters
    alone.  A fourth of all contexts is never fitted on, and every finding with one of them counts for the
    calibration and the thresholds, so these follow the true shares however large the table is.
    """
    each = found.select(F.explode(findings_col).alias("f")).select("f.context", "f.secret").filter("secret is not null")
    held = F.crc32(F.col("context").cast("binary")) % 4 == 0
    taught = each.filter(~held).select(F.substring("context", 1, PIECE).alias("context"), "secret").distinct()
    rows = [r for secret in (True, False)
            for r in taught.filter(F.col("secret") == secret).orderBy(F.xxhash64("context"), "context").limit(most).collect()]
    net = learn([r["context"] for r in rows], [r["secret"] for r in rows], **settings)
    shared = found.sparkSession.sparkContext.broadcast(net)
    place = batch_function(found, lambda contexts: pd.DataFrame({"bin": shared.value.bins([*contexts]), "kind": [*map(shape, contexts)]}),
                           "struct<bin: int, kind: string>")
    counts = (each.filter(held).select(place("context").alias("p"), "secret").groupBy("p.bin", "p.kind")
              .agg(F.count_if("secret").alias("secret"), F.count_if(~F.col("secret")).alias("harmless")).collect())  # 3 (BINS + 1) at most
    net.calibrate(pd.DataFrame([r.asDict() for r in counts]), recall)
    return net


def secrets_column(found: DataFrame, net: SecretNetwork, findings_col: str = "findings") -> Column:
    """The findings that count, by start and then kind: all of the patterns' and those that the network is sure of."""
    shared = found.sparkSession.sparkContext.broadcast(net)

    def of(column: pd.Series) -> pd.Series:
        model, out = shared.value, []
        for row in column:
            new = [f for f in row if f["kind"] == "model"]
            sure = model.probability([f["context"] for f in new]) if new and model.thresholds else []
            keep = [f for f in row if f["kind"] not in ("model", HARMLESS)] + [
                f for f, p in zip(new, sure) if p >= model.thresholds[shape(f["context"])]]
            out.append(sorted(({"start": f["start"], "end": f["end"], "kind": f["kind"]} for f in keep),
                              key=lambda f: (f["start"], KINDS.index(f["kind"]))))
        return pd.Series(out, dtype=object)

    return batch_function(found, of, "array<struct<start: int, end: int, kind: string>>")(findings_col)
