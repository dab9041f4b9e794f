"""Text quality without labels: heuristics vote, and a linear scorer learns from them.

Nine heuristics each call a text good or bad, or abstain; most look for one fault only. Expectation-maximisation
over the counts of their vote patterns estimates how often each votes how on good and on
bad texts, and so how likely a text with given votes is good. These posteriors are the
labels for a logistic scorer over hashed features: the shapes of short runs of characters,
and steps of how much a text repeats itself. The scorer then judges every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horae.llm.common import text_or_empty

HASH_BITS = 16
RUN = 5
# Different texts that the scorer learns from, in the order of a hash, and the characters at most
# that one of them gives features from at a time.
MAX_TEXTS = 10_000
PART = 1_000_000
UPPER, LOWER, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
# One of 16 classes for each byte: letters by case, digits, kinds of punctuation and white space.
CLASSES = bytes(
    1 if b in UPPER else 2 if b >= 128 or b in LOWER else 3 if b in DIGITS else 4 if b == 32 else 5 if b == 10 else 6 if b in b".,;:?'\"-()" else 7 + b % 8 if b in SYMBOLS else 15
    for b in range(256)
)


def fault(found: bool) -> int:
    """A heuristic that looks for one fault knows nothing of texts without it."""
    return -int(found)


def describe(text: bytes) -> tuple[list[int], list[int]]:
    """The heuristics' votes (1 good, -1 bad, 0 abstains) and the repetition features of a text in UTF-8."""
    size, words = max(1, len(text)), text.split()
    n, letters = max(1, len(words)), max(1, len(text) - len(text.translate(None, UPPER + LOWER)))
    symbols = (len(text) - len(text.translate(None, SYMBOLS))) / size
    repeated = sum(map(eq, words, words[1:])) / n
    different = len(set(words)) / n
    sentences = re.split(rb"[.\n]\s*", text)
    again = 1 - len(set(sentences)) / len(sentences)
    bare = sum(len(w) == 1 and w in SYMBOLS for w in words) / n
    votes = [
        fault(symbols > 0.03),
        fault(len(text) - len(text.translate(None, UPPER)) > 0.4 * letters),
        fault(len(text) - len(text.translate(None, DIGITS)) > 0.2 * size),
        fault(repeated > 0.1),
        fault(n >= 20 and different < 0.25),
        fault(len(sentences) >= 4 and again > 0.3),
        fault(bare > 0.1),
        fault(len(re.findall(rb"[!#$%&*]{2,}", text)) > 0.3 * n),
        int(2 <= n / len(sentences) <= 40),
    ]
    steps = [min(9, int(10 * x)) for x in (repeated, 1 - different, again)] + [min(9, n.bit_length())]
    return votes, [(1 << HASH_BITS) + 10 * i + step for i, step in enumerate(steps)]


FEATURES = (1 << HASH_BITS) + 40


def run_hashes(text: bytes) -> np.ndarray:
    """A hashed feature for each run of ``RUN`` characters, by their classes."""
    classes = np.frombuffer(text.translate(CLASSES), np.uint8).astype(np.uint32)
    count = max(0, len(classes) - RUN + 1)
    mixed = np.zeros(count, np.uint32)
    for at in range(RUN):
        mixed = mixed * np.uint32(16) + classes[at : at + count]
    return (mixed * np.uint32(2654435769)) >> np.uint32(32 - HASH_BITS)


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that texts of each vote pattern are good."""
    good = 1 / (1 + np.exp(-2.0 * patterns.sum(axis=1)))  # to start, by majority
    for _ in range(rounds):
        logs = []
        for weight in (counts * good, counts * (1 - good)):
            total = weight.sum() + 1
            shares = np.stack([(weight[:, None] * (patterns == vote)).sum(axis=0) + 1 / 3 for vote in (-1, 0, 1)]) / total
            logs.append(np.log(total) + sum(np.where(patterns == vote, np.log(shares[vote + 1]), 0).sum(axis=1) for vote in (-1, 0, 1)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return good


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    base: float

    def score(self, text: bytes) -> float:
        total, count = self.base, 0
        runs = 0.0
        for start in range(0, len(text), PART):
            own = self.weights[run_hashes(text[start : start + PART + RUN - 1])]
            runs, count = runs + float(own.sum()), count + len(own)
        total += runs / max(1, count) + float(self.weights[describe(text)[1]].sum())
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def train_quality(docs: DataFrame, max_texts: int = MAX_TEXTS) -> QualityModel:
    """Learn from the heuristics' votes on all texts, and the features of ``max_texts`` of them."""

    @F.arrow_udf("array<int>")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array([describe(x.as_py())[0] for x in texts], pa.list_(pa.int32()))

    @F.arrow_udf("struct<votes:array<int>,ids:array<int>,shares:array<float>>")
    def features(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py()
            votes, steps = describe(text)
            ids, counts = np.unique(run_hashes(text), return_counts=True)
            rows.append((votes, ids.tolist() + steps, (counts / max(1, counts.sum())).tolist() + [1.0] * len(steps)))
        kinds = (pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.float32()))
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds], names=["votes", "ids", "shares"])

    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    voted = texts.select(vote("text").alias("votes")).groupBy("votes").count().collect()  # 3 ** 9 patterns at most
    if not voted:
        return QualityModel(np.zeros(FEATURES), 0.0)
    patterns = np.array([r.votes for r in voted])
    good = dict(zip(map(tuple, patterns.tolist()), fit_votes(patterns, np.array([r["count"] for r in voted], float))))
    # The sample is found by hashes alone, so that only its own texts are shuffled.
    place = F.xxhash64("text").alias("place")
    last = texts.select(place).distinct().orderBy("place").limit(max_texts).agg(F.max("place")).first()[0]
    sample = texts.where(F.xxhash64("text") <= last).distinct()
    rows = sorted(sample.select(place, features("text").alias("x")).collect(), key=lambda r: r.place)
    target = np.array([good[tuple(r.x.votes)] for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r.x.ids) for r in rows])
    ids, shares = (np.concatenate([np.asarray(getattr(r.x, name)) for r in rows]) for name in ("ids", "shares"))
    weights, base, squares = np.zeros(FEATURES), 0.0, np.full(FEATURES, 1e-6)
    for _ in range(300):
        score = base + np.bincount(row, weights[ids] * shares, len(rows))
        error = (target - 1 / (1 + np.exp(-np.clip(score, -50, 50)))) / len(rows)
        slope = np.bincount(ids, error[row] * shares, FEATURES) - 1e-6 * weights
        squares += slope**2
        weights += 0.3 * slope / np.sqrt(squares)
        base += error.sum()
    return QualityModel(weights, float(base))


def quality(text: Column, model: QualityModel) -> Column:
    """The probability that each text is good. NULL counts as empty, which is bad."""

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([float(model.score(x.as_py())) if x.is_valid and len(x.as_py()) else 0.0 for x in texts], pa.float64())

    return judge(text.cast("binary"))
