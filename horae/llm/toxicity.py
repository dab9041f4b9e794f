"""Toxic passages: maximum-scoring segments over the words' log-odds.

Training counts in how many labelled texts each word occurs, toxic and clean ones
apart. A word's score is the lower end of the 99.7 % interval of its log-odds between
the two, under a Dirichlet prior that follows the word's overall frequency; only
words with a positive score are kept. These are counted again by the different words
that follow them, so that a passage with many copies counts once. Every other word costs ``COST``, so that a text
without toxic words has a falling sum.

A text's toxic passages are its maximal segments by score, all found in one pass. How
high such a segment comes by chance follows an extreme-value law, with the parameters
lambda (from the words' frequencies in clean texts) and K (from the best segments of
clean texts). A text's evidence is the sum, over its passages, of what each exceeds
chance by. A logistic curve over the evidence gives the probability of a toxic label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horae.llm.common import text_digest, text_or_empty
from horae.llm.licenses import WORD

# Words that the prior counts as seen before: in all, and of each word at least.
PRIOR, LEAST = 1000.0, 0.5
# Standard errors by which log-odds must exceed 0; one in a thousand words does so by chance.
SURE = 3.0
COST = 0.2
THRESHOLD = 0.3
# Labelled rows that the model learns from at most, in the order of a hash.
MAX_LABELS = 200_000
FOUND = "struct<score:double,passages:array<struct<first_word:long,end_word:long,score:double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    scores: dict[bytes, float]
    rate: float = 1.0  # lambda
    scale: float = 1.0  # K
    base: float = 0.0
    slope: float = 1.0

    def chance(self, n_words: int) -> float:
        """The score that the best segment of a clean text of that length comes to by chance."""
        return math.log(max(self.scale * n_words, 1e-9)) / self.rate

    def evidence(self, n_words: int, passages: list[tuple[int, int, float]]) -> float:
        chance = self.chance(n_words)
        return sum(self.rate * max(0.0, score - chance) for _, _, score in passages)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.base + self.slope * math.log1p(evidence)))))


def is_held_out(doc_id: Column) -> Column:
    """Whether labels of this ``doc_id`` are kept for tests: its text's CRC-32 is 2 modulo 4."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def best_segments(hits: list[tuple[int, float]], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, end, score) of a text whose words cost
    ``cost`` each, but for ``hits``: places with positive scores, in order."""
    # With the sums before and after the segment, and the last earlier segment with a lower sum before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for place, score in hits:
        total -= cost * (place - at)
        start, before = place, total
        total, at = total + score, place + 1
        end, after = at, total
        # Join earlier segments as long as that makes a higher one. The links skip those
        # already passed, so that all searches together take linear time.
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                break
            start, _, before, _, lower = found[k]
            del found[k:]
            k = lower
        found.append((start, end, before, after, k))
    return [(start, end, after - before) for start, end, before, after, _ in found]


def find_passages(text: bytes, scores: dict[bytes, float]) -> tuple[int, list[tuple[int, int, float]]]:
    words = WORD.findall(text.lower())
    if scores.keys().isdisjoint(words):
        return len(words), []
    return len(words), best_segments([(i, scores[word]) for i, word in enumerate(words) if word in scores])


def followers(samples: DataFrame, words: set[bytes]) -> DataFrame:
    """``word``, and the number of different words that follow it in toxic (``t``) and in clean (``c``) texts."""

    @F.arrow_udf("array<struct<word:string,next:string>>")
    def pairs(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            own = [*WORD.findall(text.as_py().lower()), b""]
            rows.append([] if words.isdisjoint(own) else [{"word": a.decode(), "next": b.decode()} for a, b in zip(own, own[1:]) if a in words])
        return pa.array(rows, type=pa.list_(pa.struct([("word", pa.string()), ("next", pa.string())])))

    found = samples.select("toxic", F.explode(pairs(F.col("text").cast("binary"))).alias("x")).groupBy("x.word", "x.next").agg(F.max("toxic").alias("t"), F.min("toxic").alias("all"))
    return found.groupBy("word").agg(F.count_if("t").alias("t"), F.count_if(~F.col("all")).alias("c"))


def word_scores(samples: DataFrame) -> tuple[dict[bytes, float], float]:
    """Scores of toxic words, and lambda. ``samples``: ``text`` and ``toxic`` (boolean)."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_distinct(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    counts = samples.select("toxic", F.explode(words).alias("word")).where("word != ''").groupBy("word").agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("c"))
    sums = counts.agg(F.sum("t"), F.sum("c")).first()
    toxic, clean = float(sums[0] or 0), float(sums[1] or 0)
    if not toxic or not clean:
        return {}, 1.0

    def scored(table: DataFrame) -> DataFrame:
        prior = LEAST + (F.col("t") + F.col("c")) * (PRIOR / (toxic + clean))
        t, c = F.col("t") + prior, F.col("c") + prior
        odds = F.log(t / (toxic + PRIOR - t)) - F.log(c / (clean + PRIOR - c))
        score = odds - SURE * F.sqrt(1 / t + 1 / c)
        return table.where("t > 0").select("word", score.alias("score"), (c / (clean + PRIOR)).alias("share")).where("score > 0")

    likely = {r.word.encode() for r in scored(counts).collect()}
    rows = scored(followers(samples, likely)).collect() if likely else []
    scores, shares = np.array([r.score for r in rows]), np.array([r.share for r in rows])

    def excess(rate: float) -> float:
        return float((shares * np.exp(np.minimum(700, rate * scores))).sum() + (1 - shares.sum()) * math.exp(-rate * COST) - 1)

    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if excess(middle) > 0 else (middle, high)
    return {r.word.encode(): r.score for r in rows}, high


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Base and slope of the logistic curve, by Newton's method with a slight pull to 0."""
    x, weights = np.stack([np.ones(len(evidence)), np.log1p(evidence)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * weights
        weights = weights + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
    return float(weights[0]), float(max(weights[1], 0.0))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) has and that aren't held out.

    A ``doc_id`` with several labels counts as toxic if one says so; rows with NULL in either
    column are left out. Equal texts count once. Without labels of both kinds, no text is toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").where(~is_held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(known), "doc_id")  # max_labels bounds it
    samples = texts.groupBy(text_digest().alias("digest")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).drop("digest")
    scores, rate = word_scores(samples)
    model = ToxicityModel(scores, rate)
    if not scores:
        return replace(model, base=-10.0)

    @F.arrow_udf("struct<n:long,scores:array<double>>")
    def segments(text: pa.Array) -> pa.Array:
        found = [find_passages(x.as_py(), scores) for x in text]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([[s for _, _, s in own] for _, own in found], pa.list_(pa.float64()))], names=["n", "scores"])

    rows = samples.select("toxic", segments(F.col("text").cast("binary")).alias("x")).collect()  # numbers only, of max_labels texts at most
    clean = [(r.x.n, max(r.x.scores, default=0.0)) for r in rows if not r.toxic]
    scale = len(clean) / max(1.0, sum(n * math.exp(-rate * best) for n, best in clean))
    model = replace(model, scale=scale)
    evidence = np.array([model.evidence(r.x.n, [(0, 0, s) for s in r.x.scores]) for r in rows])
    base, slope = fit_curve(evidence, np.array([float(r.toxic) for r in rows]))
    return replace(model, base=base, slope=slope)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Of each text, the probability ``score`` of a toxic label, and by words its ``passages`` that score higher than by chance."""
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())])))])

    @F.arrow_udf(FOUND)
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            count, passages = find_passages(text.as_py() or b"", model.scores)
            rows.append({"score": model.probability(model.evidence(count, passages)), "passages": [{"first_word": a, "end_word": b, "score": s} for a, b, s in passages if s > model.chance(count)]})
        return pa.array(rows, type=kind)

    return judge(text.cast("binary"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text has at least this probability of a toxic label. All columns stay."""
    return docs.where(toxicity(F.col("text"), model)["score"] < threshold)
