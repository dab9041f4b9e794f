"""Personal data in texts: fixed patterns, and a character tagger that adds to them.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers. The
tagger is a bidirectional LSTM over characters with CRF transitions between tags,
trained in numpy from the spans that the patterns label in a sample of the corpus. It
also tags what is written a little differently, which the patterns miss.

It reads windows that overlap by half. Each window is decoded as a whole; every
character then takes its tag from the window in whose middle it lies nearest, over the
whole text. Only windows with a digit or an ``@`` are read, since no labelled span is
without. A tagged span is added where it touches none that a pattern found.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horae.llm.common import text_or_empty

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end: in the order of results

# A match starts where its run does, so that long runs are read once.
LOCAL = re.compile(r"[A-Za-z0-9._%+-]++@")
LOCAL_START = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKS = re.compile(r"[0-9@]")

WINDOW, STRIDE = 64, 32
EMBEDDING, HIDDEN = 12, 20
TAGS = 1 + 2 * len(KINDS)  # outside; then first and further characters of each kind
# Bounds of training: windows of the sample (in the order of a hash), and passes over them.
MAX_WINDOWS = 2_000
PASSES = 6


def emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while found := LOCAL.match(text, end) or LOCAL_START.search(text, end):
        start, end = found.span()
        if domain := DOMAIN.match(text, end):
            end = domain.end()
            yield start, end


def passes_luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x // 10 + x % 10 for x in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost first and without overlaps within a kind."""
    if not MARKS.search(text):
        return []
    spans = [(start, 0, end) for start, end in emails(text)] if "@" in text else []
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def window_starts(text: str) -> list[int]:
    """Starts of the windows that hold a digit or an ``@``; together they see each such character in context."""
    starts = set()
    for m in MARKS.finditer(text):
        last = m.start() // STRIDE * STRIDE
        starts.update((max(0, last - STRIDE), last))
    return sorted(starts)


def characters(text: str, starts: list[int]) -> np.ndarray:
    """Character numbers of each window: 0 after the end, 1 beyond ASCII."""
    parts = [text[a : a + WINDOW].encode("ascii", "replace") for a in starts]
    return np.array([np.frombuffer(x.ljust(WINDOW, b"\0"), np.uint8) for x in parts], np.int64).reshape(-1, WINDOW) & 127


def window_tags(spans: list[Span], start: int) -> np.ndarray:
    tags = np.zeros(WINDOW, np.int64)
    for first, kind, end in spans:
        if first < start + WINDOW and end > start:
            tags[max(0, first - start) : end - start] = 2 + 2 * kind
            if first >= start:
                tags[first - start] = 1 + 2 * kind
    return tags


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """Parameters by name: ``embed``; ``w0`` and ``w1``, the cells' weights forwards and
    backwards; ``out``, from both hidden states to tags; ``moves``, between tags."""

    values: dict[str, np.ndarray]

    @staticmethod
    def new(seed: int = 1) -> Tagger:
        rng = np.random.default_rng(seed)
        sizes = {"embed": (128, EMBEDDING), "w0": (EMBEDDING + HIDDEN + 1, 4 * HIDDEN), "w1": (EMBEDDING + HIDDEN + 1, 4 * HIDDEN), "out": (2 * HIDDEN + 1, TAGS), "moves": (TAGS, TAGS)}
        return Tagger({name: rng.normal(0, size[0] ** -0.5 if name != "embed" else 0.5, size).astype(np.float32) for name, size in sizes.items()})

    def run(self, x: np.ndarray, weights: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; x and result by time, window and unit."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        one, hidden = np.ones((x.shape[1], 1), np.float32), []
        for step in x:
            inputs = np.concatenate([step, h, one], axis=1)
            gates = inputs @ weights
            i, f, o = (sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, before = np.tanh(gates[:, 3 * HIDDEN :]), c
            c = f * before + i * g
            h = o * np.tanh(c)
            hidden.append(h)
            if keep is not None:
                keep.append((inputs, i, f, o, g, before, c))
        return np.stack(hidden)

    def emissions(self, chars: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        x = self.values["embed"][chars.T]
        ahead = self.run(x, self.values["w0"], None if keep is None else keep[0])
        back = self.run(x[::-1], self.values["w1"], None if keep is None else keep[1])[::-1]
        both = np.concatenate([ahead, back, np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
        return both @ self.values["out"], both

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The best sequence of tags for each window (Viterbi)."""
        scores, _ = self.emissions(chars)
        best, came = scores[0], []
        for step in scores[1:]:
            ways = best[:, :, None] + self.values["moves"]
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + step
        tags = [best.argmax(axis=1)]
        for way in reversed(came):
            tags.append(way[np.arange(len(way)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def slopes(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log-likelihood of the tags."""
        keep: tuple[list, list] = ([], [])
        scores, both = self.emissions(chars, keep)
        moves, steps, n = self.values["moves"], len(scores), len(chars)
        ahead, back = [scores[0]], [np.zeros_like(scores[0])]
        for step in scores[1:]:
            ahead.append(log_sum(ahead[-1][:, :, None] + moves, 1) + step)
        for step in scores[:0:-1]:
            back.append(log_sum(moves + (back[-1] + step)[:, None, :], 2))
        back.reverse()
        total = log_sum(ahead[-1], 1)
        slope = -np.exp(np.stack(ahead) + np.stack(back) - total[:, None])
        np.add.at(slope, (np.arange(steps)[:, None], np.arange(n), tags.T), 1)
        made = {"moves": np.zeros_like(moves)}
        for t in range(1, steps):
            made["moves"] -= np.exp(ahead[t - 1][:, :, None] + moves + (scores[t] + back[t])[:, None, :] - total[:, None, None]).sum(axis=0)
        np.add.at(made["moves"], (tags[:, :-1], tags[:, 1:]), 1)
        made["out"] = np.einsum("tnh,tnk->hk", both, slope)
        hidden = slope @ self.values["out"].T
        inputs = np.zeros((steps, n, EMBEDDING), np.float32)
        for name, kept, own in (("w0", keep[0], hidden[:, :, :HIDDEN]), ("w1", keep[1], hidden[::-1, :, HIDDEN : 2 * HIDDEN])):
            weights, made[name] = self.values[name], np.zeros_like(self.values[name])
            dh = dc = np.zeros((n, HIDDEN), np.float32)
            for t in range(steps - 1, -1, -1):
                x, i, f, o, g, before, c = kept[t]
                dh, top = dh + own[t], np.tanh(c)
                dc = dc + dh * o * (1 - top**2)
                gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                made[name] += x.T @ gates
                dx = gates @ weights.T
                inputs[t if name == "w0" else steps - 1 - t] += dx[:, :EMBEDDING]
                dh, dc = dx[:, EMBEDDING:-1], dc * f
        made["embed"] = np.zeros_like(self.values["embed"])
        np.add.at(made["embed"], chars.T, inputs)
        return {name: x / n for name, x in made.items()}


def fit_tagger(chars: np.ndarray, tags: np.ndarray, passes: int = PASSES, batch: int = 50) -> Tagger:
    """Train by Adam on labelled windows."""
    tagger, rng, step = Tagger.new(), np.random.default_rng(2), 0
    mean, square = ({name: np.zeros_like(x) for name, x in tagger.values.items()} for _ in range(2))
    for _ in range(passes):
        order = rng.permutation(len(chars))
        for start in range(0, len(order), batch):
            rows, step = order[start : start + batch], step + 1
            for name, slope in tagger.slopes(chars[rows], tags[rows]).items():
                slope = np.clip(slope, -5, 5)
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                tagger.values[name] = (tagger.values[name] + 0.02 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return tagger


def train_tagger(docs: DataFrame, max_windows: int = MAX_WINDOWS) -> Tagger | None:
    """Learn from up to ``max_windows`` windows with a digit or an ``@``; None if the corpus has no such window."""

    @F.arrow_udf("array<struct<chars:binary,tags:binary>>")
    def labelled(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py()
            starts, spans = window_starts(text), pattern_spans(text)
            # Long texts full of digits give windows from all over, as many as a sample can use.
            starts = starts[:: 1 + len(starts) // max_windows]
            rows.append([{"chars": c.astype(np.uint8).tobytes(), "tags": window_tags(spans, a).astype(np.uint8).tobytes()} for a, c in zip(starts, characters(text, starts))])
        return pa.array(rows, pa.list_(pa.struct([("chars", pa.binary()), ("tags", pa.binary())])))

    marked = docs.select(text_or_empty().alias("text")).where(F.col("text").rlike("[0-9@]"))
    rows = marked.select(F.explode(labelled("text")).alias("x")).select("x.*").distinct().orderBy(F.xxhash64("chars"), "chars").limit(max_windows).collect()
    if not rows:
        return None
    return fit_tagger(*(np.array([np.frombuffer(getattr(r, name), np.uint8) for r in rows], np.int64) for name in ("chars", "tags")))


def tagged_spans(text: str, tagger: Tagger) -> list[Span]:
    """What the tagger finds in a whole text."""
    starts = window_starts(text)
    # Of each character, the distance from the middle of the window that sees it best, and the tag there.
    away, best = np.full(len(text) + WINDOW, WINDOW, np.uint8), np.zeros(len(text) + WINDOW, np.uint8)
    distance = np.abs(2 * np.arange(WINDOW) + 1 - WINDOW)
    for first in range(0, len(starts), 256):
        group = starts[first : first + 256]
        for start, tags in zip(group, tagger.decode(characters(text, group))):
            nearer = np.flatnonzero(distance < away[start : start + WINDOW])
            away[start + nearer], best[start + nearer] = distance[nearer], tags[nearer]
    spans: list[list[int]] = []
    for at in np.flatnonzero(best[: len(text)]):
        tag = int(best[at])
        if spans and tag % 2 == 0 and spans[-1][2] == at and spans[-1][1] == (tag - 1) // 2:
            spans[-1][2] = at + 1
        elif tag % 2 == 1:
            spans.append([at, tag // 2, at + 1])
    return [(int(a), k, int(b)) for a, k, b in spans]


def all_spans(text: str, tagger: Tagger | None, least: int = 7) -> tuple[list[Span], list[Span]]:
    """The patterns' spans; and these with the tagger's, of ``least`` characters or more, that touch none of them."""
    base = pattern_spans(text)
    if tagger is None or not MARKS.search(text):
        return base, base
    more, at = [], 0
    ends = np.maximum.accumulate([end for _, _, end in base]) if base else np.zeros(0, int)
    starts = [start for start, _, _ in base]
    for span in tagged_spans(text, tagger):
        at = int(np.searchsorted(starts, span[2]))
        if span[2] - span[0] >= least and (not at or ends[at - 1] <= span[0]) and MARKS.search(text, span[0], span[2]):
            more.append(span)
    return base, sorted(base + more)


def personal_data(text: Column, tagger: Tagger | None) -> Column:
    """Of each text, the spans in ``base`` (by patterns) and ``every`` (the tagger's too), with
    starts and ends in code points. NULL counts as empty."""
    one = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    listed: Callable = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
    kind = "array<struct<kind:string,start:long,end:long>>"

    @F.arrow_udf(f"struct<base:{kind},every:{kind}>")
    def find(texts: pa.Array) -> pa.Array:
        found = [all_spans(x.as_py() or "", tagger) for x in texts]
        return pa.StructArray.from_arrays([pa.array([listed(x[i]) for x in found], one) for i in (0, 1)], names=["base", "every"])

    return find(text)
