"""Secrets in texts: regular expressions, run only where a trigram index allows a match.

1. From each rule's expression follows a Boolean query of trigrams: every text with a
   match satisfies it. ``AKIA[A-Z0-9]+`` needs ``aki`` and ``kia``; alternatives give ORs.
2. Each batch of texts is a segment of the corpus with an inverted index of its own: for
   every trigram that some query asks for, the texts that hold it, A-Z lower-cased.
3. Each rule's query is answered by intersecting and uniting these postings. Only the
   texts that are left are searched with the expression itself.
4. A rule without mandatory trigrams, like a run of hexadecimal digits, searches all texts.

Segments are indexed where their texts are read, so that nothing is shuffled and a task
holds one batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# More strings than this that a part of an expression can stand for are no longer told apart.
MAX_STRINGS = 64
# Bytes of texts indexed together.
SEGMENT_BYTES = 4_000_000


@dataclass(frozen=True)
class Query:
    """Trigrams of which a text must hold ``every`` one, and queries of each group in ``either`` of which it must satisfy one.

    Without both, it holds for all texts.
    """

    every: frozenset[bytes] = frozenset()
    either: tuple[tuple[Query, ...], ...] = ()

    def __and__(self, other: Query) -> Query:
        return Query(self.every | other.every, self.either + tuple(x for x in other.either if x not in self.either))

    @property
    def always(self) -> bool:
        return not self.every and not self.either

    def trigrams(self) -> set[bytes]:
        return set(self.every).union(*(query.trigrams() for group in self.either for query in group))

    def answer(self, postings: dict[bytes, np.ndarray], texts: int) -> np.ndarray:
        """Which texts satisfy the query, from the marks of those that hold each trigram."""
        found = np.ones(texts, bool)
        for trigram in self.every:
            found &= postings[trigram]
        for group in self.either:
            found &= np.logical_or.reduce([query.answer(postings, texts) for query in group])
        return found


def any_of(queries: Iterable[Query]) -> Query:
    options = tuple(dict.fromkeys(queries))
    # An option that asks for more than another one adds nothing.
    options = tuple(x for x in options if not any(not y.either and y.every < x.every for y in options))
    if len(options) == 1 or any(x.always for x in options):
        return options[0] if len(options) == 1 else Query()
    return Query(either=(options,))


def of_strings(strings: set[bytes]) -> Query:
    """The query of a text that holds one of the strings."""
    return any_of(Query(frozenset(x[i : i + 3] for i in range(len(x) - 2))) for x in sorted(strings))


def trigram_query(pattern: str) -> Query:
    """The trigrams that each match of a regular expression must hold, A-Z lower-cased."""
    from re import _constants as op
    from re import _parser

    def letters(items: list) -> set[bytes] | None:
        """The characters of a class; None if there are many, or not ASCII."""
        found: set[bytes] = set()
        for kind, value in items:
            if kind not in (op.LITERAL, op.RANGE):
                return None
            low, high = (value, value) if kind == op.LITERAL else value
            if high > 127 or high - low >= MAX_STRINGS:
                return None
            found |= {bytes([x]).lower() for x in range(low, high + 1)}
        # A wide class would use up the strings that the parts around it need.
        return found if len(found) <= 4 else None

    def strings(part: tuple) -> tuple[set[bytes] | None, Query]:
        """All that a part can stand for, or else None and what it needs by itself."""
        kind, value = part
        if kind == op.LITERAL:
            return ({bytes([value]).lower()}, Query()) if value < 128 else (None, Query())
        if kind == op.IN:
            return letters(value), Query()
        if kind == op.SUBPATTERN:
            return sequence(value[-1])
        if kind == op.BRANCH:
            ways = [sequence(way) for way in value[1]]
            if all(known is not None for known, _ in ways):
                return set().union(*(known for known, _ in ways)), Query()
            return None, any_of(query if known is None else of_strings(known) for known, query in ways)
        if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, inner = value
            known, query = sequence(inner)
            if known is not None and most <= 4 and len(known) ** most <= MAX_STRINGS:
                return {b"".join(x) for count in range(least, most + 1) for x in product(known, repeat=count)}, Query()
            return None, Query() if not least else query if known is None else of_strings(known)
        if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
            return {b""}, Query()
        return None, Query()

    def sequence(parts: Iterable[tuple]) -> tuple[set[bytes] | None, Query]:
        run, needed, whole = {b""}, Query(), True
        for part in parts:
            known, query = strings(part)
            joined = None if known is None else {a + b for a in run for b in known}
            if joined is None or len(joined) > MAX_STRINGS:
                needed, whole = needed & of_strings(run) & query, False
                run = known or {b""}
            else:
                run = joined
        return (run, needed) if whole else (None, needed & of_strings(run))

    known, query = sequence(_parser.parse(pattern))
    return query if known is None else of_strings(known)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and how long the match (or its group ``measured``) is at least.

    Matches are leftmost and don't overlap; shorter ones are dropped and not tried again.
    """

    kind: str
    pattern: str
    least: int = 0
    measured: int = 0

    @cached_property
    def query(self) -> Query:
        return trigram_query(self.pattern)

    @cached_property
    def search(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.search.finditer(text) if m.end(self.measured) - m.start(self.measured) >= self.least]


BASE_RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Formats that services and tools publish for their keys.
KEY_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,2}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"(?:gh[opsu]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,})"),
    Rule("chat", r"xox[abps]-[0-9A-Za-z-]{10,}"),
    Rule("payment", r"[rs]k_live_[0-9A-Za-z]{16,}"),
    Rule("cloud", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("login_url", r"[a-z]{2,12}://[^\s:/@]{1,64}:[^\s:/@]{1,64}@[A-Za-z0-9]"),
)


def postings(texts: list[bytes], numbers: np.ndarray, trigrams: list[bytes]) -> dict[bytes, np.ndarray]:
    """For each of the trigrams, marks of the texts that hold it.

    ``numbers`` has, for each three bytes in big-endian order, their place in ``trigrams``, or -1.
    """
    # An end mark that no trigram has keeps texts apart.
    data = np.frombuffer(b"\xff".join(texts).lower() + b"\xff\xff", np.uint8).astype(np.int32)
    which = numbers[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
    at = np.flatnonzero(which >= 0)
    ends = np.cumsum([len(text) + 1 for text in texts])
    held = np.zeros((len(trigrams), len(texts)), bool)
    held[which[at], np.searchsorted(ends, at, "right")] = True
    return dict(zip(trigrams, held))


def find_secrets(text: Column, rules: tuple[Rule, ...] = BASE_RULES + KEY_RULES) -> Column:
    """Of each text, all spans that the rules find, as ``kind``, ``start`` and ``end`` (in code
    points, end exclusive), by start and then in the order of the rules.

    NULL and empty texts have none. Texts are searched whole, and repeated ones each time.
    """
    trigrams = sorted(set().union(*(rule.query.trigrams() for rule in rules)))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    numbers: list[np.ndarray] = []

    def segment(texts: list[bytes]) -> list[list[dict]]:
        if not numbers:
            numbers.append(np.full(1 << 24, -1, np.int16))
            numbers[0][[int.from_bytes(x) for x in trigrams]] = np.arange(len(trigrams))
        index, spans = postings(texts, numbers[0], trigrams), [[] for _ in texts]
        wanted = np.array([rule.query.answer(index, len(texts)) for rule in rules]).reshape(len(rules), len(texts))
        for at in np.flatnonzero(wanted.any(axis=0)):
            whole = texts[at].decode()
            found = ((start, k, end) for k in np.flatnonzero(wanted[:, at]) for start, end in rules[k].spans(whole))
            spans[at] = [{"kind": rules[k].kind, "start": start, "end": end} for start, k, end in sorted(found)]
        return spans

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def find(texts: pa.Array) -> pa.Array:
        rows, held, size = [], [], 0
        for text in texts:
            held.append(text.as_py() or b"")
            size += len(held[-1])
            if size > SEGMENT_BYTES:
                rows += segment(held)
                held, size = [], 0
        return pa.array(rows + segment(held) if held else rows, kind)

    return find(text.cast("binary"))


def scan_secrets(docs: DataFrame, text: str = "text", found: str = "secrets", rules: tuple[Rule, ...] = BASE_RULES + KEY_RULES) -> DataFrame:
    """``docs`` with a column ``found`` (replaced if there) as of :func:`find_secrets`. Every row stays."""
    return docs.withColumn(found, find_secrets(F.col(text), rules))
