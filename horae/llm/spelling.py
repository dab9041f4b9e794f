"""Spelling variants: words of a corpus that are one letter away from a much more frequent one.

Words are runs of letters. Two are near if one inserted, deleted or replaced letter turns
one into the other. A word's form is its most frequent near word, if that is frequent
enough beside it; following forms to the last gives its root.

1. Words are counted within each task, and then over all.
2. One changed letter leaves the first or the second half of a word as it was. So words
   of ``l`` letters meet all of ``l`` and ``l + 1`` letters with the same first half, and
   those with the same second half, by a shuffle on the halves. What meets is cut into
   blocks of bounded size, and each two blocks are compared in a task. A frequent
   half hence makes more blocks, not larger ones.
3. A block is indexed by position: for each position and letter, one bit per word tells
   whether it has that letter there. A query follows its letters through the index with a
   few logical operations for 64 words at a time. They keep two sets, of words
   without and with one error so far; after an inserted letter, positions are shifted by one.
4. Only counts and the best near word leave a task, never pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horae.llm.common import sent_if_small, text_or_empty
from horae.session import ScratchSpace, materialize

LETTERS = "a-zÀ-ÿ"
# Words of a task that are counted before they are passed on.
HELD_WORDS = 1_000_000
# Words of a block.
BLOCK_WORDS = 8192
# 64-bit words of a set that queries work on at once, to stay in a core's cache.
AT_ONCE = 32_768


def count_words(docs: DataFrame, least_letters: int = 6, text: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words with at least ``least_letters`` letters, A-Z lower-cased."""
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for data in batch.column(0):
                # The lower() of bytes leaves letters beyond A-Z as they are.
                held.update(run.findall(data.as_py().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield listed(held)
                    held = Counter()
        yield listed(held)

    def listed(held: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    counts = docs.select(text_or_empty(text).cast("binary")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def as_codes(words: list[str]) -> np.ndarray:
    """Each word's code points in a row, filled up with 0."""
    table = np.array(words, dtype=np.str_)
    return table.view(np.uint32).reshape(len(words), -1)


class PositionIndex:
    """For each position and letter, the set of words that have it there, as bits."""

    def __init__(self, codes: np.ndarray):
        """Words as of :func:`as_codes`."""
        count, width = codes.shape
        self.alphabet = np.unique(codes)
        self.holds = np.zeros((width + 1, len(self.alphabet) + 1, -(-count // 64) * 64), bool)
        self.holds[np.arange(width), np.searchsorted(self.alphabet, codes), np.arange(count)[:, None]] = True
        self.holds = np.packbits(self.holds, axis=2, bitorder="little").view(np.uint64)
        lengths = np.zeros((width + 2, self.holds.shape[2] * 64), bool)
        lengths[(codes != 0).sum(axis=1), np.arange(count)] = True
        self.lengths = np.packbits(lengths, axis=1, bitorder="little").view(np.uint64)

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word that replacing one letter of the query, or inserting one, makes of it.

        All queries have the same length.
        """
        length, size = queries.shape[1], self.holds.shape[2]
        if length >= len(self.lengths):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        letters = np.minimum(np.searchsorted(self.alphabet, queries), len(self.alphabet) - 1)
        # Letters that no word has lead to the last set, which is empty.
        letters = np.where(self.alphabet[letters] == queries, letters, len(self.alphabet))
        found, step = [], max(1, AT_ONCE // size)
        for start in range(0, len(queries), step):
            part = letters[start : start + step]
            exact = np.full((len(part), size), ~np.uint64(0))
            replaced, inserted = np.zeros_like(exact), np.zeros_like(exact)
            for at in range(length):
                here = self.holds[at, part[:, at]]
                inserted = (inserted | exact) & self.holds[min(at + 1, len(self.holds) - 1), part[:, at]]
                replaced = (replaced & here) | (exact & ~here)
                exact &= here
            near = (replaced & self.lengths[length]) | ((inserted | exact) & self.lengths[length + 1])
            rows, places = np.nonzero(near)
            bits = np.unpackbits(near[rows, places].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            hit, bit = np.nonzero(bits)
            found.append((rows[hit] + start, places[hit] * 64 + bit))
        return tuple(np.concatenate(x) for x in zip(*found))


def near_within(words: list[str], first: np.ndarray, second: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Near pairs of a word marked in ``first`` and one marked in ``second``, each once, whose shorter word has ``length`` letters.

    The marks are either equal or have no word in common.
    """
    codes, sizes = as_codes(words), np.array([len(x) for x in words])
    pairs, alone = [], bool((first & second).any())
    for asking, asked in ((first, second),) if alone else ((first, second), (second, first)):
        queries, members = np.flatnonzero(asking & (sizes == length)), np.flatnonzero(asked)
        if len(queries) and len(members):
            a, b = PositionIndex(codes[members]).near(codes[queries][:, :length])
            a, b = queries[a], members[b]
            # Two words of one length are found from both sides.
            once = (sizes[b] > length) | ((a < b) if alone else asking is first)
            pairs.append((a[once], b[once]))
    return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2


def near_counts(words: DataFrame, least_letters: int = 6, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``n`` and ``near`` of its most frequent near word, the first of
    equals in code-point order) of all ``words`` (``word``, ``n``) with near words."""

    def compare(table: pa.Table) -> pa.Table:
        length, low, high, last = (table[name][0].as_py() for name in ("length", "low", "high", "second_half"))
        texts, n, own = table["word"].to_pylist(), table["n"].to_numpy(), table["own"].to_numpy()
        a, b = near_within(texts, own == low, own == high, length)
        # Pairs with equal first halves count where these met, and there only.
        codes = as_codes(texts)[:, : length // 2]
        once = (codes[a] == codes[b]).all(axis=1) != last
        word, near = np.concatenate([a[once], b[once]]), np.concatenate([b[once], a[once]])
        rank = np.empty(len(texts), np.int64)
        rank[sorted(range(len(texts)), key=texts.__getitem__)] = np.arange(len(texts))
        order = np.lexsort((rank[near], -n[near], word))
        word, near = word[order], near[order]
        word, start, count = np.unique(word, return_index=True, return_counts=True)
        best = near[start]
        columns = [table["word"].take(word), pa.array(count, pa.int64()), pa.array(n[best], pa.int64()), table["word"].take(best)]
        return pa.table(columns, names=["word", "n_near", "near_n", "near"])

    letters = F.length("word")
    halves = []
    for shorter in (letters, letters - 1):
        half = F.floor(shorter / 2).cast("int")
        for last, part in ((False, F.substring("word", F.lit(1), half)), (True, F.right("word", shorter - half))):
            halves.append(F.struct(shorter.alias("length"), F.lit(last).alias("second_half"), F.xxhash64(part).alias("half")))
    met = words.select("word", "n", F.inline(F.array(*halves))).where(F.col("length") >= least_letters)
    # The halves of a length share bins of about a block each; a bin with a frequent half takes several blocks.
    lengths = words.groupBy(letters.alias("length")).agg(F.count("*").alias("words"))
    bins = lengths.unionByName(lengths.select((F.col("length") - 1).alias("length"), "words")).groupBy("length")
    bins = bins.agg(F.ceil(F.sum("words") / block_words).alias("bins"))
    binned = met.join(F.broadcast(bins), "length").withColumn("bin", F.pmod("half", "bins")).drop("half", "bins")
    place = ["length", "second_half", "bin"]
    blocks = binned.groupBy(*place).agg(F.ceil(F.count("*") / (2 * block_words)).alias("blocks"))
    dealt = binned.join(sent_if_small(blocks), place).withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    sides = dealt.select(*place, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "word", "n")
    found = sides.groupBy(*place, "low", "high").applyInArrow(compare, "word string, n_near long, near_n long, near string")
    best = F.min_by(F.struct(F.col("near_n").alias("n"), "near"), F.struct(-F.col("near_n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def find_roots(forms: DataFrame, longest: int, scratch: ScratchSpace) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``forms`` (``word``, ``form``) from each word.

    Each round doubles the part of the chain that is known; ``longest`` bounds its steps.
    """
    roots, known = forms.select("word", F.col("form").alias("root")), 1
    while known < longest:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = scratch.materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        known *= 2
    return roots


def group_spellings(docs: DataFrame, least_letters: int = 6, least_n: int = 5, ratio: int = 5, text: str = "text") -> DataFrame:
    """The words of ``docs`` with their near words, forms and roots; one row for each word.

    Words have at least ``least_letters`` letters and stand at ``least_n`` places or more.
    Returns ``word``, ``form`` (NULL unless the most frequent near word is ``ratio`` times
    as frequent), ``root`` (the word itself if it has no form), ``n`` (places), ``n_near``
    and ``form_n``. Of equally frequent near words, the first in code-point order counts.

    NULL and empty texts have no words; rows that repeat count each time; texts and words
    of any length are taken whole. Other columns of ``docs`` don't matter.
    """
    scratch = ScratchSpace(docs.sparkSession)
    try:
        words = scratch.materialize(count_words(docs, least_letters, text).where(F.col("n") >= least_n), "words")
        counts = near_counts(words, least_letters)
        takes = F.col("best.n") >= ratio * F.col("n")
        formed = words.join(counts, "word", "left").select(
            "word",
            F.when(takes, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(takes, F.col("best.n")).alias("form_n"),
        )
        formed = scratch.materialize(formed, "forms")
        forms = formed.where("form is not null")
        # Counts grow by the ratio with each step.
        most, longest = formed.agg(F.max("form_n")).first()[0] or 0, 0
        while most >= least_n * ratio:
            most, longest = most // ratio, longest + 1
        roots = find_roots(forms, longest, scratch)
        found = formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
        return materialize(found, "spellings")
    finally:
        scratch.release()
