"""Benchmark decontamination: passages of a corpus that repeat a benchmark item.

All steps are DataFrame operations.

1. Windows as long as an item are laid over a text wherever it shares a five-word
   shingle with an item of that length, so that the shingle stands at the same place
   in both. Other windows share nothing with any item, and their similarity is 0.
2. Each different window and each item gets a SimHash fingerprint of 63 bits over its
   shingles, weighted by their number.
3. Fingerprints are cut into 9 blocks of 7 bits. Two that differ in at most 17 bits
   differ in at most one bit of some block. A join on the blocks, with the items' blocks
   also taken with each single bit changed, hence finds all pairs within that radius.
4. These pairs are verified by the exact similarity of their weighted shingles: the
   weight that both have, over the weight that either has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horae.llm.common import free_name, sent_if_small, text_or_empty
from horae.session import ScratchSpace

WORDS = 5
THRESHOLD = 0.8
BLOCKS, BLOCK_BITS = 9, 7
RADIUS = 2 * BLOCKS - 1
# Three counts of 21 bits each fit in a long, and 21 such longs hold one for each of 63 bits.
LANE = 21
LANES = 1 | 1 << LANE | 1 << 2 * LANE


def text_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column) -> Column:
    """A 64-bit hash for each place where five words stand; none for shorter texts."""

    def hashed(words: Column) -> Column:
        places = F.when(F.size(words) >= WORDS, F.sequence(F.lit(1), F.size(words) - (WORDS - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.xxhash64(F.slice(words, at, WORDS)))

    # As the variable of a function, the words are split once and not for each place.
    return F.transform(F.array(words), hashed)[0]


def weighted(passages: DataFrame) -> DataFrame:
    """``wording``, ``shingle`` and ``weight`` (how often it stands there), from ``wording`` and ``shingles``."""
    return passages.select("wording", F.explode("shingles").alias("shingle")).groupBy("wording", "shingle").agg(F.count("*").alias("weight"))


def fingerprints(weights: DataFrame) -> DataFrame:
    """``wording``, ``total`` weight and ``fingerprint``, whose bits are set where most of the weight has them set."""
    sums = [F.sum(F.col("weight") * F.shiftright("shingle", k).bitwiseAND(F.lit(LANES))).alias(f"sum{k}") for k in range(LANE)]
    counted = weights.groupBy("wording").agg(F.sum("weight").alias("total"), *sums)
    bits = [
        F.when(2 * F.shiftright(f"sum{k}", LANE * lane).bitwiseAND(F.lit((1 << LANE) - 1)) > F.col("total"), F.lit(1 << (LANE * lane + k))).otherwise(F.lit(0)).cast("long")
        for k in range(LANE)
        for lane in range(3)
    ]
    return counted.select("wording", "total", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def blocks(near: bool) -> Column:
    """The numbered blocks of ``fingerprint``; with ``near``, also with each single bit changed."""
    changes = [0] + [1 << bit for bit in range(BLOCK_BITS)] * near
    block = lambda k: F.shiftright("fingerprint", BLOCK_BITS * k).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    return F.array(*(block(k).bitwiseXOR(F.lit(change)) + (k << BLOCK_BITS) for k in range(BLOCKS) for change in changes))


def find_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each document's passages that repeat a benchmark item, the most similar one for each item.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``item_id``, ``first_word``
    (from 0), ``n_words``, ``distance`` (bits) and ``similarity``. Rows that share text and
    ``doc_id`` give one result. Texts and items under five words, NULL ones included, match
    nothing. Intermediate tables stay in the session's checkpoint folder.
    """
    scratch = ScratchSpace(docs.sparkSession)
    wording = lambda words: F.sha2(F.concat_ws(" ", words), 256)
    items = benchmark.select("item_id", text_words(text_or_empty()).alias("words")).where(F.size("words") >= WORDS)
    items = scratch.materialize(items.select("item_id", wording(F.col("words")).alias("wording"), F.size("words").alias("n_words"), shingles(F.col("words")).alias("shingles")), "items")
    places = items.select("n_words", F.posexplode("shingles").alias("at", "shingle")).distinct()

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()).alias("text_hash"), text_or_empty().alias("text"))
    found = texts.select("text_hash", F.posexplode(shingles(text_words(F.col("text")))).alias("place", "shingle")).join(sent_if_small(places), "shingle")
    windows = found.groupBy("text_hash").agg(F.collect_set(F.struct(F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("first_word"), "n_words")).alias("windows"))
    windows = scratch.materialize(windows, "windows")

    held = texts.join(sent_if_small(windows), "text_hash").select("doc_id", "text_hash", text_words(F.col("text")).alias("words"), "windows").distinct()
    cut = held.select("doc_id", "text_hash", "words", F.explode("windows").alias("window")).select(
        "doc_id", "text_hash", "window.*", F.slice("words", F.col("window.first_word") + 1, F.col("window.n_words")).alias("words")
    )
    cut = scratch.materialize(cut.select("doc_id", "text_hash", "first_word", "n_words", wording(F.col("words")).alias("wording"), shingles(F.col("words")).alias("shingles")), "cut")

    sides = []
    for passages, near in ((cut, False), (items, True)):
        different = passages.select("wording", "n_words", "shingles").dropDuplicates(["wording", "n_words"])
        weights = scratch.materialize(weighted(different.dropDuplicates(["wording"])), "weights")
        marked = different.select("wording", "n_words").join(fingerprints(weights), "wording")
        sides.append((weights, scratch.materialize(marked.withColumn("block", F.explode(blocks(near))), "blocks")))
    (window_weights, window_blocks), (item_weights, item_blocks) = sides
    renamed = item_blocks.select("n_words", "block", F.col("wording").alias("item"), F.col("fingerprint").alias("item_fingerprint"), F.col("total").alias("item_total"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    near = window_blocks.join(renamed, ["n_words", "block"]).where(distance <= RADIUS)
    near = near.select("wording", "item", F.col("total"), "item_total", distance.alias("distance")).distinct()

    shared = near.join(window_weights, "wording").join(item_weights.select(F.col("wording").alias("item"), "shingle", F.col("weight").alias("item_weight")), ["item", "shingle"])
    both = shared.groupBy("wording", "item", "total", "item_total", "distance").agg(F.sum(F.least("weight", "item_weight")).alias("both"))
    similarity = F.col("both") / (F.col("total") + F.col("item_total") - F.col("both"))
    alike = both.select("wording", "item", "distance", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    alike = alike.join(items.select(F.col("wording").alias("item"), "item_id").distinct(), "item")
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place"), "n_words", "distance")).alias("best")
    passages = cut.select("doc_id", "text_hash", "first_word", "n_words", "wording").join(alike, "wording").groupBy("doc_id", "text_hash", "item_id").agg(best)
    return passages.select("doc_id", "text_hash", "item_id", (-F.col("best.place")).alias("first_word"), "best.n_words", "best.distance", "best.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item. All columns stay."""
    held = ScratchSpace(docs.sparkSession).materialize(find_passages(docs, benchmark, threshold).select("doc_id", "text_hash").distinct(), "held")
    id_name, hash_name = free_name(docs, "held_id"), free_name(docs, "held_hash")
    held = held.select(F.col("doc_id").alias(id_name), F.col("text_hash").alias(hash_name))
    same = (F.xxhash64(text_or_empty()) == F.col(hash_name)) & F.col("doc_id").eqNullSafe(F.col(id_name))
    return docs.join(sent_if_small(held), same, "left_anti")
