"""Similarity join of texts: links between all that share most of their n-grams.

Two texts are linked if the Jaccard similarity of their sets of five-word n-grams
reaches the threshold. A text under five words has itself as its only n-gram, and
one without words has none and no links. Case (A-Z) and punctuation don't count.

1. Each text gets MinHash values, cut into bands of equal many rows. The number of
   bands and rows follows from the recall wanted at the threshold.
2. Texts that agree on a whole band meet in a bucket, by a shuffle on the band's
   hash. Exact copies go there once.
3. In its buckets, a text is compared with the ``PIVOTS`` texts that come first in an
   order that all buckets share. Each pair is verified on the full sets. Buckets of up
   to ``PIVOTS`` + 1 texts are so compared pair by pair.
4. Linked texts form classes, found by contracting links to stars.
5. In a larger bucket whose texts are still in several classes, all texts outside its
   largest class are compared with every text, in blocks of bounded size. A block
   returns only links that join classes, fewer than it has texts, and never its pairs.
   So no link that would join two classes is missed.
6. Where links are counted, all texts of a class are compared with each other in blocks as
   well. That takes work with the square of a class's size, but only sums for each text
   leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horae.llm.common import keep_chosen, sent_if_small, text_digest, text_or_empty
from horae.llm.licenses import WORD
from horae.session import ScratchSpace

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
PIVOTS = 8
# Bounds of a block of texts whose links are counted together: texts, and n-grams in all.
BLOCK_TEXTS, BLOCK_GRAMS = 2048, 2_000_000
# An n-gram that more pairs of a block share is counted by matrix product.
COMMON = 16_384
# A node stands for all documents with one text: the first 16 bytes of its SHA-256.
NODE_BYTES = 16


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, chance: float = 0.05) -> tuple[int, int]:
    """Bands and rows per band: the fewest MinHash values with which pairs at the
    threshold meet with probability ``recall``, and pairs at a third of it with ``chance`` at most."""
    found = []
    for rows in range(1, 33):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))
        if 1 - (1 - (threshold / 3) ** rows) ** bands <= chance:
            found.append((bands * rows, bands, rows))
    return min(found)[1:]


def ngrams(text: bytes) -> np.ndarray:
    """The distinct n-grams of a text in UTF-8, as sorted 64-bit hashes."""
    import xxhash

    words = np.fromiter(map(xxhash.xxh3_64_intdigest, WORD.findall(text.lower())), np.uint64)
    if not len(words):
        return words
    size = min(WORDS, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for at in range(size):
        mixed = (mixed ^ words[at : at + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit bucket for each band of the n-grams' MinHash values."""
    factors = np.random.default_rng(7).integers(1, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 2048):
        least = np.minimum(least, (grams[start : start + 2048, None] * factors).min(axis=0))
    bucket = np.arange(1, bands + 1, dtype=np.uint64)
    for values in least.reshape(bands, rows).T:
        bucket = (bucket ^ values) * np.uint64(0xD6E8FEB86659FD93)
        bucket ^= bucket >> np.uint64(32)
    return bucket.view(np.int64)


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``node``, ``size`` (number of different n-grams) and ``buckets`` of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, buckets = [], []
            for text in batch.column(2):
                grams = ngrams(text.as_py())
                sizes.append(len(grams))
                buckets.append(band_hashes(grams, bands, rows) if len(grams) else [])
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int32()), pa.array(buckets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "node", "size", "buckets"])

    texts = docs.select(F.col("doc_id").cast("long"), F.substring(text_digest(), 1, NODE_BYTES).alias("node"), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(sign, "doc_id long, node binary, size int, buckets array<long>")


def ngram_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``grams`` of the texts whose node is in ``nodes``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text in zip(batch.column(0), batch.column(1)):
                grams = ngrams(text.as_py()).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([node.as_py()], pa.binary()), pa.array([grams], pa.list_(pa.int64()))], names=["node", "grams"])

    texts = docs.select(F.substring(text_digest(), 1, NODE_BYTES).alias("node"), text_or_empty().cast("binary").alias("text"))
    return texts.join(sent_if_small(nodes), "node", "left_semi").dropDuplicates(["node"]).mapInArrow(collect, "node binary, grams array<long>")


def shared_buckets(signed: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and ``size`` of the texts that share a bucket; ``large`` if it has more than its pivots can compare."""
    members = signed.select("node", "size", "buckets").dropDuplicates(["node"]).select("node", "size", F.explode("buckets").alias("bucket"))
    counts = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(counts.select("bucket", (F.col("n") > PIVOTS + 1).alias("large")), "bucket")


def first_in_bucket(members: DataFrame) -> DataFrame:
    """The first ``PIVOTS`` members of each bucket as its pivots, in an order that all buckets share."""
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("node"))
    first = members.select("bucket", F.col("node").alias("pivot"), F.col("size").alias("pivot_size"), place.alias("place"))
    return first.where(F.col("place") <= PIVOTS).drop("place")


def candidate_pairs(members: DataFrame, pivots: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of a member and a pivot of one bucket, but none whose sizes alone rule the similarity out."""
    smaller, larger = F.least("size", "pivot_size"), F.greatest("size", "pivot_size")
    met = members.join(pivots, "bucket").where((F.col("node") != F.col("pivot")) & (smaller / larger >= threshold))
    return met.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()


def verified_links(pairs: DataFrame, sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The pairs whose n-gram sets have at least the given similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("grams_b"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    similarity = both / (F.size("grams_a") + F.size("grams_b") - both)
    return pairs.join(left, "a").join(right, "b").select("a", "b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)


def link_classes(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """``node`` and ``root``, the least node of its class, of all linked nodes but the roots.

    In each round, every node's larger neighbours are tied to its least neighbour, and
    then its smaller ones likewise, until nothing changes. The number of rounds grows
    with the logarithm of the longest chain of links.
    """
    ties, before = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), None
    while True:
        both = ties.unionByName(ties.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        tied = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        tied = scratch.materialize(tied.distinct(), "ties")
        least = tied.groupBy("node").agg(F.min("root").alias("least"))
        lower = tied.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        ties = scratch.materialize(least.select("node", F.col("least").alias("root")).unionByName(lower).distinct(), "ties")
        now = ties.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return ties
        before = now


def find_classes(members: DataFrame, sets: DataFrame, threshold: float, scratch: ScratchSpace) -> DataFrame:
    """The :func:`link_classes` of the members of :func:`shared_buckets`."""
    pairs = candidate_pairs(members, first_in_bucket(members), threshold)
    links = scratch.materialize(verified_links(pairs, sets, threshold).select("a", "b"), "links")
    classes = link_classes(links, scratch)
    rest = members.where("large").join(classes, "node", "left").select("bucket", "node", "size", F.coalesce("root", "node").alias("class"))
    joining = scratch.materialize(crowded_links(rest, sets, threshold), "links")
    return classes if joining.isEmpty() else link_classes(links.unionByName(joining), scratch)


def shared_counts(rows: np.ndarray, grams: np.ndarray, left: int, right: int) -> np.ndarray:
    """How many n-grams each text before ``left`` shares with each from ``right`` on.

    ``rows`` and ``grams`` say which text has which n-gram; texts are numbered from 0.
    """
    _, codes = np.unique(grams, return_inverse=True)
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    n, first, second = int(rows.max()) + 1, rows < left, rows >= right
    both = np.zeros((left, n - right), np.float32)
    a, a_codes, b, b_codes = rows[first], codes[first], rows[second] - right, codes[second]
    a_held, b_held = (np.bincount(x, minlength=codes[-1] + 1) for x in (a_codes, b_codes))
    common = a_held * b_held > COMMON
    wide = np.flatnonzero(common)
    for start in range(0, len(wide), 1024):
        place = np.full(len(common), -1)
        place[wide[start : start + 1024]] = np.arange(len(wide[start : start + 1024]))
        sides = []
        for texts, held, count in ((a, place[a_codes], left), (b, place[b_codes], n - right)):
            side = np.zeros((count, min(1024, len(wide) - start)), np.float32)
            side[texts[held >= 0], held[held >= 0]] = 1
            sides.append(side)
        both += sides[0] @ sides[1].T
    # The others pair by pair: each entry of the left with the run of its n-gram on the right.
    runs = np.cumsum(b_held) - b_held
    rare = ~common[a_codes]
    a, a_codes = a[rare], a_codes[rare]
    ends = np.cumsum(b_held[a_codes])
    at = 0
    while at < len(a):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + 4_000_000, "right")))
        lengths = b_held[a_codes[at:stop]]
        partner = np.arange(lengths.sum()) + np.repeat(runs[a_codes[at:stop]] - (ends[at:stop] - lengths - done), lengths)
        np.add.at(both.reshape(-1), np.repeat(a[at:stop], lengths) * (n - right) + b[partner], np.float32(1))
        at = stop
    return both


def compare_blocks(table: pa.Table, threshold: float) -> tuple[pa.Table, int, int, np.ndarray]:
    """Which texts of one or two blocks are similar.

    Rows have ``own``, the number of their block; ``low`` and ``high``, those of both blocks;
    and ``grams``. Returns the rows sorted by block, the ends of the first and the start of the second block
    (all rows, if there is one block), and for each two of their texts whether they are similar.
    """
    table = table.sort_by("own").combine_chunks()
    own, lists = table["own"].to_numpy(), table["grams"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    alone = table["low"][0] == table["high"][0]
    left = len(own) if alone else int(np.searchsorted(own, table["high"][0].as_py()))
    right = 0 if alone else left
    if not left or right == len(own):
        return table, left, right, np.zeros((left, len(own) - right), bool)
    both = shared_counts(np.repeat(np.arange(len(own)), sizes), lists.flatten().to_numpy(), left, right).astype(np.float64)
    linked = both / (sizes[:left, None] + sizes[None, right:] - both) >= threshold
    if alone:
        np.fill_diagonal(linked, False)
    return table, left, right, linked


def joining_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Of links between any texts, given for each two of them, as few as join the same texts."""
    links, new = [], linked.any(axis=1)
    for start in np.flatnonzero(new):
        todo = [int(start)] if new[start] else []
        new[start] = False
        while todo:
            text = todo.pop()
            found = np.flatnonzero(linked[text] & new)
            new[found] = False
            links += [(text, int(x)) for x in found]
            todo += found.tolist()
    return links


def crowded_links(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` that join the classes that meet in a bucket.

    ``members`` has ``bucket``, ``node``, ``size`` and ``class``. Texts outside a bucket's largest
    class make blocks of their own, which are compared with each other and with all other blocks.
    """

    def compare(table: pa.Table) -> pa.Table:
        table, left, right, linked = compare_blocks(table, threshold)
        _, known = np.unique(table["class"].to_numpy(), return_inverse=True)
        every = np.zeros((len(known), len(known)), bool)
        every[:left, right:] = linked & (known[:left, None] != known[None, right:])
        links = np.array(joining_links(every | every.T), np.int64).reshape(-1, 2)
        return pa.table({"a": table["node"].take(links[:, 0]), "b": table["node"].take(links[:, 1])})

    counts = members.groupBy("bucket", "class").agg(F.count("*").alias("n"), F.sum("size").alias("grams"))
    main = F.max(F.struct("n", "class", "grams"))
    split = counts.groupBy("bucket").agg(main.alias("main"), F.sum("n").alias("n"), F.sum("grams").alias("grams"), F.count("*").alias("classes")).where("classes > 1")
    blocks = lambda n, grams: F.ceil(F.greatest(n / BLOCK_TEXTS, grams / BLOCK_GRAMS))
    others = blocks(F.col("n") - F.col("main.n"), F.col("grams") - F.col("main.grams"))
    split = split.select("bucket", F.col("main.class").alias("main"), others.alias("others"), blocks(F.col("main.n"), F.col("main.grams")).alias("mains"))
    place, outside = F.xxhash64("node"), F.col("class") != F.col("main")
    dealt = members.join(split, "bucket").withColumn("own", F.when(outside, F.pmod(place, "others")).otherwise(F.col("others") + F.pmod(place, "mains")))
    last = F.when(outside, F.col("others") + F.col("mains")).otherwise(F.col("others")) - 1
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    met = dealt.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "class").join(sets, "node")
    return met.groupBy("bucket", "low", "high").applyInArrow(compare, "a binary, b binary")


def count_links(sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``node`` and ``n_links`` of all texts in ``sets`` (``node``, ``root`` and ``grams``): the
    number of other texts with the same ``root`` that have at least the given similarity.

    The texts of a root are dealt to blocks by hash, and each two blocks are compared in a task.
    """

    def compare(table: pa.Table) -> pa.Table:
        table, left, right, linked = compare_blocks(table, threshold)
        counts = np.zeros(len(table), np.int64)
        counts[:left] = linked.sum(axis=1)
        if right:
            counts[right:] = linked.sum(axis=0)
        return pa.table({"node": table["node"], "n": pa.array(counts)})

    sizes = sets.groupBy("root").agg(F.count("*").alias("n"), F.sum(F.size("grams")).alias("total"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("total") / BLOCK_GRAMS))
    dealt = sets.join(sent_if_small(sizes.select("root", blocks.alias("blocks"))), "root")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = dealt.select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "grams")
    return met.groupBy("root", "low", "high").applyInArrow(compare, "node binary, n long").groupBy("node").agg(F.sum("n").alias("n_links"))


def near_groups(docs: DataFrame, scratch: ScratchSpace, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' ``doc_id`` and ``node``; of each node with links or copies: ``class_id``,
    ``class_node`` (node of the document ``class_id``), ``keep_id`` (its least ``doc_id``) and
    ``copies`` (rows with that ``doc_id``); and ``node``, ``root`` and ``grams`` of those with links."""
    signed = scratch.materialize(signatures(docs, *choose_bands(threshold, recall)), "signatures")
    members = scratch.materialize(shared_buckets(signed), "members")
    sets = scratch.materialize(ngram_sets(docs, members.select("node").distinct()), "sets")
    classes = find_classes(members, sets, threshold, scratch)
    linked = classes.unionByName(classes.select(F.col("root").alias("node"), "root").distinct())
    rows = signed.groupBy("node", "doc_id").agg(F.count("*").alias("n"))
    # NULL sorts after all ids.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "n"))
    texts = rows.groupBy("node").agg(first.alias("first"), F.sum("n").alias("total"))
    texts = texts.join(linked, "node", "left").where("total > 1 or root is not null").withColumn("root", F.coalesce("root", "node"))
    texts = scratch.materialize(texts, "texts")
    heads = texts.groupBy("root").agg(F.min(F.struct("first.none", "first.doc_id", "node")).alias("head"))
    groups = texts.join(heads, "root").select(
        "node",
        F.col("head.doc_id").alias("class_id"),
        F.col("head.node").alias("class_node"),
        F.col("first.doc_id").alias("keep_id"),
        F.col("first.n").alias("copies"),
    )
    return signed.select("doc_id", "node"), groups, sets.join(sent_if_small(linked), "node")


def join_near(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of each row of ``docs``.

    ``class_id`` is the least ``doc_id`` among the documents that links and exact copies
    join to this one; its own if there are none. ``n_links`` counts all links of its text to
    other texts. The intermediate tables stay in the session's checkpoint folder.
    """
    scratch = ScratchSpace(docs.sparkSession)
    rows, groups, sets = near_groups(docs, scratch, threshold, recall)
    counts = scratch.materialize(count_links(sets, threshold), "counts")
    found = rows.join(groups.join(counts, "node", "left").select("node", "n_links", "class_id", F.lit(True).alias("grouped")), "node", "left")
    alone = F.col("grouped").isNull()
    return found.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``docs`` with one row of each class of :func:`join_near`: that with the least ``doc_id``.

    All columns stay. Of rows that share text and ``doc_id``, any one stays.
    """
    _, groups, _ = near_groups(docs, ScratchSpace(docs.sparkSession), threshold, recall)
    chosen = groups.select(F.col("node").alias("digest"), (F.col("node") == F.col("class_node")).alias("stays"), "keep_id", "copies")
    return keep_chosen(docs, F.substring(text_digest(), 1, NODE_BYTES), chosen)
