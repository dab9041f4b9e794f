"""Token files: the ids of all documents, Huffman-coded in blocks that decode alone.

Layout of a folder of token files (all Parquet, so that any file system will do
and a lost task's output is never half visible):

* ``codebook``: ``id``, ``bits``: the length of each id's code. Codes are canonical:
  numbered upwards by (length, id), so that the lengths define them.
* ``blocks/part=N``: blocks in ascending order of (``part``, ``start``), which is that
  of ``doc_id``. A block holds whole documents, about a million ids:
  ``start`` (ids of all documents before it), ``doc_ids``, ``n_tokens`` (of each
  document), ``checkpoints`` (the bit offset of every 1024th id) and ``payload``
  (the codes, highest bit first).

A reader may start at any checkpoint. Here, it decodes all stretches between
checkpoints side by side, looking up the next bits of each in a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horae.llm.tokens import TextEncoder
from horae.session import ScratchSpace

BLOCK_IDS = 1_000_000
STRETCH = 1024
# Documents whose ids are counted together, since each count runs over all possible ids.
COUNTED_ROWS = 500
# Longest code: what a 32-bit window holds at any bit of its first byte.
MOST_BITS = 25
BLOCK = "part int, start long, doc_ids array<long>, n_tokens array<long>, checkpoints array<long>, payload binary"


def code_lengths(counts: np.ndarray, most: int) -> np.ndarray:
    """Bits of each symbol's code, of the best code with none over ``most`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    own = counts[order].astype(np.float64)
    levels, packages = [], own[:0]
    for _ in range(most):
        both = np.concatenate([own, packages])
        by_weight = np.argsort(both, kind="stable")
        levels.append(by_weight < n)
        both = both[by_weight]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for single in reversed(levels):
        singles = int(single[:taken].sum())
        lengths[order[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


class Codebook:
    """Canonical codes of the ids that occur."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        self.ids, self.bits = ids[order].astype(np.int64), bits[order].astype(np.int64)
        self.most = int(self.bits.max(initial=1))
        steps = 1 << (self.most - self.bits)
        self.codes = (np.cumsum(steps) - steps) >> (self.most - self.bits)
        self.by_id = np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        self.by_id[self.ids] = np.arange(len(self.ids))
        self.table = np.repeat(np.arange(len(self.ids), dtype=np.int32), steps)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes, and the bit offset of every ``STRETCH``-th."""
        row = self.by_id[ids]
        bits = self.bits[row]
        ends = np.cumsum(bits)
        at = ends - bits
        # Codes are laid into words of 32 bits. They share words but no bits, so that adding them
        # is joining them. One starts in each word, and only a word's last can reach into the next.
        window = self.codes[row] << (63 - bits - (at & 31))
        first = np.flatnonzero(np.diff(at >> 5, prepend=-1))
        words = np.zeros(len(first) + 2, np.int64)
        words[:-2] = np.add.reduceat(window >> 31, first)
        words[1:-1] += (window[np.append(first[1:], len(at)) - 1] & 0x7FFFFFFF) << 1
        return words.astype(">u4").tobytes(), at[::STRETCH]

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        data = np.frombuffer(payload, np.uint8).astype(np.int64)
        windows = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        rows = np.zeros((STRETCH, len(checkpoints)), np.int32)
        at, mask = checkpoints.astype(np.int64), (1 << self.most) - 1
        last = count - STRETCH * (len(checkpoints) - 1)
        for step in range(min(STRETCH, count)):
            if step == last:  # the last stretch is shorter
                at = at[:-1]
            row = self.table[(windows[at >> 3] >> (32 - self.most - (at & 7))) & mask]
            rows[step, : len(at)] = row
            at = at + self.bits[row]
        return self.ids[rows.T.ravel()[:count]].astype("<u4")


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's ids in ascending order of ``doc_id``, with the ids before it in its part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = TextEncoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            starts, rows = [], []
            for ids in encoder.encode_all(text.as_py() for text in batch.column(1)):
                starts.append(before)
                rows.append(ids.astype("<u2").tobytes() + ids.view("<u2")[1::2].tobytes())
                before += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.int32()), pa.array(starts, pa.int64()), batch.column(0), pa.array(rows, pa.binary())], names=["part", "before", "doc_id", "ids"])

    # Rows that share a doc_id may be many; their order among themselves is that of the input.
    row = F.monotonically_increasing_id().alias("row")
    ordered = docs.select(F.col("doc_id").cast("long"), "text", row).repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    return ordered.select("doc_id", "text").mapInArrow(encode, "part int, before long, doc_id long, ids binary")


def ids_of(row: bytes) -> np.ndarray:
    """Ids stored as all low halves, then all high halves, which compress apart."""
    low, high = np.frombuffer(row, "<u2").reshape(2, -1).astype("<u4")
    return low | high << 16


def id_counts(encoded: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, len(batch), COUNTED_ROWS):
                rows = batch.column(0)[start : start + COUNTED_ROWS].to_pylist()
                own = np.bincount(np.concatenate(list(map(ids_of, rows))), minlength=len(total))
                own[: len(total)] += total
                total = own
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], names=["id", "n"])

    return encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Write the ids of all documents to the new folder ``path``.

    Needs ``doc_id`` and ``text``; other columns are left out. Each row is a document
    of its own, also with a ``doc_id`` that is NULL (these come first) or repeated;
    a NULL text counts as empty and has the end id only.
    """
    spark, scratch = docs.sparkSession, ScratchSpace(docs.sparkSession)
    encoded = scratch.materialize(encode_documents(docs, vocabulary), "ids")
    counts = np.array([(r.id, r.n) for r in id_counts(encoded).collect()], np.int64).reshape(-1, 2)  # one row for each id in use
    bits = code_lengths(counts[:, 1], min(MOST_BITS, max(16, len(counts).bit_length() + 2)))
    spark.createDataFrame([(int(i), int(b)) for i, b in zip(counts[:, 0], bits)], "id int, bits int").coalesce(1).write.parquet(f"{path}/codebook")
    book = Codebook(counts[:, 0], bits)
    sizes = {r.part: r.n for r in encoded.groupBy("part").agg(F.max(F.col("before") + F.length("ids") / 4).cast("long").alias("n")).collect()}
    offsets, total = {}, 0
    for part in sorted(sizes):
        offsets[part], total = total, total + sizes[part]

    def block(part: int, start: int, doc_ids: list, own: list[np.ndarray]) -> pa.RecordBatch:
        payload, checkpoints = book.encode(np.concatenate(own))
        columns = [[part], [start], [doc_ids], [[len(x) for x in own]], [checkpoints.tolist()], [payload]]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["part", "start", "doc_ids", "n_tokens", "checkpoints", "payload"])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, start, size, doc_ids, own = None, 0, 0, [], []
        for batch in batches:
            for part, before, doc_id, row in zip(*(batch.column(i) for i in range(4))):
                part, place = part.as_py(), offsets[part.as_py()] + before.as_py()
                if own and (part != at or place != start + size or size >= BLOCK_IDS):
                    yield block(at, start, doc_ids, own)
                    size, doc_ids, own = 0, [], []
                if not own:
                    at, start = part, place
                own.append(ids_of(row.as_py()))
                doc_ids.append(doc_id.as_py())
                size += len(own[-1])
        if own:
            yield block(at, start, doc_ids, own)

    encoded.mapInArrow(code, BLOCK).write.partitionBy("part").parquet(f"{path}/blocks")
    scratch.release()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (little-endian unsigned 32-bit integers) of each document in the files."""
    codes = np.array([(r.id, r.bits) for r in spark.read.parquet(f"{path}/codebook").collect()], np.int64).reshape(-1, 2)
    book = Codebook(codes[:, 0], codes[:, 1])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, sizes, checkpoints, payload in zip(*(batch.column(i) for i in range(5))):
                ends = np.cumsum(sizes.values.to_numpy())
                ids = book.decode(payload.as_py(), checkpoints.values.to_numpy(), int(ends[-1]))
                starts = np.concatenate([[0], ends[:-1]])
                rows = pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(starts + start.as_py(), pa.int64()), rows], names=["doc_id", "start", "ids"])

    schema = "start long, doc_ids array<long>, n_tokens array<long>, checkpoints array<long>, payload binary"
    blocks = spark.read.schema(schema).parquet(f"{path}/blocks")
    return blocks.mapInArrow(decode, "doc_id long, start long, ids binary")
