"""Best-fit packing of documents into sequences of a fixed number of tokens.

Only documents longer than a sequence are cut. Pieces are packed in rounds, the
longest first; in a round, each piece goes to the smallest gap that holds it:

* Pieces are range-sorted by length across the cluster, which gives each its rank.
* Gaps are kept sorted by size, as runs of sequences with equal gaps. Lengths and
  gaps are whole numbers up to the capacity, so that there are a few thousand runs,
  however many documents there are.
* A round takes the pieces of one length. It sweeps the gaps upwards from the
  first that holds them. Pieces that want the same gap are served by rank, and the
  rest go on to the next gap, or to new sequences. Then the gaps are updated.

The sweep decides for runs of ranks, never for single pieces; each piece finds its
place from its own rank. Hence neither a frequent length nor the number of
documents adds to what a single task or the driver holds.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horae.llm.tokens import TextEncoder
from horae.session import ScratchSpace

# monotonically_increasing_id() has the partition above these bits, the row below.
ROW_BITS = 33
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Run:
    """Pieces of one length and consecutive rank, laid into consecutive sequences.

    ``each`` pieces go to each sequence, the first of them at ``offset``.
    """

    rank: int
    length: int
    sequence: int
    each: int
    offset: int


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Each document's pieces of at most ``capacity`` token ids, the end id included.

    Needs ``doc_id`` and ``text``; other columns are left out. Every row gives at
    least one piece, also one with a NULL or empty text, or with a ``doc_id`` that
    is NULL or repeated.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(text.as_py() for text in batch.column(1))):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes())))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces go, given how many there are of each length; ranks count from the longest."""
    sizes: list[int] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    runs, rank, sequences = [], 0, 0

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                insort(sizes, gap)
                gaps[gap] = []
            gaps[gap].append((sequence, count))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                sequence, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, sequence, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            each = gap // length
            full, rest = min(count, left // each), 0
            if full < count and left - full * each:
                rest = min(each, left - full * each)
            runs.append(Run(rank, length, sequence, each, capacity - gap))
            leave(gap - each * length, sequence, full)
            if rest:
                leave(gap - rest * length, sequence + full, 1)
            leave(gap, sequence + full + bool(rest), count - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return runs


def pack_best_fit(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that best fit gives each row.

    Offsets in a sequence have no gaps. Columns of these names are replaced. A
    length that is NULL, under 1 or over ``capacity`` is an error. The sorted rows
    stay in the session's checkpoint folder, from which the result reads.
    """
    spark = pieces.sparkSession
    size = F.col(length).cast("long")
    pieces = pieces.drop("sequence_id", "offset")
    # Rows of a frequent length are dealt out by the other columns' hash.
    spread = F.xxhash64(*pieces.columns)
    ranked = pieces.repartitionByRange(size.desc(), spread).sortWithinPartitions(size.desc())
    ranked = ScratchSpace(spark).materialize(ranked.select("*", F.monotonically_increasing_id().alias("sequence_id")), "ranked")
    counts = {r[0]: r[1] for r in ranked.groupBy(size).count().collect()}
    if wrong := [x for x in counts if x is None or not 1 <= x <= capacity]:
        raise ValueError(f"lengths must be from 1 to {capacity}, not {wrong[0]}")
    parts = sorted((r[0], r[1]) for r in ranked.groupBy(F.shiftright("sequence_id", ROW_BITS)).count().collect())
    before = np.zeros(max((part for part, _ in parts), default=0) + 1, np.int64)
    for (part, _), total in zip(parts, np.cumsum([0] + [count for _, count in parts])):
        before[part] = total
    runs = best_fit_runs(counts, capacity)
    rank, lengths, sequence, each, offset = (np.array([getattr(x, name) for x in runs], np.int64) for name in ("rank", "length", "sequence", "each", "offset"))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(rows: pa.Array) -> pa.Array:
        row = rows.to_numpy(zero_copy_only=False)
        own = before[row >> ROW_BITS] + (row & ((1 << ROW_BITS) - 1))
        run = np.searchsorted(rank, own, side="right") - 1
        nth = own - rank[run]
        return pa.StructArray.from_arrays([pa.array(sequence[run] + nth // each[run]), pa.array(offset[run] + nth % each[run] * lengths[run])], names=["sequence_id", "offset"])

    placed = place("sequence_id")
    rest = [F.col(f"`{name}`") for name in pieces.columns]
    return ranked.select(*rest, placed.alias("sequence_id")).select(*rest, "sequence_id.sequence_id", "sequence_id.offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096) -> DataFrame:
    """The pieces of all documents, as of :func:`document_pieces`, packed into sequences."""
    scratch = ScratchSpace(docs.sparkSession)
    packed = pack_best_fit(scratch.materialize(document_pieces(docs, vocabulary, capacity), "pieces"), capacity)
    scratch.release()
    return packed
