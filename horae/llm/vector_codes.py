"""Vector codes: each vector as a row of small codebook indexes (product quantization).

Vectors become integers and are cut into equal parts. Each part position has a codebook,
which rounds of k-means fit over all vectors: tasks assign their parts and add them up by
entry, and only these sums leave them.

Finding a part's nearest entry rests on a few fixed pivots for each position. A part's
distances from them are measured once and stored with it. In each round, the distances
between pivots and entries are measured anew. By the triangle inequality, a part is at
least as far from an entry as its distance and the entry's from a pivot differ. Entries
are tried in the order of these bounds, and exact integer distances are only computed
where the bound doesn't rule an entry out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horae.llm.common import sent_if_small
from horae.session import ScratchSpace, materialize

PARTS, ENTRIES, ROUNDS = 16, 64, 2
PIVOTS = 3
SCALE = 256
# Components beyond this count as this, so that squared distances stay exact in 64 bits.
LARGEST = float(1 << 17)
# Parts that are compared with all entries' bounds at once.
AT_ONCE = 2048
# Entries tried one by one in the order of their bounds, before those that are left.
IN_ORDER = 2


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    gap = a.astype(np.int64) - b
    return np.einsum("...i,...i->...", gap, gap)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far apart: each next one is farthest from those before it."""
    chosen, away = [0], squared(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, squared(entries, entries[chosen[-1]]))
    return entries[chosen]


def nearest(parts: np.ndarray, pivot_distances: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the first of equals) and its squared distance."""
    between = np.sqrt(squared(pivots[:, None], entries[None])).astype(np.float32)
    # Rounding may raise a bound by this much at most.
    slack = np.float32(1e-6) * (between.max() + pivot_distances.max(initial=0)) + np.float32(1e-3)
    best = np.empty(len(parts), np.int64)
    for start in range(0, len(parts), AT_ONCE):
        part, measured = parts[start : start + AT_ONCE], pivot_distances[start : start + AT_ONCE]
        bounds = np.abs(measured[:, :1] - between[0])
        for k in range(1, len(pivots)):
            np.maximum(bounds, np.abs(measured[:, k : k + 1] - between[k]), out=bounds)
        rows = np.arange(len(part))
        # Distance and entry in one number, so that the least is the first of the nearest.
        found = np.full(len(part), np.iinfo(np.int64).max)
        for _ in range(min(IN_ORDER, len(entries))):
            entry = bounds.argmin(axis=1)
            found = np.minimum(found, squared(part, entries[entry]) * len(entries) + entry)
            bounds[rows, entry] = np.inf
        reach = np.sqrt(found // len(entries)).astype(np.float32) + slack
        row, entry = np.nonzero(bounds <= reach[:, None])
        if len(row):
            left, first = np.unique(row, return_index=True)
            tried = squared(part[row], entries[entry]) * len(entries) + entry
            found[left] = np.minimum(found[left], np.minimum.reduceat(tried, first))
        best[start : start + AT_ONCE] = found
    return best % len(entries), best // len(entries)


@dataclass
class Codebooks:
    """``entries`` and ``pivots``: integer components by part position, number and place in the part."""

    entries: np.ndarray
    pivots: np.ndarray

    def digest(self) -> str:
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part position: the parts, their nearest entries and squared distances."""
        positions, count, width = len(self.entries), self.pivots.shape[1], self.entries.shape[2]
        parts = batch["parts"].flatten().to_numpy().reshape(-1, positions, width)
        measured = batch["pivot_distances"].flatten().to_numpy().reshape(-1, positions, count)
        for at in range(positions):
            yield parts[:, at], *nearest(parts[:, at], measured[:, at], self.entries[at], self.pivots[at])


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def as_integers(vector: Column, width: int) -> Column:
    """floor(256 x) of each component, filled up with 0 to ``width``."""
    whole = F.transform(vector, lambda x: F.floor(SCALE * F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double")))).cast("int"))
    return F.concat(whole, F.array_repeat(F.lit(0), F.lit(width) - F.size(vector)))


def measured_parts(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` (``id``, ``label``, ``parts``) with the distance of each part from each pivot of its position."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["parts"].flatten().to_numpy().reshape(-1, len(pivots), 1, pivots.shape[2])
            away = np.sqrt(squared(parts, pivots)).astype(np.float32)
            offsets = np.arange(len(away) + 1, dtype=np.int32) * away[:1].size
            yield batch.append_column("pivot_distances", pa.ListArray.from_arrays(pa.array(offsets), pa.array(away.ravel())))

    types = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(measure, f"{types}, pivot_distances array<float>")


def next_entries(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """Each entry's mean over the parts that it is nearest to, rounded down; unused entries stay."""
    shape = books.entries.shape
    names = [f"x{k}" for k in range(shape[2])]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*shape[:2], shape[2] + 1), np.int64)
        for batch in batches:
            for at, (parts, entry, _) in enumerate(books.assign(batch)):
                np.add.at(sums[at], entry, np.concatenate([parts, np.ones_like(parts[:, :1])], axis=1))
        part, entry = np.nonzero(sums[:, :, -1])
        columns = [part, entry, *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["part", "entry", *names, "n"])

    sums = vectors.select("parts", "pivot_distances").mapInArrow(add_up, ", ".join(f"{name} long" for name in ["part", "entry", *names, "n"]))
    entries = books.entries.copy()
    for row in sums.groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in [*names, "n"])).collect():
        entries[row.part, row.entry] = [row[name] // row.n for name in names]
    return entries


def coded(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``id``, ``label``, ``code`` and ``error`` of each vector."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(entry, error) for _, entry, error in books.assign(batch)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = np.sum([error for _, error in found], axis=0)
            columns = [batch["id"], batch["label"], pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(code, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> DataFrame:
    """``key``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of each usable vector.

    ``code`` has two hexadecimal digits for each part: its nearest entry, the first of
    equals. ``error`` is the sum of the parts' squared distances, and ``label_error`` that
    of all vectors with an equal label, NULLs together. ``codebooks_sha256`` digests all
    entries' components, joined by commas.

    Codebooks start as the parts of the ``entries`` (256 at most) smallest keys. Vectors that are NULL, or
    hold NULL or non-finite components, are left out. Shorter vectors count as filled up with 0.
    Repeated rows count and are returned each time. An empty table gives an empty result.
    """
    scratch = ScratchSpace(vectors.sparkSession)
    chosen = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("parts")).where(usable(F.col("parts")))
    try:
        width = -(-max(chosen.agg(F.max(F.size("parts"))).first()[0] or 0, 1) // parts) * parts
        chosen = chosen.withColumn("parts", as_integers(F.col("parts"), width))
        first = [row.parts for row in chosen.orderBy(F.col("id").asc_nulls_last(), "parts").limit(entries).collect()]
        # Without vectors, no entry is ever used.
        books = np.array(first, np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
        pivots = np.stack([choose_pivots(book) for book in books]) if first else books
        measured = scratch.materialize(measured_parts(chosen, pivots), "parts")
        for _ in range(rounds if first else 0):
            books = next_entries(measured, Codebooks(books, pivots))
        codes = materialize(coded(measured, Codebooks(books, pivots)), "codes")
    finally:
        scratch.release()
    errors = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    found = codes.join(sent_if_small(errors), F.col("label").eqNullSafe(F.col("same")))
    return found.select(F.col("id").alias(key), "code", "error", "label_error", F.lit(Codebooks(books, pivots).digest()).alias("codebooks_sha256"))
