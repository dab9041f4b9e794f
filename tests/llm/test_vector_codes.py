import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from horae.llm.vector_codes import choose_pivots, compress_vectors, nearest, squared


def plain_codes(rows, parts, entries, rounds):
    """The same result with every part compared with every entry. ``rows``: id, label, vector."""
    rows = sorted(r for r in rows if r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2]))
    width = -(-max(len(v) for _, _, v in rows) // parts)
    whole = np.array([[math.floor(256 * x) for x in v] + [0] * (width * parts - len(v)) for _, _, v in rows]).reshape(len(rows), parts, width)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        away = ((whole[:, :, None] - books[None]) ** 2).sum(-1)
        chosen, error = away.argmin(axis=2), away.min(axis=2).sum(axis=1)
        if turn < rounds:
            for part in range(parts):
                for entry in set(chosen[:, part]):
                    own = whole[chosen[:, part] == entry, part]
                    books[part, entry] = own.sum(axis=0) // len(own)
    by_label = Counter()
    for (_, label, _), e in zip(rows, error):
        by_label[label] += int(e)
    digest = sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return [(key, "".join(f"{x:02x}" for x in code), int(e), by_label[label], digest) for (key, label, _), code, e in zip(rows, chosen, error)]


@pytest.mark.parametrize("spread", [3, 60, 100_000])
def test_pruned_search_is_exact(spread):
    rng = np.random.default_rng(spread)
    parts, entries = rng.integers(-spread, spread, (5000, 4)), rng.integers(-spread, spread, (50, 4))
    entries[7] = entries[3]
    pivots = choose_pivots(entries)
    measured = np.sqrt(squared(parts[:, None], pivots[None])).astype(np.float32)
    away = squared(parts[:, None], entries[None])
    found, error = nearest(parts, measured, entries, pivots)
    assert (found == away.argmin(axis=1)).all() and (error == away.min(axis=1)).all()


def test_small_vectors(spark):
    """Vectors made up for the test, with equal ones, shorter ones and unusable ones."""
    rng = np.random.default_rng(1)
    rows = [(i, i % 4 or None, rng.choice([-0.3, 0.0, 0.1, 0.7], 8).tolist()) for i in range(300)]
    rows += [(300, 1, [0.5]), (301, None, []), (302, 1, None), (303, 1, [None] * 8), (304, 1, [math.nan] * 8), (305, 2, [0.0] * 7 + [math.inf])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, code string").repartition(5)
    found = compress_vectors(vectors, parts=4, entries=6, rounds=3).orderBy("vec_id").collect()
    by_rank = [(key, label or 0, vector) for key, label, vector in rows]
    assert [tuple(r) for r in found] == plain_codes(by_rank, 4, 6, 3)


def test_empty_few_and_repeated(spark):
    kind = "vec_id long, label int, embedding array<float>"
    assert compress_vectors(spark.createDataFrame([], kind)).collect() == []
    assert compress_vectors(spark.createDataFrame([(1, 1, None)], kind)).collect() == []
    rows = compress_vectors(spark.createDataFrame([(None, None, [1e30] * 16), (1, 1, [0.25] * 16), (1, 1, [0.25] * 16)], kind)).collect()
    assert sorted((r.vec_id or 0, r.code, r.error) for r in rows) == [(0, "02" * 16, 0), (1, "00" * 16, 0), (1, "00" * 16, 0)]


def test_embeddings_table(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet")
    rows = [(r.vec_id, -1 if r.label is None else r.label, r.embedding) for r in vectors.collect()]
    assert [tuple(r) for r in compress_vectors(vectors).orderBy("vec_id").collect()] == plain_codes(rows, 16, 64, 2)
