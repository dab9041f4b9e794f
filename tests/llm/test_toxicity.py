import random
import time
import zlib

import numpy as np
import pytest

from horae.llm.toxicity import COST, best_segments, drop_toxic, toxicity, train_toxicity
from pyspark.sql import functions as F


def all_segments(scores):
    """Split recursively at the best segment, as the definition has it."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 1e-9:
        return []
    _, _, i, j = best
    return [(a, b) for a, b in all_segments(scores[:i])] + [(i, j)] + [(a + j, b + j) for a, b in all_segments(scores[j:])]


@pytest.mark.parametrize("seed", range(30))
def test_segments_as_by_definition(seed):
    rng = random.Random(seed)
    scores = [rng.choice([-COST, -COST, -COST, rng.random()]) for _ in range(25)]
    hits = [(i, s) for i, s in enumerate(scores) if s > 0]
    assert [(a, b) for a, b, _ in best_segments(hits)] == all_segments(scores)


def test_many_segments_take_linear_time():
    hits = [(i * 9, 1.0 + (i % 7) / 20) for i in range(300_000)]
    start = time.process_time()
    assert len(best_segments(hits)) == len(hits)
    assert time.process_time() - start < 10


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity(docs, labels)
    rows = docs.join(labels, "doc_id").select("doc_id", "toxic", toxicity(F.col("text"), model)["score"].alias("score")).collect()
    rows = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    found = np.array([r.score >= 0.3 for r in rows])
    toxic = np.array([r.toxic == 1 for r in rows])
    # A few labels are wrong on purpose.
    assert found[toxic].mean() > 0.7 and found[~toxic].mean() < 0.01


def test_odd_tables(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity(docs.withColumnRenamed("lang", "toxic"), labels)
    stay = drop_toxic(docs, model)
    assert stay.columns == docs.columns and 0 < stay.count() < docs.count()
    assert stay.where("text is null").count() == docs.where("text is null").count()
    none = train_toxicity(docs, labels.limit(0))
    assert drop_toxic(docs, none).count() == docs.count() and drop_toxic(docs.limit(0), model).count() == 0
