import numpy as np

from horae.llm.quality import fit_votes, quality, train_quality
from pyspark.sql import functions as F


def test_estimates_of_made_up_voters():
    rng = np.random.default_rng(1)
    good = rng.random(20_000) < 0.7
    right = [0.9, 0.8, 0.85, 0.6, 0.75]
    votes = np.stack([np.where(rng.random(len(good)) < 0.3, 0, np.where((rng.random(len(good)) < p) == good, 1, -1)) for p in right], axis=1)
    patterns, back, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = fit_votes(patterns, counts.astype(float))[back.ravel()]
    assert abs(found.mean() - 0.7) < 0.05 and ((found > 0.5) == good).mean() > 0.85


def test_agrees_with_labels_it_has_not_seen(spark, data_dir, odd_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = docs.join(labels, "doc_id").select("quality", quality(F.col("text"), train_quality(docs)).alias("score")).toPandas()
    kept, good = rows.score >= 0.5, rows.quality == 1
    assert kept[good].mean() > 0.95 and kept[~good].mean() < 0.35
    odd = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert odd.select(quality(F.col("text"), train_quality(odd)).alias("x")).where("x between 0 and 1").count() == odd.count()
    assert train_quality(odd.limit(0)).score(b"x") == 0.5
