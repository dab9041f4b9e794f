import math

import pytest

from horae.operators import text_metrics as T

SCHEMA = "example_id long, hypothesis string, refs array<string>"


def test_bleu_two_examples(spark):
    ex = spark.createDataFrame([
        (1, "The cat is on the mat", ["The cat is on the mat", "There is a cat on the mat"]),
        (2, "The dog is under the tree", ["The dog sat under the tree", "A dog was sitting beneath the tree"]),
    ], SCHEMA)
    r = T.bleu_corpus(ex).first()
    assert (r.p1, r.p2, r.p3, r.p4) == (11 / 12, 8 / 10, 5 / 8, 3 / 6)
    assert r.brevity_penalty == 1.0 and abs(r.bleu - 0.691891) < 1e-6


def test_usable_examples_and_tokens(spark):
    # Made-up examples: NULL hypothesis, empty refs, NULL elements, repeated ids.
    ex = spark.createDataFrame([
        (1, None, ["a b"]),
        (2, "a b", []),
        (3, "a  b\tc", [None, "a b c"]),
        (3, "a  b\tc", [None, "a b c"]),
        (4, "", ["x"]),
    ], SCHEMA)
    got = {r.example_id: r.bleu for r in T.bleu_by_example(ex).collect()}
    assert set(got) == {3, 4}
    assert got[3] == pytest.approx(math.exp(math.log(math.log(3) / 10) / 4))
    assert got[4] == 0.0


def test_rouge_scores(spark):
    ex = spark.createDataFrame([
        (1, "The cat sat on the mat", ["The cat is on the mat", "the CAT sat"]),
        (2, "señor x", ["se or"]),
    ], SCHEMA)
    r1 = {r.example_id: r.rouge1 for r in T.rouge1(ex).collect()}
    rl = {r.example_id: r.rouge_l for r in T.rouge_l(ex).collect()}

    def f(o, h, r):
        return 0 if o == 0 else 2 * (o / h) * (o / r) / (o / h + o / r)

    assert r1[1] == pytest.approx((f(5, 6, 6) + f(3, 6, 3)) / 2)
    assert rl[1] == pytest.approx((f(5, 6, 6) + f(3, 6, 3)) / 2)
    assert r1[2] == pytest.approx(f(2, 3, 2))


def test_lcs_matches_dynamic_programming():
    import random

    rng = random.Random(3)
    for _ in range(200):
        a = [rng.choice("abcd") for _ in range(rng.randint(0, 30))]
        b = [rng.choice("abcd") for _ in range(rng.randint(0, 30))]
        dp = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a)):
            for j in range(len(b)):
                dp[i + 1][j + 1] = dp[i][j] + 1 if a[i] == b[j] else max(dp[i][j + 1], dp[i + 1][j])
        assert T.lcs_length(a, b) == dp[-1][-1]


def test_centroid_cosine(spark):
    rows = [
        (1, "hypothesis", 0, [1.0, 0.0]), (1, "reference", 1, [0.0, 1.0]), (1, "reference", 2, [1.0, 1.0]),
        (1, "reference", 2, [1.0, 1.0]),
        (2, "reference", 1, [1.0, 0.0]),
        (3, "hypothesis", 0, [0.0, 0.0]), (3, "reference", 1, [1.0, 0.0]),
        (4, "hypothesis", 0, [1.0, 2.0]), (4, "reference", 1, None),
    ]
    df = spark.createDataFrame(rows, "example_id long, role string, ref_no int, vec array<float>")
    got = {r.example_id: r.cosine for r in T.centroid_cosine(df).collect()}
    c = [0.5, 1.0]
    assert got[1] == pytest.approx(c[0] / math.hypot(*c))
    assert got[2] is None and got[3] is None and got[4] is None


def test_combined_score(spark):
    scores = {
        "bleu": spark.createDataFrame([(0.5,), (None,)], "score double"),
        "rouge1": spark.createDataFrame([(1.0,)], "score double"),
    }
    weights = spark.createDataFrame([("bleu", 0.2), ("rouge1", 0.2), ("meteor", 0.2)], "metric string, weight double")
    got = {r.metric: r for r in T.combined_score(scores, weights).collect()}
    assert got["bleu"].mean_score == 0.5 and got["meteor"].mean_score is None
    assert got["combined"].mean_score == pytest.approx(0.3) and got["combined"].weight is None


def _brute_scores(examples):
    """Plain-Python scores of every usable example, following the metric definitions."""
    import re
    from collections import Counter

    def toks(s):
        return [t for t in re.split(r"[\s\x1c-\x1f]+", s) if t]

    def words(s):
        return re.findall(r"[a-z0-9]+", s.lower())

    def grams(t, n):
        return [tuple(t[i:i + n]) for i in range(len(t) - n + 1)]

    def f1(o, h, r):
        return 0.0 if not h or not r or o == 0 else 2 * (o / h) * (o / r) / (o / h + o / r)

    def lcs(a, b):
        dp = [0] * (len(b) + 1)
        for x in a:
            prev = 0
            for j, y in enumerate(b):
                cur = dp[j + 1]
                dp[j + 1] = prev + 1 if x == y else max(dp[j + 1], dp[j])
                prev = cur
        return dp[-1]

    seen, per, totals = set(), {}, [[0] * 4, [0] * 4, 0, 0]
    for row in examples.itertuples():
        if row.example_id in seen:
            continue
        seen.add(row.example_id)
        refs = [r for r in (row.refs if row.refs is not None else []) if r is not None]
        if row.hypothesis is None or not refs:
            continue
        h, rs = toks(row.hypothesis), [toks(r) for r in refs]
        c, r = len(h), min((abs(len(x) - len(h)), len(x)) for x in rs)[1]
        nums, dens = [], []
        for n in range(1, 5):
            hc, best = Counter(grams(h, n)), Counter()
            for x in rs:
                for g, k in Counter(grams(x, n)).items():
                    best[g] = max(best[g], k)
            nums.append(sum(min(k, best[g]) for g, k in hc.items()))
            dens.append(max(1, c - n + 1))
        for i in range(4):
            totals[0][i] += nums[i]
            totals[1][i] += dens[i]
        totals[2] += c
        totals[3] += r
        p, j = [], 0
        for i in range(4):
            if nums[i] == 0:
                j += 1
                p.append((math.log(c) / (5 * 2 ** j)) / dens[i] if c > 1 else 0.0)
            else:
                p.append(nums[i] / dens[i])
        bp = 1.0 if c > r else (0.0 if c == 0 else math.exp(1 - r / c))
        bleu = 0.0 if nums[0] == 0 or min(p) <= 0 else bp * math.exp(sum(math.log(x) for x in p) / 4)
        hw = words(row.hypothesis)
        r1 = [f1(sum(min(k, Counter(words(x))[g]) for g, k in Counter(hw).items()), len(hw), len(words(x))) for x in refs]
        rl = [f1(lcs(hw, words(x)), len(hw), len(words(x))) for x in refs]
        per[row.example_id] = (bleu, sum(r1) / len(r1), sum(rl) / len(rl))
    return per, totals


@pytest.fixture(params=["small", "odd"])
def text_dir(request, small_dir, data_dir):
    import os

    if request.param == "small":
        return small_dir
    odd = os.path.join(data_dir, "odd")
    if not os.path.exists(os.path.join(odd, "eval_examples.parquet")):
        pytest.skip("no odd tables")
    return odd


def test_metrics_match_brute_force_on_the_whole_table(spark, text_dir):
    from horae.plans import text_queries as Q

    small_dir = text_dir
    pdf = spark.read.parquet(f"{small_dir}/eval_examples.parquet").toPandas()
    per, (num, den, c, r) = _brute_scores(pdf)
    got_b = {x.example_id: x.bleu for x in Q.bleu_by_example(spark, small_dir).collect()}
    got_1 = {x.example_id: x.rouge1 for x in Q.rouge1(spark, small_dir).collect()}
    got_l = {x.example_id: x.rouge_l for x in Q.rouge_l(spark, small_dir).collect()}
    assert set(got_b) == set(got_1) == set(got_l) == set(per)
    for k, (b, r1, rl) in per.items():
        assert got_b[k] == pytest.approx(b, abs=1e-12)
        assert got_1[k] == pytest.approx(r1, abs=1e-12)
        assert got_l[k] == pytest.approx(rl, abs=1e-12)
    corpus = Q.bleu_corpus(spark, small_dir).first()
    p = [(num[i] / den[i]) if num[i] else 0.1 / den[i] for i in range(4)]
    bp = 1.0 if c > r else math.exp(1 - r / c)
    assert corpus.bleu == pytest.approx(bp * math.exp(sum(math.log(x) for x in p) / 4), abs=1e-12)
    assert (corpus.hyp_length, corpus.ref_length) == (c, r)


def test_centroid_cosine_matches_numpy(spark, text_dir):
    import numpy as np

    from horae.plans import text_queries as Q

    small_dir = text_dir
    pdf = spark.read.parquet(f"{small_dir}/eval_vectors.parquet").toPandas()
    pdf = pdf.drop_duplicates(subset=["example_id", "role", "ref_no"])
    want = {}
    for ex, grp in pdf.groupby("example_id"):
        hyp = [v for v in grp[grp.role == "hypothesis"].vec if v is not None]
        refs = [np.asarray(v, dtype=float) for v in grp[grp.role == "reference"].vec if v is not None]
        if not hyp or not refs:
            want[ex] = None
            continue
        h, cvec = np.asarray(hyp[0], dtype=float), np.mean(refs, axis=0)
        nh, nc = np.linalg.norm(h), np.linalg.norm(cvec)
        want[ex] = None if nh == 0 or nc == 0 else float(h @ cvec / (nh * nc))
    got = {x.example_id: x.cosine for x in Q.centroid_cosine(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (v is None and got[k] is None) or got[k] == pytest.approx(v, abs=1e-9)


def test_bleu_interval_as_whole_examples_resampled(spark, medium_dir):
    import numpy as np

    examples = spark.read.parquet(f"{medium_dir}/eval_examples.parquet")
    counts = T.bleu_statistics(examples).select(*T.COUNTS).toPandas()
    rng, scores = np.random.default_rng(1), []
    for _ in range(2000):
        c, r, *rest = counts.to_numpy()[rng.integers(0, len(counts), len(counts))].sum(axis=0)
        scores.append(min(1.0, math.exp(1 - r / c)) * math.exp(sum(math.log((n or 0.1) / d) for n, d in zip(rest[:4], rest[4:])) / 4))
    found = T.bleu_interval(examples).first()
    assert found.examples == len(counts) and found.bleu == pytest.approx(T.bleu_corpus(examples).first().bleu)
    for bound, q in ((found.lower, 0.025), (found.upper, 0.975)):
        assert abs(bound - np.quantile(scores, q)) < 0.45 * np.std(scores)
    assert tuple(T.bleu_interval(examples.limit(0)).first()) == (0, 0.0, 0.0, 0.0)
