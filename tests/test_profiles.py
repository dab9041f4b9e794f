import math
import time

import numpy as np
import pandas as pd
import pytest

from compare import assert_same_rows, duck
from horae.functions.special import betainc, exact_kolmogorov_sf, kolmogorov_sf, t_cdf, t_ppf
from horae.operators import fitting as D
from horae.operators import intervals as I
from horae.operators import profiling as P
from horae.plans import profile_queries as Q

# A 42-value sample with known histogram, moments and KS figures.
F3 = [1, 2, 5, 6, 7, 7, 8, 9, 10, 11, 11, 12, 12, 12, 17, 18, 19, 22, 27, 28, 29,
      30, 30, 31, 31, 32, 32, 35, 36, 37, 50, 50, 51, 52, 54, 56, 90, 91, 92, 100, 100, 101]


@pytest.fixture(scope="module")
def f3(spark):
    return spark.createDataFrame([(float(v),) for v in F3], "column1 double")


def test_histogram_golden(f3):
    h = P.histogram(f3, ("column1",), 10).orderBy("bin").collect()
    assert [r["count"] for r in h] == [9, 8, 6, 7, 2, 4, 0, 0, 1, 5]
    assert [r.bin_lo for r in h] == [1.0 + 10 * i for i in range(10)] and h[-1].bin_hi == 101.0


def test_histogram_edges_follow_edge_comparisons(spark):
    df = spark.createDataFrame([(i / 100,) for i in range(101)], "column1 double")
    counts = [r["count"] for r in P.histogram(df, ("column1",), 10).orderBy("bin").collect()]
    assert counts == [10, 10, 11, 9, 10, 11, 10, 9, 10, 11]


def test_histogram_single_value_widens(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "column1 double")
    h = P.histogram(df, ("column1",), 10).orderBy("bin").collect()
    assert h[0].bin_lo == 4.5 and h[-1].bin_hi == 5.5 and sum(r["count"] for r in h) == 2


def test_moments_golden(f3):
    m = P.moments(f3, ("column1",)).first()
    assert abs(m.mean - 34.61904761904762) < 1e-12
    assert abs(m.std - 29.475870562416155) < 1e-9
    assert abs(m.skewness - 1.089657343842855) < 1e-12
    assert abs(m.kurtosis - 0.14199121202643905) < 1e-12


def test_moments_small_and_constant(spark):
    one = spark.createDataFrame([(3.0,)], "column1 double")
    m = P.moments(one, ("column1",)).first()
    assert m.n == 1 and m.std is None and m.skewness is None
    m = P.moments(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (5.0,)], "column1 double"), ("column1",)).first()
    assert m.mean == 3 and abs(m.std - 1.5811388) < 1e-7 and m.skewness == 0 and abs(m.kurtosis + 1.3) < 1e-12


def test_t_interval_golden(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 6)], "column1 double")
    r = I.ci_t(df, ("column1",), 0.95).first()
    assert abs(r.lower - 1.036757) < 1e-6 and abs(r.upper - 4.963243) < 1e-6
    r = I.ci_t(spark.createDataFrame([(float(v),) for v in F3], "column1 double"), ("column1",)).first()
    assert abs(r.lower - 25.433720) < 1e-6 and abs(r.upper - 43.804376) < 1e-6


def test_t_quantile():
    assert abs(t_ppf(0.975, 4) - 2.7764451051977987) < 1e-12
    assert abs(t_ppf(0.975, 41) - 2.0195409704413767) < 1e-12
    assert abs(t_ppf(0.975, 1) - 12.706204736174707) < 1e-11
    # Both sides of the size from which the expansion alone is used, and a billion rows.
    for nu in (999, 1_000, 240_000, 10**9):
        start = time.perf_counter()
        x = t_ppf(0.975, nu)
        assert time.perf_counter() - start < 0.5
        assert abs(x - 1.959963984540054 - 2.372271 / nu) < 1e-5
        assert abs(t_cdf(t_ppf(0.975, min(nu, 1_000)), min(nu, 1_000)) - 0.975) < 1e-12


def test_incomplete_beta_from_both_sides():
    x = np.linspace(0.0, 1.0, 101)
    for a, b in ((1, 1), (1, 7), (0.5, 0.5), (300, 500), (1, 1e4), (2e5, 0.5)):
        got = betainc(a, b, x)
        assert np.all(np.diff(got) > -1e-10) and got[0] == 0 and got[-1] == 1
        assert np.max(np.abs(got + betainc(b, a, 1 - x) - 1)) < 1e-9
    assert np.allclose(betainc(1, 7, x), 1 - (1 - x) ** 7, atol=1e-13)


def test_ks_golden(f3):
    got = {r.family: r for r in D.ks_test(f3, ("column1",)).collect()}
    assert abs(got["norm"].statistic - 0.181706) < 1e-6 and abs(got["norm"].p_value - 0.109892) < 1e-3
    assert abs(got["expon"].statistic - 0.109974) < 1e-6 and abs(got["expon"].p_value - 0.649661) < 1e-3


def test_ks_statistic_independent_of_partitioning(spark, f3):
    many = f3.repartition(7)
    a = {r.family: r.statistic for r in D.ks_test(f3, ("column1",)).collect()}
    b = {r.family: r.statistic for r in D.ks_statistics(many, D.moment_params(many, ("column1",)), ("column1",), partitions=5).collect()}
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_kolmogorov_tail_against_exact():
    for n in (1500, 3000):
        for lam in (0.6, 1.0, 1.5):
            d = lam / math.sqrt(n)
            assert abs(kolmogorov_sf(n, d) - exact_kolmogorov_sf(n, d)) < 1e-4


def test_exact_kolmogorov_tail_by_simulation():
    rng = np.random.default_rng(5)
    for n, d in ((1, 0.7), (2, 0.6), (5, 0.3), (5, 0.09), (40, 0.15)):
        u = np.sort(rng.random((200_000, n)), axis=1)
        steps = np.arange(n + 1) / n
        gaps = np.maximum(steps[1:] - u, u - steps[:-1]).max(axis=1)
        assert abs(exact_kolmogorov_sf(n, d) - np.mean(gaps >= d)) < 0.005


def test_fit_recovers_normal(spark):
    df = spark.range(20000).selectExpr("80 + 20 * randn(7) AS column1")
    fits = {r.family: r for r in D.fit_distributions(df, ("column1",)).collect()}
    assert abs(fits["norm"].loc - 80) < 1 and abs(fits["norm"].scale - 20) < 1
    best = D.best_fit(df, ("column1",)).first()
    assert best.family is not None
    iv = D.fitted_interval(df, ("column1",)).first()
    assert 30 < iv.lower < 50 and 110 < iv.upper < 130


def test_error_function_against_the_exact_one():
    from horae.functions.special import norm_cdf

    z = np.concatenate([np.linspace(-9, 9, 20011), [-np.inf, np.inf, 0.0]])
    exact = np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in z])
    assert np.max(np.abs(norm_cdf(z) - exact)) < 1e-15
    assert np.isnan(norm_cdf(np.array([np.nan]))).all()


def test_fits_recover_known_parameters(spark):
    rng = np.random.default_rng(3)
    drawn = {
        "lognorm": (5 + 10 * np.exp(0.8 * rng.standard_normal(20000)), {"shape_a": 0.8, "scale": 10}),
        "gamma": (1 + rng.gamma(3, 2, 20000), {"shape_a": 3, "scale": 2}),
        "weibull_min": (2 + 10 * rng.weibull(2, 20000), {"shape_a": 2, "scale": 10}),
        "beta": (3 + 4 * rng.beta(2, 3, 20000), {"shape_a": 2, "shape_b": 3, "scale": 4}),
    }
    df = spark.createDataFrame(list(zip(*(x.tolist() for x, _ in drawn.values()))), ", ".join(f"{name} double" for name in drawn))
    fits = {r.family: r for r in D.fit_distributions(df, tuple(drawn)).collect() if r.family == r.column}
    for family, (_, known) in drawn.items():
        for name, value in known.items():
            assert abs(fits[family][name] / value - 1) < 0.15, (family, name, fits[family])
    best = {r.column: r.family for r in D.best_fit(df, tuple(drawn)).collect()}
    assert best == {name: name for name in drawn}


def test_fit_with_one_far_value(spark):
    rng = np.random.default_rng(3)
    x = np.append(5 + 10 * np.exp(0.8 * rng.standard_normal(200_000)), 1e8)
    fit = D.fit_distributions(spark.createDataFrame(pd.DataFrame({"column1": x})), ("column1",)).where("family = 'lognorm'").first()
    assert abs(fit.shape_a / 0.8 - 1) < 0.05 and abs(fit.scale / 10 - 1) < 0.05 and abs(fit.loc - 5) < 0.5


def test_bootstrap_of_heavy_tails(spark):
    """Against resamples of the single values."""
    rng = np.random.default_rng(8)
    x = rng.pareto(1.5, 3000) + 1
    reps = I.bootstrap_means(spark.createDataFrame(pd.DataFrame({"column1": x})), ("column1",), replicates=4000).toPandas()["mean"]
    plain = np.array([rng.choice(x, len(x)).mean() for _ in range(4000)])
    assert reps.between(x.min(), x.max()).all() and len(reps) == 4000
    for q in (0.025, 0.5, 0.975):
        assert abs(np.quantile(reps, q) - np.quantile(plain, q)) < 0.2 * plain.std()
    assert abs(reps.std() / plain.std() - 1) < 0.1


def test_bootstrap_laws(spark, medium_dir):
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{medium_dir}/readings.parquet")
    reps = I.bootstrap_means(df, replicates=400).toPandas()
    summary = {r.column: r for r in P.column_summaries(df).collect()}
    for c, grp in reps.groupby("column"):
        s = summary[c]
        assert grp["mean"].between(s.lo, s.hi).all()
        se = s.std / math.sqrt(s.n)
        assert abs(grp["mean"].mean() - s.mean) < 4 * s.std / math.sqrt(s.n * len(grp))
        assert abs(grp["mean"].std() / se - 1) < 0.15
    ivs = {r.column: r for r in I.bootstrap_intervals(df, replicates=1000).collect()}
    for c, r in ivs.items():
        s = summary[c]
        se = s.std / math.sqrt(s.n)
        z = 1.959963984540054
        for lo, hi, tol in ((r.percentile_lower, r.percentile_upper, 0.3), (r.basic_lower, r.basic_upper, 0.3), (r.bc_lower, r.bc_upper, 0.4)):
            assert lo < hi
            assert abs(lo - (s.mean - z * se)) < tol * se and abs(hi - (s.mean + z * se)) < tol * se
    assert df.select(F.count("*")).first()[0] > 1000


def test_unknown_bootstrap_method(spark, f3):
    with pytest.raises(ValueError):
        I.ci_bootstrap_auto(f3, ("column1",), method="jackknife")
    assert I.normalize_method("bca") == "bc"


def test_kde_matches_direct_sum(spark, small_dir):
    got = Q.histogram_kde(spark, small_dir).toPandas()
    pdf = spark.read.parquet(f"{small_dir}/readings.parquet").toPandas()
    for c in ("column1", "column2"):
        x = pdf[c].dropna().to_numpy()
        n, s = len(x), x.std(ddof=1)
        h = s * n ** (-0.2)
        g = got[got["column"] == c].sort_values("point")
        direct = [np.exp(-0.5 * ((gx - x) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)) for gx in g["x"]]
        assert np.max(np.abs(np.array(direct) - g["density"].to_numpy())) <= 1e-3 * max(direct)


@pytest.mark.parametrize("name", ["column_range", "histogram", "histogram_percent", "moments", "density_vs_laplace"])
def test_against_sql(spark, small_dir, name):
    assert_same_rows(getattr(Q, name)(spark, small_dir), duck(small_dir, getattr(Q, name.upper() + "_SQL")))


def test_measure_report_consistent(spark, small_dir):
    rep = {r.column: r for r in Q.measure_report(spark, small_dir).collect()}
    mom = {r.column: r for r in Q.moments(spark, small_dir).collect()}
    for c, r in rep.items():
        assert sum(r.bin_counts) == r.n == mom[c].n and len(r.bin_edges) == 11
        assert r.method in ("t", "percentile") and r.lower < r.upper
