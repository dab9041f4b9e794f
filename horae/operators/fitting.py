"""Distribution fits and Kolmogorov-Smirnov tests of measure columns.

Fits
    Normal and exponential parameters come straight from aggregates. The
    lognormal, gamma, Weibull and beta families have a free location (and,
    for beta, a free upper end), so their likelihood is profiled over the
    location: each column is first reduced to at most ``cells`` counted
    cells, narrow where the values are dense, and a grouped pandas function
    maximizes the weighted likelihood per column. The work per column no
    longer grows with the row count, and a value far from all others
    counts as one value.

KS statistic
    D needs the empirical distribution at every distinct value. Distinct
    values (with counts) are range-partitioned and sorted; each partition
    computes, per column and family, the extreme gaps of its local running
    count; partition totals then shift those local extremes into global
    ones. No window spans a whole column and no value list reaches one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horae.functions.special import (
    betainc,
    digamma,
    gammainc,
    kolmogorov_sf,
    norm_cdf,
    norm_ppf,
    trigamma,
)
from horae.operators.cells import counted_cells
from horae.operators.profiling import MEASURES, column_summaries, long_values

FAMILIES = ("norm", "expon", "lognorm", "gamma", "beta", "weibull_min")
PARAM_SCHEMA = (
    "column string, family string, n bigint, shape_a double, shape_b double, "
    "loc double, scale double, log_likelihood double"
)


# ----------------------------------------------------------------- fits

def _golden_max(f, lo, hi, iterations=60):
    """Maximize a unimodal function on [lo, hi] by golden-section search."""
    g = (math.sqrt(5.0) - 1.0) / 2.0
    a, b = lo, hi
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = f(c), f(d)
    for _ in range(iterations):
        if fc >= fd:
            b, d, fd = d, c, fc
            c = b - g * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + g * (b - a)
            fd = f(d)
    return (c, fc) if fc >= fd else (d, fd)


def _grid_then_golden(f, lo, hi, points=24):
    """Coarse grid to find the best bracket, then golden-section inside it."""
    xs = np.linspace(lo, hi, points)
    vals = [f(x) for x in xs]
    vals = [v if np.isfinite(v) else -np.inf for v in vals]
    i = int(np.argmax(vals))
    a = xs[max(0, i - 1)]
    b = xs[min(points - 1, i + 1)]
    return _golden_max(lambda t: f(t) if np.isfinite(f(t)) else -np.inf, a, b, 40)


def _lognorm(w, x, n, lo, spread):
    def ll_at(t):
        loc = lo - math.exp(t)
        ly = np.log(x - loc)
        mu = float(w @ ly) / n
        var = float(w @ (ly - mu) ** 2) / n
        if var <= 0:
            return -np.inf
        return -float(w @ ly) - n * 0.5 * math.log(var) - n * 0.5 * math.log(2 * math.pi) - n * 0.5

    t, ll = _grid_then_golden(ll_at, math.log(spread * 1e-6), math.log(spread * 1000.0))
    loc = lo - math.exp(t)
    ly = np.log(x - loc)
    mu = float(w @ ly) / n
    s = math.sqrt(float(w @ (ly - mu) ** 2) / n)
    return s, None, loc, math.exp(mu), ll


def _gamma_shape(mean_y, mean_ln):
    s = math.log(mean_y) - mean_ln
    if s <= 0:
        return None
    a = (3 - s + math.sqrt((s - 3) ** 2 + 24 * s)) / (12 * s)
    for _ in range(50):
        step = (math.log(a) - digamma(a) - s) / (1.0 / a - trigamma(a))
        a = max(a - step, a / 10)
        if abs(step) < 1e-12 * a:
            break
    return a


def _gamma(w, x, n, lo, spread):
    def params(t):
        loc = lo - math.exp(t)
        y = x - loc
        mean_y = float(w @ y) / n
        mean_ln = float(w @ np.log(y)) / n
        a = _gamma_shape(mean_y, mean_ln)
        return loc, mean_y, mean_ln, a

    def ll_at(t):
        loc, mean_y, mean_ln, a = params(t)
        if a is None:
            return -np.inf
        scale = mean_y / a
        return n * ((a - 1) * mean_ln - a - a * math.log(scale) - math.lgamma(a))

    t, ll = _grid_then_golden(ll_at, math.log(spread * 1e-6), math.log(spread * 1000.0))
    loc, mean_y, _, a = params(t)
    return a, None, loc, mean_y / a, ll


def _weibull_k(w, y, n):
    ly = np.log(y)
    mean_ln = float(w @ ly) / n
    k = 1.2 / max(math.sqrt(float(w @ (ly - mean_ln) ** 2) / n), 1e-12)
    for _ in range(100):
        yk = y ** k
        s0 = float(w @ yk)
        s1 = float(w @ (yk * ly))
        s2 = float(w @ (yk * ly * ly))
        g = s1 / s0 - 1.0 / k - mean_ln
        dg = (s2 * s0 - s1 * s1) / (s0 * s0) + 1.0 / (k * k)
        step = g / dg
        k = max(k - step, k / 10)
        if abs(step) < 1e-12 * k:
            break
    lam = (float(w @ y ** k) / n) ** (1.0 / k)
    ll = n * math.log(k) - n * k * math.log(lam) + (k - 1) * n * mean_ln - n
    return k, lam, ll


def _weibull(w, x, n, lo, spread):
    def ll_at(t):
        loc = lo - math.exp(t)
        try:
            return _weibull_k(w, x - loc, n)[2]
        except (OverflowError, ZeroDivisionError, ValueError):
            return -np.inf

    t, ll = _grid_then_golden(ll_at, math.log(spread * 1e-6), math.log(spread * 1000.0))
    loc = lo - math.exp(t)
    k, lam, ll = _weibull_k(w, x - loc, n)
    return k, None, loc, lam, ll


def _beta_shapes(m1, m2):
    """Solve digamma(a) - digamma(a+b) = m1, digamma(b) - digamma(a+b) = m2 by Newton."""
    a, b = 1.0, 1.0
    for _ in range(100):
        dab = digamma(a + b)
        g1 = digamma(a) - dab - m1
        g2 = digamma(b) - dab - m2
        tab = trigamma(a + b)
        j11, j12, j21, j22 = trigamma(a) - tab, -tab, -tab, trigamma(b) - tab
        det = j11 * j22 - j12 * j21
        if det == 0:
            break
        da = (g1 * j22 - g2 * j12) / det
        db = (j11 * g2 - j21 * g1) / det
        a, b = max(a - da, a / 10), max(b - db, b / 10)
        if abs(da) < 1e-12 * a and abs(db) < 1e-12 * b:
            break
    return a, b


def _beta(w, x, n, lo, hi, spread):
    def fit(t_lo, t_hi):
        loc = lo - math.exp(t_lo)
        scale = hi + math.exp(t_hi) - loc
        u = (x - loc) / scale
        m1 = float(w @ np.log(u)) / n
        m2 = float(w @ np.log1p(-u)) / n
        a, b = _beta_shapes(m1, m2)
        ll = n * ((a - 1) * m1 + (b - 1) * m2 - (math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)) - math.log(scale))
        return a, b, loc, scale, ll

    lo_t, hi_t = math.log(spread * 1e-4), math.log(max(spread, hi - lo) * 10.0)
    best = None
    for t1 in np.linspace(lo_t, hi_t, 8):
        for t2 in np.linspace(lo_t, hi_t, 8):
            r = fit(t1, t2)
            if np.isfinite(r[4]) and (best is None or r[4] > best[0][4]):
                best = (r, t1, t2)
    if best is None:
        return None
    _, t1, t2 = best
    step = (hi_t - lo_t) / 7
    for _ in range(3):
        t1, _ = _golden_max(lambda t: fit(t, t2)[4], t1 - step, t1 + step, 30)
        t2, _ = _golden_max(lambda t: fit(t1, t)[4], t2 - step, t2 + step, 30)
        step /= 2
    a, b, loc, scale, ll = fit(t1, t2)
    return a, b, loc, scale, ll


def _fit_cells(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit every family to one column's cells (w = count, xm = mean of the cell)."""
    with np.errstate(all="ignore"):
        return _fit_cells_quiet(pdf)


def _fit_cells_quiet(pdf: pd.DataFrame) -> pd.DataFrame:
    column = pdf["column"].iloc[0]
    pdf = pdf.sort_values("xm")
    w = pdf["w"].to_numpy(dtype=float)
    x = pdf["xm"].to_numpy(dtype=float)
    n = float(w.sum())
    lo, hi = float(pdf["lo"].iloc[0]), float(pdf["hi"].iloc[0])
    mean, var = float(pdf["mean"].iloc[0]), float(pdf["var_pop"].iloc[0])
    spread = float(pdf["spread"].iloc[0])
    rows = []
    sd = math.sqrt(var)
    if sd > 0:
        rows.append(("norm", None, None, mean, sd, -n * (math.log(sd) + 0.5 * math.log(2 * math.pi) + 0.5)))
    if mean > lo:
        rows.append(("expon", None, None, lo, mean - lo, -n * (1 + math.log(mean - lo))))
    if hi - lo > 1e-12 and len(x) > 1:
        for family, fitter in (("lognorm", _lognorm), ("gamma", _gamma), ("weibull_min", _weibull)):
            try:
                a, b, loc, scale, ll = fitter(w, x, n, lo, spread)
                rows.append((family, a, b, loc, scale, ll))
            except (ValueError, OverflowError, ZeroDivisionError, TypeError):
                pass
        try:
            r = _beta(w, x, n, lo, hi, spread)
            if r is not None:
                rows.append(("beta",) + r)
        except (ValueError, OverflowError, ZeroDivisionError, TypeError):
            pass
    return pd.DataFrame(
        [(column, f, int(n), a, b, loc, scale, ll) for f, a, b, loc, scale, ll in rows],
        columns=["column", "family", "n", "shape_a", "shape_b", "loc", "scale", "log_likelihood"],
    )


def fit_distributions(df: DataFrame, columns=MEASURES, cells: int = 20000) -> DataFrame:
    """Maximum-likelihood parameters of six families per column.

    Columns: column, family, n, shape_a, shape_b, loc, scale,
    log_likelihood. ``shape_a`` is lognorm's s, gamma's a, beta's a or the
    Weibull c; ``shape_b`` is beta's b. Normal and exponential parameters
    are exact; the others maximize the likelihood of the cell reduction.
    """
    s = column_summaries(df, columns).where(F.col("n") > 0)
    frame = s.select(
        "column", "lo", "hi", "mean",
        (F.col("std") * F.col("std") * (F.col("n") - 1) / F.col("n")).alias("var_pop"),
    )
    reduced = counted_cells(df, columns, cells).join(F.broadcast(frame), "column")
    return reduced.groupBy("column").applyInPandas(_fit_cells, PARAM_SCHEMA)


def moment_params(df: DataFrame, columns=MEASURES) -> DataFrame:
    """Normal (mean, population sd) and exponential (min, mean - min) parameters."""
    s = column_summaries(df, columns).where(F.col("n") > 0)
    sd_pop = F.col("std") * F.sqrt((F.col("n") - 1) / F.col("n"))
    norm = s.select(
        "column", F.lit("norm").alias("family"), F.col("n").cast("bigint").alias("n"),
        F.lit(None).cast("double").alias("shape_a"), F.lit(None).cast("double").alias("shape_b"),
        F.col("mean").alias("loc"), F.coalesce(sd_pop, F.lit(0.0)).alias("scale"),
    )
    expon = s.select(
        "column", F.lit("expon").alias("family"), F.col("n").cast("bigint").alias("n"),
        F.lit(None).cast("double").alias("shape_a"), F.lit(None).cast("double").alias("shape_b"),
        F.col("lo").alias("loc"), (F.col("mean") - F.col("lo")).alias("scale"),
    )
    return norm.unionByName(expon)


# ----------------------------------------------------------- CDF / PPF

def family_cdf(family, x, a, b, loc, scale):
    x = np.asarray(x, dtype=float)
    if scale is None or not np.isfinite(scale) or scale <= 0:
        return np.where(x >= (loc if loc is not None else 0.0), 1.0, 0.0)
    z = (x - loc) / scale
    if family == "norm":
        return norm_cdf(z)
    if family == "expon":
        return np.where(z > 0, -np.expm1(-np.maximum(z, 0)), 0.0)
    if family == "lognorm":
        out = np.zeros_like(z)
        pos = z > 0
        out[pos] = norm_cdf(np.log(z[pos]) / a)
        return out
    if family == "gamma":
        return gammainc(a, np.maximum(z, 0.0))
    if family == "beta":
        return betainc(a, b, np.clip(z, 0.0, 1.0))
    if family == "weibull_min":
        return np.where(z > 0, -np.expm1(-np.maximum(z, 0) ** a), 0.0)
    raise ValueError(f"unknown family {family!r}")


def family_ppf(family, q, a, b, loc, scale):
    """Quantile of a fitted family (bisection on the CDF for gamma and beta)."""
    if family == "norm":
        return loc + scale * norm_ppf(q)
    if family == "expon":
        return loc - scale * math.log1p(-q)
    if family == "lognorm":
        return loc + scale * math.exp(a * norm_ppf(q))
    if family == "weibull_min":
        return loc + scale * (-math.log1p(-q)) ** (1.0 / a)
    if family in ("gamma", "beta"):
        lo_z, hi_z = 0.0, 1.0
        if family == "gamma":
            hi_z = max(1.0, a)
            while family_cdf(family, [hi_z], a, b, 0.0, 1.0)[0] < q:
                hi_z *= 2.0
        for _ in range(200):
            mid = 0.5 * (lo_z + hi_z)
            if family_cdf(family, [mid], a, b, 0.0, 1.0)[0] < q:
                lo_z = mid
            else:
                hi_z = mid
        return loc + scale * 0.5 * (lo_z + hi_z)
    raise ValueError(f"unknown family {family!r}")


# --------------------------------------------------------------- KS test

def _ks_partition(params):
    """Per-partition extremes of the local ECDF gaps, for every (column, family)."""
    by_column = {}
    for p in params:
        by_column.setdefault(p["column"], []).append(p)

    def run(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        state = {}
        for pdf in batches:
            for column, grp in pdf.groupby("column", sort=False):
                if column not in by_column:
                    continue
                x = grp["x"].to_numpy(dtype=float)
                c = grp["c"].to_numpy(dtype=float)
                st = state.setdefault(column, {"cum": 0.0, "first": x[0], "fam": {}})
                cum = st["cum"] + np.cumsum(c)
                for p in by_column[column]:
                    cdf = family_cdf(p["family"], x, p["shape_a"], p["shape_b"], p["loc"], p["scale"])
                    n = float(p["n"])
                    hi_gap = float(np.max(cum / n - cdf))
                    lo_gap = float(np.max(cdf - (cum - c) / n))
                    prev = st["fam"].get(p["family"], (-np.inf, -np.inf))
                    st["fam"][p["family"]] = (max(prev[0], hi_gap), max(prev[1], lo_gap))
                st["cum"] = cum[-1]
        out = [
            (column, fam, part, st["first"], st["cum"], gaps[0], gaps[1])
            for column, st in state.items()
            for fam, gaps in st["fam"].items()
        ]
        yield pd.DataFrame(out, columns=["column", "family", "part", "first_x", "count", "above", "below"])

    return run


KS_SCHEMA = (
    "column string, family string, loc double, scale double, statistic double, p_value double, "
    "n bigint, shape_a double, shape_b double"
)


def ks_statistics(df: DataFrame, params: DataFrame, columns=MEASURES, partitions: int | None = None) -> DataFrame:
    """Exact one-sample KS statistic and p-value of each column against each fitted family.

    ``params`` holds (column, family, n, shape_a, shape_b, loc, scale) rows;
    it is a handful of fitted parameters and is passed to the tasks whole.
    Returns column, family, loc, scale, statistic, p_value plus the shapes.
    """
    spark = df.sparkSession
    plist = [r.asDict() for r in params.collect()]
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = long_values(df, columns).groupBy("column", "x").agg(F.count(F.lit(1)).cast("double").alias("c"))
    ordered = distinct.repartitionByRange(partitions, "column", "x").sortWithinPartitions("column", "x")
    local = ordered.mapInPandas(
        _ks_partition(plist),
        "column string, family string, part int, first_x double, count double, above double, below double",
    )
    w = Window.partitionBy("column", "family").orderBy("first_x").rowsBetween(Window.unboundedPreceding, -1)
    shifted = local.withColumn("_offset", F.coalesce(F.sum("count").over(w), F.lit(0.0)))
    # From the collected rows, so that the parameters aren't computed again.
    names = ("column", "family", "n", "shape_a", "shape_b", "loc", "scale")
    p = spark.createDataFrame(
        [tuple(row[name] for name in names) for row in plist],
        "column string, family string, n bigint, shape_a double, shape_b double, loc double, scale double",
    )
    joined = shifted.join(F.broadcast(p), ["column", "family"])
    gap = F.greatest(
        F.col("_offset") / F.col("n") + F.col("above"),
        F.col("below") - F.col("_offset") / F.col("n"),
    )
    d = joined.groupBy("column", "family", "n", "shape_a", "shape_b", "loc", "scale").agg(F.max(gap).alias("statistic"))
    # One row per (column, family): the p-values are evaluated on these summary rows.
    out = [
        (r.column, r.family, r.loc, r.scale, r.statistic,
         None if r.statistic is None else float(kolmogorov_sf(int(r.n), float(r.statistic))),
         r.n, r.shape_a, r.shape_b)
        for r in d.collect()
    ]
    return spark.createDataFrame(out, KS_SCHEMA)


def ks_test(df: DataFrame, columns=MEASURES) -> DataFrame:
    """KS test of each column against its moment-fitted normal and exponential laws."""
    return ks_statistics(df, moment_params(df, columns), columns).select(
        "column", "family", "loc", "scale", "statistic", "p_value"
    )


def best_fit(df: DataFrame, columns=MEASURES, cells: int = 20000) -> DataFrame:
    """Per column, the fitted family with the highest KS p-value (first family wins ties).

    A column whose p-values are all zero gets no family (NULL).
    """
    fits = fit_distributions(df, columns, cells).checkpoint()
    tested = ks_statistics(df, fits, columns)
    order = F.create_map(*[x for i, f in enumerate(FAMILIES) for x in (F.lit(f), F.lit(i))])
    ranked = tested.withColumn("_rank", F.struct(F.col("p_value"), -order[F.col("family")]))
    best = ranked.where(F.col("p_value") > 0).groupBy("column").agg(F.max_by(F.struct(*tested.columns), "_rank").alias("b"))
    cols = long_values(df, columns).select("column").distinct()
    return cols.join(best, "column", "left").select(
        "column",
        F.col("b.family").alias("family"),
        F.col("b.p_value").alias("p_value"),
        F.col("b.statistic").alias("statistic"),
        F.col("b.shape_a").alias("shape_a"),
        F.col("b.shape_b").alias("shape_b"),
        F.col("b.loc").alias("loc"),
        F.col("b.scale").alias("scale"),
    )


def _interval_rows(level: float):
    tail = (1.0 - level) / 2.0

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in pdf.itertuples(index=False):
            if not isinstance(r.family, str):
                out.append((r.column, None, level, None, None))
                continue
            lo = family_ppf(r.family, tail, r.shape_a, r.shape_b, r.loc, r.scale)
            hi = family_ppf(r.family, 1.0 - tail, r.shape_a, r.shape_b, r.loc, r.scale)
            out.append((r.column, r.family, level, lo, hi))
        return pd.DataFrame(out, columns=["column", "family", "level", "lower", "upper"])

    return run


def fitted_interval(df: DataFrame, columns=MEASURES, level: float = 0.95) -> DataFrame:
    """Central ``level`` range of values under each column's best-fitting family."""
    best = best_fit(df, columns)
    return best.groupBy("column").applyInPandas(
        _interval_rows(level), "column string, family string, level double, lower double, upper double"
    )
