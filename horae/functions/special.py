"""Special functions evaluated on aggregated rows (never on raw data).

Spark SQL has no error function, Student t quantile or incomplete gamma and
beta functions, and SciPy is not a dependency. These NumPy helpers are used
inside pandas UDFs over a handful of summary rows, or over distinct values
in vectorized Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np

# erfc and its slope's size at 0, 1/1024, ..., 6. Beyond 6, erfc is under 3e-17.
ERFC_STEPS, ERFC_END = 1024, 6
ERFC_AT = np.arange(ERFC_STEPS * ERFC_END + 1) / ERFC_STEPS
ERFC_VALUES = np.array([math.erfc(x) for x in ERFC_AT])
ERFC_SLOPES = 2.0 / math.sqrt(math.pi) * np.exp(-ERFC_AT * ERFC_AT)


def _erfc(z):
    """Element-wise complementary error function, to an absolute error under 1e-15.

    Taylor's series to the fourth power around the nearest point of the table.
    """
    z = np.asarray(z, dtype=float)
    size = np.minimum(np.abs(z), ERFC_END)
    near = np.rint(np.nan_to_num(size) * ERFC_STEPS).astype(np.int64)
    x = ERFC_AT[near]
    h, square = size - x, 2.0 * x * x
    out = ERFC_VALUES[near] - ERFC_SLOPES[near] * h * (1.0 - h * (x - h * ((square - 1.0) / 3.0 - h * x * (square - 3.0) / 6.0)))
    return np.where(z < 0, 2.0 - out, out)


def norm_cdf(z):
    z = np.asarray(z, dtype=float)
    return 0.5 * _erfc(-z / math.sqrt(2.0))


def norm_pdf(z):
    z = np.asarray(z, dtype=float)
    return np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)


def norm_ppf(p: float) -> float:
    """Standard normal quantile: rational start refined by Halley steps."""
    if not 0.0 < p < 1.0:
        if p == 0.0:
            return -math.inf
        if p == 1.0:
            return math.inf
        return math.nan
    # Start from a logistic-type approximation, then polish on the exact CDF.
    q = p if p < 0.5 else 1.0 - p
    t = math.sqrt(-2.0 * math.log(q))
    x = t - (2.515517 + 0.802853 * t + 0.010328 * t * t) / (1.0 + 1.432788 * t + 0.189269 * t * t + 0.001308 * t ** 3)
    x = -x if p < 0.5 else x
    for _ in range(6):
        err = 0.5 * math.erfc(-x / math.sqrt(2.0)) - p
        pdf = math.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)
        if pdf == 0.0:
            break
        step = err / pdf
        x -= step / (1.0 + 0.5 * x * step)
        if abs(step) < 1e-15 * max(1.0, abs(x)):
            break
    return x


def _beta_series(a, b, x):
    """1 + sum of (a+b)...(a+b+n) / ((a+1)...(a+1+n)) x^(n+1): all terms are positive."""
    term, total, n = np.ones_like(x), np.ones_like(x), 0
    while np.any(term > total * 1e-17):
        term = term * x * ((a + b + n) / (a + 1.0 + n))
        total, n = total + term, n + 1
    return total


def _beta_terms(a, b, x):
    """About how many terms the series above needs: it falls once n exceeds the first part."""
    return np.maximum(x * (a + b) - a - 1.0, 0.0) / (1.0 - x) + 40.0 / (1.0 - x)


def betainc(a: float, b: float, x):
    """Regularized incomplete beta I_x(a, b), vectorized in x.

    I_x(a, b) = x^a (1 - x)^b / (a B(a, b)) times the series above. As it equals
    1 - I_(1-x)(b, a), the side that needs fewer terms is taken. A series too large
    for a double means that x lies far above the mean, where the integral is 1.
    """
    x = np.clip(np.asarray(x, dtype=float), 0.0, 1.0)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    out, inner = np.where(x >= 1.0, 1.0, 0.0), (x > 0.0) & (x < 1.0)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        flip = inner & (_beta_terms(b, a, 1.0 - x) < _beta_terms(a, b, x))
        for own, p, q, y in ((inner & ~flip, a, b, x), (flip, b, a, 1.0 - x)):
            y = y[own]
            series = _beta_series(p, q, y)
            part = np.exp(p * np.log(y) + q * np.log1p(-y) - log_beta) / p * series
            part = np.where(np.isfinite(series), np.minimum(part, 1.0), 1.0)
            out[own] = 1.0 - part if own is flip else part
    return out


def gammainc(a: float, x):
    """Regularized lower incomplete gamma P(a, x), vectorized in x.

    Up to the mean, by the series of positive terms x^n / ((a+1)...(a+n)); beyond
    it, 1 - Q(a, x) by Legendre's continued fraction, from its far end backwards.
    """
    x = np.maximum(np.asarray(x, dtype=float), 0.0)
    out, log_gamma = np.zeros_like(x), math.lgamma(a)
    low, high = (x > 0) & (x <= a + 1.0), x > a + 1.0
    y = x[low]
    term, total, n = np.ones_like(y), np.ones_like(y), 1
    while np.any(term > total * 1e-17):
        term = term * y / (a + n)
        total, n = total + term, n + 1
    out[low] = total * np.exp(a * np.log(y) - y - log_gamma) / a
    y = x[high]
    tail = np.zeros_like(y)
    for k in range(200 + int(20 * math.sqrt(a)), 0, -1):
        tail = k * (k - a) / (y + (2 * k + 1 - a) - tail)
    out[high] = 1.0 - np.exp(a * np.log(y) - y - log_gamma) / (y + 1.0 - a - tail)
    return out


def t_cdf(t: float, nu: float) -> float:
    inner = float(betainc(0.5, nu / 2.0, np.array([t * t / (nu + t * t)]))[0])
    return 0.5 * (1.0 + math.copysign(inner, t))


# From here on the expansion in powers of 1 / nu is exact to a double's precision.
LARGE_NU = 1_000


def t_ppf(p: float, nu: float) -> float:
    """Student t quantile: the normal one expanded in 1 / nu, polished on the exact CDF for small nu."""
    if nu is None or nu <= 0 or not 0.0 < p < 1.0:
        return math.nan
    if p == 0.5:
        return 0.0
    z = norm_ppf(p)
    s = z * z
    x = z * (
        1.0
        + (s + 1.0) / (4.0 * nu)
        + ((5.0 * s + 16.0) * s + 3.0) / (96.0 * nu ** 2)
        + (((3.0 * s + 19.0) * s + 17.0) * s - 15.0) / (384.0 * nu ** 3)
        + ((((79.0 * s + 776.0) * s + 1482.0) * s - 1920.0) * s - 945.0) / (92160.0 * nu ** 4)
    )
    if nu >= LARGE_NU:
        return x
    logc = math.lgamma((nu + 1) / 2.0) - math.lgamma(nu / 2.0) - 0.5 * math.log(nu * math.pi)
    last = math.inf
    for _ in range(50):
        pdf = math.exp(logc - (nu + 1) / 2.0 * math.log1p(x * x / nu))
        step = (t_cdf(x, nu) - p) / pdf
        # Below this size steps are rounding errors, which no longer shrink.
        if abs(step) < 1e-9 * max(1.0, abs(x)) and abs(step) >= last:
            break
        x, last = x - step, abs(step)
        if last == 0.0:
            break
    return x


def digamma(x: float) -> float:
    result = 0.0
    while x < 6.0:
        result -= 1.0 / x
        x += 1.0
    f = 1.0 / (x * x)
    return result + math.log(x) - 0.5 / x - f * (1.0 / 12 - f * (1.0 / 120 - f * (1.0 / 252 - f * (1.0 / 240 - f / 132))))


def trigamma(x: float) -> float:
    result = 0.0
    while x < 6.0:
        result += 1.0 / (x * x)
        x += 1.0
    f = 1.0 / (x * x)
    return result + 1.0 / x + f / 2.0 + f / x * (1.0 / 6 - f * (1.0 / 30 - f * (1.0 / 42 - f / 30)))


# Sample sizes up to this one get the exact Kolmogorov-Smirnov distribution.
EXACT_KS_SIZE = 1000


def kolmogorov_sf(n: int, d: float) -> float:
    """P(D_n >= d) for the two-sided one-sample Kolmogorov-Smirnov statistic.

    Exact up to ``EXACT_KS_SIZE`` values. Beyond that the Kolmogorov series at
    the finite-n corrected argument of Vrbik (2018), sqrt(n) d + 1/(6 sqrt(n)) +
    (sqrt(n) d - 1)/(4n), which stays within 2e-5 of the exact value from
    n = 1,000 on and improves with n.
    """
    if n <= 0 or d is None or math.isnan(d):
        return math.nan
    if d <= 0:
        return 1.0
    if d >= 1:
        return 0.0
    if n <= EXACT_KS_SIZE:
        return exact_kolmogorov_sf(n, d)
    rn = math.sqrt(n)
    return _asymptotic_sf(rn * d + 1.0 / (6.0 * rn) + (rn * d - 1.0) / (4.0 * n))


def _asymptotic_sf(lam: float) -> float:
    if lam < 0.2:
        return 1.0
    total = 0.0
    for j in range(1, 101):
        term = (-1) ** (j - 1) * math.exp(-2.0 * j * j * lam * lam)
        total += term
        if abs(term) < 1e-18:
            break
    return max(0.0, min(1.0, 2.0 * total))


def exact_kolmogorov_sf(n: int, d: float) -> float:
    """P(D_n >= d), by following how many of n uniform values lie below a moving point.

    That number is a Poisson process of rate n, given that it ends at n. The
    statistic stays below d if the number stays between n (t - d) and n (t + d) at
    every t. These bounds pass a whole number only at the times i/n - d and i/n + d;
    between two such times the allowed numbers don't change, and the number never
    falls, so it is enough to look at both ends.
    """
    whole = np.arange(n + 1) / n
    times = np.concatenate([[0.0, 1.0], whole - d, whole + d])
    times = np.unique(times[(times >= 0.0) & (times <= 1.0)])
    steps = np.arange(40)
    log_factorials = np.array([math.lgamma(k + 1.0) for k in steps])
    chance = np.zeros(n + 1)
    chance[0] = 1.0
    for start, end in zip(times[:-1], times[1:]):
        middle, rate = (start + end) / 2.0, n * (end - start)
        low, high = max(0, math.ceil(n * (middle - d))), min(n, math.floor(n * (middle + d)))
        if low > high:
            return 1.0
        growth = np.exp(steps * math.log(rate) - rate - log_factorials)
        moved = np.convolve(chance[low:high + 1], growth)[:high + 1 - low]
        chance[:] = 0.0
        chance[low:high + 1] = moved
    ends_at_n = math.exp(n * math.log(n) - n - math.lgamma(n + 1.0))
    return min(1.0, max(0.0, 1.0 - chance[n] / ends_at_n))
