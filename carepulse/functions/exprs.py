"""Column expressions shared by the operators.

Everything here builds JVM-side expressions (no Python UDFs), so it stays inside
whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def norm(c: Column | str) -> Column:
    """Trimmed, lower-cased text (raw categories come in mixed case and padding)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def lit_ts(ts: str) -> Column:
    """A TIMESTAMP literal in the session zone."""
    return F.to_timestamp(F.lit(ts))


def minus_days(ts: str, days: int) -> Column:
    return lit_ts(ts) - F.make_interval(days=F.lit(days))


def code_map(c: Column, mapping: dict[str, int]) -> Column:
    """Map normalised text to an integer code; anything unlisted becomes NULL."""
    pairs: list[Column] = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), norm(c)).cast("int")


def points_int(rules: Iterable[tuple[Column, int]]) -> Column:
    """Scorecard: integer sum of the points of the true conditions.

    Points are integers (tenths or hundredths) so thresholds compare exactly
    (three rules of 0.2 sum to exactly 0.6); a NULL condition adds nothing.
    """
    total = F.lit(0)
    for cond, pts in rules:
        total = total + F.when(cond, F.lit(pts)).otherwise(F.lit(0))
    return total


def band3(score: Column, high: float = 0.7, medium: float = 0.4, strict: bool = False) -> Column:
    """Three risk bands.  ``strict`` uses ``>`` instead of ``>=`` at the edges."""
    if strict:
        return (
            F.when(score > high, "High").when(score > medium, "Medium")
            .when(score.isNotNull(), "Low")
        )
    return (
        F.when(score >= high, "High").when(score >= medium, "Medium")
        .when(score.isNotNull(), "Low")
    )


def confidence(score: Column, band: Column) -> Column:
    """Confidence of a banded score: High p, Medium 1-|0.55-p|, Low 1-p."""
    return (
        F.when(band == "High", score)
        .when(band == "Medium", F.lit(1.0) - F.abs(F.lit(0.55) - score))
        .when(band == "Low", F.lit(1.0) - score)
    )


def bmi(weight: Column, height_cm: Column) -> Column:
    """kg / m^2, NULL unless both are positive."""
    return F.when(
        (weight > 0) & (height_cm > 0), weight / F.pow(height_cm / F.lit(100.0), F.lit(2.0))
    )


def bmi_class(b: Column) -> Column:
    """Classes 0-3 on right-closed edges (0,18.5], (18.5,25], (25,30], above 30."""
    return (
        F.when(b.isNull(), F.lit(None).cast("int"))
        .when(b <= 18.5, 0).when(b <= 25, 1).when(b <= 30, 2).otherwise(3)
        .cast("int")
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Floor of elapsed seconds over a day (23:00 -> 01:00 is 0 days)."""
    return F.floor(
        (F.unix_micros(end) - F.unix_micros(start)) / F.lit(DAY_SECONDS * 1_000_000)
    ).cast("double")


def fractional_days_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(
        DAY_SECONDS * 1_000_000.0
    )


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson r as an aggregate that never divides by zero.

    Taken only when both inputs vary (``min < max``), which also avoids the
    rounding residue that merged partial aggregates leave on constant series;
    0 otherwise.  Only pairs where both sides are non-null count.
    """
    xp = F.when(y.isNotNull(), x)
    yp = F.when(x.isNotNull(), y)
    varies = (F.min(xp) < F.max(xp)) & (F.min(yp) < F.max(yp))
    r = F.try_divide(F.regr_sxy(yp, xp), F.sqrt(F.regr_sxx(yp, xp) * F.regr_syy(yp, xp)))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when(varies, F.coalesce(r, F.lit(0.0))).otherwise(F.lit(0.0))


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function.

    Spark SQL has no ``erf``; this is the Abramowitz-Stegun 7.1.26 rational
    approximation of erf (absolute error below 1.5e-7).
    """
    x = F.abs(z) / F.lit(2.0 ** 0.5)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * x)
    poly = t * (
        F.lit(0.254829592)
        + t * (F.lit(-0.284496736)
               + t * (F.lit(1.421413741) + t * (F.lit(-1.453152027) + t * F.lit(1.061405429))))
    )
    erf = F.lit(1.0) - poly * F.exp(-x * x)
    return F.when(z >= 0, F.lit(0.5) * (F.lit(1.0) + erf)).otherwise(F.lit(0.5) * (F.lit(1.0) - erf))


def ks_pvalue(d: Column, n: Column, m: Column, terms: int = 12) -> Column:
    """Asymptotic two-sample Kolmogorov p-value, clipped to [0, 1].

    p = 2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 L^2), L = d*sqrt(n m/(n+m)).
    The alternating series converges slowly for small L, so below L = 1 the
    same function is evaluated through its theta-function form
    1 - sqrt(2 pi)/L * sum_{k>=1} exp(-(2k-1)^2 pi^2 / (8 L^2)).
    """
    import math

    big_l = d.cast("double") * F.sqrt(n.cast("double") * m / (n + m))
    series = F.lit(0.0)
    for k in range(1, terms + 1):
        sign = 1.0 if k % 2 == 1 else -1.0
        series = series + F.lit(sign) * F.exp(F.lit(-2.0 * k * k) * big_l * big_l)
    theta = F.lit(0.0)
    for k in range(1, 12):
        theta = theta + F.exp(F.lit(-((2 * k - 1) ** 2) * math.pi ** 2 / 8.0) / (big_l * big_l))
    small = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / big_l * theta
    p = F.when(big_l < 1.0, small).otherwise(F.lit(2.0) * series)
    return F.when(big_l <= 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)))
