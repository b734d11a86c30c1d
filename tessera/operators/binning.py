"""Equal-frequency bin edges and right-closed window assignment.

Edges are fitted from one numeric column. The exact fit never sorts the raw rows: it counts rows
per distinct value (partial aggregation, so the shuffle is bounded by the number of distinct
values, not rows), takes a distributed running total over those counts, and reads back only the
few values at the positions the quantiles need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import running_total

# Plotting positions of the quantile definition: h = n*p + ALPHA + p*(1 - ALPHA - BETA), with
# ALPHA = BETA = 0.4, the defaults of the classic "mquantiles" estimator.
QUANTILE_ALPHA = (2, 5)  # 0.4 as a fraction
APPROX_ACCURACY = 10_000  # rank error at most n / 10,000


def _check_edges(edges: list[float]) -> list[float]:
    for a, b in zip(edges, edges[1:]):
        if not a < b:
            raise ValueError(f"repeated or decreasing bin edges {a} and {b}: reduce the number of bins")
    return edges


def quantile_positions(n: int, bins: int) -> list[tuple[int, int, int]]:
    """For each inner edge i = 1 .. bins - 1: (lo, numerator, denominator) of its sorted position.

    The 1-based position is h = n*p + 0.4 + 0.2*p with p = i / bins, kept as an exact fraction
    h = (i*(5n + 1) + 2*bins) / (5*bins) and clamped to [1, n]; the edge interpolates linearly
    between the values at positions lo and lo + 1 with weight numerator / denominator.
    """
    den = 5 * bins
    out = []
    for i in range(1, bins):
        num = i * (5 * n + 1) + 2 * bins
        lo, rem = divmod(num, den)
        if lo < 1:
            lo, rem = 1, 0
        if lo >= n:
            lo, rem = n, 0
        out.append((lo, rem, den))
    return out


def fit_quantile_edges(values: DataFrame, column: str, bins: int) -> list[float]:
    """Exact equal-frequency edges of the non-NULL values of ``column``: min, inner quantiles, max.

    Raises when there is no value or when two edges coincide.
    """
    counts = (values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("_n")))
    cum = running_total(counts, ["v"], "_n", "_cum")
    n = counts.agg(F.sum("_n")).collect()[0][0]
    if not n:
        raise ValueError(f"no values of {column} to fit bin edges on")
    positions = quantile_positions(n, bins)
    wanted = sorted({1, n} | {lo for lo, _, _ in positions} | {lo + 1 for lo, rem, _ in positions if rem})
    hit = F.lit(False)
    for k in wanted:
        hit = hit | ((F.col("_cum") - F.col("_n") < k) & (F.lit(k) <= F.col("_cum")))
    ranges = [(r["_cum"] - r["_n"] + 1, r["_cum"], r["v"]) for r in cum.where(hit).collect()]

    def at(k: int) -> float:
        return next(v for first, last, v in ranges if first <= k <= last)

    edges = [at(1)]
    for lo, rem, den in positions:
        x_lo = at(lo)
        edges.append(x_lo + (rem / den) * (at(lo + 1) - x_lo) if rem else x_lo)
    edges.append(at(n))
    return _check_edges(edges)


def fit_approx_quantile_edges(values: DataFrame, column: str, bins: int,
                              accuracy: int = APPROX_ACCURACY) -> list[float]:
    """Edges from a mergeable quantile sketch: exact min and max, inner edges within rank error
    ``n / accuracy``. One aggregation; the sketch size does not grow with the rows."""
    c = F.col(column).cast("double")
    probs = [i / bins for i in range(1, bins)]
    aggs = [F.min(c).alias("lo"), F.max(c).alias("hi")]
    if probs:
        aggs.append(F.percentile_approx(c, probs, accuracy).alias("q"))
    row = values.agg(*aggs).collect()[0]
    if row["lo"] is None:
        raise ValueError(f"no values of {column} to fit bin edges on")
    return _check_edges([row["lo"], *(row["q"] if probs else []), row["hi"]])


def window_of(x: Column, edges: Sequence[float]) -> Column:
    """Right-closed bin number: i when e_i < x <= e_(i+1); NULL when x is NULL, <= e_0 or > e_B.

    Values at the lowest edge fall outside every bin on purpose (they share the missing window).
    """
    arr = F.array(*[F.lit(float(e)) for e in edges])
    inside = (x > F.lit(float(edges[0]))) & (x <= F.lit(float(edges[-1])))
    return F.when(inside, F.size(F.filter(arr, lambda e: e < x)) - 1).cast("int")


def in_windows(window: Column, listed: Sequence[int], missing_listed: bool) -> Column:
    """True when ``window`` is one of ``listed``, or NULL while the missing window is listed."""
    member = window.isin([int(w) for w in listed]) if listed else F.lit(False)
    return F.when(window.isNull(), F.lit(bool(missing_listed))).otherwise(member)


def window_predicate(x: Column, edges: Sequence[float], listed: Sequence[int], missing_listed: bool) -> Column:
    """The same rows as ``in_windows(window_of(x, edges), ...)``, as plain range tests on ``x``.

    Contiguous listed windows merge into one ``lo < x <= hi`` range, so the predicate can be pushed
    to the file scan and skip row groups by their min/max statistics.
    """
    n = len(edges) - 1
    wanted = sorted({int(w) for w in listed if 0 <= int(w) < n})
    ranges: list[tuple[int, int]] = []
    for w in wanted:
        if ranges and ranges[-1][1] == w - 1:
            ranges[-1] = (ranges[-1][0], w)
        else:
            ranges.append((w, w))
    pred = F.lit(False)
    for a, b in ranges:
        pred = pred | ((x > F.lit(float(edges[a]))) & (x <= F.lit(float(edges[b + 1]))))
    if missing_listed:
        pred = pred | x.isNull() | (x <= F.lit(float(edges[0]))) | (x > F.lit(float(edges[-1])))
    return pred
