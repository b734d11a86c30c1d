"""Reproducible stratified splits and folds, and the Matthews correlation metric.

Rows are ordered within each class by a multiplicative hash of the key and a seed, computed in
exact decimal arithmetic so that it never wraps around 64 bits and any engine can reproduce it.
Numbering within a class uses the distributed numbering of :mod:`tessera.operators.ordering`
(classes are few and large), and class sizes are a grouped count of a handful of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import global_row_number, running_total
from tessera.session import cut_lineage

HASH_MULTIPLIER = 2654435761  # Knuth's multiplicative hashing constant
HASH_MODULUS = 2 ** 32


def split_hash(key: Column, seed: int = 0) -> Column:
    """(key * 2654435761 + seed) mod 2^32, exact for any 64-bit key."""
    exact = key.cast("decimal(20,0)") * F.lit(HASH_MULTIPLIER).cast("decimal(10,0)") + F.lit(int(seed)).cast("decimal(20,0)")
    return F.pmod(exact, F.lit(HASH_MODULUS).cast("decimal(11,0)")).cast("bigint")


def class_order(df: DataFrame, key: str, label: str, seed: int = 0, out: str = "_rank") -> DataFrame:
    """``key, label, _h, out``: each row's hash and 1-based position within its class, in (hash, key) order."""
    hashed = df.select(key, label, split_hash(F.col(key), seed).alias("_h"))
    return global_row_number(hashed, ["_h", key], out=out, partition_by=[label])


def class_sizes(df: DataFrame, label: str) -> dict:
    """Rows per class (one small grouped count)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(df: DataFrame, key: str, label: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Add ``is_validation``: per class, the first floor(fraction * n) rows in hash order.

    The fraction is taken as the exact decimal it is written as, so floor(0.29 * 100) is 29. Only
    keys and labels are sorted, to find each class's last validation row; wide rows stay where they are.
    """
    exact = Fraction(str(fraction))
    quota = {c: math.floor(exact * n) for c, n in class_sizes(df, label).items()}
    last = F.lit(False)
    for c, q in quota.items():
        last = last | (F.col(label).eqNullSafe(F.lit(c)) & (F.col("_rank") == q))
    chosen = F.lit(False)
    for r in class_order(df, key, label, seed).where(last).collect():
        h, k = split_hash(F.col(key), seed), F.lit(r[key])
        chosen = chosen | (F.col(label).eqNullSafe(F.lit(r[label])) & ((h < r["_h"]) | ((h == r["_h"]) & (F.col(key) <= k))))
    return df.withColumn("is_validation", chosen)


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 2, seed: int = 0) -> DataFrame:
    """Add ``fold``: within each class, the j-th row in hash order (0-based) goes to fold j mod k.

    ``key`` names each row. Only keys and labels are sorted; the folds are joined back.
    """
    ranked = class_order(df, key, label, seed)
    return df.join(ranked.select(key, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int").alias("fold")), key)


def mcc_from_counts(tp: float, tn: float, fp: float, fn: float) -> float:
    """Matthews correlation from confusion counts; 0 when the denominator is 0."""
    tp, tn, fp, fn = float(tp), float(tn), float(fp), float(fn)
    den = math.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return (tp * tn - fp * fn) / den if den else 0.0


def confusion(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each group of ``by``: tp, tn, fp, fn and mcc of 0/1 predictions against 0/1 labels.

    The counts are one aggregation; mcc is computed from them in double precision (the product of
    four counts overflows 64 bits on large tables).
    """
    y, p = F.col(label), F.col(prediction)
    counts = df.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
    )
    return counts.select(*by, "tp", "tn", "fp", "fn", _mcc().alias("mcc"))


def _mcc() -> Column:
    """Matthews correlation from the columns ``tp``, ``tn``, ``fp`` and ``fn``."""
    d = {c: F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn")}
    den = F.sqrt((d["tp"] + d["fp"]) * (d["tp"] + d["fn"]) * (d["tn"] + d["fp"]) * (d["tn"] + d["fn"]))
    return F.when(den == 0, F.lit(0.0)).otherwise((d["tp"] * d["tn"] - d["fp"] * d["fn"]) / den)


def cutoff_curve(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score, taken as cut-off: the confusion counts of flagging every row at or above it.

    ``cutoff, tp, fp, tn, fn, mcc, is_best``; the best row has the highest mcc, ties going to the
    higher cut-off. Rows are counted per score first, so only distinct scores are sorted.
    """
    counts = scored.groupBy(F.col(score).alias("cutoff")).agg(
        F.count_if(F.col(label) == 1).alias("_failed"), F.count_if(F.col(label) == 0).alias("_passed"))
    falling = [F.col("cutoff").desc()]
    flagged = running_total(running_total(counts, falling, "_failed", "tp"), falling, "_passed", "fp")
    totals = scored.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    curve = cut_lineage(flagged.select("cutoff", "tp", "fp", (totals["n"] - F.col("fp")).alias("tn"),
                                       (totals["p"] - F.col("tp")).alias("fn")).withColumn("mcc", _mcc()))
    best = curve.agg(F.max(F.struct("mcc", "cutoff"))["cutoff"]).scalar()
    return curve.withColumn("is_best", F.col("cutoff") == best)
