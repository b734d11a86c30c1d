"""Key joins. Which side is broadcast is left to the optimiser, which knows the sizes at run time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def combine_blocks(blocks: Sequence[DataFrame], key: str | Sequence[str]) -> DataFrame:
    """Put feature blocks side by side, aligned on the key (full outer). Repeated names are an error."""
    keys = [key] if isinstance(key, str) else list(key)
    seen: set[str] = set()
    for b in blocks:
        dup = (set(b.columns) - set(keys)) & seen
        if dup:
            raise ValueError(f"columns appear in more than one block: {sorted(dup)}")
        seen |= set(b.columns) - set(keys)
    out = blocks[0]
    for b in blocks[1:]:
        out = out.join(b, keys, "full")
    return out


def semi_join_keys(df: DataFrame, keys: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose key occurs in ``keys``."""
    return df.join(keys, key, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose key does not occur in ``keys``."""
    return df.join(keys, key, "left_anti")


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Key values holding more than ``share`` of the rows (at most 1 / share of them).

    One grouped count (combined map-side, so a hot key costs nothing extra to count) plus a
    filter; only the few qualifying keys reach the driver.
    """
    total = df.count()
    threshold = max(1, int(total * share))
    rows = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > threshold).limit(int(1 / share) + 1).collect())
    return [r[key] for r in rows]


def skew_aware_lookup(fact: DataFrame, dim: DataFrame, key: str, how: str = "left", hot_share: float = 0.01) -> DataFrame:
    """Join a fact table to a keyed dimension when a few keys may hold much of the fact table.

    The fact rows of hot keys (each above ``hot_share`` of the rows, so at most 1 / hot_share keys) are
    joined to just those keys' dimension rows, broadcast; all other rows take the ordinary join, where
    no key is hot any more. The two parts are stacked back together.
    """
    hot = hot_keys(fact, key, hot_share)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_part = fact.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def union_rows(tables: dict[str, DataFrame], tag: str = "split") -> DataFrame:
    """Stack tables by column name, tagging each row with its table's name; columns a table lacks
    are NULL there and duplicates are kept."""
    out = None
    for name, df in tables.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
