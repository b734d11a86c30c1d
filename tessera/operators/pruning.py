"""Column pruning that depends on the data: constant columns and listed-name selection.

Each fit is an aggregation over the cells of all columns (partial aggregation on every executor),
returning a short list of names to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _varying(df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> list[Row]:
    """``group`` and ``column`` of each of ``columns`` that takes more than one value, NULL counting as one.

    Cells are stacked and counted by column, so the aggregates are few however many columns there are.
    """
    kinds: dict[T.DataType, list[str]] = {}
    for field in df.select(*columns).schema:
        kinds.setdefault(field.dataType, []).append(field.name)
    found = []
    for kind, names in kinds.items():
        cells = df.select(*group, F.posexplode(F.array(*names)).alias("_at", "_x"))
        if isinstance(kind, T.NumericType):
            n, present = F.count("*"), F.count("_x")
            several = cells.groupBy(*group, "_at").agg(
                ((present > 0) & ((present < n) | (F.min("_x") != F.max("_x")))).alias("_several"))
        else:  # Spark would sort all cells to find extremes of text.
            several = cells.distinct().groupBy(*group, "_at").agg((F.count("*") > 1).alias("_several"))
        column = F.element_at(F.lit(names), F.col("_at") + 1)
        found += several.where("_several").select(*group, column.alias("column")).collect()
    return found


def fit_constant_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Names among ``columns`` that take exactly one value over ``df``, NULL counting as a value.

    A column holding x and NULL is not constant.
    """
    varying = {r["column"] for r in _varying(df, columns)} if columns else set()
    return [c for c in columns if c not in varying]


def fit_constant_columns_by(df: DataFrame, group: str, columns: Sequence[str]) -> dict:
    """Per value of ``group``: the constant columns within that group's rows.

    Only bounded metadata reaches the driver. Partial aggregation makes a hot group cheap.
    """
    varying: dict = {r[0]: set() for r in df.select(group).distinct().collect()}
    for r in _varying(df, columns, [group]):
        varying[r[group]].add(r["column"])
    return {g: [c for c in columns if c not in found] for g, found in varying.items()}


def exclude_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All columns but the listed ones; unknown names are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def select_listed_columns(df: DataFrame, names: Sequence[str], always: Sequence[str] = ()) -> DataFrame:
    """Columns whose names are listed, in the table's own order, plus ``always`` (key, label)."""
    wanted = set(names) | set(always)
    return df.select(*[c for c in df.columns if c in wanted])


def align_columns(test: DataFrame, train: DataFrame) -> DataFrame:
    """Restrict ``test`` to the columns of ``train`` that it has, in train order."""
    return test.select(*[c for c in train.columns if c in test.columns])


def rename_columns(df: DataFrame, prefix: str = "", suffix: str = "", keep: Sequence[str] = ()) -> DataFrame:
    """Add a prefix and/or suffix to every column name except those in ``keep`` (keys, labels)."""
    return df.withColumnsRenamed({c: f"{prefix}{c}{suffix}" for c in df.columns if c not in set(keep)})
