"""Encoders: integer codes for text and numbers, column-name codes, one-hot and target encoding.

Each encoder is a fit (one aggregation that yields a small lookup) plus a lazy transform.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import global_row_number, rank_codes

NAN_NAME = "NaN"
MISSING_LEVEL = "missing"


def label_encode(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Replace each column by its value's 0-based position among the column's sorted distinct values.

    Text sorts by code point, numbers numerically. Codes are dense. NULL stays NULL. Each code
    table is numbered with a distributed sort and joined back.
    """
    out = df
    for c in columns:
        codes = rank_codes(df, c, "_code")
        out = out.join(codes, c, "left").withColumn(c + suffix, F.col("_code")).drop("_code")
    return out


def column_codes(names: Sequence[str]) -> dict[str, int]:
    """Code of each column name: its 0-based position among the names plus ``'NaN'``, by code point.

    ``'NaN'`` stands for "no column"; for names starting with an upper-case letter it sorts last.
    """
    ordered = sorted({*names, NAN_NAME})
    return {n: i for i, n in enumerate(ordered)}


def codes_in_header_order(names: Sequence[str]) -> tuple[list[int], int]:
    """The codes of ``names`` in their own order, and the code of ``'NaN'``."""
    codes = column_codes(names)
    return [codes[n] for n in names], codes[NAN_NAME]


def level_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values over all ``columns``, numbered from 1 in code-point order.

    ``(level, level_number)``; the union of values is exploded once and numbered by a distributed sort.
    """
    values = df.select(F.explode(F.array_compact(F.array(*[F.col(c).cast("string") for c in columns]))).alias("level"))
    distinct = values.distinct()
    return global_row_number(distinct, ["level"], out="level_number").select(
        "level", F.col("level_number").cast("int").alias("level_number"))


def _unpivot(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return df.select(*key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns
    ])).alias("_cell")).select(*key, "_cell.column", "_cell.level")


def joint_vocabulary(df: DataFrame, columns: Sequence[str], fill_missing: bool = False,
                     group: Sequence[str] = ()) -> DataFrame:
    """Per (group, column): sorted distinct values over all rows given (train and test together).

    Returns ``(group..., column, level, code)`` with 0-based codes. With ``fill_missing`` NULL
    becomes the level ``'missing'`` and gets a code like any other value.
    """
    long = _unpivot(df, list(group), columns)
    if fill_missing:
        long = long.withColumn("level", F.coalesce("level", F.lit(MISSING_LEVEL)))
    distinct = long.where(F.col("level").isNotNull()).distinct()
    keyed = distinct.withColumn("_of", _group_key(group, F.col("column")))
    numbered = global_row_number(keyed, ["level"], out="_place", partition_by=["_of"])
    return numbered.select(*distinct.columns, (F.col("_place") - 1).cast("int").alias("code"))


_SEP = "\u0000"
_NULL_GROUP = "\u0001"


def _group_key(group: Sequence[str], level: Column) -> Column:
    """A text key of (group values, level) in which a NULL group value is a value of its own."""
    parts = [F.coalesce(F.col(g).cast("string"), F.lit(_NULL_GROUP)) for g in group]
    return F.concat_ws(_SEP, *parts, level) if parts else level


def _look_up_cells(df: DataFrame, columns: Sequence[str], key: Sequence[str], table: DataFrame, value: str,
                   fill_missing: bool = False, group: Sequence[str] = ()) -> DataFrame:
    """``df`` with a column ``_<column>`` for each of ``columns``: its cell's value in ``table``.

    All cells meet the table in one join in long form, ``(key, column, level)``, whatever the number of
    columns and levels; adaptive execution broadcasts a small table and splits hot levels of a large
    one. ``key`` names each row of ``df``.
    """
    own = [c for c in group if c not in key]
    cells = _unpivot(df, [*key, *own], columns)
    cells = cells.withColumn("level", F.coalesce("level", F.lit(MISSING_LEVEL))) if fill_missing else cells.where("level IS NOT NULL")
    cell = _group_key(["column", *group], F.col("level"))
    found = cells.select(*key, "column", cell.alias("_cell")).join(
        table.select(cell.alias("_cell"), F.col(value).alias("_value")), "_cell")
    wide = found.groupBy(*key).pivot("column", list(columns)).agg(F.first("_value"))
    return df.join(wide.select(*key, *[F.col(c).alias(f"_{c}") for c in columns]), list(key), "left")


def apply_codes(df: DataFrame, vocab: DataFrame, columns: Sequence[str], key: Sequence[str],
                fill_missing: bool = False, group: Sequence[str] = ()) -> DataFrame:
    """Replace each text column by its code from ``vocab`` (see :func:`joint_vocabulary`).

    ``key`` names each row. Values absent from the vocabulary get NULL.
    """
    found = _look_up_cells(df, columns, key, vocab, "code", fill_missing, group)
    return found.select(*[F.col(f"_{c}").cast("int").alias(c) if c in columns else F.col(c) for c in df.columns])


def one_hot_encode(df: DataFrame, vocab: DataFrame, columns: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Replace each text column by a sparse vector with a 1 at the code of its level.

    ``vocab`` is a :func:`joint_vocabulary` in which ``'missing'`` is a level, so it tells what each place of a
    vector stands for. The last place is for levels that it lacks. Levels are joined, not listed in the plan,
    so a column may have very many; only each column's number of levels reaches the driver. ``key`` names
    each row.
    """
    coded = apply_codes(df, vocab, columns, key, fill_missing=True)
    unknown = (1 << 31) - 1
    coded = coded.select(*[F.coalesce(c, F.lit(unknown)).alias(c) if c in columns else F.col(c) for c in df.columns])
    top = vocab.groupBy().pivot("column", list(columns)).agg(F.max("code"))
    temporary = [f"_{c}_vector" for c in columns]
    encoder = OneHotEncoder(inputCols=list(columns), outputCols=temporary, dropLast=False, handleInvalid="keep")
    vectors = encoder.fit(top.fillna(0)).transform(coded)
    return vectors.select(*[F.col(f"_{c}_vector").alias(c) if c in columns else F.col(c) for c in df.columns])


def fit_target_encoding(train: DataFrame, labels: DataFrame, key: str, label: str,
                        columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Mean label per (column, level) and over all labelled ``train`` rows, the latter for unseen levels.

    Returns ``(table(column, level, value), one-row prior(value))``. Only train rows are used.
    """
    labelled = train.select(key, *columns).join(labels.select(key, label), key)
    long = _unpivot(labelled.select(key, label, *columns), [key, label], columns).where(F.col("level").isNotNull())
    table = long.groupBy("column", "level").agg(F.avg(F.col(label).cast("double")).alias("value"))
    prior = labels.join(train.select(key), key, "left_semi").agg(F.avg(F.col(label).cast("double")).alias("value"))
    return table, prior


def apply_target_encoding(df: DataFrame, table: DataFrame, prior: DataFrame, columns: Sequence[str],
                          key: Sequence[str]) -> DataFrame:
    """Replace each categorical column by its level's mean label; unseen levels get the prior; NULL stays NULL.

    ``key`` names each row.
    """
    p = F.lit(prior.collect()[0]["value"]).cast("double")
    found = _look_up_cells(df, columns, key, table, "value")
    return found.select(*[F.when(F.col(c).isNotNull(), F.coalesce(f"_{c}", p)).alias(c) if c in columns else F.col(c)
                          for c in df.columns])
