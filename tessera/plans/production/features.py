"""Production workload: per-part feature blocks from wide, sparse measurement tables.

Parts have one row in each of three column families (numeric, date, categorical), split into
train and test tables keyed by ``Id``. Train and test are processed together as one DataFrame
with a ``split`` column; every fit (constant columns, encoders) reads train rows only unless a
docstring says otherwise. Row-wise blocks are single projections over a packed array of the
row's cells, so they never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import rowwise
from tessera.operators.encoders import (
    apply_target_encoding,
    codes_in_header_order,
    column_codes,
    fit_target_encoding,
    level_vocabulary as number_levels,
)
from tessera.operators.pruning import fit_constant_columns
from tessera.plans import read_sql
from tessera.sources.tables import (
    FAMILIES,
    ID,
    LABEL,
    SPLIT,
    START_TIME,
    family_columns,
    read_family,
    read_table,
    table_path,
    train_labels,
)


def column_name_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code table of every family's measurement column names (plus ``'NaN'`` per family).

    A name's code is its 0-based position among the family's names plus ``'NaN'`` in code-point
    order, which is what every column-valued feature reports.
    """
    rows = []
    for fam in FAMILIES:
        for name, code in column_codes(family_columns(spark, root, fam)).items():
            rows.append((fam, name, code))
    return spark.createDataFrame(rows, "family string, column_name string, code int")


def constant_columns(spark: SparkSession, root: str, family: str) -> list[str]:
    """Measurement columns of a family that take one value over its train rows (NULL counts)."""
    train = read_table(spark, root, f"{family}_train")
    return fit_constant_columns(train, family_columns(spark, root, family))


def drop_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """One row per constant train column of each family: the columns dropped from train and test."""
    rows = [(fam, c) for fam in FAMILIES for c in constant_columns(spark, root, fam)]
    return spark.createDataFrame(rows, "family string, column_name string")


def level_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct categorical levels of train over its non-constant columns, numbered from 1."""
    train = read_table(spark, root, "categorical_train")
    dropped = set(constant_columns(spark, root, "categorical"))
    kept = [c for c in family_columns(spark, root, "categorical") if c not in dropped]
    return number_levels(train, kept)


def important_features(spark: SparkSession, root: str, threshold: float | None = 10.0) -> DataFrame:
    """Distinct feature names scoring above ``threshold`` in any earlier model run.

    ``threshold`` None lists every feature. ``in_tables`` says whether a train table of any family
    has a column of that name (names that match nothing are listed too).
    """
    scores = read_table(spark, root, "feature_scores", ["feature", "fscore"])
    if threshold is not None:
        scores = scores.where(F.col("fscore") > F.lit(float(threshold)))
    names = sorted({c for fam in FAMILIES for c in spark.read.parquet(table_path(root, f"{fam}_train")).columns})
    known = spark.createDataFrame([(n,) for n in names], "feature string").withColumn("in_tables", F.lit(True))
    return (scores.select("feature").distinct()
            .join(F.broadcast(known), "feature", "left")
            .select("feature", F.coalesce("in_tables", F.lit(False)).alias("in_tables")))


NUMERIC_STATS = {"mean": "num_mean", "sum": "num_sum", "max": "num_max", "min": "num_min",
                 "ratio": "num_max_min_ratio", "nan": "num_nan_col_count", "reg": "num_reg_col_count",
                 "idxmax": "num_idxmax", "idxmin": "num_idxmin"}


def with_numeric_summary(rows: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns of ``rows`` plus the numeric row summary over ``names``, in one projection chain."""
    codes, nan_code = codes_in_header_order(names)
    packed = rows.select(*keep, rowwise.pack(names).alias("_v"))
    with_p = packed.select(*keep, "_v", rowwise.present(F.col("_v")).alias("_p"))
    return with_p.select(*keep, *rowwise.summary(F.col("_v"), F.col("_p"), rowwise.code_array(codes),
                                                 nan_code, NUMERIC_STATS))


def row_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per part of both splits: sum, mean, extremes, min/max ratio, missing and present counts, and
    the codes of the first columns holding the max and the min, over its numeric measurements."""
    names = family_columns(spark, root, "numeric")
    return with_numeric_summary(read_family(spark, root, "numeric"), names, [ID, SPLIT])


DATE_STATS = {"sum": "time_sum", "mean": "time_mean", "nan": "dat_nan_count", "max": "max_time", "min": "min_time",
              "diff": "dat_max_min_diff", "ratio": "dat_max_min_ratio", "idxmax": "dat_idxmax", "idxmin": "dat_idxmin"}


def with_date_summary(rows: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns of ``rows`` plus start time and date row summary, in one projection chain."""
    codes, nan_code = codes_in_header_order(names)
    packed = rows.select(*keep, F.col(START_TIME).alias("start_time"), rowwise.pack(names).alias("_v"))
    with_p = packed.select("*", rowwise.present(F.col("_v")).alias("_p"))
    return with_p.select(*keep, "start_time", *rowwise.summary(F.col("_v"), F.col("_p"), rowwise.code_array(codes),
                                                               nan_code, DATE_STATS))


def row_date_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per part of both splits: start time, sum, mean, missing count, extremes, span, min/max ratio
    and the codes of the first columns holding the latest and earliest time."""
    return with_date_summary(read_family(spark, root, "date"), family_columns(spark, root, "date"), [ID, SPLIT])


def with_time_change(rows: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns of ``rows`` plus the first and last date cells that differ from the start time."""
    codes, nan_code = codes_in_header_order(names)
    packed = rows.select(*keep, F.col(names[0]).alias("_s"), rowwise.pack(names).alias("_v"))
    changed = packed.select(*keep, "_s", rowwise.changed_cells(F.col("_v"), F.col("_s")).alias("_ch"))
    return changed.select(*keep, *rowwise.time_change(F.col("_ch"), F.col("_s"), rowwise.code_array(codes), nan_code))


def row_time_change(spark: SparkSession, root: str) -> DataFrame:
    """Per part of both splits: first and last date cells that differ from its start time (the
    first date column), their column codes, gap and ratio, over the raw date row."""
    return with_time_change(read_family(spark, root, "date"), family_columns(spark, root, "date"), [ID, SPLIT])


def target_encoded(spark: SparkSession, root: str, rows: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Categorical rows of both splits with every cell replaced by its level's mean train label.

    Levels never seen in train get the overall train failure rate; NULL stays NULL. The fit reads
    train rows and labels only. ``rows`` are the categorical rows with further columns, which are kept.
    """
    names = family_columns(spark, root, "categorical")
    train = read_table(spark, root, "categorical_train")
    table, prior = fit_target_encoding(train, train_labels(spark, root), ID, LABEL, names)
    pooled = read_family(spark, root, "categorical") if rows is None else rows
    return apply_target_encoding(pooled, table, prior, names, [ID, SPLIT]), names


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Every categorical cell of both splits as the failure rate of the train parts that hold its value."""
    encoded, names = target_encoded(spark, root)
    return encoded.select(ID, SPLIT, *names)


def row_categorical_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per part of both splits: missing and present counts, sum, mean, min and max of its
    target-encoded categorical cells."""
    encoded, names = target_encoded(spark, root)
    return categorical_summary_of(encoded, names)


CATEGORICAL_STATS = {"nan": "cat_nan_col_count", "reg": "cat_reg_col_count", "sum": "cat_sum", "mean": "cat_mean",
                     "min": "cat_min", "max": "cat_max"}


def categorical_summary_of(encoded: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default ``Id``, ``split``) plus the categorical row summary of already
    encoded rows, in one projection chain."""
    keep = keep or [ID, SPLIT]
    packed = encoded.select(*keep, rowwise.pack(names).alias("_v"))
    with_p = packed.select(*keep, "_v", rowwise.present(F.col("_v")).alias("_p"))
    return with_p.select(*keep, *rowwise.summary(F.col("_v"), F.col("_p"), rowwise.code_array([0]), 0,
                                                 CATEGORICAL_STATS))


def numeric_feature_table(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Numeric measurements of both splits (train-constant columns dropped) with the row summary.

    ``Response`` is kept (NULL for test parts). This is the feature table the models read. The
    summary is computed in the same projection as the kept columns, so there is no join. ``rows`` are
    the numeric rows with further columns, which are kept.
    """
    names = family_columns(spark, root, "numeric")
    dropped = set(constant_columns(spark, root, "numeric"))
    pooled = read_family(spark, root, "numeric") if rows is None else rows
    kept = [c for c in pooled.columns if c not in dropped]
    return with_numeric_summary(pooled, names, kept)


COLUMN_NAME_CODES_SQL = read_sql(__file__, "column_name_codes")
DROP_CONSTANT_COLUMNS_SQL = read_sql(__file__, "drop_constant_columns")
LEVEL_VOCABULARY_SQL = read_sql(__file__, "level_vocabulary")
IMPORTANT_FEATURES_SQL = read_sql(__file__, "important_features")
ROW_NUMERIC_SUMMARY_SQL = read_sql(__file__, "row_numeric_summary")
ROW_DATE_SUMMARY_SQL = read_sql(__file__, "row_date_summary")
ROW_TIME_CHANGE_SQL = read_sql(__file__, "row_time_change")
ROW_CATEGORICAL_SUMMARY_SQL = read_sql(__file__, "row_categorical_summary")
