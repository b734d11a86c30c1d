"""Production workload: ordering features over train and test parts pooled in ``Id`` order.

Every ordering here is global (no partition key). None of them uses an unpartitioned window:
positions and neighbours come from the range-partitioned sorts in :mod:`tessera.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import safe_ratio
from tessera.operators.ordering import global_row_number, previous_row_diff as row_diff, sort_permutations
from tessera.plans import read_sql
from tessera.plans.production.features import row_time_change
from tessera.session import cut_lineage
from tessera.sources.tables import ID, SPLIT, START_TIME, read_family


def start_times(spark: SparkSession, root: str) -> DataFrame:
    """``(Id, split, start_time)`` of every part of both splits (a pruned read of the date tables)."""
    return read_family(spark, root, "date", [ID, START_TIME]).select(ID, SPLIT, F.col(START_TIME).alias("start_time"))


def row_position(spark: SparkSession, root: str) -> DataFrame:
    """1-based consecutive position of each part within its split, in ``Id`` order."""
    parts = read_family(spark, root, "date", [ID]).select(ID, SPLIT)
    return global_row_number(parts, [ID], out="row_num", partition_by=[SPLIT]).select(ID, SPLIT, "row_num")


def sort_position(spark: SparkSession, root: str) -> DataFrame:
    """Sorting permutation of start times over both splits in ``Id`` order (1-based, 0 if missing)."""
    st = start_times(spark, root)
    perm = sort_permutations(st, ID, {"start_time": "start_time_sort_position"})
    return st.select(ID, SPLIT).join(perm, ID).select(ID, SPLIT, "start_time_sort_position")


def previous_row_diff(spark: SparkSession, root: str) -> DataFrame:
    """Start time minus the start time of the part just before it in ``Id`` order."""
    st = start_times(spark, root)
    return st.select(ID, SPLIT).join(row_diff(st, ID, "start_time", "start_time_diff"), ID)


def index_features(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen ordering features from start, first-change and last-change times.

    The four sorting permutations share two distributed sorts; divisions by zero give NULL.
    """
    return index_features_of(row_time_change(spark, root))


def index_features_of(time_change: DataFrame) -> DataFrame:
    """:func:`index_features` from an already computed time-change block (``Id``, ``split``,
    first/last change times, their ratio and ``first_date_value``)."""
    # The change times are stored once as a narrow table: three branches read them, and the
    # array filter behind them must not be inlined into every branch's plan.
    change = cut_lineage(time_change.select(
        ID, SPLIT, "first_time_value", "last_time_value", "time_ratio_value",
        F.col("first_date_value").alias("start_time")))
    perms = sort_permutations(change, ID, {
        "first_time_value": "first_time_index",
        "last_time_value": "last_time_index",
        "time_ratio_value": "time_ratio_value_index",
        "start_time": "start_time_index",
    })
    diff = row_diff(change, ID, "start_time", "start_time_diff")
    ids = change.select(ID, SPLIT)
    joined = ids.join(perms, ID).join(diff, ID)
    first, last, key = F.col("first_time_index"), F.col("last_time_index"), F.col(ID)
    return joined.select(
        ID, SPLIT,
        first.alias("first_time_index"),
        last.alias("last_time_index"),
        safe_ratio(first, last).alias("index_ratio"),
        key.alias("index"),
        F.col("start_time_diff"),
        F.col("start_time_index"),
        safe_ratio(first, key).alias("start_time_index_ratio_1"),
        safe_ratio(last, key).alias("start_time_index_ratio_2"),
        F.col("time_ratio_value_index"),
        first.alias("first_time_value_index"),
        F.col("start_time_index").alias("first_date_value_index"),
        safe_ratio(first, key).alias("first_date_value_index_ratio_1"),
        safe_ratio(last, key).alias("first_date_value_index_ratio_2"),
    )


ROW_POSITION_SQL = read_sql(__file__, "row_position")
SORT_POSITION_SQL = read_sql(__file__, "sort_position")
PREVIOUS_ROW_DIFF_SQL = read_sql(__file__, "previous_row_diff")
INDEX_FEATURES_SQL = read_sql(__file__, "index_features")
