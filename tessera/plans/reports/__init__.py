"""Validation reports over the raw tables: key counts, cheap distinct estimates and the global
time ranges that other jobs anchor to."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import parse_timestamp
from tessera.plans import read_sql
from tessera.sources.tables import FAMILIES, START_TIME, read_table

# (table, column) pairs checked after each join of the two workloads.
KEY_COLUMNS = (
    ("device_events", "event_id"),
    ("device_events", "device_id"),
    ("app_activity", "event_id"),
    ("app_activity", "app_id"),
    ("app_label_pairs", "app_id"),
    ("app_label_pairs", "label_id"),
    ("phone_models", "device_id"),
    ("device_groups", "device_id"),
    ("numeric_train", "Id"),
    ("numeric_test", "Id"),
)

# Columns whose distinct counts are estimated with a sketch.
SKETCH_COLUMNS = (
    ("device_events", "event_id"),
    ("device_events", "device_id"),
    ("app_activity", "event_id"),
    ("app_activity", "app_id"),
    ("app_label_pairs", "app_id"),
    ("phone_models", "device_id"),
)


# Tables joined on a shared key column, and which of them are looked up in which.
LOOKUPS = (
    ("app_id", (("app_activity", "app_label_pairs"),)),
    ("event_id", (("app_activity", "device_events"), ("device_events", "app_activity"))),
    ("device_id", (("device_events", "phone_models"), ("device_groups", "phone_models"),
                   ("device_groups", "device_events"))),
    *(("Id", tuple(permutations([f"{family}_{split}" for family in FAMILIES], 2))) for split in ("train", "test")),
)


def _by_table(pairs):
    tables: dict[str, list[str]] = {}
    for t, c in pairs:
        tables.setdefault(t, []).append(c)
    return tables


def distinct_key_counts(spark: SparkSession, root: str, pairs=KEY_COLUMNS) -> DataFrame:
    """Per id column: row count, exact distinct count (NULL counts as one value) and repeats.

    One aggregation per table computes all of its columns at once.
    """
    parts = []
    for table, cols in _by_table(pairs).items():
        df = read_table(spark, root, table, cols)
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in cols:
            aggs.append((F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0)))
                        .alias(f"d_{c}"))
        one = df.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col("n_rows").cast("bigint").alias("n_rows"),
                                  F.col(f"d_{c}").cast("bigint").alias("n_distinct")) for c in cols])
        parts.append(one.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n_repeated", (F.col("n_rows") - F.col("n_distinct")).cast("bigint"))


def unmatched_keys(spark: SparkSession, root: str, lookups=LOOKUPS) -> DataFrame:
    """The ids of each table that a table it is joined to lacks, and how many rows an inner join would lose.

    All tables that share a key are counted by id in one aggregation, whatever the number of pairs.
    """
    out = None
    for column, pairs in lookups:
        tables = list(dict.fromkeys(t for pair in pairs for t in pair))
        ids = None
        for t in tables:
            rows = read_table(spark, root, t, [column]).select(F.col(column).alias("id"), F.lit(t).alias("_table"))
            ids = rows if ids is None else ids.union(rows)
        counts = ids.groupBy("id").agg(*[F.count_if(F.col("_table") == t).alias(t) for t in tables])
        lost = F.array_compact(F.array(*[
            F.when((F.col(a) > 0) & ((F.col(b) == 0) | F.col("id").isNull()), F.struct(
                F.lit(a).alias("from_table"), F.lit(b).alias("to_table"), F.lit(column).alias("column_name"),
                F.col("id"), F.col(a).alias("n_rows"))) for a, b in pairs]))
        found = counts.select(F.inline(lost))
        out = found if out is None else out.union(found)
    return out


def approx_distinct_counts(spark: SparkSession, root: str, pairs=SKETCH_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """Per id column: exact row count and a HyperLogLog++ estimate of distinct non-NULL values.

    ``rsd`` 0.01 keeps the estimate well inside 5% of the exact count; the sketch is a fixed-size
    partial aggregate, so the cost is one scan whatever the cardinality.
    """
    parts = []
    for table, cols in _by_table(pairs).items():
        df = read_table(spark, root, table, cols)
        one = df.agg(F.count(F.lit(1)).alias("n_rows"),
                     *[F.approx_count_distinct(c, rsd).alias(f"a_{c}") for c in cols])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col("n_rows").cast("bigint").alias("n_rows"),
                                  F.col(f"a_{c}").cast("double").alias("approx_distinct")) for c in cols])
        parts.append(one.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def global_extrema(spark: SparkSession, root: str) -> DataFrame:
    """One row: the event log's first and last time, and the train start-time minimum and maximum."""
    ev = read_table(spark, root, "device_events", ["timestamp"]).select(parse_timestamp("timestamp").alias("t"))
    ev_range = ev.agg(F.min("t").alias("event_time_min"), F.max("t").alias("event_time_max"))
    st = read_table(spark, root, "date_train", [START_TIME])
    st_range = st.agg(F.min(START_TIME).alias("start_time_min"), F.max(START_TIME).alias("start_time_max"))
    # Two one-row aggregates side by side: a key join of single rows, never a product of tables.
    return ev_range.withColumn("_k", F.lit(1)).join(st_range.withColumn("_k", F.lit(1)), "_k").drop("_k")


DISTINCT_KEY_COUNTS_SQL = read_sql(__file__, "distinct_key_counts")
GLOBAL_EXTREMA_SQL = read_sql(__file__, "global_extrema")
UNMATCHED_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS from_table, '{b}' AS to_table, '{c}' AS column_name, {c} AS id, count(*) AS n_rows "
    f"FROM {a} ANTI JOIN {b} USING ({c}) GROUP BY {c}" for c, pairs in LOOKUPS for a, b in pairs)
