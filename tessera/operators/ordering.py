"""Global orderings without a single partition.

``Window.orderBy`` with no partition key moves every row into one task. The helpers here number
rows in a total order the distributed way instead:

1. range-partition on the sort key (which must end in a unique column, so one hot value can be
   split across partitions) with an explicit partition count, which adaptive execution leaves
   unchanged;
2. sort within partitions and tag each row with its partition and local index;
3. count rows per partition - a table with one row per partition, bounded by the partition
   count - and turn the counts into running offsets;
4. broadcast the offsets back, so the big side is never shuffled again.

Neighbour values (previous / next row) come from windows inside the ranges; the first and last row of
each range are broadcast to complete the rows at its ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Sampled rows for each range that :func:`range_number` makes.
_SAMPLES = 64
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition in the upper 31 bits


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    out: str = "row_num",
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 1-based consecutive row numbers in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique key). ``partition_by`` restarts the
    numbering per group, whatever its size. Groups must not be NULL. The offsets that are broadcast
    have a row per group and range, so there may be thousands of groups but not millions.
    """
    n = _partition_count(df, num_partitions)
    groups = list(partition_by)
    keys = _cols([*groups, *order_by])
    # The range bounds come from sampling whose seed depends on the RDD id, so two evaluations
    # of the same range exchange can split rows differently. The tagged rows are therefore
    # stored once; the counts and the numbering below read the same stored rows.
    tagged = cut_lineage(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mid")
    )
    counts = tagged.groupBy(*groups, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_start")
    )
    # One row per (group, partition): bounded by the partition count times the group count.
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = tagged.join(F.broadcast(offsets), [*groups, "_part"])
    return numbered.withColumn(
        out, (F.col("_local") - F.col("_start") + F.col("_offset") + 1).cast("bigint")
    ).drop("_part", "_local", "_start", "_offset")


def previous_value(
    df: DataFrame, key: str, order_by: Sequence[str], value: str, out: str, lead: bool = False
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row (or next, with ``lead``) in the global order.

    Works on the narrow ``(key, value)`` projection and joins the result back on ``key``.
    """
    narrow = df.select(key, value, *[c for c in order_by if c not in (key, value)])
    found = with_neighbours(narrow, order_by, [value])
    return df.join(found.select(key, F.col("next" if lead else "previous")[value].alias(out)), key, "left")


def range_number(df: DataFrame, order_by: Sequence[str], num_partitions: int) -> Column:
    """The number, from 0 to ``num_partitions - 1``, of the range that a row of ``df`` falls into.

    Ranges follow each other in ``order_by`` order with NULLs last and hold about equally many rows. Their
    bounds come from the rows with the smallest hashes, so that equal tables are split alike.
    """
    place = F.struct(*[x for i, c in enumerate(order_by)
                       for x in (F.col(c).isNull().alias(f"no{i}"), F.col(c).alias(f"at{i}"))])
    sample = df.select(place.alias("place")).orderBy(F.xxhash64("place")).limit(num_partitions * _SAMPLES - 1)
    every = F.filter(F.array_sort(F.collect_list("place")), lambda _, i: i % _SAMPLES == _SAMPLES - 1)
    found = sample.agg(F.to_json(every)).first()[0]
    bounds = F.from_json(F.lit(found), df.select(F.array(place)).schema[0].dataType)
    # A binary search for the last bound that isn't above the row.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(num_partitions.bit_length()))])
    def search(row: Column) -> Column:
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            F.try_element_at(bounds, at + step) <= row, at + step).otherwise(at))

    # As a bound variable, the row's place is put together once and not in every step.
    return F.transform(F.array(place), search)[0]


def with_neighbours(df: DataFrame, order_by: Sequence[str], values: Sequence[str],
                    partition_by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add ``previous`` and ``next``: the ``values`` of the rows before and after, as structs.

    ``order_by`` must be a total order; NULLs come last. ``partition_by`` keeps a few large groups apart.
    The struct is NULL where there is no such row. Rows are shuffled once, straight to their range.
    """
    groups = list(partition_by)
    n = _partition_count(df, num_partitions)
    packed = F.struct(*values)
    inside = Window.partitionBy(*groups, "_part").orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    # Stored once, because the ends of the ranges are read again.
    local = cut_lineage(
        df.withColumn("_part", range_number(df, [*groups, *order_by], n)).repartitionById(n, "_part")
        .select("*", F.lag(packed).over(inside).alias("previous"), F.lead(packed).over(inside).alias("next")))
    # One row per group and range.
    across = Window.partitionBy(*groups).orderBy("_part")
    ends = local.where("previous IS NULL OR next IS NULL").groupBy(*groups, "_part").agg(
        F.first(F.when(F.col("previous").isNull(), packed), ignorenulls=True).alias("_first"),
        F.first(F.when(F.col("next").isNull(), packed), ignorenulls=True).alias("_last"))
    ends = ends.select(*groups, "_part", F.lag("_last").over(across).alias("_before"),
                       F.lead("_first").over(across).alias("_after"))
    return local.join(F.broadcast(ends), [*groups, "_part"]).select(
        *df.columns, F.coalesce("previous", "_before").alias("previous"), F.coalesce("next", "_after").alias("next"))


def sort_permutation(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Sorting permutation of ``value`` (1-based), in ``key`` order; 0 where ``value`` is NULL.

    Number the rows with a present value 1..m in key order. The j-th of them receives the number
    of the row that holds the j-th smallest value (ties in key order). This is the inverse of the
    rank, not the rank itself. Returns ``(key, out)`` for every row of ``df``.
    """
    present = df.select(key, value).where(F.col(value).isNotNull())
    by_key = global_row_number(present, [key], out="_j")
    by_value = global_row_number(by_key, [value, key], out="_k")
    perm = by_key.select(key, "_j").join(
        by_value.select(F.col("_k").alias("_j"), F.col("_j").alias(out)), "_j"
    ).select(key, out)
    return df.select(key).join(perm, key, "left").select(
        key, F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out)
    )


def rank_codes(df: DataFrame, column: str, out: str, num_partitions: int | None = None) -> DataFrame:
    """Dense 0-based codes of the distinct non-NULL values of ``column`` in ascending order.

    Returns the code table ``(column, out)``.
    """
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    numbered = global_row_number(distinct, [column], out="_pos", num_partitions=num_partitions)
    return numbered.select(column, (F.col("_pos") - 1).cast("int").alias(out))


def sort_permutations(df: DataFrame, key: str, values: dict[str, str],
                      num_partitions: int | None = None) -> DataFrame:
    """:func:`sort_permutation` of several columns at once, with two distributed sorts in total.

    The present cells of every column are stacked as ``(feature, key, value)``, written once as a
    reliable checkpoint (a narrow table; this cuts the lineage of wide upstream plans and makes
    every later read see the same rows), then numbered per feature in key order and in value
    order. Returns ``(key, out...)`` for every row of ``df``, 0 where the value is NULL.
    """
    stacked = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(out).alias("_f"), F.col(v).cast("double").alias("_x")) for v, out in values.items()
    ])).alias("_c")).select(key, "_c._f", "_c._x").where(F.col("_x").isNotNull())
    stacked = cut_lineage(stacked)
    by_key = global_row_number(stacked, [key], out="_j", partition_by=["_f"], num_partitions=num_partitions)
    numbered = global_row_number(by_key, ["_x", key], out="_k", partition_by=["_f"], num_partitions=num_partitions)
    numbered = numbered.select("_f", key, "_j", "_k")
    holder = numbered.select("_f", F.col("_k").alias("_j"), F.col("_j").alias("_p"))
    perm = numbered.select("_f", key, "_j").join(holder, ["_f", "_j"])
    wide = perm.groupBy(key).agg(*[F.max(F.when(F.col("_f") == out, F.col("_p"))).alias(out)
                                   for out in values.values()])
    return df.select(key).join(wide, key, "left").select(
        key, *[F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out) for out in values.values()]
    )


def previous_row_diff(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """``(key, out)``: ``value`` minus the value of the row just before it in ``key`` order.

    NULL for the first row and wherever either value is NULL (no skipping back to a present value).
    """
    found = with_neighbours(df.select(key, value), [key], [value])
    return found.select(key, (F.col(value) - F.col("previous")[value]).alias(out))


def running_total(df: DataFrame, order_by: Sequence[Column | str], value: str, out: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the running sum of ``value`` in ``order_by`` order (a total order) over the table.

    Range partitioning splits the order into contiguous pieces; each piece is summed locally and
    shifted by the broadcast totals of the pieces before it, so no task holds the whole table.
    """
    n = _partition_count(df, num_partitions)
    keys = _cols(order_by)
    # Stored once, so the local sums and the partition totals see the same split (see above).
    tagged = cut_lineage(df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()))
    local_w = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_run", F.sum(value).over(local_w))
    totals = tagged.groupBy("_part").agg(F.sum(value).alias("_t"))
    # One row per range partition: bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0))).select("_part", "_off")
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_run") + F.col("_off")).drop("_part", "_run", "_off"))


def neighbour_diffs_many(df: DataFrame, key: str, order_by: Sequence[str],
                         values: dict[str, tuple[str, str]]) -> DataFrame:
    """Previous- and next-row differences of several value columns under one shared ordering.

    ``values`` maps a value column to its ``(prev_out, next_out)`` names. Only the key, sort and
    value columns are carried through the one sort.
    """
    cols = list(dict.fromkeys([key, *order_by, *values]))
    sort = [*[c for c in order_by if c != key], key]
    found = with_neighbours(df.select(*cols), sort, list(values))
    out = [F.col(key)]
    for v, (p_out, n_out) in values.items():
        own = F.col(v).cast("double")
        out += [(own - F.col("previous")[v]).alias(p_out), (own - F.col("next")[v]).alias(n_out)]
    return found.select(*out)


def first_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n: each task keeps only its own n best)."""
    return df.orderBy(*_cols(order_by)).limit(n)
