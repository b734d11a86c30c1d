"""Mobile workload: per-phone activity, time and location profiles from an app-usage event log.

Inputs (one Parquet file each): ``app_label_pairs(app_id, label_id)``,
``app_activity(event_id, app_id, is_active)``,
``device_events(event_id, device_id, timestamp, longitude, latitude)``,
``phone_models(device_id, phone_brand, device_model)`` and
``device_groups(device_id, gender, age, group)``.

The large shuffles are on ``event_id`` (activity -> events) and ``device_id`` (events -> phones);
every other input to a join is a small fitted table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import concat_key, elapsed_seconds, parse_timestamp
from tessera.operators.encoders import label_encode
from tessera.plans import read_sql
from tessera.session import stored
from tessera.sources.tables import file_order, read_table, table_path

ACTIVITY_LEVELS = (0, 1)
#: Slots of one activity level: the rows' own ``is_active``, the rows whose app has labels, then each label.
OWN, LABELLED, FIRST_LABEL = 0, 1, 2
#: Activity rows that one task sums up. More rows make more tasks, not larger ones.
TASK_ROWS = 250_000
#: Most partitions that Spark writes a shuffle to without holding the rows in memory (its bypassMergeThreshold).
UNBUFFERED = 200


def events(spark: SparkSession, root: str) -> DataFrame:
    """The event log with its time parsed to a time without zone."""
    ev = read_table(spark, root, "device_events")
    return ev.withColumn("timestamp", parse_timestamp("timestamp"))


def device_time_span(spark: SparkSession, root: str) -> DataFrame:
    """Per phone: first and last event time as total seconds after the log's earliest time, their gap
    and the number of event rows."""
    ev = read_table(spark, root, "device_events", ["device_id", "timestamp"]).select(
        "device_id", parse_timestamp("timestamp").alias("t"))
    t0 = ev.select(F.min("t")).scalar()
    per = ev.groupBy("device_id").agg(F.min("t").alias("first"), F.max("t").alias("last"),
                                      F.count(F.lit(1)).alias("n_events"))
    return per.select(
        "device_id",
        elapsed_seconds(t0, F.col("first")).cast("bigint").alias("first_offset_s"),
        elapsed_seconds(t0, F.col("last")).cast("bigint").alias("last_offset_s"),
        elapsed_seconds(F.col("first"), F.col("last")).cast("bigint").alias("span_s"),
        F.col("n_events").cast("bigint").alias("n_events"),
    )


def label_encode_groups(spark: SparkSession, root: str) -> DataFrame:
    """Owner group and age of each labelled phone as dense codes (text by code point, age numerically)."""
    groups = read_table(spark, root, "device_groups", ["device_id", "group", "age"])
    coded = label_encode(groups, ["group", "age"], suffix="_code")
    return coded.select("device_id", F.col("group_code").cast("int"), F.col("age_code").cast("int"))


def app_label_slots(pairs: DataFrame, labels: list) -> DataFrame:
    """``app_id, slots``: each app's labels as (slot, number of pairs)."""
    at = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col("label_id")).cast("int") + (FIRST_LABEL - 1)
    counts = pairs.groupBy("app_id", "label_id").agg(F.count("*").alias("n"))
    return counts.groupBy("app_id").agg(
        F.collect_list(F.when(at >= FIRST_LABEL, F.struct(at.alias("slot"), "n"))).alias("slots"))


def activity_tasks(activity: DataFrame) -> int:
    """Number of partitions for sums over the ``activity`` table."""
    return activity.count() // TASK_ROWS + 1


def by_event(rows: DataFrame, tasks: int) -> DataFrame:
    """``rows`` dealt out by event, so that what follows has small tasks however large the files' splits are."""
    return rows.repartition(min(tasks, UNBUFFERED), "event_id")


def activity_sums(activity: DataFrame, pairs: DataFrame, labels: list, keys: list[str], tasks: int) -> DataFrame:
    """``keys, slot, x``: per key, activity level and label, the summed label counts that aren't zero.

    Activity rows stay narrow: an app's labels reach them as a short list, and only labels it has are summed.
    ``keys`` begin with the event. Its rows are brought together before they are summed: an event has few, so
    summing them where they are read would fill a task's memory with nearly as many sums as there are rows.
    """
    # One app holds about a tenth of the activity rows. With both sides plainly shuffled, adaptive execution
    # splits it, or broadcasts the labels if they are few; an aggregation right below the join would prevent that.
    joined = activity.join(stored(app_label_slots(pairs, labels), "app-labels"), "app_id", "left")

    def entry(slot: int, n: Column) -> Column:
        return F.array(F.struct(F.lit(slot).alias("slot"), n.cast("long").alias("n")))

    own = entry(OWN, F.col("is_active"))
    entries = F.when(F.col("slots").isNull(), own).otherwise(F.concat(own, entry(LABELLED, F.lit(1)), "slots"))
    level = F.coalesce("is_active", F.lit(-1)) * (FIRST_LABEL + len(labels))
    spread = joined.select(*keys, "is_active", "slots").repartition(tasks, keys[0])
    cells = spread.select(*keys, level.alias("level"), F.explode(entries).alias("cell"))
    return cells.groupBy(*keys, (F.col("level") + F.col("cell.slot")).alias("slot")).agg(F.sum("cell.n").alias("x"))


def activity_columns(labels: list) -> list[tuple[str, int, int]]:
    """Name, slot, and the slot that counts the rows which have a value, for every activity column."""
    width = FIRST_LABEL + len(labels)
    return [(f"active_{level}_{name}", level * width + slot, level * width + (OWN if slot == OWN else LABELLED))
            for level in ACTIVITY_LEVELS
            for name, slot in [("is_active", OWN), *[(f"app_label_{v}", FIRST_LABEL + i) for i, v in enumerate(labels)]]]


def _slots(columns: list[tuple[str, int, int]]) -> list[int]:
    return sorted({slot for _, *both in columns for slot in both})
DEVICE_TIME_SPAN_SQL = read_sql(__file__, "device_time_span")
LABEL_ENCODE_GROUPS_SQL = read_sql(__file__, "label_encode_groups")
