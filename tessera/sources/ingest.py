"""Typed ingest of raw logs: declared schema, validation with a quarantine, and stored output.

Every input row ends up in exactly one of two places: the typed table, or the quarantine with
the first rule it breaks. The rules are deterministic column expressions, so the two outputs
partition the input exactly: the valid count plus the quarantined count equals the input count.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import TIME_FORMAT, parse_timestamp
from tessera.plans import read_sql
from tessera.session import work_path
from tessera.sources.tables import table_path

DEVICE_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

APP_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("is_active", T.IntegerType()),
])

TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"  # the text shape of TIME_FORMAT


def first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule a row breaks, or NULL when it breaks none."""
    reason = F.lit(None).cast("string")
    for broken, why in reversed(rules):
        reason = F.when(broken, F.lit(why)).otherwise(reason)
    return reason


def split_valid(df: DataFrame, rules: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """``(valid rows, quarantined rows with a reason)`` under the given rules."""
    tagged = df.withColumn("_reason", first_failure(rules))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def device_event_rules() -> list[tuple[Column, str]]:
    ts = F.col("timestamp")
    return [
        (F.col("event_id").isNull(), "missing event_id"),
        (F.col("device_id").isNull(), "missing device_id"),
        (ts.isNull(), "missing timestamp"),
        (~ts.rlike(TIME_SHAPE), f"timestamp not in {TIME_FORMAT} form"),
        (parse_timestamp(ts).isNull(), "timestamp names no real time"),
    ]


def app_activity_rules() -> list[tuple[Column, str]]:
    return [
        (F.col("event_id").isNull(), "missing event_id"),
        (F.col("app_id").isNull(), "missing app_id"),
        (F.col("is_active").isNull(), "missing is_active"),
        (~F.col("is_active").isin(0, 1), "is_active not 0 or 1"),
    ]


def _write_both(valid: DataFrame, bad: DataFrame, out: str, valid_writer) -> None:
    valid_writer(valid.write, os.path.join(out, "table"))
    bad.write.parquet(os.path.join(out, "quarantine"))


def ingest_device_events(spark: SparkSession, source: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Read an event log with the declared schema, type its time and store valid and quarantined rows.

    The typed table is partitioned by event day, so time-bounded jobs read only their days.
    Returns the stored ``(table, quarantine)`` read back.
    """
    raw = spark.read.schema(DEVICE_EVENTS_SCHEMA).parquet(source)
    valid, bad = split_valid(raw, device_event_rules())
    typed = valid.select("event_id", "device_id", parse_timestamp("timestamp").alias("timestamp"),
                         "longitude", "latitude").withColumn("event_day", F.to_date("timestamp"))
    _write_both(typed, bad, out, lambda w, p: w.partitionBy("event_day").parquet(p))
    table = spark.read.parquet(os.path.join(out, "table")).select(*[f.name for f in DEVICE_EVENTS_SCHEMA.fields])
    return table, spark.read.parquet(os.path.join(out, "quarantine"))


def ingest_app_activity(spark: SparkSession, source: str, out: str,
                        num_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Read app activity with the declared schema, validate it and store it clustered by event.

    Rows are hash-partitioned on ``event_id`` and sorted within each file, so a later join or
    lookup on the event reads narrow row groups. Returns the stored ``(table, quarantine)``.
    """
    raw = spark.read.schema(APP_ACTIVITY_SCHEMA).parquet(source)
    valid, bad = split_valid(raw, app_activity_rules())
    n = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = valid.repartition(n, "event_id").sortWithinPartitions("event_id")
    _write_both(clustered, bad, out, lambda w, p: w.parquet(p))
    return spark.read.parquet(os.path.join(out, "table")), spark.read.parquet(os.path.join(out, "quarantine"))


def device_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed event log of ``root``'s ``device_events``, stored under the shared work folder."""
    table, _ = ingest_device_events(spark, table_path(root, "device_events"), work_path(spark, "device_events"))
    return table


def app_activity_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The validated app activity of ``root``'s ``app_activity``, stored clustered by event."""
    table, _ = ingest_app_activity(spark, table_path(root, "app_activity"), work_path(spark, "app_activity"))
    return table


DEVICE_EVENT_INGEST_SQL = read_sql(__file__, "device_event_ingest")
APP_ACTIVITY_INGEST_SQL = read_sql(__file__, "app_activity_ingest")
