"""Per-phone activity and location profile kept current while the event log streams in.

The profile is a streaming aggregation on ``device_id`` without a watermark: late rows (times
up to 30 hours before earlier deliveries) are never dropped, because no window closes. The state
holds a few numbers per phone. Each micro-batch emits only the phones it changed (update mode);
those rows replace the phones' earlier ones in the stored profile.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import parse_timestamp, planar_distance
from tessera.plans import read_sql
from tessera.session import work_path
from tessera.sources.ingest import DEVICE_EVENTS_SCHEMA
from tessera.sources.tables import nan_to_null, read_stream, stream_source
from tessera.streaming.store import merge_batch, read_state

PROFILE_COLUMNS = [
    "device_id", "n_events", "first_time", "last_time",
    "longitude_max", "longitude_min", "longitude_mean",
    "latitude_max", "latitude_min", "latitude_mean",
    "approx_dist_max", "approx_dist_min", "approx_dist_mean",
]


def profile_aggregates(events: DataFrame) -> DataFrame:
    """Per phone: row count, first and last time and the location extremes and means.

    Works on a batch or a streaming DataFrame of raw event rows (text times).
    """
    ev = nan_to_null(events).select("device_id", parse_timestamp("timestamp").alias("t"), "longitude", "latitude",
                       planar_distance(F.col("longitude"), F.col("latitude")).alias("approx_dist"))
    aggs = [F.count(F.lit(1)).alias("n_events"), F.min("t").alias("first_time"), F.max("t").alias("last_time")]
    for c in ("longitude", "latitude", "approx_dist"):
        aggs += [F.max(c).alias(f"{c}_max"), F.min(c).alias(f"{c}_min"), F.avg(c).alias(f"{c}_mean")]
    return ev.groupBy("device_id").agg(*aggs)


def replace_changed(old: DataFrame, new: DataFrame) -> DataFrame:
    """The old profile with the changed phones' rows replaced and new phones added."""
    return old.join(new.select("device_id"), "device_id", "left_anti").unionByName(new)


def run_profile_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                       files_per_batch: int | None = None, glob: str = "*.parquet") -> None:
    """Consume every file now in ``source`` (oldest first), updating the profile store, then stop.

    Rerunning with the same ``checkpoint`` resumes after the last committed batch; files that
    arrived since are picked up, and none is read twice.
    """
    stream = read_stream(spark, DEVICE_EVENTS_SCHEMA, source, glob, files_per_batch)
    query = (profile_aggregates(stream).writeStream
             .outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: merge_batch(batch, store, batch_id, replace_changed))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_profile(spark: SparkSession, store: str) -> DataFrame:
    """The current profile, one row per phone."""
    return read_state(spark, store).select(*PROFILE_COLUMNS)


def device_profile_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``root``'s ``device_events`` table into a fresh profile store and return the profile."""
    base = work_path(spark, "device_profile")
    folder, glob = stream_source(spark, root, "device_events")
    run_profile_stream(spark, folder, os.path.join(base, "store"), os.path.join(base, "checkpoint"), glob=glob)
    return read_profile(spark, os.path.join(base, "store"))


DEVICE_PROFILE_STREAM_SQL = read_sql(__file__, "device_profile_stream")
