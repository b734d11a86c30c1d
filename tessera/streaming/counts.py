"""Per-app label counts in long form, merged batch by batch with exactly-once application.

The stored table has one row per ``(app_id, label_id)``: a merge adds a batch's counts and inserts new
pairs, no row is deleted, and a retried batch starts from the state before it, so it is counted once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.aggregates import pair_counts
from tessera.plans import read_sql
from tessera.session import work_path
from tessera.sources.tables import read_stream, stream_source
from tessera.streaming.store import merge_batch, read_state

PAIRS_SCHEMA = T.StructType([T.StructField("app_id", T.LongType()), T.StructField("label_id", T.IntegerType())])


def merge_pair_counts(pairs: DataFrame, store: str, batch_id: int) -> None:
    """Merge one batch of app-label pairs (repeats counted) into the store as batch ``batch_id``."""
    def add(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new).groupBy("app_id", "label_id").agg(F.sum("n").cast("bigint").alias("n"))

    merge_batch(pair_counts(pairs, "app_id", "label_id"), store, batch_id, add)


def read_pair_counts(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: ``(app_id, label_id, n)`` over every applied batch."""
    return read_state(spark, store).select("app_id", "label_id", "n")


def run_pair_count_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                          files_per_batch: int | None = None, glob: str = "*.parquet") -> None:
    """Merge every pair file now in ``source`` into the store, one micro-batch at a time, then stop."""
    stream = read_stream(spark, PAIRS_SCHEMA, source, glob, files_per_batch)
    query = (stream.writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: merge_pair_counts(batch, store, batch_id))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def app_label_counts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge ``root``'s ``app_label_pairs`` into a fresh store and return the stored counts."""
    base = work_path(spark, "app_label_counts")
    folder, glob = stream_source(spark, root, "app_label_pairs")
    run_pair_count_stream(spark, folder, os.path.join(base, "store"), os.path.join(base, "checkpoint"), glob=glob)
    return read_pair_counts(spark, os.path.join(base, "store"))


APP_LABEL_COUNTS_UPSERT_SQL = read_sql(__file__, "app_label_counts_upsert")
