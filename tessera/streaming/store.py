"""Merged state on plain Parquet: a snapshot per micro-batch, each made from the one before it.

A batch reads the last complete snapshot of an earlier batch and writes its own, so a retried batch
replaces what an earlier attempt wrote instead of adding to it. Readers open the newest complete
snapshot only, however many batches there were. Older snapshots may be removed by whoever runs the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _snapshots(spark: SparkSession, store: str) -> list[int]:
    """Batch ids whose snapshots were written completely, in order."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/batch-*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(f.getPath().getParent().getName().removeprefix("batch-")) for f in found)


def merge_batch(batch: DataFrame, store: str, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Store ``merge(state before this batch, batch)``; the first batch is the state itself."""
    spark = batch.sparkSession
    earlier = [b for b in _snapshots(spark, store) if b < batch_id]
    state = merge(spark.read.parquet(f"{store}/batch-{earlier[-1]}"), batch) if earlier else batch
    state.write.mode("overwrite").parquet(f"{store}/batch-{batch_id}")


def read_state(spark: SparkSession, store: str) -> DataFrame:
    """The state after the newest batch."""
    return spark.read.parquet(f"{store}/batch-{_snapshots(spark, store)[-1]}")
