"""Session helpers: a local session for development and the shared work folder for outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "tessera", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Feature tables project and aggregate hundreds of columns; keep them in generated code.
        .config("spark.sql.codegen.maxFields", "1000")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because every executor has to reach the folder.
    Only a local-mode session without the setting gets a fresh folder of its own, which is then
    registered as the session's checkpoint directory.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(folder)
    return sc._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared work folder for a job's outputs (one per call).

    The folder's scheme is kept, so that a ``file:`` folder is not looked up in a cluster's default
    file system.
    """
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "tessera-out", *parts, uuid.uuid4().hex[:12]])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    Used for narrow intermediate tables that several branches read: they are computed once, survive
    lost executors, and a join over them can split a hot key because both sides are exchanged.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint under the shared checkpoint folder and read it back.

    Used where a plan would otherwise be recomputed in several branches (self-joins over
    numbered rows): every branch then reads the same stored rows, and a lost executor costs a
    re-read instead of a recomputation of the whole upstream plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
