"""Named tables of the two workloads, read from a folder holding one Parquet file per table.

Every entry point turns float NaN into NULL, so that NULL is the only missing value downstream
(Spark orders NaN above every number, which would corrupt extremes and sorts).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import quoted

ID = "Id"
LABEL = "Response"
SPLIT = "split"
START_TIME = "L0_S0_D1"
#: Size of the files that one micro-batch of a stream takes in, unless their number is given.
BATCH_BYTES = 1 << 30

# Production table families: each has a train and a test table keyed by Id.
FAMILIES = ("numeric", "date", "categorical")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """The folder and file pattern from which to stream one table, be it a single file or a folder of files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(root, name), "*.parquet") if status.isDirectory() else (root, f"{name}.parquet")


def read_stream(spark: SparkSession, schema: T.StructType, folder: str, glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """The folder's Parquet files as a stream, oldest first.

    A micro-batch has a fixed cost and may rewrite the stored state, so their number follows the data's size
    and not the number of files, unless ``files_per_batch`` is given.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).option("pathGlobFilter", glob).parquet(folder)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float column, in one projection."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not floats:
        return df
    return df.selectExpr(*[f"nanvl({quoted(c)}, CAST(NULL AS {kind})) AS {quoted(c)}" if c in floats else quoted(c)
                           for c, kind in df.dtypes])


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None,
               where: Column | None = None) -> DataFrame:
    """Read one table; ``columns`` prunes the scan to the named columns.

    ``where`` filters the raw rows before NaN becomes NULL, so it can be pushed into the Parquet
    scan (a NaN compares above every number there).
    """
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return nan_to_null(df)


def measurement_columns(df: DataFrame) -> list[str]:
    """Measurement columns in header order: everything except key, label and split tag."""
    return [c for c in df.columns if c not in (ID, LABEL, SPLIT)]


def read_family(spark: SparkSession, root: str, family: str, columns: Sequence[str] | None = None,
                where: Column | None = None) -> DataFrame:
    """Train and test tables of one family stacked by name, tagged with ``split``.

    ``Response`` exists only in numeric train; test rows get NULL there. ``where`` is pushed to
    both scans (see :func:`read_table`).
    """
    frames = []
    for split in ("train", "test"):
        raw = spark.read.parquet(table_path(root, f"{family}_{split}"))
        cols = [c for c in columns if c in raw.columns] if columns is not None else None
        frames.append(read_table(spark, root, f"{family}_{split}", cols, where).withColumn(SPLIT, F.lit(split)))
    return frames[0].unionByName(frames[1], allowMissingColumns=True)


def train_labels(spark: SparkSession, root: str) -> DataFrame:
    """``(Id, Response)`` of the labelled train parts."""
    return read_table(spark, root, "numeric_train", [ID, LABEL])


def family_columns(spark: SparkSession, root: str, family: str) -> list[str]:
    """Measurement column names of a family, in header order of its train table."""
    return measurement_columns(spark.read.parquet(table_path(root, f"{family}_train")))


def file_order(df: DataFrame | None = None) -> Column:
    """A sortable position of each row in its input file (file path, then row index).

    Must be taken straight from a file scan, before any projection drops the hidden metadata.
    """
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
