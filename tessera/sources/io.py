"""CSV sources and sinks for tables exchanged as text files.

Readers turn float NaN into NULL at once, so NULL is the only missing value downstream. A typed
read takes an explicit schema and skips inference (one pass over the files instead of two).
Text survives the exchange unchanged: a missing value is an empty cell, an empty text a quoted one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import nan_to_null


# Quotes inside text are doubled, and spaces around it belong to it.
DIALECT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# An unquoted empty cell is read as this mark, which tells it from a quoted one.
READING = {**DIALECT, "nullValue": "\u0001missing\u0001", "multiLine": True}


def scan_csv(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """CSV with a header and inferred types; ``columns`` prunes to the named columns."""
    df = spark.read.options(**READING, inferSchema=True).csv(path)
    if columns is not None:
        df = df.select(*columns)
    return nan_to_null(df)


def scan_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """CSV read with a declared schema (text columns stay text, however they look).

    A cell that does not fit its declared type stops the read.
    """
    df = spark.read.options(**READING, enforceSchema=False, mode="FAILFAST").schema(schema).csv(path)
    if columns is not None:
        df = df.select(*columns)
    return nan_to_null(df)


def header_schema(spark: SparkSession, path: str, text_columns: Sequence[str] = (),
                  default: T.DataType = T.DoubleType(), key: str | None = "Id") -> T.StructType:
    """A schema from a CSV header alone: ``key`` as long, ``text_columns`` as text, others ``default``.

    Only the first line is read, so very wide files get a schema without a pass over the data.
    """
    header = spark.read.text(path).limit(1).collect()[0][0].split(",")
    text = set(text_columns)
    fields = []
    for name in (h.strip().strip('"') for h in header):
        dtype = T.LongType() if name == key else T.StringType() if name in text else default
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def scan_csv_directory(spark: SparkSession, folder: str, schema: T.StructType | None = None,
                       glob: str = "*.csv*") -> DataFrame:
    """Every CSV file of a folder matching ``glob`` as one table."""
    reader = spark.read.options(**READING, pathGlobFilter=glob)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return nan_to_null(reader.csv(folder))


def sink_csv(df: DataFrame, path: str, keep_key: bool = True, key: str = "Id") -> None:
    """Write a table as CSV with a header, with or without its key column, to a new folder."""
    out = df if keep_key or key not in df.columns else df.drop(key)
    out.write.options(**DIALECT).csv(path)


#: How a cell looks that may hold a whole number, any number, and a time without zone.
WHOLE, NUMBER = r"^[+-]?\d+$", r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"


def found_types(cells: DataFrame) -> T.StructType:
    """The narrowest type that holds every cell of each text column: one aggregation over all rows.

    That is bigint, double, timestamp_ntz or string, in this order; a column without cells is double. Words
    like ``NaN`` are no numbers, so that text stays text.
    """
    def all_are(column: str, pattern: str, kind: str) -> Column:
        cell = F.col(f"`{column}`")
        return F.coalesce(F.every(F.when(cell.isNotNull(), cell.rlike(pattern) & cell.try_cast(kind).isNotNull())), F.lit(True))

    kinds = {"bigint": WHOLE, "double": NUMBER, "timestamp_ntz": TIME}
    fits = cells.agg(*[F.array(F.count(F.col(f"`{c}`")) > 0, *[all_are(c, p, k) for k, p in kinds.items()]).alias(f"_{i}")
                       for i, c in enumerate(cells.columns)]).first()
    types = {"bigint": T.LongType(), "double": T.DoubleType(), "timestamp_ntz": T.TimestampNTZType()}
    return T.StructType([T.StructField(c, T.DoubleType() if not filled else next(
        (types[k] for k, fit in zip(kinds, fit_) if fit), T.StringType())) for c, (filled, *fit_) in zip(cells.columns, fits)])


def scan_csv_found(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV with a header, each column in the type that :func:`found_types` finds over all files."""
    header = header_schema(spark, path, default=T.StringType(), key=None)
    cells = scan_csv_typed(spark, path, header)
    return cells.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in found_types(cells)])
