"""Import of data delivered as comma-separated files, one folder per table."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.aggregates import column_profile
from tessera.session import stored
from tessera.sources.io import header_schema, scan_csv_found, scan_csv_typed
from tessera.sources.tables import FAMILIES, ID, LABEL


def family_schema(spark: SparkSession, folder: str, family: str) -> T.StructType:
    """The declared types of one delivered table: only column names come from its header."""
    default = T.StringType() if family == "categorical" else T.DoubleType()
    fields = header_schema(spark, folder, default=default, key=ID).fields
    return T.StructType([T.StructField(f.name, T.IntegerType()) if f.name == LABEL else f for f in fields])


def import_production_csv(spark: SparkSession, delivery: str) -> DataFrame:
    """Store ``delivery``'s six folders ``<family>_<split>`` as typed tables; report what each column holds.

    ``table_name, column_name, column_type, n_rows, n_missing, n_distinct``, one row per stored column.
    """
    def read(name: str) -> DataFrame:
        folder = os.path.join(delivery, name)
        return scan_csv_typed(spark, folder, family_schema(spark, folder, name.split("_")[0]))

    return _store_all({name: read(name) for name in (f"{f}_{split}" for f in FAMILIES for split in ("train", "test"))})


def import_untyped_csv(spark: SparkSession, delivery: str, tables: Sequence[str]) -> DataFrame:
    """Store the folders ``tables`` of ``delivery`` in the types that their cells have; report as above.

    Two passes over the files: one finds the types, the other stores the rows.
    """
    return _store_all({name: scan_csv_found(spark, os.path.join(delivery, name)) for name in tables})


def _store_all(tables: dict[str, DataFrame]) -> DataFrame:
    """Write each table as Parquet and describe its columns."""
    profiles = [column_profile(stored(table, name)).select(F.lit(name).alias("table_name"), "*")
                for name, table in tables.items()]
    return reduce(DataFrame.unionByName, profiles)
