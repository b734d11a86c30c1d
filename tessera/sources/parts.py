"""Production families stored once bucketed by ``Id``, so joining them never shuffles again.

Each part has one row in each of the numeric, date and categorical families. Feature tables join
the families on ``Id``; from plain Parquet every such join hash-partitions all three wide tables.
Writing each family (train and test together, tagged with ``split``) as a catalog table bucketed
and sorted by ``Id`` into the same number of buckets pays that shuffle once: joins between the
stored tables are planned bucket to bucket, without an exchange.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import FAMILIES, ID, read_family


def bucket_families(spark: SparkSession, root: str, database: str, location: str,
                    buckets: int | None = None) -> list[str]:
    """Store every family of ``root`` as ``<database>.<family>``, bucketed and sorted by ``Id``.

    ``location`` is a shared folder for the table files (one sub-folder per family). The bucket
    count defaults to the session's shuffle partition count. Returns the table names.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(location, '_database')}'")
    names = []
    for fam in FAMILIES:
        name = f"{database}.{fam}"
        (read_family(spark, root, fam).write
         .option("path", os.path.join(location, fam))
         .bucketBy(n, ID).sortBy(ID).saveAsTable(name))
        names.append(name)
    return names


def joined_families(spark: SparkSession, database: str, families=FAMILIES) -> DataFrame:
    """The stored families side by side on ``Id`` (and ``split``), joined bucket to bucket."""
    out = None
    for fam in families:
        t = spark.table(f"{database}.{fam}")
        out = t if out is None else out.join(t.drop("split"), ID)
    return out
