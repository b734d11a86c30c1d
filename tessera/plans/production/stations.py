"""Production workload: what happened at each assembly station."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import FAMILIES, ID, LABEL, family_columns, read_table, train_labels

STATION = re.compile(r"L(\d+)_S(\d+)_")


def station_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per station, how many labelled parts passed it and what share of them failed the final check.

    A part passed a station when any of its cells there, in any family, is present. Each family is
    reduced to the numbers of the stations a part has cells in before the families meet.
    """
    cells: dict[str, dict[tuple[int, int], list[str]]] = {family: {} for family in FAMILIES}
    for family, at in cells.items():
        for name in family_columns(spark, root, family):
            if found := STATION.match(name):
                at.setdefault((int(found[1]), int(found[2])), []).append(name)
    stations = sorted(set().union(*cells.values()))
    number = {station: i for i, station in enumerate(stations)}
    parts = train_labels(spark, root)
    for family, at in cells.items():
        passed = F.array_compact(F.array(*[
            F.when(F.coalesce(*names).isNotNull(), F.lit(number[station])) for station, names in at.items()]))
        rows = read_table(spark, root, f"{family}_train").select(ID, passed.cast("array<int>").alias(family))
        parts = parts.join(rows, ID, "left")
    empty = F.array().cast("array<int>")
    every = F.array_distinct(F.concat(*[F.coalesce(f, empty) for f in FAMILIES]))
    counts = parts.select(LABEL, F.explode(every).alias("at")).groupBy("at").agg(
        F.count("*").alias("n_parts"), F.count_if(F.col(LABEL) == 1).alias("n_failed"))
    known = spark.createDataFrame([(i, *station) for station, i in number.items()], "at int, line int, station int")
    n_parts, n_failed = (F.coalesce(c, F.lit(0).cast("long")) for c in ("n_parts", "n_failed"))
    return known.join(counts, "at", "left").select(
        "line", "station", n_parts.alias("n_parts"), n_failed.alias("n_failed"),
        (F.col("n_failed") / F.col("n_parts")).alias("failure_rate"))
