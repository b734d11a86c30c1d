"""Production workload: reproducible validation splits and the failure metric.

The split keeps each class's failure rate: per Response class, a fixed quota of rows in a
seeded hash order goes to validation, so the result is the same on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.evaluation import confusion, stratified_split as split_rows
from tessera.plans import read_sql
from tessera.sources.tables import ID, LABEL, read_table


def stratified_split(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """``(Id, Response, is_validation)`` for every labelled train part."""
    labelled = read_table(spark, root, "numeric_train", [ID, LABEL])
    return split_rows(labelled, ID, LABEL, fraction, seed).select(ID, LABEL, "is_validation")


def mcc_score(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and Matthews correlation of a fixed stand-in prediction (Id mod 100 >= 50)
    against the train labels: the metric every model job reports, checked on known input."""
    labelled = read_table(spark, root, "numeric_train", [ID, LABEL])
    predicted = labelled.select(F.col(LABEL), (F.pmod(F.col(ID), F.lit(100)) >= 50).cast("int").alias("_p"))
    return confusion(predicted, LABEL, "_p")


STRATIFIED_SPLIT_SQL = read_sql(__file__, "stratified_split")
MCC_SCORE_SQL = read_sql(__file__, "mcc_score")
