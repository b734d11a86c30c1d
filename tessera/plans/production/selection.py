"""Production workload: which measurement columns tree models split on, and tables of just those columns."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models as ml
from tessera.operators.encoders import apply_codes, joint_vocabulary
from tessera.operators.forests import split_counts
from tessera.plans.production.features import constant_columns
from tessera.plans.production.models import save_model
from tessera.session import stored, work_path
from tessera.sources.tables import FAMILIES, ID, LABEL, SPLIT, family_columns, read_family

#: A third of the columns compete for each split of the forest. With fewer, one informative column among hundreds is
#: hardly ever up for choice, and no column stands out.
FOREST = ml.ModelSpec("random_forest", {**ml.random_forest(50, 4, seed=100).params, "featureSubsetStrategy": "onethird"})
MODELS = (
    ("boosted_trees", ml.boosted_trees(5, 5, step=0.0075, subsample=0.8, feature_fraction=0.8)),
    ("extra_trees", ml.extra_trees(50, 4, seed=100)),
    ("random_forest", FOREST),
)
MIN_SPLITS = 10


def measurements(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Every part with all its measurement columns as numbers, and their names.

    Text cells become codes, numbered by column over both splits. Columns that are constant in train are
    left out.
    """
    rows, features = None, []
    for family in FAMILIES:
        dropped = set(constant_columns(spark, root, family))
        names = [c for c in family_columns(spark, root, family) if c not in dropped]
        part = read_family(spark, root, family)
        if family == "categorical":
            part = apply_codes(part, joint_vocabulary(part, names), names, [ID, SPLIT])
        kept = [ID, SPLIT, *([LABEL] if LABEL in part.columns else []), *names]
        rows = part.select(*kept) if rows is None else rows.join(part.select(*kept), [ID, SPLIT], "full")
        features += names
    return stored(rows, "measurements"), features


def count_splits(train: DataFrame, features: Sequence[str], models: Sequence[tuple[str, ml.ModelSpec]],
                 folder: str) -> DataFrame:
    """``model, feature, fscore`` of models fitted on ``train`` and saved under ``folder`` by name."""
    spark, found = train.sparkSession, None
    for name, spec in models:
        saved = os.path.join(folder, name)
        save_model(spark, ml.fit_model(train, features, spec, LABEL), spec, saved)
        counts = split_counts(spark, os.path.join(saved, "model"), features).select(
            F.lit(name).alias("model"), "feature", "fscore")
        found = counts if found is None else found.union(counts)
    return found


def model_feature_selection(spark: SparkSession, root: str, models: Sequence[tuple[str, ml.ModelSpec]] = MODELS,
                            min_splits: float = MIN_SPLITS) -> DataFrame:
    """How often each model splits on each measurement column, and if later models should use the column.

    A column is selected if any model splits on it more than ``min_splits`` times. The models, the counts
    (laid out like the ``feature_scores`` table) and the selected columns of all parts are saved.
    """
    rows, features = measurements(spark, root)
    base = work_path(spark, "feature-selection")
    train = rows.where(F.col(SPLIT) == "train").drop(SPLIT)
    scores = os.path.join(base, "feature_scores.parquet")
    count_splits(train, features, models, os.path.join(base, "models")).write.parquet(scores)
    counts = spark.read.parquet(scores)
    selected = counts.groupBy("feature").agg((F.max("fscore") > min_splits).alias("is_selected"))
    names = {r.feature for r in selected.where("is_selected").collect()}
    rows.select(ID, SPLIT, LABEL, *[c for c in features if c in names]).write.parquet(os.path.join(base, "selected"))
    return counts.join(selected, "feature").select("model", "feature", "fscore", "is_selected")
