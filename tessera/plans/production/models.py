"""Production workload: failure models fitted, tuned, saved and applied with MLlib.

Every job reads the numeric feature table (train-constant columns dropped, row summary added);
its features are all columns but ``Id``, ``split`` and ``Response``. Fitted models are saved under
the session's shared work folder together with their specification, and scoring jobs load them
back without refitting. Splits and folds are the stratified, seeded ones of
:mod:`tessera.operators.evaluation`, so they do not depend on partitioning.
"""

from __future__ import annotations

import json
import os
import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models as ml
from tessera.operators.evaluation import confusion, cutoff_curve, stratified_folds, stratified_split
from tessera.operators.forests import nested_forest_scores
from tessera.plans.production.features import numeric_feature_table
from tessera.session import stored, work_path
from tessera.sources.tables import ID, LABEL, SPLIT

# Parameter grids of the tuning jobs (trees or rounds x depth).
FOREST_TREES = (500, 1000, 1500, 2000, 2500)
BOOSTING_ROUNDS = (2500, 3500, 4500, 5500, 6500)
DEPTHS = (3, 4, 5, 6, 7)
# Ranges (low, high, step) of the sampled boosting search, and its trial budget.
ETA_RANGE = (0.005, 0.01, 0.0005)
ROUNDS_RANGE = (1000, 8000, 500)
MAX_TRIALS = 400
#: Trees of the forest search that are fitted at once.
SEARCH_TREES_PER_FIT = 100


def feature_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """``(train rows, test rows, feature names)`` of the numeric feature table."""
    table = numeric_feature_table(spark, root)
    features = [c for c in table.columns if c not in (ID, SPLIT, LABEL)]
    train = table.where(F.col(SPLIT) == "train").drop(SPLIT)
    test = table.where(F.col(SPLIT) == "test").drop(SPLIT, LABEL)
    return train, test, features


def save_model(spark: SparkSession, model: PipelineModel, spec: ml.ModelSpec, folder: str,
               cutoff: float = 0.5) -> None:
    """Save a fitted model, its specification and the score from which it flags a part (one JSON line beside it)."""
    model.write().save(os.path.join(folder, "model"))
    spec_row = {"model_type": spec.model_type, "params": spec.params, "positive_weight": spec.positive_weight,
                "cutoff": cutoff}
    (spark.createDataFrame([(json.dumps(spec_row),)], "spec string").coalesce(1)
     .write.text(os.path.join(folder, "spec")))


def load_model(folder: str) -> PipelineModel:
    return PipelineModel.load(os.path.join(folder, "model"))


def _fit_and_score_test(spark: SparkSession, root: str, spec: ml.ModelSpec, name: str) -> DataFrame:
    train, test, features = feature_rows(spark, root)
    model = ml.fit_model(train, features, spec, LABEL)
    base = work_path(spark, name)
    save_model(spark, model, spec, os.path.join(base, "model"))
    ml.score(model, test, [ID]).write.parquet(os.path.join(base, "scores"))
    return spark.read.parquet(os.path.join(base, "scores"))


def random_forest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (500 trees, depth 5, entropy, seed 0) fitted on train, scoring every test part."""
    return _fit_and_score_test(spark, root, ml.random_forest(), "random_forest")


def extra_trees_scores(spark: SparkSession, root: str) -> DataFrame:
    """Extremely randomised trees (500, depth 5, entropy, seed 0) fitted on train, scoring test parts."""
    return _fit_and_score_test(spark, root, ml.extra_trees(), "extra_trees")


def boosted_trees_scores(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted boosted trees (failures x10, step 0.001, 4,500 rounds, depth 7) scoring test parts."""
    return _fit_and_score_test(spark, root, ml.boosted_trees(), "boosted_trees")


def cross_validate(spark: SparkSession, root: str, k: int = 2, spec: ml.ModelSpec | None = None) -> DataFrame:
    """Per stratified fold: its row count and the MCC of a model fitted on the other folds."""
    train, _, features = feature_rows(spark, root)
    data = stratified_folds(train, ID, LABEL, k, seed=0).cache()
    res = ml.cross_validate(data, features, spec or ml.random_forest(), LABEL, ID)
    data.unpersist()
    return spark.createDataFrame([(r["fold"], r["n"], r["mcc"]) for r in res], "fold int, n_rows bigint, mcc double")


def _holdout(spark: SparkSession, root: str, spec: ml.ModelSpec, fraction: float, name: str) -> DataFrame:
    train, _, features = feature_rows(spark, root)
    split = stratified_split(train, ID, LABEL, fraction, seed=0).cache()
    fit_rows, validation = split.where(~F.col("is_validation")), split.where(F.col("is_validation"))
    model = ml.fit_model(fit_rows.drop("is_validation"), features, spec, LABEL)
    save_model(spark, model, spec, os.path.join(work_path(spark, name), "model"))
    res = ml.evaluate(ml.score(model, validation, [ID, LABEL]), LABEL)
    n_fit = fit_rows.count()
    split.unpersist()
    return spark.createDataFrame([(n_fit, res["n"], res["mcc"], res["auc"])],
                                 "n_fit bigint, n_validation bigint, mcc double, auc double")


def failure_cutoff(spark: SparkSession, root: str, spec: ml.ModelSpec | None = None) -> DataFrame:
    """The Matthews correlation at every cut-off of a forest's scores on a held-out stratified fifth.

    The model is saved with its best cut-off, and every test part's score and flag at it are written.
    """
    spec = spec or ml.random_forest()
    train, test, features = feature_rows(spark, root)
    split = stratified_split(train, ID, LABEL, 0.2, seed=0)
    model = ml.fit_model(split.where("NOT is_validation").drop("is_validation"), features, spec, LABEL)
    curve = cutoff_curve(stored(ml.score(model, split.where("is_validation"), [ID, LABEL]), "held_out"), LABEL, "score")
    best = curve.where("is_best").first()
    cutoff = best["cutoff"] if best else 0.5
    base = work_path(spark, "failure_cutoff")
    save_model(spark, model, spec, os.path.join(base, "model"), cutoff)
    ml.score(model, test, [ID], cutoff).write.parquet(os.path.join(base, "flags"))
    return curve


def extra_trees_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Validation MCC and AUC of extra trees fitted on a stratified 80% of train parts."""
    return _holdout(spark, root, ml.extra_trees(), 0.2, "extra_trees_holdout")


def boosted_trees_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Validation MCC and AUC of weighted boosted trees fitted on a stratified 60% of train parts."""
    return _holdout(spark, root, ml.boosted_trees(), 0.4, "boosted_trees_holdout")


def _search(spark: SparkSession, root: str, specs: Sequence[ml.ModelSpec], k: int = 2) -> list[dict]:
    train, _, features = feature_rows(spark, root)
    data = stratified_folds(train, ID, LABEL, k, seed=0).cache()
    try:
        return ml.grid_search(data, features, specs, LABEL, ID)
    finally:
        data.unpersist()


def _ranked(spark: SparkSession, rows: list[tuple], schema: str, name: str) -> DataFrame:
    """Add ``rank`` by mean MCC (best first; ties to the first two columns ascending) and store."""
    order = sorted(range(len(rows)), key=lambda i: (-rows[i][2], rows[i][0], rows[i][1]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    df = spark.createDataFrame([(*row, rank[i]) for i, row in enumerate(rows)], schema + ", rank int")
    out = os.path.join(work_path(spark, name), "results")
    df.coalesce(1).write.parquet(out)
    return spark.read.parquet(out)


def forest_grid_search(spark: SparkSession, root: str, trees: Sequence[int] = FOREST_TREES,
                       depths: Sequence[int] = DEPTHS) -> DataFrame:
    """Two-fold stratified cross-validated MCC of random-forest settings (trees x depth).

    Each fold fits one forest, the largest. The first trees of it, cut off at a smaller depth, are the forests
    of all other settings.
    """
    train, _, features = feature_rows(spark, root)
    data = stored(stratified_folds(train, ID, LABEL, 2, seed=0), "forest-folds")
    spec, base = ml.random_forest(max(trees), max(depths)), work_path(spark, "forest_grid")

    def held_out(fold: int) -> DataFrame:
        model = ml.fit_model(data.where(F.col("fold") != fold).drop("fold"), features, spec, LABEL, SEARCH_TREES_PER_FIT)
        save_model(spark, model, spec, os.path.join(base, f"fold-{fold}"))
        scored = nested_forest_scores(model, os.path.join(base, f"fold-{fold}", "model"), data.where(F.col("fold") == fold),
                                      trees, depths, [LABEL])
        flagged = scored.withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
        return confusion(flagged, LABEL, "prediction", ["n_trees", "max_depth"]).toPandas()

    with ThreadPoolExecutor(max_workers=2) as pool:
        found = pd.concat(pool.map(held_out, (0, 1)))
    mean = found.groupby(["n_trees", "max_depth"])["mcc"].mean()
    rows = [(int(t), int(d), float(mcc)) for (t, d), mcc in mean.items()]
    return _ranked(spark, rows, "n_trees int, max_depth int, mean_mcc double", "forest_grid")


def extra_trees_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Two-fold stratified cross-validated MCC of 25 extra-trees settings (trees x depth)."""
    grid = [(t, d) for t in FOREST_TREES for d in DEPTHS]
    res = _search(spark, root, [ml.extra_trees(t, d) for t, d in grid])
    rows = [(t, d, r["mean_mcc"]) for (t, d), r in zip(grid, res)]
    return _ranked(spark, rows, "n_trees int, max_depth int, mean_mcc double", "extra_trees_grid")


def boosted_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Two-fold stratified cross-validated MCC and AUC of 25 boosting settings (rounds x depth)."""
    grid = [(n, d) for n in BOOSTING_ROUNDS for d in DEPTHS]
    specs = [ml.boosted_trees(n, d, step=0.001, subsample=1.0, feature_fraction="all", seed=100,
                              positive_weight=1.0) for n, d in grid]
    res = _search(spark, root, specs)
    rows = [(n, d, r["mean_mcc"], r["mean_auc"]) for (n, d), r in zip(grid, res)]
    return _ranked(spark, rows, "n_rounds int, max_depth int, mean_mcc double, mean_auc double", "boosted_grid")


def range_grid(low: float, high: float, step: float) -> list[float]:
    """Every value low, low + step, ..., high (inclusive), rounded to the step's decimals."""
    n = int(round((high - low) / step))
    decimals = max(0, -int(f"{step:e}".split("e")[1])) + 1
    return [round(low + i * step, decimals) for i in range(n + 1)]


def sampled_settings(seed: int = 100, budget: int = MAX_TRIALS) -> list[tuple[float, int]]:
    """Distinct (eta, rounds) grid points in a seeded random order, at most ``budget`` of them."""
    points = [(e, int(n)) for e in range_grid(*ETA_RANGE) for n in range_grid(*ROUNDS_RANGE)]
    random.Random(seed).shuffle(points)
    return points[:budget]


def sampled_boosting_search(spark: SparkSession, root: str, settings: Sequence[tuple[float, int]] | None = None) -> DataFrame:
    """Cross-validated AUC and MCC of seeded random (eta, rounds) settings within the trial budget."""
    settings = settings or sampled_settings()
    specs = [ml.boosted_trees(n, 5, step=e, subsample=0.8, feature_fraction=0.8, seed=100, positive_weight=1.0)
             for e, n in settings]
    res = _search(spark, root, specs)
    rows = [(i + 1, e, n, r["mean_auc"], r["mean_mcc"]) for i, ((e, n), r) in enumerate(zip(settings, res))]
    out = os.path.join(work_path(spark, "sampled_search"), "trials")
    spark.createDataFrame(rows, "trial int, eta double, n_rounds int, mean_auc double, mean_mcc double") \
        .coalesce(1).write.parquet(out)
    return spark.read.parquet(out)


# The model list of the ensemble jobs, by index.
ENSEMBLE = (ml.extra_trees(), ml.random_forest(), ml.boosted_trees())
IMPORTANCE_MODELS = (("random_forest", ml.random_forest()), ("extra_trees", ml.extra_trees()),
                     ("boosted_trees", ml.boosted_trees()))


def feature_importance(spark: SparkSession, root: str,
                       models: Sequence[tuple[str, ml.ModelSpec]] = IMPORTANCE_MODELS) -> DataFrame:
    """Per fitted model and feature, the normalised importance (0 for unused features)."""
    train, _, features = feature_rows(spark, root)
    train = train.cache()
    rows = []
    for name, spec in models:
        model = ml.fit_model(train, features, spec, LABEL)
        rows += [(name, f, v) for f, v in ml.importances(model, features)]
    train.unpersist()
    out = os.path.join(work_path(spark, "feature_importance"), "scores")
    spark.createDataFrame(rows, "model string, feature string, importance double").write.parquet(out)
    return spark.read.parquet(out)


def train_model_list(spark: SparkSession, train: DataFrame, features: Sequence[str],
                     specs: Sequence[ml.ModelSpec], folder: str) -> None:
    """Fit each spec on ``train`` and save it as ``<folder>/<index>``."""
    for i, spec in enumerate(specs):
        save_model(spark, ml.fit_model(train, features, spec, LABEL), spec, os.path.join(folder, str(i)))


def predict_model_list(df: DataFrame, folder: str, n_models: int, keep: Sequence[str]) -> DataFrame:
    """Score ``df`` with every saved model of ``folder``: ``score_<i>`` per model and their mean."""
    out = df.select(*keep, *[c for c in df.columns if c not in keep])
    for i in range(n_models):
        model = load_model(os.path.join(folder, str(i)))
        out = model.transform(out).select(*out.columns, ml.failure_probability(model).alias(f"score_{i}"))
    scores = [F.col(f"score_{i}") for i in range(n_models)]
    mean = scores[0]
    for s in scores[1:]:
        mean = mean + s
    return out.select(*keep, *scores, (mean / n_models).alias("mean_score"))


def model_ensemble_scores(spark: SparkSession, root: str, specs: Sequence[ml.ModelSpec] = ENSEMBLE) -> DataFrame:
    """The model list fitted on the stratified fit rows, saved, reloaded and scoring validation parts."""
    train, _, features = feature_rows(spark, root)
    split = stratified_split(train, ID, LABEL, 0.2, seed=0).cache()
    base = work_path(spark, "ensemble")
    folder = os.path.join(base, "models")
    train_model_list(spark, split.where(~F.col("is_validation")).drop("is_validation"), features, specs, folder)
    validation = split.where(F.col("is_validation")).drop("is_validation")
    out = os.path.join(base, "predictions")
    predict_model_list(validation, folder, len(specs), [ID, LABEL]).write.parquet(out)
    split.unpersist()
    return spark.read.parquet(out)


def test_set_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test parts scored by the model list fitted on all train parts, saved and loaded back."""
    train, test, features = feature_rows(spark, root)
    base = work_path(spark, "model_list")
    train_model_list(spark, train, features, ENSEMBLE, os.path.join(base, "models"))
    return score_saved_models(spark, test, os.path.join(base, "models"), len(ENSEMBLE), os.path.join(base, "predictions"))


def score_saved_models(spark: SparkSession, test: DataFrame, folder: str, n_models: int, out: str) -> DataFrame:
    """Load a saved model list (no refitting) and write one prediction table for ``test`` to ``out``."""
    scored = predict_model_list(test, folder, n_models, [ID]).withColumn(
        "prediction", (F.col("mean_score") >= 0.5).cast("int"))
    scored.write.parquet(out)
    return spark.read.parquet(out)


# Quick versions of the jobs above: MLlib fits boosting rounds one after the other, so thousands take half an hour.
QUICK_MODELS = (("random_forest", ml.random_forest(50)), ("extra_trees", ml.extra_trees(50)),
                ("boosted_trees", ml.boosted_trees(10, 4, step=0.1)))


def quick_boosted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted boosted trees of 20 rounds (step 0.1, depth 4) scoring every test part."""
    return _fit_and_score_test(spark, root, ml.boosted_trees(20, 4, step=0.1), "quick_boosted")


def quick_forest_search(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated MCC of four small random forests (20 or 50 trees, depth 3 or 5)."""
    return forest_grid_search(spark, root, (20, 50), (3, 5))


def quick_boosting_trials(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated AUC and MCC of three seeded random boosting settings of 5 to 10 rounds."""
    draw = random.Random(100)
    return sampled_boosting_search(spark, root, [(round(draw.uniform(0.05, 0.3), 3), draw.randint(5, 10)) for _ in range(3)])


def quick_model_average(spark: SparkSession, root: str) -> DataFrame:
    """Three quick models fitted, saved and reloaded: their scores of the validation parts and the average."""
    return model_ensemble_scores(spark, root, [spec for _, spec in QUICK_MODELS])


def quick_importances(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature contributes to each of the quick models, for feature selection to read."""
    return feature_importance(spark, root, QUICK_MODELS)
