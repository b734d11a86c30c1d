import os
import re
import tempfile
from pyspark.sql import functions as F
from tessera.plans.production import models as pm


def test_random_forest_scores_shape_and_repeatable(spark, sf001):
    a = pm.random_forest_scores(spark, sf001)
    n_test = spark.read.parquet(os.path.join(sf001, "numeric_test.parquet")).count()
    assert a.columns == ["Id", "score", "prediction"] and a.count() == n_test
    assert a.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    b = pm.random_forest_scores(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())


def test_extra_trees_holdout_counts(spark, sf001):
    row = pm.extra_trees_holdout(spark, sf001).collect()[0]
    labels = spark.read.parquet(os.path.join(sf001, "numeric_train.parquet")).groupBy("Response").count().collect()
    assert row.n_validation == sum(int(0.2 * r["count"]) for r in labels)
    assert row.n_fit + row.n_validation == sum(r["count"] for r in labels)
    assert -1 <= row.mcc <= 1


def test_planted_signal_is_learned(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    row = pm.extra_trees_holdout(spark, root).collect()[0]
    assert row.auc >= 0.55


def _thresholds(model):
    """The thresholds at which each forest of a fitted model splits its first feature."""
    return [{float(x) for x in re.findall(r"feature 0 <= (\S+?)\)", s.toDebugString)}
            for s in model.stages if hasattr(s, "toDebugString")]


def test_sampled_settings_on_grid_and_distinct():
    s = pm.sampled_settings()
    assert len(s) == len(set(s)) <= pm.MAX_TRIALS
    etas = set(pm.range_grid(*pm.ETA_RANGE))
    assert all(e in etas and 1000 <= n <= 8000 and n % 500 == 0 for e, n in s)
    assert s == pm.sampled_settings()


def test_grid_ranking(spark):
    rows = [(500, 3, 0.1), (1000, 3, 0.2), (500, 4, 0.2)]
    got = {(r.n_trees, r.max_depth): r.rank for r in pm._ranked(
        spark, rows, "n_trees int, max_depth int, mean_mcc double", "rank_test").collect()}
    assert got == {(500, 4): 1, (1000, 3): 2, (500, 3): 3}
