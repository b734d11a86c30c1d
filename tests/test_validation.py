from pyspark.sql import functions as F

from tessera.operators.evaluation import confusion, mcc_from_counts, stratified_folds
from tessera.plans.production import validation as pv
from tests.conftest import assert_same_rows


def test_stratified_split_matches_sql(spark, odd, sf001):
    for root in (odd, sf001):
        assert_same_rows(pv.stratified_split(spark, root), pv.STRATIFIED_SPLIT_SQL, root)


def test_mcc_score_matches_sql(spark, odd, sf001):
    for root in (odd, sf001):
        assert_same_rows(pv.mcc_score(spark, root), pv.MCC_SCORE_SQL, root)


def test_mcc_example(spark):
    assert abs(mcc_from_counts(2, 3, 1, 1) - 5 / 12) < 1e-12
    rows = [(1, 1)] * 2 + [(0, 0)] * 3 + [(0, 1)] + [(1, 0)]
    got = confusion(spark.createDataFrame(rows, "y int, p int"), "y", "p").collect()[0]
    assert (got.tp, got.tn, got.fp, got.fn) == (2, 3, 1, 1) and abs(got.mcc - 5 / 12) < 1e-12


def test_split_independent_of_partitioning(spark, sf001):
    a = {r.Id: r.is_validation for r in pv.stratified_split(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.Id: r.is_validation for r in pv.stratified_split(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_fold_sizes(spark):
    df = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1, 202)], "Id long, y int")
    sizes = {r.fold: r["count"] for r in stratified_folds(df, "Id", "y", 2).groupBy("fold").count().collect()}
    assert abs(sizes[0] - sizes[1]) <= 2 and sum(sizes.values()) == 201
    assert stratified_folds(df, "Id", "y", 2).where(F.col("fold").isNull()).count() == 0
