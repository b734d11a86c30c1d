import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ordering import global_row_number, previous_value, rank_codes, sort_permutation, with_neighbours


def _frame(spark, n=2000, seed=3):
    rnd = random.Random(seed)
    rows = [(i * 3 + rnd.randint(0, 2) * 0 + 7, rnd.choice([None, None, rnd.randint(0, 50) * 1.0]),
             rnd.choice(["train", "test"])) for i in range(n)]
    return spark.createDataFrame(rows, "Id long, v double, split string")


def test_global_row_number_matches_plain_window(spark):
    df = _frame(spark)
    for parts in (1, 3, 16):
        got = global_row_number(df, [F.col("v").asc_nulls_last(), "Id"], "pos", num_partitions=parts)
        want = df.withColumn("pos", F.row_number().over(Window.orderBy(F.col("v").asc_nulls_last(), "Id")))
        assert sorted(got.select("Id", "pos").collect()) == sorted(want.select("Id", "pos").collect())


def test_global_row_number_per_group(spark):
    df = _frame(spark)
    got = global_row_number(df, ["Id"], "pos", partition_by=["split"], num_partitions=5)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("split").orderBy("Id")))
    assert sorted(got.select("Id", "pos").collect()) == sorted(want.select("Id", "pos").collect())


def test_sort_permutation_example(spark):
    df = spark.createDataFrame([(1, 30.0), (2, None), (3, 10.0), (4, 20.0)], "Id long, c double")
    got = dict(sort_permutation(df, "Id", "c", "p").collect())
    assert got == {1: 2, 2: 0, 3: 3, 4: 1}


def test_previous_value_example(spark):
    df = spark.createDataFrame([(1, 30.0), (2, None), (3, 10.0), (4, 20.0)], "Id long, c double")
    got = dict(previous_value(df, "Id", ["Id"], "c", "prev").select("Id", (F.col("c") - F.col("prev")).alias("d")).collect())
    assert got == {1: None, 2: None, 3: None, 4: 10.0}


def test_rank_codes_numeric_order(spark):
    df = spark.createDataFrame([(10,), (2,), (10,), (None,)], "x int")
    got = dict(rank_codes(df, "x", "code").collect())
    assert got == {2: 0, 10: 1}


def test_first_rows_and_union(spark):
    from tessera.operators.joins import union_rows
    from tessera.operators.ordering import first_rows

    df = spark.createDataFrame([(i, float(i % 7)) for i in range(50)], "Id long, v double")
    assert [r.Id for r in first_rows(df, 3, [F.col("v").desc(), "Id"]).collect()] == [6, 13, 20]
    a = spark.createDataFrame([(1, 1.0, 0)], "Id long, x double, Response int")
    b = spark.createDataFrame([(2, 2.0)], "Id long, x double")
    got = sorted(union_rows({"train": a, "test": b}).collect())
    assert got == [(1, 1.0, 0, "train"), (2, 2.0, None, "test")]


def test_neighbours_match_plain_window(spark):
    df = _frame(spark).withColumn("v", F.when(F.col("Id") % 50 == 0, float("nan")).otherwise(F.col("v")))
    order = Window.partitionBy("split").orderBy(F.col("v").asc_nulls_last(), "Id")
    want = df.select("Id", F.lag("Id").over(order), F.lead("Id").over(order)).collect()
    for parts in (1, 3, 16):
        got = with_neighbours(df, ["v", "Id"], ["Id"], partition_by=["split"], num_partitions=parts)
        assert sorted(got.select("Id", "previous.Id", "next.Id").collect(), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
    assert with_neighbours(df.limit(0), ["v", "Id"], ["Id"]).count() == 0


def test_ranges_are_even_and_shuffled_once(spark):
    from tessera.operators.ordering import range_number

    df = spark.range(20_000).selectExpr("id AS Id", "double(id % 3) AS v")
    ranged = df.withColumn("part", range_number(df, ["v", "Id"], 8)).repartitionById(8, "part")
    sizes = [r["count"] for r in ranged.groupBy("part").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 20_000 / 8
    placed = ranged.withColumn("before", F.lag("Id").over(Window.partitionBy("part").orderBy("v", "Id")))
    assert placed._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
