from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tessera.operators.encoders import (
    apply_codes,
    apply_target_encoding,
    column_codes,
    fit_target_encoding,
    joint_vocabulary,
    label_encode,
    one_hot_encode,
)
from tessera.operators.pruning import fit_constant_columns, fit_constant_columns_by, rename_columns


def _train_test(spark):
    return spark.createDataFrame([(1, "T2", "train"), (2, None, "train"), (3, "T1", "test")], "Id long, c string, split string")


def test_joint_label_encode_with_missing(spark):
    df = _train_test(spark)
    vocab = joint_vocabulary(df, ["c"], fill_missing=True)
    got = dict(apply_codes(df, vocab, ["c"], ["Id"], fill_missing=True).select("Id", "c").collect())
    assert got == {1: 1, 2: 2, 3: 0}
    grouped = joint_vocabulary(df, ["c"], fill_missing=True, group=["split"])
    by_split = dict(apply_codes(df, grouped, ["c"], ["Id"], fill_missing=True, group=["split"]).select("Id", "c").collect())
    assert by_split == {1: 0, 2: 1, 3: 0}  # train alone: "T2" sorts before "missing"


def test_one_hot_vectors_hold_one_place(spark):
    df = _train_test(spark)
    vocab = joint_vocabulary(df, ["c"], fill_missing=True)
    rows = df.union(spark.createDataFrame([(4, "new", "test")], df.schema))
    got = {r.Id: r.c.toArray().tolist() for r in one_hot_encode(rows, vocab, ["c"], ["Id"]).collect()}
    # T1, T2, missing, and levels that the vocabulary lacks.
    assert got == {1: [0, 1, 0, 0], 2: [0, 0, 1, 0], 3: [1, 0, 0, 0], 4: [0, 0, 0, 1]}


def test_one_hot_with_very_many_levels(spark):
    df = spark.range(100_000).selectExpr("id Id", "concat('T', id) c", "if(id % 2 = 0, 'a', null) d")
    out = one_hot_encode(df, joint_vocabulary(df, ["c", "d"], fill_missing=True), ["c", "d"], ["Id"])
    sizes = out.select("Id", vector_to_array("d").alias("d"), F.col("c")).where("Id < 3").orderBy("Id").collect()
    assert [r.d for r in sizes] == [[1, 0, 0], [0, 1, 0], [1, 0, 0]]
    assert all(r.c.size == 100_001 and len(r.c.indices) == 1 for r in sizes) and len({r.c.indices[0] for r in sizes}) == 3


def test_target_encoding_unseen_and_missing(spark):
    train = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "Id long, c string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0)], "Id long, Response int")
    table, prior = fit_target_encoding(train, labels, "Id", "Response", ["c"])
    rows = spark.createDataFrame([(5, "a"), (6, "b"), (7, "z"), (8, None)], "Id long, c string")
    got = dict(apply_target_encoding(rows, table, prior, ["c"], ["Id"]).collect())
    assert got == {5: 0.5, 6: 1.0, 7: 0.5, 8: None}


def test_label_encode_numbers_numerically(spark):
    df = spark.createDataFrame([(10,), (2,), (10,)], "x int")
    assert [r.x_code for r in label_encode(df, ["x"], "_code").orderBy(F.col("x")).collect()] == [0, 1, 1]


def test_constant_columns_and_codes(spark):
    df = spark.createDataFrame([(1, None, 1, 1), (1, None, None, 2)], "a int, b int, c int, d int")
    assert fit_constant_columns(df, ["a", "b", "c", "d"]) == ["a", "b"]
    assert column_codes(["L0_S2_D34", "L0_S10_D216"]) == {"L0_S10_D216": 0, "L0_S2_D34": 1, "NaN": 2}
    assert rename_columns(df, "num_", "", ["a"]).columns == ["a", "num_b", "num_c", "num_d"]


def test_constant_columns_of_each_group(spark):
    df = spark.createDataFrame([(1, 1.0, "x", None), (1, 1.0, "y", None), (None, 2.0, "x", 3), (None, None, "x", 3)],
                               "g int, a double, b string, c int")
    assert fit_constant_columns_by(df, "g", ["a", "b", "c"]) == {1: ["a", "c"], None: ["b", "c"]}
    assert fit_constant_columns(df.where("g = 2"), ["a", "b"]) == ["a", "b"]
