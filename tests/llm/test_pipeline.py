import pytest

import corpus_pipeline
from pyspark.sql import functions as F


def read(spark, root, name="documents"):
    return spark.read.parquet(f"{root}/{name}.parquet")


def test_stages_take_effect(spark, sf001):
    docs = read(spark, sf001)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001).checkpoint()
        assert after.columns == docs.columns and after.exceptAll(docs).count() == 0
        kept[name] = docs.count() - after.count()
        docs = after
    assert all(kept.values()), kept
    assert docs.count() > 0.7 * read(spark, sf001).count()
    assert docs.groupBy(F.coalesce("text", F.lit(""))).count().where("count > 1").count() == 0
    mixture = corpus_pipeline.run(spark, sf001)
    assert mixture.columns == [*docs.columns, "shard"]
    assert mixture.select("doc_id").distinct().exceptAll(docs.select("doc_id")).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_odd_documents(spark, odd, name, stage):
    """Nulls in every column, repeated rows, a clashing column name, and no rows at all."""
    docs = read(spark, odd).select("doc_id", "text", "lang", "source", "n_chars").withColumn("row_key", F.lit(1))
    blank = docs.limit(1).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    docs = docs.union(docs.limit(5)).union(blank).union(blank)
    assert stage(spark, docs, odd).count() > 0
    assert stage(spark, docs.limit(0), odd).count() == 0


def test_copies_leave_one_row(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (None, "b"), (None, "b"), (None, None), (3, ""), (4, "c"), (4, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, corpus_pipeline.drop_copies(spark, df, "").collect()))
    assert got == sorted(map(str, [*spark.createDataFrame([(2, "a"), (None, "b"), (3, ""), (4, "c"), (4, "d")], df.schema).collect()]))
