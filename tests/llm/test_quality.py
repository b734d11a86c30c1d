import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tessera.llm import quality


def test_thresholds_order_grades(spark):
    """Texts made up for the test: the more question marks, the lower the grade."""
    rows = [("ab cd ef " * 20 + "??? " * (9 * (2 - g)), g, 0) for g in (0, 1, 2) for _ in range(30)] + [("x", None, 0)]
    df = spark.createDataFrame(rows, "text string, grade int, above int")
    model = quality.fit_grades(df, 3)
    assert np.all(np.diff(model.thresholds) > 0)
    out = quality.grade_documents(df.union(df.limit(1)), model)
    assert out.count() == 92 and sorted(out.columns) == ["above", "expected_grade", "grade", "text"]
    means = [r[1] for r in sorted(out.where("grade IS NOT NULL").groupBy("grade").agg(F.avg("expected_grade")).collect())]
    assert means[0] < 0.7 < means[1] < 1.3 < means[2]
    above = model.above(pa.array([None, "", "a", "ab", " ", "??? " * 300_000]))
    assert np.all((above >= 0) & (above <= 1)) and np.all(above[:, 0] >= above[:, 1])


def test_no_rows(spark):
    df = spark.createDataFrame([], "text string, grade int")
    assert quality.grade_documents(df, quality.fit_grades(df, 4)).count() == 0


def test_held_out_accuracy(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    got = quality.document_grades(spark, root).join(labels, "doc_id").where("held_out")
    share = {r.quality: r.keep for r in got.groupBy("quality").agg(F.avg(F.col("keep").cast("int")).alias("keep")).collect()}
    assert share[1] > 0.97 and share[0] < 0.05
