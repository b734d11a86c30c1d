import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tessera.llm import toxicity


def corpus(spark, n=400):
    """Texts made up for the test: a third hold compounds of invented slurs."""
    draw = random.Random(7)
    plain = ["the", "of", "tanel", "ronis", "vatelo", "sumi", "et", "laro"]
    rows = []
    for i in range(n):
        w = [draw.choice(plain) + draw.choice(["", "s", "en"]) for _ in range(draw.randint(5, 200))]
        bad = i % 3 == 0
        if bad:
            w[draw.randrange(len(w))] = "Grzk" + draw.choice(["a", "or", "ling", "heit", "ist"])
        rows.append((" ".join(w), int(bad), i))
    return spark.createDataFrame(rows, "text string, toxic int, score int")


def test_new_compounds_are_found(spark):
    model = toxicity.fit_toxicity(corpus(spark))
    text = pa.array(["tanel of the sumi " * 40 + "grzkanto", "tanel of the sumi " * 40, None, "", " ", "GRZKOR", "word " * 200_000])
    high, low, null, empty, blank, alone, long = model.scores(text)
    assert high > 0.5 and alone > 0.5 and max(low, null, empty, blank, long) < 0.5 and null == empty == blank


def test_rows_and_columns_stay(spark):
    df = corpus(spark, 60)
    scored = toxicity.score_toxicity(df.union(df.limit(3)), toxicity.fit_toxicity(df))
    assert scored.columns == ["text", "toxic", "score"] and scored.count() == 63
    assert scored.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


@pytest.mark.parametrize("rows", ["false", "toxic = 0", "toxic = 1"])
def test_one_class_or_none(spark, rows):
    model = toxicity.fit_toxicity(corpus(spark, 60).where(rows))
    assert 0 <= model.scores(pa.array(["the grzkor"]))[0] <= 1


def test_held_out_accuracy(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    got = toxicity.document_toxicity(spark, root).join(labels, "doc_id").where("held_out")
    right = got.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()
    share = {r.toxic: r.share for r in right}
    assert share[0] > 0.98 and share[1] > 0.75


def test_more_runs_than_one_table_holds(spark, monkeypatch):
    texts = corpus(spark).select("text").toArrow()["text"].combine_chunks()
    whole = toxicity.fit_toxicity(corpus(spark)).scores(texts)
    monkeypatch.setattr(toxicity, "MODEL_RUNS", 100)
    assert abs(toxicity.fit_toxicity(corpus(spark)).scores(texts) - whole).max() < 0.01


def test_all_labels_are_used(spark):
    """Above the size that is broadcast too."""
    docs = spark.range(1000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    want = {(r.text, r.toxic) for r in docs.join(labels, "doc_id").where(~toxicity.held_out(F.col("doc_id"))).collect()}
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    try:
        for size in (usual, "-1"):
            spark.conf.set(limit, size)
            got = toxicity.labelled_documents(docs, labels).collect()
            assert len(got) == len(want) and {tuple(r) for r in got} == want
    finally:
        spark.conf.set(limit, usual)


def test_texts_without_label_are_left_out_before_the_join(spark):
    docs = spark.range(-5000, 5000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = docs.where("doc_id % 10 = 0").select("doc_id")
    for bits, most in ((toxicity.FILTER_BITS, 1010), (1 << 14, 2000)):
        left = toxicity.likely_listed(docs, labels, "doc_id", bits)
        assert left.columns == docs.columns and left.count() < most
        assert left.join(labels, "doc_id").count() == 1000


def test_every_run_keeps_its_ratio(spark):
    runs = np.random.default_rng(1).choice(1 << 40, 5000, replace=False)
    model = toxicity.ToxicityModel(6)
    rows = pa.table({"run": runs, "ratio": np.arange(1.0, 5001)})
    model.add_ratios(spark.createDataFrame(rows), len(runs))
    assert (model._ratios(runs.astype(np.uint64)) == np.arange(1, 5001)).all()
    assert not model._ratios(runs.astype(np.uint64) + np.uint64(1 << 40)).any()


def test_ratios_against_plain_kneser_ney(spark):
    rows = [(r.text, r.toxic) for r in corpus(spark, 30).collect()] + [(None, 1), ("", 0), ("É  the\tThe", 0)]
    order, off = 3, 1.0
    own = Counter(), Counter()
    for text, toxic in rows:
        for word in (text or "").encode().lower().split():
            line = b" " * (order - 1) + word + b" "
            own[toxic].update(line[i:i + order] for i in range(len(line) - order + 1))
    seen = set(own[0]) | set(own[1])
    contexts = Counter(run[1:] for run in seen)

    def chance(toxic, run):
        shared = contexts[run[1:]] / sum(n for lower, n in contexts.items() if lower[:-1] == run[1:-1])
        same = [n for other, n in own[toxic].items() if other[:-1] == run[:-1]]
        if not same:
            return shared
        return (max(own[toxic][run] - off, 0) + sum(min(n, off) for n in same) * shared) / sum(same)

    labelled = spark.createDataFrame(rows, "text string, toxic int")
    got = {r.run: r.ratio for r in toxicity.run_ratios(toxicity.count_runs(labelled, order), order, off).collect()}
    assert got.keys() == {int.from_bytes(run, "big") for run in seen}
    for run in seen:
        assert got[int.from_bytes(run, "big")] == pytest.approx(np.log(chance(1, run) / chance(0, run)), abs=1e-9)
