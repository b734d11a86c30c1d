import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.llm import mixing


def test_targets_reshare_excess():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 300, 3) == pytest.approx([187.5, 75, 37.5])
    assert mixing.targets([10, 100, 190], [5, 2, 1], 300, 3) == pytest.approx([30, 180, 90])
    assert mixing.targets([0, 5], [5, 2], 5, 3) == pytest.approx([0, 5])
    assert mixing.targets([0], [5], 0, 3) == [0]


def test_quotas_are_exact():
    blocks = np.array([100, 0, 37, 5])
    quotas = np.zeros((7, 4), int)
    for shard, (sources, counts) in enumerate(mixing.split_quotas(np.arange(4), blocks, 7, np.random.default_rng(0))):
        quotas[shard, sources] = counts
    assert shard == 6
    assert quotas.sum(axis=0).tolist() == blocks.tolist() and np.ptp(quotas.sum(axis=1)) <= 3


def test_many_sources_and_shards():
    blocks = np.full(20_000, 50)
    deal = mixing.deal_blocks(blocks, 3_000)
    assert all(sum(r["counts"]) == 50 for r in deal)
    assert all(np.cumsum([0, *r["counts"][:-1]]).tolist() == r["starts"] for r in deal)
    assert mixing.deal_blocks(np.array([0, 0]), 5)[1]["counts"] == [] and mixing.deal_blocks(np.array([], int), 5) == []


def test_every_shard_has_its_own_partition(spark):
    df = spark.range(3000).selectExpr("id doc_id", "concat('s', id % 1000) source", "repeat('w ', 1 + id % 5) text")
    mixed = mixing.draw_mixture(df, shards=40).withColumn("task", F.spark_partition_id())
    homes = mixed.select("shard", "task").distinct().collect()
    assert len(homes) == len({r.shard for r in homes}) == len({r.task for r in homes}) == 40


def test_result_follows_the_tree(spark, monkeypatch):
    df = spark.range(500).selectExpr("id doc_id", "concat('s', id % 3) source", "repeat('w ', 1 + id % 5) text")
    before = {r.doc.doc_id: r.shards for r in mixing.plan_mixture(df, shards=4).collect()}
    whole = mixing.split_quotas

    def without_last_shard(sources, blocks, shards, draw):
        for shard, (of, counts) in enumerate(whole(sources, blocks, shards, draw)):
            yield of, counts * (shard < 3)

    monkeypatch.setattr(mixing, "split_quotas", without_last_shard)
    after = {r.doc.doc_id: r.shards for r in mixing.plan_mixture(df, shards=4).collect()}
    assert sum(map(len, after.values())) < 0.9 * sum(map(len, before.values()))


def test_targets_against_plain_version(spark):
    """Targets by bisection for the common share a unit of weight, and documents taken near them."""
    rng = np.random.default_rng(3)
    rows = [(i, None if i % 11 == 0 else f"s{int(rng.integers(6)) ** 2}", "w " * int(rng.integers(0, 40))) for i in range(4000)]
    got = mixing.plan_mixture(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    size = {}
    for _, source, text in rows:
        size[source] = size.get(source, 0) + len(text.split())
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total = sum(size.values())
    level, high = 0.0, 3.0 * total
    for _ in range(60):
        middle = (level + high) / 2
        below = sum(min(3 * size[s], middle * weight[s]) for s in names) < total
        level, high = (middle, high) if below else (level, middle)
    taken = dict.fromkeys(names, 0)
    for r in got:
        taken[r.doc.source] += r.copies * r["size"]
        assert r.copies <= 3 and r.source_size == size[r.doc.source]
        assert r.target == pytest.approx(min(3 * size[r.doc.source], level * weight[r.doc.source]), rel=1e-3)
    assert all(taken[r.doc.source] == pytest.approx(r.target, rel=0.02) for r in got)


def test_documents(spark, sf001):
    got = mixing.document_mixture(spark, sf001).cache()
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert got.count() == docs.count()
    words = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in got.collect()} == words
    assert got.where("taken > 3 * size").count() == 0
    total, target, taken = got.agg(F.sum("size"), F.sum(F.col("target") * F.col("size") / F.col("source_size")), F.sum("taken")).first()
    assert target == pytest.approx(total) and taken == pytest.approx(total, rel=0.03)
    of = {r.doc_id: r.source for r in docs.collect()}
    sums = {}
    for r in got.collect():
        s = sums.setdefault(of[r.doc_id], [r.target, 0])
        s[1] += r.taken
    assert all(b == pytest.approx(a, rel=0.05) for a, b in sums.values())
    assert sorted(got.collect()) == sorted(mixing.document_mixture(spark, sf001).collect())


def test_mixture_rows(spark):
    rows = [(i, "s%d" % (i % 3), "w " * (i % 7 + 1), 1) for i in range(600)] + [(None, None, None, 2), (3, None, "", 2), (3, None, "a", 2), (3, None, "a", 2)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, shard int")
    plan = mixing.plan_mixture(df, shards=4).collect()
    mixed = mixing.draw_mixture(df, shards=4).collect()
    assert len(plan) == len(rows) and len(mixed) == sum(r.copies for r in plan)
    assert all(len(r.shards) == r.copies for r in plan)
    by_shard = [sum(r.shard == s for r in mixed) for s in range(4)]
    assert sum(by_shard) == len(mixed) and min(by_shard) > 0.6 * max(by_shard)
    assert mixing.plan_mixture(df.limit(0)).count() == 0 and mixing.draw_mixture(df.limit(0)).count() == 0
