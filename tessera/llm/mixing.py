"""Mixing sources to target weights: exact quotas, dealt to output shards by a splitting tree.

Each source is cut into blocks of documents, and its blocks are put in a random order. A source's
target says how many whole passes over the blocks it gives and how far a last pass goes. A tree then
halves the output shards again and again; at each fork the blocks of all sources that go left follow
a multivariate hypergeometric draw, as if all blocks had been shuffled together. Every shard so gets
an exact number of blocks of each source, draws them from the source's order where the last shard
stopped, and shuffles its own documents.

Both the number of shards and the size of a shard grow with the square root of the mixture: 100 MB
give about 30 shards, 100 TB about 30,000 of 3 GB each.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import stored
from tessera.sources.tables import table_path

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Blocks of all sources together, dealt out by size, and the least and most that one source gets.
BLOCKS = 1 << 20
FEWEST_BLOCKS, MOST_BLOCKS = 1 << 4, 1 << 16
#: A mixture of this many words times n * n has n shards.
SHARD_WORDS = 1 << 14
SEED = 17
#: Blocks above this part of a source's last pass count as large.
LARGE = 1 / 8
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], total: float, max_repeats: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``max_repeats`` times its size; the excess is reshared."""
    found = [0.0] * len(sizes)
    open_ = {i for i, s in enumerate(sizes) if s > 0}
    left = float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or open_:
            found[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
            left -= found[i]
        open_ = open_ - full if full else set()
    return found


def split_quotas(sources: np.ndarray, blocks: np.ndarray, shards: int,
                 draw: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shard in turn, the sources that it draws from and how many blocks of each, by a tree of random halvings.

    ``blocks`` holds the number of blocks of each source. Sources without blocks at a fork are left out
    below it, so the work grows with the blocks and not with sources times shards.
    """
    sources, blocks = sources[blocks > 0], blocks[blocks > 0]
    if shards == 1 or not len(blocks):
        yield from [(sources, blocks)] * shards
        return
    left = shards // 2
    part = draw.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    yield from split_quotas(sources, part, left, draw)
    yield from split_quotas(sources, blocks - part, shards - left, draw)


def deal_blocks(blocks: np.ndarray, shards: int) -> list[dict]:
    """Per source, its ``shards`` with the first place (``starts``) and number (``counts``) of the blocks they draw."""
    found = [{"nr": i, "shards": [], "starts": [], "counts": []} for i in range(len(blocks))]
    start = np.zeros(len(blocks), np.int64)
    tree = split_quotas(np.arange(len(blocks)), blocks, shards, np.random.default_rng(SEED))
    for shard, (sources, counts) in enumerate(tree):
        for i, first, count in zip(sources.tolist(), start[sources].tolist(), counts.tolist()):
            found[i]["shards"].append(shard)
            found[i]["starts"].append(first)
            found[i]["counts"].append(count)
        start[sources] += counts
    return found


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _blocks_of(words: int, total: int) -> int:
    """A power of two, so that blocks of a finer cut fall whole into those of a coarser one."""
    share = BLOCKS * words / total if total else 0
    return min(MOST_BLOCKS, max(FEWEST_BLOCKS, 1 << math.ceil(math.log2(max(share, 1)))))


def _planned(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
             max_repeats: int = MAX_REPEATS, shards: int | None = None, carried: Sequence[str] = ("*",),
             doc_id: str = "doc_id", source: str = "source", text: str = "text") -> tuple[DataFrame, int]:
    spark = docs.sparkSession
    size = word_count(F.col(f"`{text}`"))
    rows = docs.select(
        F.struct(*carried).alias("doc"), F.col(f"`{source}`").cast("string").alias("source"), size.alias("size"),
        F.xxhash64(F.lit(SEED), F.col(f"`{doc_id}`"), F.octet_length(F.col(f"`{text}`"))).alias("draw"))

    fine = stored(rows.groupBy("source", F.pmod("draw", F.lit(MOST_BLOCKS)).alias("fine"))
                  .agg(F.sum("size").alias("words")), "mix-blocks")
    totals = fine.groupBy("source").agg(F.sum("words").alias("words")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.words for r in totals]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(totals))], share * sum(sizes), max_repeats)
    passes = [int(g // s) if s else 0 for g, s in zip(goal, sizes)]
    shards = shards or max(1, math.ceil(math.sqrt(sum(goal) / SHARD_WORDS)))
    plan = stored(_table(spark, [
        {"of": r.source, "nr": i, "source_size": r.words, "parts": _blocks_of(r.words, sum(sizes)), "target": g,
         "passes": p, "rest": g - p * r.words} for i, (r, g, p) in enumerate(zip(totals, goal, passes))],
        "of: string, nr: int, source_size: long, parts: int, target: double, passes: int, rest: double"), "mix-plan")

    def with_plan(df: DataFrame) -> DataFrame:
        # One row per source, all of which the driver has just held.
        return df.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("source", "of")

    # Large blocks are drawn first, each with the chance that the last pass takes it, or come last;
    # small ones then fill what is left, so that even a source of few documents comes near its target.
    chance = F.pmod(F.xxhash64(F.lit(SEED + 1), "nr", "block"), F.lit(1 << 30)) / (1 << 30)
    turn = (F.when(F.col("words") <= F.col("rest") * LARGE, 1)
            .when(chance * F.col("source_size") < F.col("rest"), 0).otherwise(2))
    order = Window.partitionBy("nr").orderBy(turn, chance, "block")
    ordered = stored(
        with_plan(fine).groupBy("nr", (F.col("fine") % F.col("parts")).alias("block"), "source_size", "rest")
        .agg(F.sum("words").alias("words"))
        .select("nr", "block", "rest", (F.row_number().over(order) - 1).alias("place"),
                (F.sum("words").over(order) - F.col("words")).alias("before")), "mix-order")
    counts = {r.nr: r for r in ordered.groupBy("nr").agg(
        F.count("*").alias("blocks"), F.count_if(F.col("before") < F.col("rest")).alias("last")).collect()}
    drawn = np.array([p * counts[i].blocks + counts[i].last for i, p in enumerate(passes)], np.int64)
    deal = _table(spark, [r | {"blocks": counts[r["nr"]].blocks} for r in deal_blocks(drawn, shards)],
                  "nr: int, blocks: long, shards: array<int>, starts: array<long>, counts: array<long>")
    # One row per drawn block: the source's blocks in order, pass after pass.
    places = (
        deal.select("nr", "blocks", F.inline(F.arrays_zip("shards", "starts", "counts")))
        .select("nr", "blocks", F.col("shards").alias("shard"),
                F.explode(F.sequence("starts", F.col("starts") + F.col("counts") - 1)).alias("at"))
        .groupBy("nr", (F.col("at") % F.col("blocks")).alias("place"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "shard"))).alias("turns")))
    dealt = stored(ordered.join(places, ["nr", "place"], "left").select(
        "nr", "block", "before", F.coalesce("turns.shard", F.array().cast("array<int>")).alias("turns")), "mix-deal")

    inside = Window.partitionBy("nr", "block").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        with_plan(rows).withColumn("block", F.pmod("draw", F.col("parts"))).join(dealt, ["nr", "block"])
        .withColumn("start", F.col("before") + F.sum("size").over(inside) - F.col("size"))
        .withColumn("copies", F.col("passes") + (F.col("start") + F.col("size") / 2 < F.col("rest")).cast("int")))
    taken = placed.select("doc", "size", "source_size", "target", F.slice("turns", F.lit(1), F.col("copies")).alias("shards"))
    return taken.select("doc", "size", "source_size", "target", F.size("shards").alias("copies"), "shards"), shards


def plan_mixture(docs: DataFrame, **settings) -> DataFrame:
    """Input rows as ``doc`` with what the mixture takes of them.

    Added columns: ``size`` (words of the text, null counts as none), ``source_size``, ``target``,
    ``copies`` and ``shards`` (the output shard of each copy). Sources in code-point order, null last,
    get the ``weights`` in turn and share ``share`` times all words. A source is repeated at most
    ``max_repeats`` times; what it can't take goes to the others by weight. Equal input and settings
    give equal results. Rows that repeat are taken like others. Sources without words have target 0.
    Further settings: the number of ``shards`` (else it follows from the size of the mixture), the
    names of the columns ``doc_id``, ``source`` and ``text``, and the columns that ``doc`` has
    (``carried``, all by default): without the text, far less is shuffled.

    The driver reads one row per source and deals about a million blocks; tens of thousands of sources
    are fine. A task sorts one block at a time.
    """
    return _planned(docs, **settings)[0]


def draw_mixture(docs: DataFrame, **settings) -> DataFrame:
    """The mixture itself: each input row as often as it is taken, with its output ``shard``.

    Each shard is a partition of its own, in random order. Settings are those of :func:`plan_mixture`.
    An input column named ``shard`` is replaced.
    """
    plan, shards = _planned(docs, **settings)
    copies = plan.select("doc", F.posexplode("shards").alias("turn", "shard"))
    names = [c for c in docs.columns if c != "shard"]
    mixed = copies.withColumn("order", F.xxhash64(F.lit(SEED + 2), F.col("turn"), F.col("doc")))
    return (mixed.repartitionById(shards, "shard").sortWithinPartitions("order")
            .select(*[F.col("doc")[c].alias(c) for c in names], "shard"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mixture of all sources takes, and the output shard of each copy."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "source", "text")
    return plan_mixture(docs, carried=["doc_id"]).select(F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"), "shards")
