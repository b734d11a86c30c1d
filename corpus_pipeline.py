"""From raw documents to a training mixture: filter, deduplicate, decontaminate and mix.

Each stage takes the documents that the stage before it kept. ``run`` stores every stage's result, so
that lost executors never cost more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, exact_dedup, mixing, simhash, toxicity
from tessera.session import stored
from tessera.sources.tables import table_path


def _free(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; null and empty texts stay."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.fit_toxicity(toxicity.labelled_documents(docs, labels))
    score = _free(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, score=score).where(F.col(score) < 0.5).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id; null counts as empty text."""
    def row_key(doc_id: Column, digest: Column) -> Column:
        return F.concat_ws(":", digest, doc_id.cast("string"))

    key = _free(docs, "row_key")
    # The digests name the rows below, so they are needed for every text.
    copies = exact_dedup.exact_duplicates(docs, digests=True).where("NOT kept AND NOT doc_id <=> keep_id")
    gone = copies.select(row_key(F.col("doc_id"), F.col("text_sha256")).alias(key)).distinct()
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.withColumn(key, row_key(F.col("doc_id"), text)).join(gone, key, "left_anti").dropDuplicates([key]).drop(key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id.

    Documents without an id stay. Rows that share an id stay or go together.
    """
    groups = simhash.simhash_groups(docs, shingle=4, max_bits=4).where("doc_id IS NOT NULL")
    gone = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("gone"))
    return docs.join(gone.where("gone").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    matches = _free(docs, "matches")
    found = decontamination.find_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), matches=matches)
    return found.where(F.size(matches) == 0).drop(matches)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: documents as often as their source's target asks, by output shard."""
    return mixing.draw_mixture(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture made from the documents under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
