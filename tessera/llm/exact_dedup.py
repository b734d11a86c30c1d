"""Exact deduplication by progressive refinement.

Rows are grouped by text length, then by a hash of the text's start, and only rows that still share
a group have their whole text hashed. What is shuffled for the first two steps is a few numbers a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import stored
from tessera.sources.tables import table_path

PREFIX_CHARS = 256


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical; a null text counts as empty. Of equal texts the row with the
    largest id stays (null ids rank lowest; of rows that repeat id and text, one stays). Rows whose
    text is alone keep themselves, with size 1. ``text_sha256`` is the SHA-256 of the whole text; for
    texts that the first two steps prove unique it is null unless ``digests`` asks for all of them.
    Other columns are ignored. An empty table gives an empty result.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    keys = stored(rows.select("doc_id", F.octet_length("text").alias("bytes"),
                              F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("start")), "dedup-keys")
    same_length = stored(keys.groupBy("bytes").count().where("count > 1").select("bytes"), "dedup-lengths")
    second = keys.join(same_length, "bytes", "left_semi")
    same_start = stored(second.groupBy("bytes", "start").count().where("count > 1").select("bytes", "start"),
                        "dedup-starts")
    survivors = second.join(same_start, ["bytes", "start"], "left_semi").select(F.col("doc_id").alias("id")).distinct()

    if digests:  # Every text is hashed where it lies, so that only its digest travels.
        rows = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    joined = rows.join(survivors.withColumn("shared", F.lit(True)), F.col("doc_id").eqNullSafe(F.col("id")), "left")
    shared = F.coalesce("shared", F.lit(False))
    hashed = stored(joined.select("doc_id", shared.alias("shared"),
                                  "text_sha256" if digests else F.when(shared, F.sha2("text", 256)).alias("text_sha256")),
                    "dedup-digests")
    alone = hashed.where("NOT shared").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "text_sha256")
    # Copies of one row are counted here, so that a hot text reaches the join as few rows as possible.
    counted = hashed.where("shared").groupBy("text_sha256", "doc_id").agg(F.count("*").alias("copies"))
    groups = stored(hashed.where("shared").groupBy("text_sha256")
                    .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "dedup-groups")
    placed = counted.join(groups, "text_sha256").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return alone.union(placed.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies of which, with every text's digest."""
    return exact_duplicates(spark.read.parquet(table_path(root, "documents")), digests=True)


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
