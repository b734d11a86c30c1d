"""Near-duplicate groups by SimHash fingerprints, compared with the help of pivot distance tables.

A fingerprint bit is the majority of that bit over the hashes of a text's word shingles, so similar
texts differ in few bits. Each distinct fingerprint carries its Hamming distances to fixed reference
fingerprints (pivots). By the triangle inequality two fingerprints are at least as far apart as their
distances to any pivot differ, which discards most proposed pairs; the rest are compared bit by bit.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.session import stored
from tessera.sources.tables import table_path

SEED = 42
PIVOTS = 16
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int) -> int:
    """The unsigned 64-bit SimHash of a text's ``shingle``-word runs, repeats included; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fp``: each row's fingerprint as a signed long."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fp"])

    chosen = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return chosen.mapInArrow(rows, "doc_id long, fp long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def key_masks(max_bits: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_bits`` agree on all bits of at least one.

    The 64 bits are cut into ``max_bits + 2`` blocks; so many changed bits leave two blocks whole.
    """
    cuts = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


def pivot_distances(fp: Column, pivots: int = PIVOTS) -> Column:
    draw = random.Random(SEED)
    return F.array(*[F.bit_count(fp.bitwiseXOR(F.lit(_signed(draw.getrandbits(64))))).cast("tinyint")
                     for _ in range(pivots)])


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: every pair of different fingerprints at most ``max_bits`` apart, once."""
    masks = key_masks(max_bits)
    keys = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("key", "value")
    keyed = distinct.select("fp", pivot_distances(F.col("fp")).alias("far"), keys)
    a, b = keyed.alias("x"), keyed.alias("y")
    spread = F.greatest(*[F.abs(F.col("x.far")[i] - F.col("y.far")[i]) for i in range(PIVOTS)])
    differ = F.col("x.fp").bitwiseXOR(F.col("y.fp"))
    first_key = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(k)) for k, m in enumerate(masks)])
    return a.join(b, (F.col("x.key") == F.col("y.key")) & (F.col("x.value") == F.col("y.value"))
                  & (F.col("x.fp") < F.col("y.fp")) & (spread <= max_bits) & (F.bit_count(differ) <= max_bits)
                  & (first_key == F.col("x.key"))).select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` differing bits,
    the row's own included; null ids are passed over, and a group of null ids only has a null one.
    Null, empty and blank texts have fingerprint zero and link like any other. Shorter texts than
    ``shingle`` words count as one shingle. Other columns are ignored; repeated rows stay repeated.
    """
    marked = stored(fingerprints(docs, shingle, doc_id, text), "simhash")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("lowest")), "simhash-distinct")
    roots = connected_components(linked_fingerprints(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "lowest", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    groups = stored(rooted.join(lowest, "root").select("fp", "component_id"), "simhash-groups")
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, up to four differing bits."""
    return simhash_groups(spark.read.parquet(table_path(root, "documents")))
