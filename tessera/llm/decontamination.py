"""Finding benchmark items inside documents, also when they were slightly changed.

Windows of a document as long as an item get a SimHash fingerprint over their word shingles. A
multi-index over blocks of the items' fingerprints proposes every item within a Hamming radius: so
many changed bits leave some block nearly whole. The similarity of the weighted shingles, each
counted as often as it occurs, decides. A text somewhat shorter than an item is compared as a whole
with the items that share enough of its shingles. Windows that could not reach the similarity, because too few
of their shingles occur in any item, are passed over before fingerprinting.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import words as W
from tessera.sources.tables import table_path

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 20
BLOCKS = 5
#: Most items whose index a task holds at once; more items are looked for in further passes.
ITEMS_PER_PASS = 16_384
FILTER_BITS = 22
MATCH = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("similarity", T.DoubleType()),
                      T.StructField("start", T.LongType()), T.StructField("words", T.LongType())])
ARROW_MATCH = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("start", pa.int64()),
                                  ("words", pa.int64())]))


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, W.Words]:
    """The hash of each run of ``size`` words, with A-Z as a-z; runs may cross texts."""
    parts = W.split_words(texts)
    upper = (parts.data >= 65) & (parts.data <= 90)
    return W.hash_runs(W.hash_words(parts._replace(data=np.where(upper, parts.data + 32, parts.data))), size), parts


def _simhash(shingles: np.ndarray) -> np.ndarray:
    """Fingerprints of the rows of a matrix of shingle hashes."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8), axis=1).reshape(*shingles.shape, 64)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > shingles.shape[1], axis=1).view(np.uint64).ravel()


def weighted_similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / max(1, (a | b).total())


class ItemIndex:
    """Fingerprints, shingle weights and Hamming blocks of a bounded set of items."""

    def __init__(self, ids: list[int | None], texts: pa.Array, shingle: int, similarity: float) -> None:
        runs, parts = _shingles(texts, shingle)
        sizes = np.diff(parts.first)
        self.shingle, self.similarity = shingle, similarity
        rows = np.flatnonzero(sizes >= shingle)
        self.ids, self.sizes = [ids[i] for i in rows], sizes[rows]
        own = [runs[parts.first[i]:parts.first[i + 1] - shingle + 1] for i in rows]
        self.weights = [Counter(x.tolist()) for x in own]
        self.fingerprints = np.array([_simhash(x[None, :])[0] for x in own], np.uint64)
        runs = np.concatenate([np.empty(0, np.uint64), *own])
        order = np.argsort(runs, kind="stable")
        # The item of each shingle, in the order of the shingles.
        self.runs, self.item_of = runs[order], np.repeat(np.arange(len(own)), [len(x) for x in own])[order]
        self.known = np.unique(runs)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - FILTER_BITS)] = True
        # For each value of each block: the items, as bits, whose block differs in few enough bits.
        cuts = np.linspace(0, 64, BLOCKS + 1).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
        self.near = [np.packbits(np.bitwise_count(
            np.arange(int(mask) + 1, dtype=np.uint64)[:, None] ^ (self.fingerprints >> low & mask)) <= RADIUS // BLOCKS,
            axis=1) for low, mask in self.blocks]

    def _occurs(self, runs: np.ndarray) -> np.ndarray:
        """Which shingles occur in any item."""
        hit = self.filter[runs >> np.uint64(64 - FILTER_BITS)]
        at = np.flatnonzero(hit)
        hit[at] = np.isin(runs[at], self.known)
        return hit

    def _text_matches(self, runs: np.ndarray, hit: np.ndarray) -> list[dict]:
        best: dict[int, dict] = {}
        before = np.concatenate([[0], np.cumsum(hit)])
        for size in np.unique(self.sizes):
            width = int(size) - self.shingle + 1
            if width > len(runs):
                break
            starts = np.flatnonzero(before[width:] - before[:-width] >= self.similarity * width - 1e-9)
            for some in np.array_split(starts, len(starts) // 1024 + 1):
                if not len(some):
                    continue
                prints = _simhash(runs[some[:, None] + np.arange(width)])
                near = self.near[0][prints >> self.blocks[0][0] & self.blocks[0][1]]
                for table, (low, mask) in zip(self.near[1:], self.blocks[1:]):
                    near = near | table[prints >> low & mask]
                window, item = np.nonzero(np.unpackbits(near, axis=1, count=len(self.ids)))
                close = (self.sizes[item] == size) & (
                    np.bitwise_count(prints[window] ^ self.fingerprints[item]) <= RADIUS)
                for w, i in zip(some[window[close]].tolist(), item[close].tolist()):
                    found = weighted_similarity(Counter(runs[w:w + width].tolist()), self.weights[i])
                    if found >= max(self.similarity, best[i]["similarity"] + 1e-12 if i in best else 0):
                        best[i] = {"item_id": self.ids[i], "similarity": found, "start": w, "words": int(size)}
        for i in self._longer_items(runs):
            found = weighted_similarity(Counter(runs.tolist()), self.weights[i])
            if found >= self.similarity:
                best[i] = {"item_id": self.ids[i], "similarity": found, "start": 0, "words": len(runs) + self.shingle - 1}
        return [best[i] for i in sorted(best)]

    def _longer_items(self, runs: np.ndarray) -> list[int]:
        """Items longer than the text of these shingles that have enough of them to be similar."""
        widths = self.sizes - self.shingle + 1
        longer = (widths > len(runs)) & (self.similarity * widths <= len(runs) + 1e-9)
        if not longer.any():
            return []
        own = np.unique(runs)
        spans = zip(np.searchsorted(self.runs, own), np.searchsorted(self.runs, own, "right"))
        shared = np.bincount(np.concatenate([self.item_of[a:b] for a, b in spans]), minlength=len(widths))
        return np.flatnonzero(longer & (shared >= self.similarity * widths - 1e-9)).tolist()

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items found in it, each where it is most alike."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        runs, parts = _shingles(texts, self.shingle)
        if not len(runs) or not self.ids:
            return out
        hit = self._occurs(runs)
        counts = np.add.reduceat(np.append(hit, False).astype(np.int64), np.minimum(parts.first[:-1], len(hit)))
        least = self.similarity * (int(self.sizes.min()) - self.shingle + 1)
        for t in np.flatnonzero((counts >= least - 1e-9) & (np.diff(parts.first) >= self.shingle)):
            own = slice(parts.first[t], parts.first[t + 1] - self.shingle + 1)
            out[t] = self._text_matches(runs[own], hit[own])
        return out


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", matches: str = "matches",
               shingle: int = SHINGLE, similarity: float = SIMILARITY, item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """``docs`` with a column ``matches``: the items found in each text.

    A match has ``item_id``, ``similarity``, and the ``start`` and number of ``words`` of the window
    that is most like the item; the window is as long as the item, or the whole text if that is shorter. Case of A-Z is ignored. Items and texts of fewer than ``shingle``
    words match nothing, null ones neither. Repeated items are reported each. An existing column
    named ``matches`` is replaced; rows and other columns stay as they are.
    """
    spark = docs.sparkSession
    docs = docs.drop(matches)
    chosen = items.select(F.col(f"`{item_id}`").cast("long").alias("id"), F.col(f"`{item_text}`").alias("text"))
    passes = -(-chosen.count() // ITEMS_PER_PASS) or 1
    schema = T.StructType([*docs.schema.fields, T.StructField(matches, T.ArrayType(MATCH))])
    part = F.pmod(F.xxhash64("id", "text"), F.lit(2 * passes if passes > 1 else 1))
    found = docs.withColumn(matches, F.array().cast(schema[matches].dataType))
    for k in range(2 * passes if passes > 1 else 1):
        own = chosen.where(part == k).toArrow().combine_chunks()
        texts = own["text"].combine_chunks() if own.num_rows else pa.array([], pa.string())
        index = spark.sparkContext.broadcast(ItemIndex(own["id"].to_pylist(), texts, shingle, similarity))

        def add(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in W.pieces(batch, text):
                    new = index.value.matches(piece.column(text))
                    old = piece.column(matches).to_pylist()
                    yield pa.RecordBatch.from_arrays(
                        [*piece.columns[:-1], pa.array([a + b for a, b in zip(old, new)], ARROW_MATCH)], piece.schema.names)

        found = found.mapInArrow(add, schema)
    return found


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(table_path(root, "benchmark")))
    return found.select("doc_id", F.inline("matches"))
