"""Packing of tokenised documents into training sequences of a fixed length, without padding if possible.

Only the number of pieces of each length decides how they are packed. Patterns of two to four lengths
that fill a sequence exactly are listed, and non-negative least squares say how often each is repeated,
so that together they use up the pieces. The repeats are rounded, what is left is packed best-fit from
the longest down, and every piece then looks up its place by its length and its number in that length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import byte_encoder, encode_texts
from tessera.llm.words import pieces
from tessera.session import stored
from tessera.sources.tables import table_path

LENGTH = 2048
END_ID = 0
BATCH_BYTES = 12 << 20
ROUNDS = 400


class Slots(NamedTuple):
    """Places for pieces, sorted by length: pieces number ``start`` and up of a length, ``each`` in a sequence."""

    length: np.ndarray
    start: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def exact_patterns(present: np.ndarray, length: int) -> np.ndarray:
    """Rows of up to four of the ``present`` lengths that add up to ``length``, the longest first, 0 for none.

    Beside a first length, the rest is one piece, or is shared between two or three in several ways.
    """
    first = np.flatnonzero(present)
    found = [np.stack([first, length - first, 0 * first, 0 * first], 1)]
    for part in (2, 3, 4, 6, 10):
        second = (length - first) // part
        third = length - first - second
        found.append(np.stack([first, third, second, 0 * first], 1))
        found.append(np.stack([first, third - third // 2, third // 2, second], 1))
    rows = -np.sort(-np.concatenate(found), axis=1)
    has = np.append(present, np.zeros(length + 1 - len(present), bool))
    has[0] = True
    return np.unique(rows[has[rows].all(axis=1)], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """How often to repeat each pattern, so that the lengths used come near ``counts`` in least squares.

    Accelerated gradient steps, cut off at zero. Lengths weigh by their size: short pieces that are left
    over fill gaps, long ones don't.
    """
    weight = np.arange(len(counts)) / len(counts)
    weight[0] = 0

    def used(repeats: np.ndarray) -> np.ndarray:
        return sum(np.bincount(column, repeats, len(counts)) for column in patterns.T)

    def slope(x: np.ndarray) -> np.ndarray:
        return (weight * (used(x) - counts))[patterns].sum(axis=1)

    top = np.ones(len(patterns))
    for _ in range(30):
        top = (weight * used(top))[patterns].sum(axis=1)
        norm = np.linalg.norm(top)
        top /= norm or 1.0
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - slope(ahead) / (1.05 * norm or 1.0))
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, repeats, pace = new + (pace - 1) / next_pace * (new - repeats), new, next_pace
    return repeats


def best_fit(counts: np.ndarray, length: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Equal sequences with their number and content (length, pieces), filled from the longest piece down.

    A piece goes where the least room is left that holds it. That sequence then stays the best for pieces
    of the same length, so whole groups of equal sequences are filled at once.
    """
    room: list[list[tuple[int, list]]] = [[] for _ in range(length + 1)]
    for size in np.flatnonzero(counts)[::-1]:
        size, left = int(size), int(counts[size])
        for free in range(size, length + 1):
            while left and (room[free] or free == length):
                number, content = room[free].pop() if room[free] else (left, [])
                fits = free // size
                full = min(number, left // fits)
                rest = left - full * fits if full < number else 0
                if full:
                    room[free - full // full * fits * size].append((full, [*content, (size, fits)]))
                if rest:
                    room[free - rest * size].append((1, [*content, (size, rest)]))
                if content and number > full + (rest > 0):
                    room[free].append((number - full - (rest > 0), content))
                left -= full * fits + rest
            if not left:
                break
    return [group for groups in room for group in groups]


def plan_packing(counts: np.ndarray, length: int = LENGTH) -> Slots:
    """Slots for ``counts[n]`` pieces of each length n; every number of every length has exactly one place."""
    left = counts.astype(np.int64).copy()
    groups = [(int(left[length]), [(length, 1)])]
    left[length] = 0
    patterns = exact_patterns(left > 0, length)
    repeats = fit_repeats(patterns, left) if len(patterns) else np.zeros(0)
    for i in np.argsort(-repeats, kind="stable"):
        sizes, each = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        number = min(int(repeats[i] + 0.5), int((left[sizes] // each).min()))
        if number:
            left[sizes] -= number * each
            groups.append((number, list(zip(sizes.tolist(), each.tolist()))))
    rows, sequence = [], 0
    for number, content in groups + best_fit(left, length):
        offset = 0
        for size, each in content:
            rows.append((size, number * each, each, sequence, offset))
            offset += size * each
        sequence += number
    table = np.array(rows, np.int64).reshape(-1, 5)
    table = table[np.argsort(table[:, 0], kind="stable")]
    size, taken, each, first, offset = table.T
    before = np.cumsum(taken) - taken
    return Slots(size, before - before[np.searchsorted(size, size)], each, first, offset)


def places(slots: Slots, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, by their length and their number among the pieces of that length."""
    wide = np.int64(1) << 44
    at = np.searchsorted(slots.length * wide + slots.start, length * wide + number, "right") - 1
    turn = number - slots.start[at]
    return slots.sequence[at] + turn // slots.each[at], slots.offset[at] + turn % slots.each[at] * length


def tokenised_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, piece, start, tokens, length, part, number``: the documents' token ids, cut into pieces.

    ``tokens`` holds 4 little-endian bytes an id, ``end_id`` last. ``number`` counts the pieces of equal
    length in an input partition ``part``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(length + 1, np.int64), TaskContext.get().partitionId()
        encoder = byte_encoder(tokenizer)
        for batch in (p for b in batches for p in pieces(b, "text", BATCH_BYTES)):
            ids, bounds = encode_texts(batch.column("text"), encoder)
            ids = np.insert(ids, bounds[1:], end_id)
            sizes = np.diff(bounds) + 1
            count = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            end = sizes[row] - (count[row] - 1 - piece) * length
            start = np.maximum(end - length, 0)
            size = end - start
            order = np.argsort(size, kind="stable")
            ranked = size[order]
            number = np.empty(len(row), np.int64)
            number[order] = seen[ranked] + np.arange(len(row)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(size, minlength=length + 1)
            cuts = np.append((np.cumsum(sizes) - sizes)[row] + start, len(ids)) * 4
            tokens = pa.Array.from_buffers(pa.large_binary(), len(row), [
                None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), tokens,
                 pa.array(size), pa.array(np.full(len(row), part)), pa.array(number)],
                ["doc_id", "piece", "start", "tokens", "length", "part", "number"])

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, tokens binary, length long, part long, number long")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, tokens, sequence_id, offset``: where each piece of each document goes.

    A document is its token ids and ``end_id``. Documents of more than ``length`` ids are cut into pieces of
    ``length``, of which the first may be shorter. Null and empty texts consist of ``end_id`` alone. Every
    input row is packed, rows without an id or with a shared one too. ``tokenizer`` is the path of a
    byte-level tokenizer's JSON file that all executors can read. A text takes about 30 times its size in
    the memory of a task while it is tokenised.

    The driver holds one count a length, however many documents there are.
    """
    cut = stored(tokenised_pieces(docs, tokenizer, length, end_id, doc_id, text), "token-pieces")
    counts = cut.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    counts = stored(counts.select("part", "length", "pieces", before.alias("before")), "piece-counts")
    histogram = np.zeros(length + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        histogram[row.length] = row.pieces
    slots = plan_packing(histogram, length)

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places(slots, size.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = cut.join(counts.drop("pieces"), ["part", "length"])
    return placed.withColumn("at", place("length", F.col("before") + F.col("number"))).select(
        "doc_id", "piece", "start", "length", "tokens", "at.sequence_id", "at.offset")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, length, tokens, ends``: whole training sequences, and where each of their pieces ends."""
    content = F.array_sort(F.collect_list(F.struct("offset", "length", "tokens")))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), content.alias("content")).select(
        "sequence_id", "length",
        F.aggregate("content", F.lit(b""), lambda all_, c: F.concat(all_, c.tokens)).alias("tokens"),
        F.transform("content", lambda c: c.offset + c.length).alias("ends"))


def document_places(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a checksum of its token ids."""
    docs = spark.read.parquet(table_path(root, "documents"))
    packed = pack_documents(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")
