"""Document quality from graded ratings, by ordinal regression on hashed text features.

All grades share one weight for each feature; ordered thresholds on the weighted sum part the grades
(a cumulative-link model). Features are the shares of hashed byte triples and of words that repeat
the word before them, over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import words as W
from tessera.llm.toxicity import held_out
from tessera.sources.tables import table_path

FEATURE_BITS = 11
#: Most rated texts that the model is fitted on.
MAX_RATINGS = 8_000
STEPS = 400
#: Brings feature shares to the order of one.
SCALE = 50.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, the text each belongs to, in order, and the size of each text in bytes."""
    parts = W.split_words(texts)
    data, offsets = W.utf8_bytes(texts)
    wide = data.astype(np.uint64)
    triples = wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:] if len(data) > 2 else wide[:0]
    number = (W.scramble(triples) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    inside = text[:len(number)] == text[2:] if len(data) > 2 else np.empty(0, bool)
    hashes, of = W.hash_words(parts), parts.text_of
    again = of[1:][(hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])] if len(hashes) else of
    return (np.concatenate([number[inside], np.full(len(again), 1 << FEATURE_BITS, np.int32)]),
            np.concatenate([text[:len(number)][inside], again]), np.maximum(np.diff(offsets), 1))


class GradeModel:
    """Weights and thresholds; grade k is likelier the further the text's sum is above threshold k."""

    def __init__(self, grades: int) -> None:
        self.weights = np.zeros((1 << FEATURE_BITS) + 1)
        self.thresholds = np.arange(grades - 1, dtype=float) - (grades - 2) / 2

    def fit(self, x: np.ndarray, grade: np.ndarray) -> None:
        """Full-batch Adam on the mean log-likelihood with a small penalty on large weights.

        Threshold gaps are fitted as logarithms, so that the thresholds keep their order.
        """
        gaps = np.log(np.diff(self.thresholds))
        value = np.concatenate([self.weights, self.thresholds[:1], gaps])
        mean, square, n = np.zeros_like(value), np.zeros_like(value), len(self.weights)
        for step in range(1, STEPS + 1 if len(grade) else 1):
            cuts = value[n] + np.concatenate([[0], np.cumsum(np.exp(value[n + 1:]))])
            below = self._below(x @ value[:n].astype(x.dtype), cuts)
            rows = np.arange(len(grade))
            low, high = below[rows, grade], below[rows, grade + 1]
            chance = np.maximum(high - low, 1e-9)
            slope = np.zeros_like(below)
            slope[rows, grade] += low * (1 - low) / chance
            slope[rows, grade + 1] -= high * (1 - high) / chance
            cut_slope = slope[:, 1:-1].mean(axis=0)
            tail = np.cumsum(cut_slope[::-1])[::-1]
            grad = np.concatenate([x.T @ (1 - low - high).astype(x.dtype) / len(grade) + 1e-4 * value[:n], tail[:1],
                                   tail[1:] * np.exp(value[n + 1:])])
            mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
            value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights = value[:n]
        self.thresholds = value[n] + np.concatenate([[0], np.cumsum(np.exp(value[n + 1:]))])

    @staticmethod
    def _below(total: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """For each text, the chance of a grade below 0, below 1, ... and below the number of grades."""
        inner = 1 / (1 + np.exp(-np.clip(cuts - total[:, None], -30, 30)))
        return np.column_stack([np.zeros(len(total)), inner, np.ones(len(total))])

    def above(self, texts: pa.Array) -> np.ndarray:
        """For each text, the chance of a grade of at least 1, at least 2, and so on."""
        number, text, size = _features(texts)
        total = np.bincount(text, self.weights[number], len(texts)) / size * SCALE
        return 1 - self._below(total, self.thresholds)[:, 1:-1]


def fit_grades(rated: DataFrame, grades: int) -> GradeModel:
    """Fit on rows ``text, grade`` with grades from 0 to ``grades - 1``; rows with null grades are left out.

    The caller bounds the number of rows: their features are gathered in one place.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = (1 << FEATURE_BITS) + 1
        for batch in batches:
            for piece in W.pieces(batch, "text", 1 << 20):
                number, text, size = _features(piece.column("text"))
                n = piece.num_rows
                for a in range(0, n, 256):
                    own = (text >= a) & (text < a + 256)
                    rows = min(256, n - a)
                    share = np.bincount((text[own] - a) * width + number[own], minlength=rows * width).reshape(rows, width)
                    share = (share / size[a:a + rows, None] * SCALE).astype(np.float16)
                    yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in share]), piece.column("grade").slice(a, rows)],
                                                     ["x", "grade"])

    rows = rated.where("grade IS NOT NULL").select("text", F.col("grade").cast("int").alias("grade"))
    found = rows.mapInArrow(count, "x binary, grade int").toArrow()
    x = np.frombuffer(b"".join(found["x"].to_pylist()), np.float16).reshape(-1, (1 << FEATURE_BITS) + 1).astype(np.float32)
    model = GradeModel(grades)
    model.fit(x, found["grade"].to_numpy())
    return model


def grade_documents(docs: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``above``, the chances of at least grade 1, 2, and so on.

    Null and empty texts are graded by the thresholds alone. Existing columns of these names are
    replaced; rows and other columns stay as they are.
    """
    docs = docs.drop("expected_grade", "above")
    held = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, text):
                above = held.value.above(piece.column(text))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(above.sum(axis=1)), pa.array(above.tolist(), pa.list_(pa.float64()))],
                                                 [*piece.schema.names, "expected_grade", "above"])

    return docs.mapInArrow(grade, T.StructType([
        *docs.schema.fields, T.StructField("expected_grade", T.DoubleType()), T.StructField("above", T.ArrayType(T.DoubleType()))]))


def label_grade() -> Column:
    """Grades from labels: 0 poor text, 1 sound but toxic, 2 sound."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is likelier sound than poor."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out(F.col("doc_id")))
    rated = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_RATINGS).select("doc_id", label_grade().alias("grade"))
    model = fit_grades(docs.join(F.broadcast(rated), "doc_id"), 3)
    tail = F.col("above")[0]
    return grade_documents(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "expected_grade",
                                               tail.alias("tail_probability"), (tail >= 0.5).alias("keep"))
