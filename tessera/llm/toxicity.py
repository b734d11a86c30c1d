"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

Both are models of the next byte after the bytes before it, so they know inflected and compounded
expressions that no word list has. A class's own counts are discounted and what is taken off goes to
a lower order that both classes share, counted in distinct contexts; an expression seen rarely is so
judged by nearly the same numbers in both models and moves the score little. Log-likelihoods are
compared per byte: of the word that the toxic model prefers most, of the worst few words, and of the
whole text. These three give the score.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import words as W
from tessera.session import stored, work_path
from tessera.sources.tables import table_path

ORDER = 6
#: Taken off every count: runs that a class has no more often than this say nothing by themselves.
DISCOUNT = 1.0
#: About how many byte runs one look-up table holds; more runs go to further tables.
MODEL_RUNS = 1 << 20
#: Size of the filter that keeps texts without a label out of the join with the labels (8 MB).
FILTER_BITS = 1 << 26
#: Most labelled texts that the final score curve is fitted on.
CURVE_TEXTS = 20_000
#: Ratio per byte from which a word counts towards a text's worst words, and how many those are.
NOTABLE = 0.15
WORST = 5


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data)


def _byte_runs(texts: pa.Array, order: int) -> tuple[np.ndarray, W.Words]:
    """For each byte of each word and the space after it, it and the bytes before it as one number.

    Words are lower-cased; what comes before a word counts as spaces.
    """
    parts = W.split_words(texts)
    sizes = parts.ends - parts.starts + 1
    ends = np.cumsum(sizes)
    line = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    place = np.arange(len(line)) - np.repeat(ends - sizes, sizes)
    inside = place < np.repeat(sizes, sizes) - 1
    line[inside] = _lower(parts.data[(np.repeat(parts.starts, sizes) + place)[inside]])
    runs = line.astype(np.uint64)
    for back in range(1, order):
        before = np.full(len(line), 32, np.uint64)
        before[back:] = np.where(place[back:] >= back, line[:-back], 32)
        runs |= before << np.uint64(8 * back)
    return runs, W.Words(line, ends - sizes, ends, parts.first)


def count_runs(labelled: DataFrame, order: int = ORDER) -> DataFrame:
    """``run, toxic, plain``: how often each byte run occurs in the texts of either label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.empty(0, np.uint64), np.empty((0, 2), np.int64)
        for batch in batches:
            for piece in W.pieces(batch, "text"):
                runs, parts = _byte_runs(piece.column("text"), order)
                label = np.repeat(piece.column("toxic").to_numpy()[parts.text_of], parts.ends - parts.starts)
                found = [np.unique(runs[label == x], return_counts=True) for x in (1, 0)]
                keys, at = np.unique(np.concatenate([total[0], *(f[0] for f in found)]), return_inverse=True)
                old, n = len(total[0]), len(found[0][0])
                sums = np.zeros((len(keys), 2), np.int64)
                sums[at[:old]] = total[1]
                sums[at[old:old + n], 0] += found[0][1]
                sums[at[old + n:], 1] += found[1][1]
                total = keys, sums
                if len(keys) > 4 * MODEL_RUNS:
                    yield table(*total)
                    total = np.empty(0, np.uint64), np.empty((0, 2), np.int64)
        yield table(*total)

    def table(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                                          ["run", "toxic", "plain"])

    counts = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        count, "run long, toxic long, plain long")
    return counts.groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"))


def run_ratios(counts: DataFrame, order: int = ORDER, discount: float = DISCOUNT) -> DataFrame:
    """``run, ratio, weight``: log of how much likelier the toxic model finds a run's last byte.

    A run that neither class has comes from the shared counts alone and so has ratio 0.
    """
    ahead = F.shiftrightunsigned("run", 8)
    shorter = F.col("run").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
    lower = counts.groupBy(shorter.alias("shorter")).agg(F.count("*").alias("contexts"))
    lower_sum = lower.groupBy(F.shiftrightunsigned("shorter", 8).alias("middle")).agg(F.sum("contexts").alias("middle_sum"))
    shared = lower.join(lower_sum, F.shiftrightunsigned("shorter", 8) == F.col("middle")).select(
        "shorter", (F.col("contexts") / F.col("middle_sum")).alias("shared"))
    context = counts.groupBy(ahead.alias("context")).agg(
        *[F.sum(c).alias(f"{c}_sum") for c in ("toxic", "plain")],
        *[F.sum(F.least(F.col(c), F.lit(discount))).alias(f"{c}_off") for c in ("toxic", "plain")])

    def rest(c: str) -> Column:
        return F.when(F.col(f"{c}_sum") > 0, F.col(f"{c}_off") / F.col(f"{c}_sum")).otherwise(1.0)

    def chance(c: str) -> Column:
        own = F.when(F.col(f"{c}_sum") > 0, F.greatest(F.col(c) - discount, F.lit(0.0)) / F.col(f"{c}_sum")).otherwise(0.0)
        return own + rest(c) * F.col("shared")

    return counts.join(context, ahead == F.col("context")).join(shared, shorter == F.col("shorter")).select(
        "run", F.log(chance("toxic") / chance("plain")).alias("ratio"), (F.col("toxic") + F.col("plain")).alias("weight"))


ENTRY = np.dtype([("run", np.uint64), ("ratio", np.float32)])


@cache
def _mapped(name: str) -> np.ndarray:
    return np.load(SparkFiles.get(name), mmap_mode="r")


class ToxicityModel:
    """Ratios of all byte runs, and the curve from a text's three measures to its score.

    The ratios lie in files that Spark copies to every executor. Tasks map them into memory, so they
    share one copy, and a model may be larger than a task's own memory.
    """

    def __init__(self, order: int) -> None:
        self.order, self.tables, self.curve = order, [], np.zeros(4)

    def add_ratios(self, ratios: DataFrame, runs: int) -> None:
        """Make tables of bounded size from the rows ``run, ratio``, of which there are at most ``runs``.

        The rows are stored by table, so each is read once. The tables go to the shared work folder, where
        executors fetch them; the driver holds one at a time.
        """
        spark = ratios.sparkSession
        count = runs // MODEL_RUNS | 1
        rows, folder = work_path(spark, "toxicity-ratios"), work_path(spark, "toxicity-tables")
        (ratios.select("run", "ratio", F.pmod("run", F.lit(count)).alias("share"))
         .repartition("share").write.partitionBy("share").parquet(rows))
        by_table = spark.read.schema("run long, ratio double, share long").parquet(rows)
        for k in range(count):
            own = by_table.where(F.col("share") == k).select("run", "ratio").toArrow()
            name = f"runs-{uuid.uuid4().hex}.npy"
            with tempfile.TemporaryDirectory(prefix="tessera-toxicity-") as local:
                np.save(os.path.join(local, name), self._table(own["run"].to_numpy().view(np.uint64), own["ratio"].to_numpy()))
                self._share(spark, os.path.join(local, name), f"{folder}/{name}")
            self.tables.append((name, self._shift(len(own))))

    @staticmethod
    def _share(spark: SparkSession, local: str, path: str) -> None:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        target = hadoop.Path(path)
        files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.copyFromLocalFile(hadoop.Path(f"file:{local}"), target)
        spark.sparkContext.addFile(files.makeQualified(target).toString())

    @staticmethod
    def _shift(count: int) -> np.uint64:
        return np.uint64(64 - max(10, count.bit_length() + 1))

    @classmethod
    def _table(cls, runs: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        """Runs lie at their hash or, where that place is taken, at the next free one after it."""
        shift = cls._shift(len(runs))
        home = ((runs * W.BASE) >> shift).astype(np.int64)
        order = np.argsort(home, kind="stable")
        at = np.arange(len(runs))
        at += np.maximum.accumulate(home[order] - at)
        # One free place stays at the end, where every search stops.
        table = np.zeros(max(1 << 64 - int(shift), int(at.max(initial=0)) + 1) + 1, ENTRY)
        table["run"][at], table["ratio"][at] = runs[order], ratios[order]
        return table

    @staticmethod
    def _look_up(table: np.ndarray, shift: np.uint64, runs: np.ndarray) -> np.ndarray:
        at = (runs * W.BASE) >> shift
        keys, values = table["run"], table["ratio"]
        same, out = keys[at] == runs, values[at]
        left = np.flatnonzero(~same & (out != 0))
        out[~same] = 0
        at = at[left]
        while len(left):
            at = at + np.uint64(1)
            same, value = keys[at] == runs[left], values[at]
            out[left[same]] = value[same]
            on = ~same & (value != 0)
            left, at = left[on], at[on]
        return out

    def _ratios(self, runs: np.ndarray) -> np.ndarray:
        """The ratio of each run; 0 for runs that no labelled text has."""
        if len(self.tables) == 1:
            return self._look_up(_mapped(self.tables[0][0]), self.tables[0][1], runs)
        out = np.zeros(len(runs), np.float32)
        share = runs % np.uint64(len(self.tables))
        for k, (name, shift) in enumerate(self.tables):
            own = np.flatnonzero(share == k)
            out[own] = self._look_up(_mapped(name), shift, runs[own])
        return out

    def measures(self, texts: pa.Array) -> np.ndarray:
        """For each text: the highest ratio per byte of a word, of its worst words, and of all words."""
        runs, parts = _byte_runs(texts, self.order)
        out = np.zeros((len(texts), 3))
        if not len(runs):
            return out
        total = np.add.reduceat(self._ratios(runs).astype(np.float64), parts.starts)
        size = (parts.ends - parts.starts).astype(np.float64)
        text = parts.text_of
        filled = np.flatnonzero(np.diff(parts.first))
        heads = parts.first[:-1][filled]
        out[filled, 2] = np.add.reduceat(total, heads) / np.add.reduceat(size, heads)
        # Only stretches of some weight can be among a text's worst ones, so only they are sorted.
        rate = total / np.maximum(size, 2 * self.order)
        some = np.flatnonzero(rate > NOTABLE)
        some = some[np.lexsort((-rate[some], text[some]))]
        nth = np.arange(len(some)) - np.searchsorted(text[some], text[some])
        np.add.at(out[:, 1], text[some[nth < WORST]], (rate[some[nth < WORST]] - NOTABLE) / WORST)
        np.add.at(out[:, 0], text[some[nth == 0]], rate[some[nth == 0]] - NOTABLE)
        return out

    def fit_curve(self, measures: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression on the three measures, slightly damped, by Newton's method."""
        x = np.column_stack([measures, np.ones(len(measures))])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))
            slope = x.T @ (toxic - p) - 0.01 * self.curve
            self.curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(4), slope)

    def scores(self, texts: pa.Array) -> np.ndarray:
        measures = np.column_stack([self.measures(texts), np.ones(len(texts))])
        return 1 / (1 + np.exp(-np.clip(measures @ self.curve, -30, 30)))


def fit_toxicity(labelled: DataFrame, order: int = ORDER) -> ToxicityModel:
    """Fit on rows ``text, toxic`` (0 or 1); rows with a null label are left out, null texts are empty.

    A fifth of the rows, chosen by a hash of the text, is kept from the counts and sets the score
    curve; at most about ``CURVE_TEXTS`` of them are read. All others are counted. With one class
    only, or no rows, every text scores by the share of toxic rows. ``labelled`` is read three times.
    """
    rows = (labelled.where("toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"))
            .withColumn("part", F.pmod(F.xxhash64("text"), F.lit(5 << 20))))
    counts = stored(count_runs(rows.where("part % 5 > 0"), order), "toxicity-runs")
    model = ToxicityModel(order)
    model.add_ratios(run_ratios(counts, order).where("ratio != 0"), counts.count())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, "text"):
                best, worst, mean = held.value.measures(piece.column("text")).T
                yield pa.RecordBatch.from_arrays([*map(pa.array, (best, worst, mean)), piece.column("toxic")],
                                                 ["best", "worst", "mean", "toxic"])

    held = labelled.sparkSession.sparkContext.broadcast(model)
    aside = rows.where("part % 5 = 0")
    share = min(1.0, CURVE_TEXTS / max(1, aside.count()))
    curve = (aside.where(F.col("part") < int(share * (5 << 20))).select("text", "toxic")
             .mapInArrow(measure, "best double, worst double, mean double, toxic int").toArrow())
    model.fit_curve(np.column_stack([curve[c].to_numpy() for c in ("best", "worst", "mean")]), curve["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher where the toxic label is likelier.

    Null and blank texts get the score of a text without any sign of toxicity. An existing column
    of the same name is replaced; rows and other columns stay as they are.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(score)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, text):
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(held.value.scores(piece.column(text)))],
                                                 [*piece.schema.names, score])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def likely_listed(rows: DataFrame, ids: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``ids``; all others stay.

    One bit for each hash of an id is broadcast, so the filter has the same size for any number of ids.
    """
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    marks = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(place) == F.col("_bucket"))
                     & (F.getbit(byte, (at % 8).cast("int")) == 1)).select(*rows.columns)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of all labelled documents outside the held-out fifth, stored.

    Documents are read once, however many labels there are. Few labels are broadcast; beyond that size
    Spark shuffles both sides by ``doc_id``, but few texts without a label. A document counts once for
    each of its label rows.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    texts = likely_listed(docs.select("doc_id", "text"), known, "doc_id")
    return stored(texts.join(known, "doc_id").select("text", "toxic"), "toxicity-rows")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    model = fit_toxicity(labelled_documents(docs, spark.read.parquet(table_path(root, "labels"))))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
