"""Alignment of two tokenizers over a corpus: which tokens of one cover the same text as which of the other.

The tokenizers' own spans are coarse cuts: character offsets on one side, byte spans of pieces on the
other. Where tokens share a character (parts of a multibyte character, bytes that stand for an unknown
one), the sizes of their decoded bytes cut further. Bytes at which tokens of both sides end then separate
the groups, and tokens that overlap are linked. How well two tokens belong together shows in the number
of documents that link them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import (
    JOINED,
    Remembered,
    byte_tokenizer,
    cut_texts,
    joined,
    laid_out,
    piece_tokenizer,
    strings,
)
from tessera.llm.words import pieces
from tessera.session import stored
from tessera.sources.tables import table_path

BATCH_BYTES = 3 << 20
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all runs ``starts[i] .. starts[i] + sizes[i] - 1``, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def refined_ends(spans: np.ndarray, whole: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end: by their span where it is ``whole``, else by decoded ``sizes`` from the last such end."""
    last = np.maximum.accumulate(np.where(whole, np.arange(len(spans)), -1))
    decoded = np.cumsum(sizes)
    known = last >= 0
    return decoded + np.where(known, spans[last] - decoded[last], 0)


class Aligner:
    """Token groups and links of stretches of text that both tokenizers treat alone."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        self.left, self.right = byte_tokenizer(byte_bpe), piece_tokenizer(piece_bpe)
        # The byte-level tokenizer writes each byte as one character.
        self.left_size = np.array([len(self.left.id_to_token(i)) for i in range(self.left.get_vocab_size())])
        known = range(self.right.get_piece_size())
        self.is_byte = np.array([self.right.is_byte(i) for i in known])
        self.right_bytes = [bytes([int(self.right.id_to_piece(i)[3:-1], 16)]) if self.is_byte[i]
                            else self.right.id_to_piece(i).replace("▁", " ").encode() for i in known]
        self.right_size = np.array([len(b) for b in self.right_bytes])
        self.ids = max(len(self.left_size), len(self.right_size))
        self.written = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.ids)], pa.large_binary())

    def __call__(self, values: pa.Array, together: int = JOINED) -> pa.Table:
        """For each stretch: counts, its ``links`` (two 4-byte ids each), its ``groups`` as text, and if it is ``lost``.

        A stretch starts with a space, which the piece tokenizer adds itself. Stretches are lost if their
        pieces don't give back the text.
        """
        texts, place = joined(values, together)
        right = [[(p.id, p.begin, p.end) for p in found.pieces]
                 for found in self.right.encode([t[1:] for t in texts], return_type="proto", num_threads=1)]
        lost = np.array([b"".join([self.right_bytes[i] for i, _, _ in found]) != text.encode()
                         for text, found in zip(texts, right)], bool)
        if lost.any() and together > 1:
            return self(values, 1)
        texts, right = ["" if x else t for x, t in zip(lost, texts)], [[] if x else r for x, r in zip(lost, right)]
        left = self.left.encode_batch(texts, add_special_tokens=False)

        data = np.frombuffer("".join(texts).encode(), np.uint8)
        letters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        sizes = np.array([len(t.encode()) for t in texts], np.int64)
        base = np.cumsum(sizes) - sizes
        a = np.array([i for e in left for i in e.ids], np.int64)
        of = np.repeat(np.arange(len(texts)), [len(e) for e in left])
        spans = np.array([s for e in left for s in e.offsets], np.int64).reshape(-1, 2)
        spans += np.searchsorted(letters, base)[of, None]
        whole = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        a_end = refined_ends(letters[spans[:, 1]], whole, self.left_size[a])

        flat = np.array([p for r in right for p in r], np.int64).reshape(-1, 3)
        of = np.repeat(np.arange(len(texts)), [len(r) for r in right])
        b = flat[:, 0]
        b_end = refined_ends(base[of] + flat[:, 2] + 1, ~self.is_byte[b] | (flat[:, 2] > flat[:, 1]), self.right_size[b])

        lengths = np.empty(len(place), np.int64)
        lengths[place] = pc.binary_length(values).to_numpy()
        gone = np.zeros(len(place), bool)
        if together == 1:
            gone = lost
            lengths[gone] = 0
        ends = np.concatenate([[0], np.cumsum(lengths)])
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        first = np.searchsorted(b_end, np.append(0, a_end)[:-1], "right")
        links = np.searchsorted(b_end, a_end, "left") - first + 1
        pairs = np.stack([np.repeat(a, links), b[spread(first, links)]], 1).astype("<u4")

        a_at, b_at = np.searchsorted(a_end, ends, "right"), np.searchsorted(b_end, ends, "right")
        link_at = np.concatenate([[0], np.cumsum(links)])[a_at]
        side = np.concatenate([2 * np.searchsorted(cuts, a_end), 2 * np.searchsorted(cuts, b_end) + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        step = np.diff(side, append=side[-1:] + 2)
        mark = np.where(step == 0, 0, np.where((step == 1) & (side % 2 == 0), 1, 2))
        text = self.written.take(pa.array(mark * self.ids + np.concatenate([a, b])[order]))
        text_at = np.frombuffer(text.buffers()[1], np.int64)[a_at + b_at] if len(text) else 0 * a_at
        counts = {"n_a": a_at, "n_b": b_at, "n_groups": np.searchsorted(cuts, ends, "right"), "n_links": link_at}
        return pa.table({
            **{name: np.diff(at) for name, at in counts.items()}, "lost": gone,
            "links": strings(link_at * 8, pairs, pa.large_binary()),
            "groups": strings(text_at, text.buffers()[2] or b"", pa.large_binary()),
        }).take(pa.array(place))


@lru_cache(maxsize=2)
def aligner(byte_bpe: str, piece_bpe: str) -> Remembered:
    return Remembered(Aligner(byte_bpe, piece_bpe))


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and how often each occurs."""
    keys = np.sort(keys)
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.diff(np.append(at, len(keys)))


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int32)))


def token_groups(docs: DataFrame, byte_bpe: str, piece_bpe: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document with its token groups, and one row a block of documents with the tokens linked there.

    Document rows have ``block, doc_id``, the counts, ``groups``, and which ``words`` of the block's list occur
    how many ``times``. A block's own row comes first and has, for each word, the number of links (``sizes``) and
    the linked pairs (``pairs``), and for each pair its ids ``a`` and ``b`` and the documents that link it (``held``).
    """
    lists = ["words", "times", "sizes", "pairs", "a", "b", "held"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(byte_bpe, piece_bpe)
        block = TaskContext.get().partitionId() << 32
        empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        for batch in (p for some in batches for p in pieces(some, "text", BATCH_BYTES)):
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            filled = pc.binary_length(texts).to_numpy() > 0
            parts = cut_texts(pc.binary_join_element_wise(empty, texts, space))
            found = known(parts.values)
            codes = parts.codes.to_numpy()
            of = np.repeat(np.arange(len(texts)), np.diff(parts.first))
            filled &= np.bincount(of, found["lost"].to_numpy()[codes], len(texts)) == 0
            counts = [np.bincount(of, found[c].to_numpy()[codes], len(texts)).astype(np.int64) * filled for c in COUNTS]
            written, bounds = laid_out(parts, found["groups"])
            groups = strings(bounds, written, pa.large_string())
            groups = pc.if_else(pa.array(filled), pc.utf8_rtrim(groups, ";"), "")

            keep = filled[of]
            words, times = _runs(of[keep] * len(parts.values) + codes[keep])
            owner, words = np.divmod(words, max(len(parts.values), 1))
            sizes = found["n_links"].to_numpy()
            ids = np.frombuffer(b"".join(found["links"].to_pylist()), "<u4").reshape(-1, 2).astype(np.int64)
            pairs, _ = _runs(ids[:, 0] << 32 | ids[:, 1])
            linked = np.searchsorted(pairs, ids[:, 0] << 32 | ids[:, 1])
            start = np.cumsum(sizes) - sizes
            held, _ = _runs(np.repeat(owner, sizes[words]) * max(len(pairs), 1) + linked[spread(start[words], sizes[words])])
            held = np.bincount(held % max(len(pairs), 1), minlength=len(pairs))

            one, none = np.array([0, 1]), np.zeros(len(texts) + 1, np.int64)
            own = [sizes, linked, pairs >> 32, pairs & 0xFFFFFFFF, held]
            of_block = [_lists(0 * one, codes[:0])] * 2 + [_lists(one * len(x), x) for x in own]
            of_docs = [_lists(np.searchsorted(owner, np.arange(len(texts) + 1)), x) for x in (words, times)]
            of_docs += [_lists(none, codes[:0])] * 5
            head = [pa.array([block]), pa.array([True]), pa.nulls(1, batch.schema.field("doc_id").type),
                    *[pa.array([0])] * 4, pa.array([""])]
            rows = [pa.array(np.full(len(texts), block)), pa.array(np.zeros(len(texts), bool)), batch.column("doc_id"),
                    *map(pa.array, counts), groups.cast(pa.string())]
            names = ["block", "own", "doc_id", *COUNTS, "groups", *lists]
            yield pa.RecordBatch.from_arrays(head + of_block, names)
            yield pa.RecordBatch.from_arrays(rows + of_docs, names)
            block += 1

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(align, ", ".join([f"block long, own boolean, doc_id {kind}", *[f"{c} long" for c in COUNTS],
                                             "groups string", *[f"{c} array<int>" for c in lists]]))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``a, b, documents, best``: linked token ids, how many documents link them, and if none of a's pairs has more."""
    held = blocks.select(F.inline(F.arrays_zip("a", "b", "held")))
    counts = held.where("held > 0").groupBy("a", "b").agg(F.sum("held").alias("documents"))
    # A token has at most as many partners as the other vocabulary has entries.
    most = F.max("documents").over(Window.partitionBy("a"))
    return counts.withColumn("best", F.col("documents") == most)


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str, whole_groups: bool = True,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token groups under both tokenizers, and how common its links are in the corpus.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum``. ``groups`` lists ids as
    ``a1,a2|b1;a3|b2,b3``; without ``whole_groups`` it is the list's SHA-256 digest, which takes less room.
    ``n_best`` counts the links whose pair is in as many documents as any pair of its first token, and
    ``count_sum`` adds up all links' documents.

    Both sides encode the text with one space in front and special tokens' strings as plain text. Null and
    empty texts, and texts that the pieces don't give back (those with U+2581), have no tokens: zeros and an
    empty string. Every input row counts as a document. The tokenizers' paths must be readable by all
    executors. A text takes about 100 times its size in the memory of a task.
    """
    found = token_groups(docs, byte_bpe, piece_bpe, doc_id, text)
    if not whole_groups:
        found = found.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
    found = stored(found, "token-groups")
    blocks = found.where("own")
    counts = stored(pair_counts(blocks), "token-pairs")
    asked = blocks.select(F.col("block").alias("in_block"), F.posexplode(F.arrays_zip("a", "b")).alias("pair", "ids"))
    asked = asked.select("in_block", "pair", "ids.a", "ids.b").join(counts, ["a", "b"])
    asked = asked.select("in_block", "pair", "documents", "best")

    def weigh(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        own = rows.filter(rows["own"]).to_batches()[0]
        rows = rows.filter(pc.invert(rows["own"])).combine_chunks()
        sizes, linked = (own.column(c).values.to_numpy()[own.column(c).offsets[0].as_py():] for c in ("sizes", "pairs"))
        values = np.zeros((2, int(linked.max(initial=-1)) + 1), np.int64)
        at = pairs["pair"].to_numpy()
        values[:, at] = pairs["best"].to_numpy(), pairs["documents"].to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        result = []
        for value in values:
            of_word = np.diff(np.concatenate([[0], np.cumsum(value[linked])])[ends])
            words, times = (pc.list_flatten(rows[c]).to_numpy() for c in ("words", "times"))
            so_far = np.concatenate([[0], np.cumsum(of_word[words] * times)])
            lengths = pc.list_value_length(rows["words"]).to_numpy()
            result.append(pa.array(np.diff(so_far[np.concatenate([[0], np.cumsum(lengths)])])))
        kept = ["doc_id", *COUNTS, "groups"]
        return pa.table([*[rows[c] for c in kept], *result], [*kept, "n_best", "count_sum"])

    kind = found.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups string, n_best long, count_sum long"
    mine = found.drop("a", "b", "held")
    return mine.groupBy("block").cogroup(asked.groupBy("in_block")).applyInArrow(weigh, schema)


def document_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer divide each document; ``folder`` holds both models."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(root, "documents"))
    found = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
                         whole_groups=False)
    return found.withColumnRenamed("groups", "groups_sha256")
