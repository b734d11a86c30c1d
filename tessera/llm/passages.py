"""Removal of passages that repeat anywhere in a corpus, by factoring texts against earlier ones.

Texts are parsed in the manner of relative Lempel-Ziv compression. The reference is the whole corpus,
indexed in blocks by anchor: every stretch of consecutive windows whose rarest-looking word run (the
minimizer) is the same goes to the block of that run, together with all other stretches that could
match it. Runs so common that their block would outgrow a task are counted beforehand, and windows
around them have a block for each wording. A block tells for each window whether it also starts
earlier. Back in its document, the matched windows are read greedily into the longest factors; because
every window is looked up, also those that reach over the end of one factor into the next are checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words as W
from tessera.session import stored
from tessera.sources.tables import table_path

WINDOW = 20
ANCHOR = 5
MAX_STRETCH = 32
KEY_BYTES = 6
SEEN_WINDOWS = 1 << 18
NO_ID = -(1 << 63)
#: Stretches from which a run's block is split. So many take about a quarter of a gigabyte to match.
FREQUENT = 1 << 18


def _minimizers(hashes: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """For each window of words, the smallest hash among its runs of ``anchor`` words."""
    runs, reach, width = W.hash_runs(hashes, anchor), 1, window - anchor + 1
    while 2 * reach <= width:
        runs, reach = np.minimum(runs[:-reach], runs[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(runs[:len(runs) - rest], runs[rest:]) if rest else runs


def _repeats(keys: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which entries have an equal key at an earlier (id, place); also the first entry and size of each key."""
    rank = np.unique(ids, return_inverse=True)[1].astype(np.int64) << 32 | places
    order = np.lexsort((rank, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(keys)))
    late = np.empty(len(keys), bool)
    late[order] = rank[order] > np.repeat(rank[order[heads]], sizes)
    return late, order[heads], sizes


class _Windows(NamedTuple):
    """``text`` numbers each word's text; the rest holds a window's first word, minimizer and whether a stretch starts."""

    parts: W.Words
    hashes: np.ndarray
    text: np.ndarray
    whole: np.ndarray
    lowest: np.ndarray
    new: np.ndarray


def _windows(texts: pa.Array, window: int, anchor: int) -> _Windows | None:
    """All windows that lie within one text; None if there are none."""
    parts = W.split_words(texts)
    hashes = W.hash_words(parts)
    text = parts.text_of
    whole = np.flatnonzero(text[:max(0, len(text) - window + 1)] == text[window - 1:])
    if not len(whole):
        return None
    lowest = _minimizers(hashes, window, anchor)[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (whole[1:] != whole[:-1] + 1) | (text[whole[1:]] != text[whole[:-1]])
    return _Windows(parts, hashes, text, whole, lowest, new)


def frequent_anchors(texts: DataFrame, window: int, anchor: int, limit: int,
                     piece_bytes: int = W.PIECE_BYTES) -> np.ndarray:
    """The minimizers of at least ``limit`` stretches in the column ``text``, in order.

    There are at most as many as all stretches divided by ``limit``. Tasks report only runs that they met
    twice or more: one met about once a task still fits its block.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.empty(0, np.uint64)]
        for batch in batches:
            for piece in W.pieces(batch, "text", piece_bytes):
                if (w := _windows(piece.column("text"), window, anchor)) is not None:
                    found.append(w.lowest[w.new])
        runs, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(runs[n > 1].view(np.int64)), pa.array(n[n > 1])], ["anchor", "n"])

    common = texts.select("text").mapInArrow(counts, "anchor long, n long").groupBy("anchor").agg(
        F.sum("n").alias("n")).where(F.col("n") >= limit)
    return np.sort(np.array([r["anchor"] for r in common.select("anchor").collect()], np.int64).view(np.uint64))


def _stretches(batch: pa.RecordBatch, window: int, anchor: int, frequent: np.ndarray,
               seen: tuple) -> tuple[pa.RecordBatch | None, tuple]:
    """The stretches of one piece of texts, and the repeated windows to remember for the next piece.

    A window already met in this task needs no look-up elsewhere, so a passage that very many texts
    share reaches its block about once a task rather than once a text. Other windows with a ``frequent``
    minimizer are stretches of their own and anchored by all their words.
    """
    found = _windows(batch.column("text"), window, anchor)
    if found is None:
        return None, seen
    parts, hashes, text, whole, lowest, new = found
    keys = W.hash_runs(hashes, window)[whole]
    ids = batch.column("doc_id").to_numpy()[text[whole]]
    places = whole - parts.first[text[whole]]
    known_keys, known_ids, known_places = seen
    all_keys, all_ids, all_places = (np.concatenate(x) for x in (
        (known_keys, keys), (known_ids, ids), (known_places, places)))
    late, heads, sizes = _repeats(all_keys, all_ids, all_places)
    late = late[len(known_keys):]
    # Most repeated first, so that the bounded memory holds the windows that save most.
    keep = heads[sizes > 1][np.argsort(-sizes[sizes > 1], kind="stable")[:SEEN_WINDOWS]]
    seen = all_keys[keep], all_ids[keep], all_places[keep]

    alone = np.isin(lowest, frequent) & ~late
    lowest = np.where(alone, keys, lowest)
    new |= alone
    new[1:] |= alone[:-1]
    heads = np.flatnonzero(new)
    lengths = np.diff(np.append(heads, len(whole)))
    since = np.arange(len(whole)) - np.repeat(heads, lengths)
    new |= since % MAX_STRETCH == 0
    heads = np.flatnonzero(new)
    lengths = np.diff(np.append(heads, len(whole)))
    bit = np.arange(len(whole)) - np.repeat(heads, lengths)
    mask = np.add.reduceat(late.astype(np.int64) << bit, heads)
    settled = mask == (np.int64(1) << lengths) - 1

    # Settled stretches carry no windows and are spread at random over the blocks.
    spread = W.scramble(ids[heads].astype(np.uint64) * W.BASE + places[heads].astype(np.uint64))
    sent = np.repeat(~settled, lengths)
    payload = keys[sent].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()
    ends = np.cumsum(np.where(settled, 0, lengths)) * KEY_BYTES
    windows = pa.Array.from_buffers(pa.binary(), len(heads), [
        None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(payload)])
    return pa.RecordBatch.from_arrays([
        pa.array(np.where(settled, spread, lowest[heads]).view(np.int64)), pa.array(ids[heads]),
        pa.array(places[heads].astype(np.int32)), windows, pa.array(mask)], _NAMES), seen


_NAMES = ["anchor", "doc_id", "place", "windows", "late"]


def _match_block(table: pa.Table) -> pa.RecordBatch:
    """Stretches of whole anchors, with the bits of windows that start earlier elsewhere added."""
    table = table.combine_chunks()
    anchor, ids, place, late = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "place", "late"))
    data, offsets = W.utf8_bytes(pa.concat_arrays(table.column("windows").chunks))
    if len(data):
        lengths = np.diff(offsets) // KEY_BYTES
        wide = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
        wide[:, :KEY_BYTES] = data.reshape(-1, KEY_BYTES)
        block = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]])).astype(np.uint64)
        keys = wide.view("<u8").ravel() | np.repeat(block, lengths) << np.uint64(8 * KEY_BYTES)
        bit = np.arange(len(keys)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        found = _repeats(keys, np.repeat(ids, lengths), np.repeat(place.astype(np.int64), lengths) + bit)[0]
        filled = np.flatnonzero(lengths)
        bits = np.add.reduceat(found.astype(np.int64) << bit, (np.cumsum(lengths) - lengths)[filled])
        late = late.copy()
        late[filled] |= bits
    hit = np.flatnonzero(late)
    return pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(place[hit]), pa.array(late[hit])],
                                      ["doc_id", "place", "late"])


def _match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match rows sorted by anchor; the last anchor of a batch waits for the rest of its rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column("anchor").to_numpy()
        last = int(np.searchsorted(anchor, anchor[-1]))
        if last or (waiting and waiting[-1].column("anchor")[0].as_py() != anchor[0]):
            done = [*waiting, batch.slice(0, last)]
            waiting = []
            yield _match_block(pa.Table.from_batches(done))
        waiting.append(batch.slice(last))
    if waiting:
        yield _match_block(pa.Table.from_batches(waiting))


def _cut(text: str | None, marks: list[dict] | None, window: int) -> tuple[int, int, str, list[dict]]:
    """Word count, removed words, kept text and removed spans ``[start, end)`` of one text."""
    tokens = (text or "").encode().split()
    if not marks:
        return len(tokens), 0, b" ".join(tokens).decode(), []
    starts = np.zeros(len(tokens) + 1, np.int64)
    for m in marks:
        at = m["place"] + np.flatnonzero(m["late"] >> np.arange(MAX_STRETCH) & 1)
        at = at[at + window <= len(tokens)]
        starts[at] = 1
    edges = starts.copy()
    edges[window:] -= starts[:-window]
    gone = np.diff(np.concatenate([[0], np.cumsum(edges)[:-1] > 0, [0]]).astype(np.int8))
    spans = [{"start": int(a), "end": int(b)} for a, b in zip(np.flatnonzero(gone == 1), np.flatnonzero(gone == -1))]
    kept, at = [], 0
    for s in spans:
        kept += tokens[at:s["start"]]
        at = s["end"]
    kept += tokens[at:]
    return len(tokens), len(tokens) - len(kept), b" ".join(kept).decode(), spans


def _with_row_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with ``doc_id`` made a number of its own for each row, in the order of ``id``.

    Ids that all differ are such numbers already. Otherwise the rows are sorted, numbered and stored,
    so that every later reading finds the same numbers.
    """
    if rows.groupBy("doc_id").count().where("count > 1").isEmpty():
        return rows
    # The second sort key lets rows that share an id be dealt over several tasks.
    ordered = rows.withColumn("at", F.monotonically_increasing_id()).orderBy(F.asc_nulls_first("id"), "at")
    return stored(ordered.select("id", "text", F.monotonically_increasing_id().alias("doc_id")), "passage-rows")


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text",
                           piece_bytes: int = W.PIECE_BYTES, frequent: int = FREQUENT) -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_removed, text, spans``.

    Every word is removed that lies in a run of ``window`` consecutive words which also starts earlier:
    in a text of smaller id, or earlier in the same text. Runs are judged on the input. ``text`` is
    what stays, words joined by one space; ``spans`` are the removed word ranges. Words are runs of
    characters other than space and ``\\t \\n \\v \\f \\r``, compared unchanged by 64-bit hashes, within
    blocks of equal anchors. Null ids rank lowest. Null texts have no words. Rows that share an id, or
    have none, are documents of their own, in any order among themselves. Other columns are ignored. ``piece_bytes`` is how much
    text a task handles at a time, ``frequent`` from how many stretches on a block is split.
    """
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"),
                       F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(NO_ID)).alias("doc_id"))
    rows = _with_row_keys(rows)
    common = frequent_anchors(rows, window, min(ANCHOR, window), frequent, piece_bytes)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for piece in W.pieces(batch, "text", piece_bytes):
                found, seen = _stretches(piece, window, min(ANCHOR, window), common, seen)
                if found is not None:
                    yield found

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, "text"):
                out = [_cut(t.as_py(), m.as_py(), window) for t, m in zip(piece.column("text"), piece.column("marks"))]
                n, gone, kept, spans = zip(*out)
                yield pa.RecordBatch.from_arrays([
                    piece.column("id"), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["doc_id", "n_words", "n_removed", "text", "spans"])

    blocks = rows.select("doc_id", "text").mapInArrow(
        stretches, "anchor long, doc_id long, place int, windows binary, late long")
    late = blocks.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _match_blocks, "doc_id long, place int, late long")
    marks = late.groupBy("doc_id").agg(F.collect_list(F.struct("place", "late")).alias("marks"))
    return rows.join(marks, "doc_id", "left").select("id", "text", "marks").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string, spans array<struct<start: long, end: long>>")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 20 words or more that an earlier document or place has."""
    out = drop_repeated_passages(spark.read.parquet(table_path(root, "documents")))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
