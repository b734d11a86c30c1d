"""Fast exact tokenisation of whole batches of texts: each distinct stretch of text is encoded once.

Neither tokenizer ever joins a character with the space after it. So a text can be cut before every
single space between two visible characters; the tokens of the stretches are those of the text. Most
stretches are words that repeat, and only new ones reach the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm.words import utf8_bytes

#: A process forgets what it knows about stretches when it holds so many of them, or so many bytes.
MAX_KNOWN, MAX_KNOWN_BYTES = 1_000_000, 32 << 20
ENCODE_AT_ONCE = 10_000
#: Words with a space in front that may follow each other in one text, and how many are joined.
PLAIN = r"^ [^\x00-\x20\x{80}-\x{BF}\x{1000}-\x{3FFF}]([^\x{2581}]*[^\x00-\x20\x{2581}])?$"
JOINED = 200
#: White space or control character; byte outside ASCII; first byte of a character that may be white space.
WHITE, WIDE, MAYBE = 1, 2, 4
KIND = np.zeros(256, np.uint8)
KIND[:33] = WHITE
KIND[128:] = WIDE
KIND[[0xC2, 0xE1, 0xE2, 0xE3]] |= MAYBE


class Stretches(NamedTuple):
    """Text i consists of the stretches ``values[codes[first[i]:first[i + 1]]]``."""

    values: pa.Array
    codes: pa.Array
    first: np.ndarray


def cut_texts(texts: pa.Array) -> Stretches:
    """The texts as stretches that can be tokenised one by one; null counts as empty.

    Two spaces in a row stay in one stretch. So does a space between two characters outside ASCII if
    the second may be one of Unicode's own spaces.
    """
    data, offsets = utf8_bytes(texts)
    inner = np.zeros(len(data) + 1, bool)
    inner[offsets[:-1]] = inner[offsets[1:]] = True
    spaces = np.flatnonzero(data == 32)
    # A space at either end of its text has no neighbour there.
    spaces = spaces[~(inner[spaces] | inner[spaces + 1])]
    before, after = KIND[data[spaces - 1]], KIND[data[spaces + 1]]
    spaces = spaces[((before | after) & WHITE == 0) & ((before & WIDE == 0) | (after & MAYBE == 0))]
    starts = np.sort(np.concatenate([spaces, offsets[:-1][np.diff(offsets) > 0]]), kind="stable")
    parts = strings(np.append(starts, len(data)), data, pa.large_string()).dictionary_encode()
    return Stretches(parts.dictionary, parts.indices, np.searchsorted(starts, offsets))


def strings(bounds: np.ndarray, data: np.ndarray | pa.Buffer, kind: pa.DataType) -> pa.Array:
    """An array whose values are the bytes between consecutive ``bounds``."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


class Remembered:
    """What ``encode`` says about each stretch, as columns; it is asked about a stretch once while memory lasts."""

    def __init__(self, encode: Callable[[pa.Array], pa.Table]):
        self.encode, self.known = encode, None

    def __call__(self, values: pa.Array) -> pa.Table:
        """One row for each of the distinct ``values``, in their order."""
        pa.default_memory_pool().release_unused()
        if self.known is not None and (self.known.num_rows > MAX_KNOWN or self.known.nbytes > MAX_KNOWN_BYTES):
            self.known = None
        if self.known is None:
            self.known = self._ask(values)
            return self.known
        place = pc.index_in(values, value_set=self.known["stretch"].chunk(0))
        new = place.is_null().to_numpy(zero_copy_only=False)
        rows = place.fill_null(0).to_numpy().astype(np.int64)
        rows[new] = self.known.num_rows + np.arange(new.sum())
        self.known = pa.concat_tables([self.known, self._ask(values.filter(pa.array(new)))]).combine_chunks()
        return self.known.take(pa.array(rows)).combine_chunks()

    def _ask(self, values: pa.Array) -> pa.Table:
        cuts = range(0, max(len(values), 1), ENCODE_AT_ONCE)
        some = [values.slice(a, ENCODE_AT_ONCE) for a in cuts]
        return pa.concat_tables([self.encode(v).append_column("stretch", v) for v in some]).combine_chunks()


def laid_out(parts: Stretches, column: pa.ChunkedArray) -> tuple[pa.Buffer, np.ndarray]:
    """The column's bytes for all stretches of all texts in a row, and where each text starts and the last ends."""
    if not len(parts.codes):
        return pa.py_buffer(b""), np.zeros(len(parts.first), np.int64)
    laid = column.combine_chunks().take(parts.codes)
    bounds = np.frombuffer(laid.buffers()[1], np.int64)[laid.offset:laid.offset + len(laid) + 1]
    return laid.buffers()[2] or pa.py_buffer(b""), bounds[parts.first]


@lru_cache(maxsize=4)
def byte_tokenizer(path: str, plain: bool = True) -> Tokenizer:
    """The byte-level tokenizer of a JSON file; with ``plain``, special tokens' strings are ordinary text."""
    # Spark already keeps every core busy with a process of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = plain
    return found


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def joined(values: pa.Array, together: int = JOINED) -> tuple[list[str], np.ndarray]:
    """The stretches in a new order, as fewer texts with the same tokens, and each stretch's number in it.

    Plain words with their space in front are joined; a text costs the tokenizers more than a word.
    """
    if together == 1:
        return values.to_pylist(), np.arange(len(values))
    plain = pc.match_substring_regex(values, PLAIN).to_numpy(zero_copy_only=False)
    words, others = values.filter(pa.array(plain)).to_pylist(), values.filter(pa.array(~plain)).to_pylist()
    order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return ["".join(words[a:a + together]) for a in range(0, len(words), together)] + others, place


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> Remembered:
    """``ids`` of stretches as ``encode(text, add_special_tokens=False)`` gives them, 4 little-endian bytes each."""
    tokenizer = byte_tokenizer(path, plain=False)
    # The tokenizer writes each byte as one character.
    size = np.array([len(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())])

    def encode(values: pa.Array) -> pa.Table:
        texts, place = joined(values)
        found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.array(list(chain.from_iterable(found)), "<u4")
        lengths = np.empty(len(place), np.int64)
        lengths[place] = pc.binary_length(values).to_numpy()
        bounds = np.searchsorted(np.cumsum(size[ids]), np.concatenate([[0], np.cumsum(lengths)]), "right")
        return pa.table({"ids": strings(bounds * 4, ids, pa.large_binary()).take(pa.array(place))})

    return Remembered(encode)


def encode_texts(texts: pa.Array, encoder: Remembered) -> tuple[np.ndarray, np.ndarray]:
    """All texts' token ids in one array, and where each text's ids start and the last ones end."""
    parts = cut_texts(texts)
    data, bounds = laid_out(parts, encoder(parts.values)["ids"])
    return np.frombuffer(data, "<u4"), bounds // 4
