import os
import random

import numpy as np
import pyarrow as pa
from tessera.llm import packing
from tessera.llm.tokens import byte_encoder, byte_tokenizer, encode_texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(text):
    return byte_tokenizer(TOKENIZER, plain=False).encode(text or "", add_special_tokens=False).ids + [0]


def check_places(placed, length):
    """Pieces of each sequence lie side by side from 0 on and fit in."""
    sequences = {}
    for sequence, offset, size in placed:
        sequences.setdefault(sequence, []).append((offset, size))
    for content in sequences.values():
        end = 0
        for offset, size in sorted(content):
            assert offset == end and size > 0
            end += size
        assert end <= length
    return len(sequences)


def test_token_ids_equal_whole_texts():
    draw = random.Random(1)
    # Made-up strings: white space, joiners and marks around which tokenizers cut.
    parts = [" ", " ", "  ", "\n", "a", "Word", "'s", "é", "д", "日", "　", " ", " ", "\u0085", "!", "12",
             "<|endoftext|>", "\x00", "▁", "😀"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)] + ["x" * 5000, "a b " * 9000, None]
    ids, bounds = encode_texts(pa.array(texts), byte_encoder(TOKENIZER))
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == plain_ids(text)[:-1], repr(text)


def test_documents_come_back_whole(spark):
    draw = random.Random(2)
    texts = [None, "", " ", "word " * 300, "é" * 200] + [" ".join(draw.choices(["ab", "c", "Dé", "12"], k=draw.randint(1, 70)))
                                                       for _ in range(120)]
    rows = [(i, t, 7, 8) for i, t in enumerate(texts)] + [(None, "no id", 7, 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length int, number int").repartition(3)
    placed = packing.pack_documents(df, TOKENIZER, length=64)
    got = placed.collect()
    sequences = check_places([(r.sequence_id, r.offset, r.length) for r in got], 64)
    total = sum(r.length for r in got)
    assert sequences <= 1.02 * total / 64 + 1
    for i, text in [*enumerate(texts), (None, "no id")]:
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == 64 for r in pieces[1:]) and all(r.start == sum(p.length for p in pieces[:r.piece]) for r in pieces)
        assert b"".join(r.tokens for r in pieces) == np.array(plain_ids(text), "<u4").tobytes()
    whole = {r.sequence_id: r for r in packing.packed_sequences(placed).collect()}
    assert len(whole) == sequences
    for r in got:
        sequence = whole[r.sequence_id]
        assert sequence.tokens[4 * r.offset:4 * (r.offset + r.length)] == bytes(r.tokens)
        assert r.offset + r.length in sequence.ends and len(sequence.tokens) == 4 * sequence.length
    assert packing.pack_documents(df.limit(0), TOKENIZER).count() == 0


def test_every_number_has_one_place():
    draw = np.random.default_rng(3)
    for _ in range(300):
        length = int(draw.integers(1, 14))
        counts = np.zeros(length + 1, np.int64)
        counts[1:] = draw.integers(0, 7, length) * draw.integers(0, 2, length)
        sizes = np.repeat(np.arange(length + 1), counts)
        numbers = np.concatenate([np.arange(c) for c in counts])
        sequence, offset = packing.places(packing.plan_packing(counts, length), sizes, numbers)
        check_places(zip(sequence.tolist(), offset.tolist(), sizes.tolist()), length)


def test_fitted_patterns_beat_best_fit_alone():
    draw = np.random.default_rng(4)
    sizes = np.clip(draw.lognormal(6.3, 1.0, 400_000).astype(int), 1, 2048)
    counts = np.bincount(sizes, minlength=2049)
    sizes.sort()
    numbers = np.arange(len(sizes)) - np.searchsorted(sizes, sizes)
    sequence, _ = packing.places(packing.plan_packing(counts), sizes, numbers)
    used = len(np.unique(sequence))
    alone = sum(number for number, _ in packing.best_fit(counts, 2048))
    least = -(-int(sizes.sum()) // 2048)
    assert used <= alone and used <= 1.001 * least
    left = counts.copy()
    left[2048] = 0
    repeats = packing.fit_repeats(packing.exact_patterns(left > 0, 2048), left)
    assert repeats.min() >= 0 and repeats.sum() > 0.8 * (least - counts[2048])
