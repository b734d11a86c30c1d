import os
import random
from collections import defaultdict

from tessera.llm import alignment
from tessera.llm.tokens import byte_tokenizer, piece_tokenizer

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def letters():
    """The byte that each character of the byte-level tokenizer's vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def plain_tokens(text):
    """Both sides' (id, start, end), or none; every text is encoded whole."""
    letter, left, right = letters(), byte_tokenizer(BYTES), piece_tokenizer(PIECES)
    whole, sides = f" {text or ''}".encode(), []
    a = [(i, bytes(letter[c] for c in left.id_to_token(i)))
         for i in left.encode(" " + (text or ""), add_special_tokens=False).ids]
    b = [(i, bytes([int(right.id_to_piece(i)[3:-1], 16)]) if right.is_byte(i)
          else right.id_to_piece(i).replace("▁", " ").encode()) for i in right.encode(text or "")]
    for side in (a, b):
        if not text or b"".join(x for _, x in side) != whole:
            return [], []
        end, spans = 0, []
        for i, some in side:
            spans.append((i, end, end + len(some)))
            end += len(some)
        sides.append(spans)
    return sides


def plain_alignment(texts):
    rows, held = [], defaultdict(int)
    for text in texts:
        a, b = plain_tokens(text)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b))
                  for start, end in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), len(groups), ";".join(groups), links))
        for pair in set(links):
            held[pair] += 1
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [(na, nb, n, len(links), groups, sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links))
            for na, nb, n, groups, links in rows]


def test_alignment_equals_brute_force(spark):
    draw = random.Random(4)
    # Made-up strings: white space, characters of several bytes, and marks that the tokenizers treat apart.
    parts = [" ", " ", " ", "  ", "\n", "\t", "The", "tion", "'s", "é", "źé", "д", "日本", "　", " ", "!", "12",
             "<|endoftext|>", "<s>", "\x00", "😀", "🧿", "①", "é"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(400)]
    texts += [None, "", " ", "\n", "a▁b c", "▁", "plain words again", "plain words again", "word " * 500, "x" * 3000]
    rows = [(i, t, 1, "own") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, block int, groups string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(df, BYTES, PIECES).collect()}
    for i, want in enumerate(plain_alignment(texts)):
        na, nb, n, links, groups, best, total = want
        assert got[i] == (na, nb, n, links, groups, best, total), repr(texts[i])


def test_repeats_null_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
    got = sorted((r.n_a, r.count_sum, len(r.groups)) for r in alignment.align_tokens(df, BYTES, PIECES, False).collect())
    assert got == [(0, 0, 0)] + [(2, 6, 64)] * 3
    assert alignment.align_tokens(df.limit(0), BYTES, PIECES).count() == 0
    only_empty = spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string")
    assert {tuple(r)[1:] for r in alignment.align_tokens(only_empty, BYTES, PIECES).collect()} == {(0, 0, 0, 0, "", 0, 0)}
