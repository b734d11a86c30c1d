import random
import re

import pytest
from tessera.llm import passages


def plain(rows, window=20):
    """The definition itself: look every window up among all that start earlier."""
    seen, out = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(split):
        w = split[i]
        gone = set()
        for s in range(len(w) - window + 1):
            key = tuple(w[s:s + window])
            if seen.setdefault(key, (i, s)) != (i, s):
                gone.update(range(s, s + window))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("piece, frequent", [(1 << 22, 1 << 18), (500, 1 << 18), (1 << 22, 4), (500, 4)])
def test_equals_definition(spark, piece, frequent):
    draw = random.Random(1)
    word = lambda: draw.choice(["a", "b", "é", "the", "x1"]) * draw.randint(1, 4)
    shared = [[word() for _ in range(n)] for n in (19, 20, 21, 60, 200)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "same " * 3000), (4, "same\n" * 30)]
    for i in range(5, 160):
        w = [word() for _ in range(draw.randint(0, 80))]
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(w))
            s = draw.choice(shared)
            w[at:at] = s[draw.choice([0, 0, 5]):]
        rows.append((i, draw.choice([" ", "\n", " x "]).join(w)))
    draw.shuffle(rows)
    df = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, anchor int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.drop_repeated_passages(
        df, piece_bytes=piece, frequent=frequent).collect()}
    assert got == plain(rows)


def test_a_common_phrase_is_found_frequent(spark):
    """Texts that share only five words: their stretches would all meet in one block."""
    phrase = "all rights reserved by us"
    texts = [" ".join([*(f"a{i}x{j}" for j in range(30)), phrase, *(f"b{i}x{j}" for j in range(30))]) for i in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    runs = passages.frequent_anchors(df, 5, 5, 150)
    assert len(runs) == 1
    assert passages.drop_repeated_passages(df, frequent=50).where("n_removed > 0").count() == 0


def test_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = passages.drop_repeated_passages(spark.read.parquet(f"{sf001}/documents.parquet")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == plain(rows)


def test_null_and_repeated_ids(spark):
    text = " ".join(map(str, range(25)))
    df = spark.createDataFrame([(None, text), (3, text), (3, text), (4, "x " + text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in passages.drop_repeated_passages(df).collect())
    assert got == [("3", 25), ("3", 25), ("4", 25), ("None", 0)]
    assert passages.drop_repeated_passages(df.where("doc_id = 3")).where("n_removed > 0").count() == 1
    assert passages.drop_repeated_passages(df.limit(0)).count() == 0


def test_rows_without_id_are_cut_each_for_itself(spark):
    shared = " ".join(f"s{i}" for i in range(25))
    texts = [" ".join(f"{x}{i}" for i in range(60)) for x in "abc"]
    rows = [(None, texts[0]), (None, shared + " " + texts[1]), (None, texts[2] + " " + shared), (5, texts[0]), (5, "x " + shared)]
    got = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = " ".join(r.text for r in got).split()
    assert sorted(kept) == sorted(" ".join([*texts, shared, "x"]).split())
    assert [r.n_removed for r in got if r.doc_id == 5 and r.n_words == 60] == [60]
    assert [r.text for r in got if r.doc_id == 5 and r.n_words == 26] == ["x"]
