import random
from collections import Counter

import pyarrow as pa
from tessera.llm import decontamination as D


def plain(texts, items):
    """Every window of every item's size, or the whole text if it is shorter, compared by words."""
    def shingles(w):
        return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))

    out = set()
    for t, text in enumerate(texts):
        w = (text or "").lower().split()
        for i, item in enumerate(items):
            v = (item or "").lower().split()
            if len(v) >= 5 and any(D.weighted_similarity(shingles(w[s:s + len(v)]), shingles(v)) >= 0.8
                                   for s in range(max(1, len(w) - len(v) + 1))):
                out.add((t, i))
    return out


def test_equals_brute_force(spark):
    draw = random.Random(2)
    word = lambda: draw.choice("abcdefgh") * draw.randint(1, 3)
    items = [" ".join(word() for _ in range(draw.randint(12, 60))) for _ in range(25)] + [None, "", "too short", "x " * 20]
    texts = [None, "", "x " * 5000, items[0], items[0] + " " + items[1]]
    for _ in range(150):
        w = [word() for _ in range(draw.randint(0, 60))]
        v = items[draw.randrange(25)].split()
        for _ in range(draw.randint(0, 3)):
            v[draw.choice([0, -1, draw.randrange(len(v))])] = "new"
        at = draw.randint(0, len(w))
        texts.append(" ".join(w[:at] + v + w[at:]).upper())
    texts += [" ".join(item.split()[draw.randint(0, 2):-draw.randint(1, 3)]) for item in items[:25]]
    want = plain(texts, items)
    docs = spark.createDataFrame([(i, t, "m") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = D.find_items(docs, rows).collect()
    assert len(got) == len(texts) and {(r.doc_id, m.item_id) for r in got for m in r.matches} == want
    assert len(want) > 60
    assert all(not r.matches for r in D.find_items(docs, rows.limit(0)).collect())
    assert D.find_items(docs.limit(0), rows).count() == 0


def test_items_beyond_one_pass(spark, monkeypatch):
    monkeypatch.setattr(D, "ITEMS_PER_PASS", 3)
    items = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(10)]
    docs = spark.createDataFrame([(0, " y ".join(items))], "doc_id long, text string")
    found = D.find_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).first().matches
    assert sorted(m.item_id for m in found) == list(range(10)) and all(m.similarity == 1 for m in found)


def test_no_items():
    assert D.ItemIndex([], pa.array([], pa.string()), 5, 0.8).matches(pa.array(["a b c d e f"])) == [[]]


def test_text_shorter_than_the_item():
    words = [f"w{i}" for i in range(16)]
    index = D.ItemIndex([7], pa.array([" ".join(words)]), 5, 0.8)
    (found,), none = index.matches(pa.array([" ".join(words[:-1]), " ".join(words[:-3])]))
    assert found == {"item_id": 7, "similarity": 11 / 12, "start": 0, "words": 15} and none == []
