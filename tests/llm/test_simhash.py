import random
import re

import xxhash
from tessera.llm import simhash
from tessera.llm.components import connected_components


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_groups_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "É é", "a b c", "a b c d e f g h" * 20_000]
    for _ in range(25):
        words = [draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(draw.randint(5, 120))]
        texts.append(" ".join(words))
        for _ in range(3):
            words[draw.randrange(len(words))] = "Changed"
            texts.append("\t".join(words))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert len(set(groups.values())) < len(texts) - 10


def test_links_equal_brute_force(spark):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(40)]
    for p in prints[:40]:
        for n in range(1, 8):
            prints.append(p ^ sum(1 << b for b in draw.sample(range(64), n)))
    signed = {simhash._signed(p) for p in prints}
    got = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), 4).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_null_ids_repeats_and_no_rows(spark):
    rows = [(None, "x y z"), (None, "x y z"), (None, "q r s t u"), (4, "q r s t u"), (4, "q r s t u")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.simhash_groups(df).collect())
    assert got == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None"), ("None", "None")]
    assert simhash.simhash_groups(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (102, 101)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}
