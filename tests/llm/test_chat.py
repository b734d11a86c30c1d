from tessera.llm import chat
from tests.conftest import assert_same_rows


def test_conversations_match_reference(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same_rows(chat.conversation_texts(spark, root), chat.CONVERSATION_TEXTS_SQL, root)


def test_snapshots_collapse(spark):
    """The turns are made up for the test."""
    talk = ["hi", "hello", "and?", "fine"]
    rows = [(c, i, "user" if i % 2 == 0 else "bot", t, 0) for c, n in ((1, 1), (2, 2), (3, 4), (4, 4), (5, 3)) for i, t in enumerate(talk[:n])]
    rows += [(3, 0, "user", "hi", 0), (6, 0, "user", "hi", 0), (6, 1, "bot", "<|im_end|>", 0), (None, None, None, None, 0),
             (7, 0, "user", "other", 0), (7, 1, None, "w " * 100_000, 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    got = {r.conv_id: (r.turns, r.text) for r in chat.chat_texts(df).collect()}
    assert set(got) == {3, 6, 7, None}
    assert got[3] == (4, "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in zip(["user", "bot"] * 2, talk)))
    assert got[6][1].count("<|im_end|>") == 2
    assert chat.chat_texts(df.limit(0)).count() == 0
