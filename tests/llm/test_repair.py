import hashlib
import random
from functools import cache

from tessera.llm import repair

CODE = {meaning: code for code, meaning in repair.CODES.items()}


def plain_repair(turns):
    """Cost and audit of the best of all edits, tried from the first turn on; turns are (initial, fault)."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at, last, inserts):
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []
        wanted = "a" if last == "u" else "u"

        def add(letter, cost, rest):
            if rest:
                found.append((cost + rest[0], letter + rest[1]))

        if inserts < 3:
            add("I", 3, best(at, wanted, inserts + 1))
        if at < len(turns):
            initial, fault = turns[at]
            add("D", 4, best(at + 1, last, 0))
            if fault in (0, 3):
                add("R", 3 + fault, best(at + 1, wanted, 0))
                if initial in follow[last]:
                    add("K", fault, best(at + 1, initial, 0))
        return min(found) if found else None

    return best(0, "", 0)


def test_repairs_equal_brute_force(monkeypatch):
    draw = random.Random(1)
    for span in (128, 1, 3):
        monkeypatch.setattr(repair, "SPAN", span)
        for _ in range(1500):
            turns = tuple((draw.choice("?suauaua"), draw.choice((0, 0, 0, 1, 2, 3))) for _ in range(draw.randint(1, 9)))
            assert repair.repair("".join(CODE[t] for t in turns)) == plain_repair(turns), (span, turns)


def test_reports_and_texts(spark):
    # Made-up turns with every kind of fault.
    talks = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello!  \n")],
        2: [(0, "user", "One."), (2, "user", "Two"), (2, "user", "Two"), (5, "assistant", " \t"), (6, None, "Three.")],
        3: [(None, "assistant", "First."), (4, "user", "Second."), (4, "tool", None)],
        None: [(1, "user", "No id."), (1, "user", "No id.")],
        5: [(0, "user", "")],
    }
    rows = [(c, t, r, x, "own") for c, talk in talks.items() for t, r, x in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, head string").repartition(4)
    asked = spark.createDataFrame([(c,) for c in [*talks, 6, 6]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns, asked).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi?", "assistant:Hello!  \n")),
        2: (3, 1, 1, 1, 3, 15, "KDDDR", digest("user:One.", "assistant:Three.")),
        3: (0, 1, 0, 0, 2, 10, "IKDKI", digest("user:", "assistant:First.", "user:Second.", "assistant:")),
        None: (0, 0, 1, 0, 1, 7, "KDI", digest("user:No id.", "assistant:")),
        5: (0, 1, 0, 0, 0, 4, "D", digest()),
        6: (0, 0, 0, 0, 0, 0, "", digest()),
    }


def test_a_long_conversation_spans_blocks(spark):
    turns = spark.range(3000).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, if(id = 1500, '', '.')) text")
    repaired, report = repair.repair_conversations(turns.where("id != 777"))
    row = report.first()
    assert (row.gaps, row.truncated, row.illegal, row.cost) == (1, 1, 1, 6) and row.audit == "K" * 777 + "I" + "K" * 2222
    assert repaired.count() == 3000 and repaired.where("text = ''").select("step", "role").collect() == [(777, "assistant")]


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(none, none).count() == 0
