"""Repair of damaged conversations into ``(system?, (user, assistant)+)`` by the cheapest edits.

A turn is kept, given the other role, or deleted, and empty turns may be inserted. What is left to repair
from a turn on, in a given state of the pattern, is an item. Each edit deduces an item from a later one; it
adds a cost and puts its letter before the item's audit (the letters of all edits from there on). An
agenda pops the lightest item first, so an item is final when it is popped, until the whole conversation is.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

RETITLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: What may follow nothing, a system turn, a user turn and an answered one; the first and last may end a conversation.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\f\r"
#: Turns whose items share an agenda, and turns collected at a time.
SPAN, BLOCK = 128, 256


#: One letter for what matters about a turn: the role's initial, ``?`` for any other, and the first fault (1 blank, 2 duplicate, 3 truncated).
CODES = {chr(65 + 4 * i + fault): (initial, fault) for i, initial in enumerate("?sua") for fault in range(4)}


def edits(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn in a state of the pattern: letter, cost and the next state."""
    initial, fault = CODES[code]
    yield "D", DELETE, state
    if fault in (1, 2):
        return
    extra = CUT_OFF if fault == 3 else 0
    if initial in NEXT[state]:
        yield "K", extra, NEXT[state][initial]
    yield "R", RETITLE + extra, inserted(state)


def inserted(state: int) -> int:
    return NEXT[state].get("u") or NEXT[state]["a"]


@lru_cache(maxsize=50_000)
def lightest(codes: str, end: int | None) -> dict[int, tuple[int, str]]:
    """Cost and audit of the lightest repair of some turns, for each state before them.

    They lead to the state ``end``, or to the end of the conversation if that is None. Turns are inserted
    before others only, and at the end of the conversation; so no audit between two states starts another,
    and the order of two audits stays the same whatever follows them.
    """
    size, final = len(codes), {}
    agenda = [(0, 0, "", size, state) for state in (ENDS if end is None else (end,))]
    while agenda:
        cost, done, audit, place, state = heapq.heappop(agenda)
        if (place, state) in final:
            continue
        final[place, state] = cost, audit
        for before in range(len(NEXT)):
            if (place < size or end is None) and inserted(before) == state and (place, before) not in final:
                heapq.heappush(agenda, (cost + INSERT, done, "I" + audit, place, before))
            if place:
                for letter, price, after in edits(codes[place - 1], before):
                    if after == state:
                        heapq.heappush(agenda, (cost + price, done + 1, letter + audit, place - 1, before))
    return {state: final[0, state] for state in range(len(NEXT)) if (0, state) in final}


def repair(codes: str) -> tuple[int, str]:
    """Cost and audit of the lightest repair; of equally light ones, the audit that sorts first.

    Long conversations are repaired span by span from the last, for every state between two spans.
    """
    starts = list(range(0, len(codes), SPAN)) or [0]
    ahead = lightest(codes[starts[-1]:], None)
    best, chosen = {state: cost for state, (cost, _) in ahead.items()}, []
    for start in reversed(starts[:-1]):
        options: dict[int, tuple] = {}
        for end, rest in best.items():
            for state, (cost, audit) in lightest(codes[start:start + SPAN], end).items():
                options[state] = min(options.get(state, (1 << 62,)), (cost + rest, audit, end))
        chosen.append(options)
        best = {state: option[0] for state, option in options.items()}
    state, parts = 0, []
    for options in reversed(chosen):
        _, audit, state = options[state]
        parts.append(audit)
    return best[0], "".join([*parts, ahead[state][1]])


def repaired_turns(codes: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """For each turn that the audit leaves: its number, None if inserted, and its new role, None if kept."""
    state = at = 0
    for letter in audit:
        if letter in "IR":
            state = inserted(state)
            yield None if letter == "I" else at, ROLES["u" if state == 2 else "a"]
        elif letter == "K":
            state = NEXT[state][CODES[codes[at]][0]]
            yield at, None
        at += letter != "I"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and ``place``, which rises by conversation and turn over the whole table."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    # Rows that are equal in all but the last part are copies; it lets a large group of them be divided.
    order = ["conv_id", "turn", "role", F.left("text", F.lit(100)), F.xxhash64("text"), "copy"]
    sorted_ = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(sorted_.drop("copy").withColumn("place", F.monotonically_increasing_id()), "repair-turns")


def coded_turns(numbered: DataFrame) -> DataFrame:
    """``conv_id, turn, place`` and each turn's ``code``."""
    visible = F.rtrim("text", F.lit(SPACE))
    rows = numbered.select("conv_id", "turn", "role", "place", F.sha2("text", 256).alias("digest"),
                           (visible == "").alias("blank"), F.right(visible, F.lit(1)).isin(*".!?").alias("whole"))
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), 1).when(F.col("new").isNull(), 2).when(~F.col("whole"), 3).otherwise(0)
    initial = F.instr(F.lit("sua"), F.when(F.col("role") == "", "?").otherwise(F.left("role", F.lit(1))))
    return rows.join(first, "place", "left").select(
        "conv_id", "turn", "place", F.char(65 + 4 * initial + fault).alias("code"))


def find_repairs(numbered: DataFrame) -> DataFrame:
    """One row a conversation with its faults and its repair, and one row for each turn that the repair leaves.

    Both have ``head``, the place of the conversation's first turn. Rows of turns have ``step`` from 0 on, their
    ``place`` (null if inserted) and a new ``role`` (null if kept); rows of conversations have no ``step``.
    """
    block = F.shiftright("place", 33).alias("part"), F.expr(f"(place & {(1 << 33) - 1}) DIV {BLOCK}").alias("block")
    parts = coded_turns(numbered).groupBy("conv_id", *block).agg(
        F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", "code"))).alias("codes"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"))
    parts = parts.withColumn("codes", F.array_join("codes.code", ""))
    talks = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "codes", "low", "high", "turns"))).alias("parts"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = numbered.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("step", pa.int64()), ("place", pa.int64()), ("role", pa.string()), *[(c, pa.int64()) for c in counts],
                        ("audit", pa.string()), ("head", pa.int64())])

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owners = [], []
            for i, talk in enumerate(batch.column("parts").to_pylist()):
                codes, head = "".join(p["codes"] for p in talk), talk[0]["place"]
                filled = [p for p in talk if p["turns"]]
                gaps = filled[-1]["high"] - filled[0]["low"] + 1 - sum(p["turns"] for p in filled) + sum(
                    a["high"] == b["low"] for a, b in zip(filled, filled[1:])) if filled else 0
                initials = "".join(CODES[c][0] for c in codes)
                illegal = len(codes) - 1 - sum(initials[j:j + 2] in ("su", "ua", "au") for j in range(len(codes) - 1))
                faults = [sum(codes.count(c) for c, (_, f) in CODES.items() if f == fault) for fault in (1, 2, 3)]
                cost, audit = repair(codes)
                rows.append((None, None, None, gaps, *faults, illegal, cost, audit, head))
                places = [p["place"] + j for p in talk for j in range(len(p["codes"]))]
                for step, (at, role) in enumerate(repaired_turns(codes, audit)):
                    rows.append((step, None if at is None else places[at], role, *[None] * 7, head))
                owners += [i] * (len(rows) - len(owners))
                if len(rows) > 50_000 or i == batch.num_rows - 1:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)]
                    yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(owners)), *columns],
                                                     ["conv_id", *schema.names])
                    rows, owners = [], []

    return talks.mapInArrow(mend, f"conv_id {kind}, step long, place long, role string, "
                            + ", ".join(f"{c} long" for c in counts) + ", audit string, head long")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns ``conv_id, head, step, role, text``, and a report with a row for each conversation.

    ``turns`` has ``conv_id, turn, role, text``. Turns are taken by number, null first, then by role and text. A
    turn's first fault counts: it is ``blank`` (nothing but white space), a ``duplicate`` (role and text were there
    before), or ``truncated`` (doesn't end with ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted. The report
    has the number of faults and of missing turn numbers (``gaps``), of neighbours in an ``illegal`` order, and the
    repair's ``cost`` and ``audit``: K keep, R other role, D delete, I insert.

    Null roles and texts count as empty, and turns without a conversation id form one conversation. One task
    holds a whole conversation's audit and about 100 bytes a turn, but no texts.
    """
    numbered = numbered_turns(turns)
    found = stored(find_repairs(numbered), "repairs")
    texts = numbered.select("place", F.col("role").alias("old"), "text")
    left = found.where("step IS NOT NULL").select("conv_id", "head", "step", "place", "role").join(texts, "place", "left")
    repaired = left.select("conv_id", "head", "step", F.coalesce("role", "old").alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    return repaired, found.where("step IS NULL").drop("step", "place", "role")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``head, repaired_sha256`` of each conversation's lines ``role:text``, read turn by turn in order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, state = None, None
        for batch in batches:
            done = []
            for of, line in zip(batch.column("head").to_pylist(), batch.column("line").to_pylist()):
                if of == head:
                    state.update(b"\n")
                else:
                    if state:
                        done.append((head, state.hexdigest()))
                    head, state = of, hashlib.sha256()
                state.update(line.encode())
            yield pa.RecordBatch.from_pylist([{"head": h, "repaired_sha256": d} for h, d in done], RESULT)
        if state:
            yield pa.RecordBatch.from_pylist([{"head": head, "repaired_sha256": state.hexdigest()}], RESULT)

    lines = repaired.select("head", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("head").sortWithinPartitions("head", "step")
    return lines.mapInArrow(digest, "head long, repaired_sha256 string")


RESULT = pa.schema([("head", pa.int64()), ("repaired_sha256", pa.string())])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report and a digest of the repaired text for every ``conv_id`` of ``conversations``.

    Conversations that have no turns left have zeros, an empty audit and the digest of an empty string.
    """
    repaired, report = repair_conversations(turns)
    report = report.join(conversation_digests(repaired), "head", "left").withColumnRenamed("conv_id", "of")
    whole = conversations.select("conv_id").distinct().join(report, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return whole.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
