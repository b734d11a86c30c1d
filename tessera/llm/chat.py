"""Chat logs as training texts: snapshots of growing conversations are collapsed, the rest rendered.

Services often log a conversation again after every turn. Each turn gets a hash of the conversation
up to it; a conversation whose last hash is also an inner hash of another is a snapshot of that one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import table_path


def render_turn(role: Column, text: Column) -> Column:
    """A turn between markers; ``<|`` inside a turn is spaced, so that no text can pose as a marker."""
    def plain(c: Column) -> Column:
        return F.replace(c, F.lit("<|"), F.lit("< |"))

    return F.concat(F.lit("<|im_start|>"), plain(role), F.lit("\n"), plain(text), F.lit("<|im_end|>\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Numbered turns ``conv_id, place, role, text`` of conversations that no longer one starts with.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by number, then role and text, null
    first; exact repeats of a turn count once and null roles and texts as empty. Of equal conversations
    the one with the smallest id stays. Turns without a conversation id form one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    hashed = placed.select(
        "conv_id", "place", F.lead("place").over(order).isNull().alias("last"),
        F.bit_xor(F.xxhash64("place", "role", "text")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("text", "place", "role")).over(so_far).alias("b"))
    state = ["place", "a", "b"]
    inner = hashed.where("NOT last").select(*state).distinct()
    whole = hashed.where("last").groupBy(*state).agg(F.min(F.struct("conv_id")).alias("kept"))
    kept = whole.join(inner, state, "left_anti").select(F.col("kept.conv_id").alias("kept"))
    return placed.join(kept, F.col("conv_id").eqNullSafe(F.col("kept")), "left_semi").select("conv_id", "place", "role", "text")


def chat_texts(turns: DataFrame) -> DataFrame:
    """``conv_id, turns, text``: each maximal conversation rendered with one marked block a turn."""
    return maximal_conversations(turns).groupBy("conv_id").agg(
        F.count("*").alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "role", "text"))),
                                 lambda t: render_turn(t.role, t.text)), "").alias("text"))


def conversation_texts(spark: SparkSession, root: str) -> DataFrame:
    """All logged conversations as training texts, without snapshots of longer ones."""
    return chat_texts(spark.read.parquet(table_path(root, "conversations")))


CONVERSATION_TEXTS_SQL = r"""
WITH placed AS (
    SELECT conv_id, coalesce(role, '') AS role, coalesce(text, '') AS text,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, coalesce(role, ''), coalesce(text, '')) AS place
    FROM (SELECT DISTINCT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)),
talks AS (
    SELECT conv_id, count(*) AS turns, list({'role': role, 'text': text} ORDER BY place) AS talk
    FROM placed GROUP BY conv_id)
SELECT conv_id, turns, array_to_string(list_transform(talk, lambda t: '<|im_start|>' || replace(t.role, '<|', '< |')
           || chr(10) || replace(t.text, '<|', '< |') || '<|im_end|>' || chr(10)), '') AS text
FROM talks a
WHERE NOT EXISTS (SELECT 1 FROM talks b WHERE b.turns > a.turns AND b.talk[1:a.turns] = a.talk)
  AND NOT EXISTS (SELECT 1 FROM talks b WHERE b.conv_id < a.conv_id AND b.talk = a.talk)
"""
