"""Formats conversations of differing layouts as training text with a loss mask.

The nested field paths of a table are hashed to a fingerprint, which selects
a declarative mapping from that layout to canonical turns.  The formatted
text marks each turn.  Marks inside texts are escaped with a backslash, so
the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHAT_FIELDS = {"turn", "role", "text", "messages", "conversations", "content", "from", "value", "prompt", "response",
               "completion", "instruction", "input", "output", "system"}
"""Field names that take part in a fingerprint; a table's other columns do not matter."""

CANONICAL_ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TRAINED_ROLE = "assistant"
START, END = "<turn:", "</turn>"


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """The nested field paths of a schema, in order of their names."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    if not isinstance(schema, T.StructType):
        return [prefix]
    return sorted(p for f in schema.fields if f.name in CHAT_FIELDS
                  for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name))


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _messages(array: str, role: str, text: str) -> str:
    return f"transform({array}, (m, i) -> struct(cast(i AS long) AS turn, m.{role} AS role, m.{text} AS text))"


def _fixed(*turns: tuple[str, str]) -> str:
    rows = ", ".join(f"struct({i}L AS turn, '{role}' AS role, {text} AS text)" for i, (role, text) in enumerate(turns))
    return f"array({rows})"


LAYOUTS = {
    fingerprint(["turn", "role", "text"]): "array(struct(cast(turn AS long) AS turn, role, text))",
    fingerprint(["messages[].role", "messages[].content"]): _messages("messages", "role", "content"),
    fingerprint(["conversations[].from", "conversations[].value"]): _messages("conversations", "`from`", "value"),
    fingerprint(["prompt", "response"]): _fixed(("user", "prompt"), ("assistant", "response")),
    fingerprint(["prompt", "completion"]): _fixed(("user", "prompt"), ("assistant", "completion")),
    fingerprint(["instruction", "output"]): _fixed(("user", "instruction"), ("assistant", "output")),
    fingerprint(["instruction", "input", "output"]): _fixed(
        ("user", r"concat_ws('\n\n', instruction, nullif(input, ''))"), ("assistant", "output")),
    fingerprint(["system", "prompt", "response"]): _fixed(
        ("system", "system"), ("user", "prompt"), ("assistant", "response")),
}
"""SQL that turns one row of a layout into an array of turns, by fingerprint."""


def canonical_turns(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per turn (conv_id, turn, role, text) from any known layout.

    Null roles and texts become empty strings.  An unknown layout raises
    ``ValueError`` with its field paths.
    """
    paths = field_paths(chats.schema)
    if (mapping := LAYOUTS.get(fingerprint(paths))) is None:
        raise ValueError(f"no mapping for a table with the fields {', '.join(paths) or '(none)'}")
    turns = chats.select(F.col(id_column).alias("conv_id"), F.explode(F.expr(mapping)).alias("t"))
    role = F.coalesce(F.col("t.role"), F.lit(""))
    known = F.create_map(*[F.lit(x) for pair in CANONICAL_ROLES.items() for x in pair])
    return turns.select("conv_id", "t.turn", F.coalesce(known[role], role).alias("role"),
                        F.coalesce("t.text", F.lit("")).alias("text"))


def escape(text: Column) -> Column:
    """Put a backslash into each mark and before each backslash."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit(START), F.lit("<\\turn:")), F.lit(END), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """Per conversation: conv_id, formatted, loss_spans (start and length in characters).

    Turns are ordered by turn, then role and text; a null turn comes first and
    repeated rows stay.  The loss spans cover the assistants' texts.
    """
    order = ["turn", "role", "text"]
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit(">"), F.lit("\\>")), F.lit(">\n"))
    rendered = turns.select("conv_id", *order, head.alias("head"), escape(F.col("text")).alias("body")).withColumn(
        "size", F.length("head") + F.length("body") + len(END) + 1)
    earlier = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rendered.withColumn("at", F.coalesce(F.sum(F.col("size").cast("long")).over(earlier), F.lit(0)))
    parts = F.array_sort(F.collect_list(F.struct(
        "at", F.concat("head", "body", F.lit(END + "\n")).alias("text"),
        F.when(F.col("role") == TRAINED_ROLE, F.struct(
            (F.col("at") + F.length("head")).cast("int").alias("start"), F.length("body").alias("length"))).alias("loss"))))
    return placed.groupBy("conv_id").agg(parts.alias("parts")).select(
        "conv_id", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"),
        F.filter(F.transform("parts", lambda p: p["loss"]), lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.filter(F.split(formatted, F.lit(END + "\n")), lambda p: p != "")
    head = r"(?s)^<turn:([^\\>]*+(?:\\.[^\\>]*+)*+)>\n"
    return F.transform(parts, lambda p: F.struct(
        unescape(F.regexp_extract(p, head, 1)).alias("role"), unescape(F.regexp_replace(p, head, "")).alias("text")))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Format conversations and describe what is read back from the result.

    Per conversation: conv_id, n_turns, turns_sha256 (role, line feed, text,
    line feed per turn), loss_chars, loss_sha256, formatted_chars.
    """
    formatted = format_chats(canonical_turns(chats))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), F.length("formatted").cast("long").alias("formatted_chars"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations as training text with their loss spans."""
    return format_chats(canonical_turns(spark.read.parquet(f"{data_dir}/conversations.parquet")))
