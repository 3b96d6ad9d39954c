"""Formatting conversations as training text, with typed content parts and a loss mask.

Each turn is written as ``<|im_start|>role<|im_sep|>content<|im_end|>``.  Inside
roles and texts, every ``<``, any backslashes and ``|`` in a row get one more
backslash, so no control string can appear there, and taking it away again
restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.expressions import let
from reelstats.sources import read_tables

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
# Tokens that one unit of an attachment takes: a pixel, a second, a page.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 600.0}
PARTS_TYPE = "array<struct<type:string,text:string,uri:string,size:double>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_part(text: Column) -> Column:
    """Content that is one text part."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), nothing.cast("string").alias("uri"), nothing.cast("double").alias("size")))


def is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def placeholder(part: Column) -> Column:
    """``<|type|>``; a type that is named like a control string is written with a hyphen."""
    name = F.regexp_replace(F.regexp_replace(part["type"], r"[^\w]", "_"), "^im_", "im-")
    return F.concat(F.lit("<|"), name, F.lit("|>"))


def flatten_parts(parts: Column) -> Column:
    """All parts as one string: escaped text, and a placeholder for each attachment.

    Texts that follow one another are joined before they are escaped, as a
    control string may begin in one part and end in the next.
    """

    def visit(seen: Column, part: Column) -> Column:
        text = is_text(part)
        return F.struct(
            F.when(text, seen["done"]).otherwise(F.concat(seen["done"], escaped(seen["open"]), placeholder(part))).alias("done"),
            F.when(text, F.concat(seen["open"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("open"),
        )

    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("open")), visit, lambda seen: F.concat(seen["done"], escaped(seen["open"])))


def attachment(part: Column) -> Column:
    """Reference and token count of a part that is not text."""
    rate = F.lit(0.0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        rate = F.when(part["type"] == kind, F.lit(tokens)).otherwise(rate)
    tokens = F.ceil(F.coalesce(part["size"], F.lit(0.0)) * rate).cast("long")
    return F.struct(part["type"].alias("type"), part["uri"].alias("uri"), tokens.alias("tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    Returns conv_id, ``formatted``, ``loss_spans`` (start and length in
    characters of each assistant content), ``attachments`` (type, uri and
    expanded tokens, in order of their placeholders) and ``attachment_tokens``.
    Turns are ordered by turn number, nulls first, ties by role and content;
    repeated rows are repeated turns.  Null roles, texts and parts are empty.
    A part without a type is text.  Other columns are ignored.  No rows give no
    conversations.  A conversation is one row, so it has to fit in one.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS_TYPE))
    content = flatten_parts(parts)
    references = F.transform(F.filter(parts, lambda p: ~is_text(p)), attachment)
    rendered = turns.select(
        "conv_id", "turn", F.coalesce(F.col("role"), F.lit("")).alias("role"), content.alias("content"), references.alias("attachments"),
    ).withColumn("head", F.concat(F.lit(START), escaped(F.col("role")), F.lit(MIDDLE)))
    size = F.length("head") + F.length("content") + F.lit(len(END))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", "attachments")
    placed = rendered.withColumn("place", F.row_number().over(order)).withColumn(
        "start", F.sum(size.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("content") - len(END)
    )
    turn = F.struct("place", F.concat("head", "content", F.lit(END)).alias("text"), "attachments")
    span = F.when(F.col("role") == TRAINED_ROLE, F.struct("start", F.length("content").cast("long").alias("length")))
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.sort_array(F.collect_list(span)).alias("loss_spans"))
    attachments = F.flatten("turns.attachments")
    return grouped.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        "loss_spans",
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn, read back from formatted text."""
    pieces = F.split(formatted, r"<\|im_end\|>")
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def read(turn: Column) -> Column:
        head = F.substring_index(turn, MIDDLE, 1)
        role = F.substring(head, len(START) + 1, 2**31 - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(turn, F.length(head) + len(MIDDLE) + 1, F.length(turn))).alias("text"))

    return F.transform(turns, read)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped span by span."""

    def under(formatted: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")

    return let(formatted, under)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations of (conv_id, turn, role, text) and digest what the output says.

    Per conversation: number of turns and SHA-256 of all roles and texts, each
    followed by a line feed; characters and SHA-256 of the text under the loss
    mask; characters of the formatted text.
    """
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss_text"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def run_digest_conversations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Digests of every stored conversation as formatted for training."""
    (conversations,) = read_tables(spark, table_dir, "conversations")
    return digest_conversations(conversations)
