"""Training examples from conversations: one per assistant turn.

An example holds the conversation up to and including one assistant turn. Only
that reply is trainable; all turns before it are context. Turns are marked by
control strings that start with ``<|``. Texts are escaped so that ``<|`` never
occurs inside them, which makes the format reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
#: A turn reads TURN role SAYS text END.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; a null text is empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: conv_id, example (from 0), text, loss_start (from 0), loss_length, is_last.

    Needs conv_id, turn, role and text; other columns are ignored. The loss
    covers ``loss_length`` code points of ``text`` from ``loss_start`` on, the
    escaped reply alone. Turns after the last assistant turn have no reply to
    train; they form a closing example with an empty loss, so that no turn is
    lost. ``is_last`` marks the example that holds the whole conversation.

    - Turns are ordered by ``turn``, equal ones by role and text; repeated rows are turns of their own.
    - A null role or text is empty. A null conv_id is a conversation like any other. An empty table gives no rows.

    The examples of a conversation are as long together as the square of its
    turns. They are made row by row and never held together. A conversation
    itself must fit into one row.
    """
    role, said = F.coalesce("role", F.lit("")), escape(F.col("text"))
    marked = F.concat(F.lit(TURN), escape(role), F.lit(SAYS), said, F.lit(END))
    turn = F.struct("turn", role.alias("role"), marked.alias("marked"), F.length(said).alias("said"))
    whole = conversations.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.get("turns", i - 1)["role"] == ASSISTANT) | (i == F.size("turns")))
    examples = whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "_end"))
    last = F.get("turns", F.col("_end") - 1)
    trained = last["role"] == ASSISTANT
    text = F.array_join(F.slice(F.col("turns")["marked"], F.lit(1), F.col("_end")), "")
    return examples.select(
        "conv_id",
        "example",
        text.alias("text"),
        F.when(trained, last["said"]).otherwise(0).alias("loss_length"),
        (F.col("_end") == F.size("turns")).alias("is_last"),
    ).select("conv_id", "example", "text", (F.length("text") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length", "is_last")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    pieces = F.split(text, r"<\|turn\|>")  # the first piece, before any turn, is empty
    said = F.slice(pieces, F.lit(2), F.size(pieces) - 1)
    return F.transform(said, lambda piece: F.struct(
        unescape(F.substring_index(piece, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, SAYS, -1), END, 1)).alias("text"),
    ))


def example_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line
    feed of each turn), loss_chars and loss_sha256 (over all trainable text, in
    order) and formatted_chars, the length of all examples together.
    """
    reply = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.select(
        "conv_id",
        F.struct("example", reply.alias("reply")).alias("trained"),
        F.when(F.col("is_last"), read_turns(F.col("text"))).alias("turns"),
        F.length("text").alias("chars"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    by_conversation = read.select("conv_id", "trained", "chars", F.size("turns").alias("n_turns"), told.alias("told")).groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.sha2(F.max("told"), 256).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("trained"))["reply"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    return by_conversation.select(
        "conv_id", "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars"
    )
