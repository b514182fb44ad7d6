"""Chat formatting: one training example per assistant turn.

Each example holds the conversation up to and including one assistant reply in
a turn-marking template, and only that reply is trainable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END, LINE_END = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escaped(text: Column) -> Column:
    """Lengthen every ``<|`` to ``<||``, so that no text can hold a control string."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _header(role: Column) -> Column:
    name = F.replace(escaped(role), F.lit("\n"), F.lit(LINE_END))
    return F.concat(F.lit(TURN_START), name, F.lit("\n"))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Explode every assistant turn into an example that ends with it.

    Returns conv_id, n_turns (turns in the example), text, loss_start (0-based
    code point where the trainable reply begins) and loss_chars (its length, 0
    where nothing is trainable).  A conversation that doesn't end with a reply
    gives one more example of all its turns, without a trainable part, so that
    no turn is lost.

    Turns are ordered by turn, then role and text, nulls first; repeated rows
    stay repeated turns.  Null roles and texts count as empty.  Other columns
    are ignored.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    talks = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    parts = talks.withColumn(
        "parts",
        F.transform("turns", lambda t: F.concat(_header(t["role"]), escaped(t["text"]), F.lit(f"{TURN_END}\n"))),
    )
    last = F.size("turns") - 1
    ends = F.filter(
        F.sequence(F.lit(0), last),
        lambda i: (F.get("turns", i)["role"] == "assistant") | (i == last),
    )
    one = parts.select("conv_id", "turns", "parts", F.explode(ends).alias("end"))
    reply = F.get("turns", F.col("end"))
    trainable = reply["role"] == "assistant"
    before = F.array_join(F.slice("parts", F.lit(1), F.col("end")), "")
    return one.select(
        "conv_id",
        (F.col("end") + 1).cast("long").alias("n_turns"),
        F.concat(before, F.get("parts", F.col("end"))).alias("text"),
        F.when(trainable, F.length(before) + F.length(_header(reply["role"]))).otherwise(0).cast("long").alias("loss_start"),
        F.when(trainable, F.length(escaped(reply["text"]))).otherwise(0).cast("long").alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted example, control strings restored."""
    pieces = F.slice(F.split(text, r"<\|im_start\|>", -1), F.lit(2), F.size(F.split(text, r"<\|im_start\|>", -1)))

    def turn(piece: Column) -> Column:
        cut = F.locate("\n", piece)
        role = piece.substr(F.lit(1), cut - 1)
        body = piece.substr(cut + 1, F.length(piece) - cut - len(TURN_END) - 1)
        return F.struct(
            unescaped(F.replace(role, F.lit(LINE_END), F.lit("\n"))).alias("role"),
            unescaped(body).alias("text"),
        )

    return F.transform(pieces, turn)


def example_digest(examples: DataFrame) -> DataFrame:
    """Check sums per conversation, read back from formatted examples.

    Returns conv_id, n_turns and turns_sha256 (role, newline, text, newline of
    every turn), loss_chars and loss_sha256 (the restored text under the loss
    spans, in order) and formatted_chars (length of all examples).
    """
    span = F.struct("n_turns", unescaped(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_chars"))).alias("reply"))
    read = examples.groupBy("conv_id").agg(
        F.max(F.struct("n_turns", "text"))["text"].alias("whole"),
        F.array_sort(F.collect_list(F.when(F.col("loss_chars") > 0, span))).alias("spans"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = F.array_join(
        F.transform(read_turns(F.col("whole")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    replies = F.array_join(F.transform("spans", lambda s: s["reply"]), "")
    return read.select(
        "conv_id",
        F.size(read_turns(F.col("whole"))).cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
