"""Conversations as training examples, one for each reply of the assistant.

The formatted turns of a conversation form one stream of text.  The example for a reply is a prefix of
it: all turns before the reply are context, and only the reply is trained on.  Each example is
written out with its whole context, so those of a conversation are together as long as all its prefixes.

Turns are marked ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.  Control strings inside a
text get a backslash after their ``<``; one more where backslashes stand there already.  This can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HEAD, TAIL = "<|im_start|>", "<|im_end|>\n"
TRAINABLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def role_label(role: Column) -> Column:
    """A role as it stands in the template; one with unusual characters is percent-encoded behind a ``%``."""
    return F.when(role.rlike(r"\A[A-Za-z0-9_-]*\z"), role).otherwise(F.concat(F.lit("%"), F.url_encode(role)))


def role_of(label: Column) -> Column:
    return F.when(label.startswith("%"), F.url_decode(F.substring(label, F.lit(2), F.length(label)))).otherwise(label)


def format_turns(turns: DataFrame) -> DataFrame:
    """The stream of each conversation, one row per turn: ``conv_id``, ``position`` (from 1), ``segment``, its ``start`` and
    ``target_start`` and ``target_end``, the offsets of its text in the stream.

    Turns come in the order of ``turn``, missing ones first; equal ones by role and text.  A missing role or text is empty.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit(HEAD), role_label(F.col("role")), F.lit("\n"))
    turns = turns.withColumns({"head": head, "body": escaped(F.col("text"))}).withColumn("segment", F.concat("head", "body", F.lit(TAIL)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("segment").cast("long")).over(order)
    turns = turns.withColumns({"position": F.count("*").over(order), "end": end})
    start = F.col("end") - F.length("segment")
    return turns.select(
        "conv_id", "position", "segment", start.alias("start"), (start + F.length("head")).alias("target_start"),
        (start + F.length("head") + F.length("body")).alias("target_end"), (F.col("role") == TRAINABLE).alias("trainable"))


def prefix_targets(stream: DataFrame) -> DataFrame:
    """One row per example: ``conv_id``, ``position`` of its reply, ``context_turns``, its ``text``, and the offsets of its target there.

    The text is the stream up to the end of the reply, and the loss covers ``target_start`` to ``target_end``.
    """
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    prefix = stream.withColumn("text", F.array_join(F.collect_list("segment").over(so_far), ""))
    return prefix.where("trainable").select("conv_id", "position", (F.col("position") - 1).alias("context_turns"), "text", "target_start", "target_end")


def example_texts(stream: DataFrame) -> DataFrame:
    """``conv_id``, ``position``, ``text`` and the bounds of its target for each example, as trainers take them."""
    return prefix_targets(stream).select("conv_id", "position", "text", "target_start", "target_end")


def read_back(stream: DataFrame) -> DataFrame:
    """The role and text of every turn, taken from the formatted segments alone."""
    label = F.regexp_extract("segment", r"\A<\|im_start\|>([^\n]*)\n", 1)
    first = F.length(F.lit(HEAD)) + F.length(label) + 2
    body = F.substring(F.col("segment"), first, F.length("segment") - first - len(TAIL) + 1)
    return stream.withColumns({"role": role_of(label), "text": unescaped(body)})


def read_targets(examples: DataFrame) -> DataFrame:
    """The part of each example's ``text`` that its loss covers, as it was before formatting."""
    target = F.substring("text", (F.col("target_start") + 1).cast("int"), (F.col("target_end") - F.col("target_start")).cast("int"))
    return examples.withColumn("target", unescaped(target))


def format_digest(turns: DataFrame) -> DataFrame:
    """Format the conversations and read them back: per ``conv_id`` the turns, the examples, what they train on, and their length.

    ``formatted_chars`` is the length of all examples, each with its whole context.  The digests need a conversation's
    text in one piece, in one row.
    """
    stream = format_turns(turns)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    conversations = (
        read_back(stream).groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("turns"))
        .select("conv_id", "n_turns", F.sha2(told, 256).alias("turns_sha256"))
    )
    examples = (
        read_targets(prefix_targets(stream)).groupBy(F.col("conv_id").alias("conv"))
        .agg(F.count("*").alias("n_examples"), F.array_sort(F.collect_list(F.struct("position", "target"))).alias("targets"), F.sum(F.length("text").cast("long")).alias("formatted_chars"))
    )
    none = F.lit(0).cast("long")
    loss = F.coalesce(F.array_join("targets.target", ""), F.lit(""))
    return conversations.join(examples, F.col("conv_id").eqNullSafe(F.col("conv")), "left").select(
        "conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.coalesce("formatted_chars", none).alias("formatted_chars"), F.coalesce("n_examples", none).alias("n_examples"))
