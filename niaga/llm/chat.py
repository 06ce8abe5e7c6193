"""Chat transcripts as training examples, one for every assistant turn.

Each assistant turn becomes an example of its own: all turns before it are the
context, and only its text is trained on. Turns after the last reply, which no
reply's context holds, make a final example with nothing to train on, so the
examples of a conversation always contain all of it.

Format of a turn: ``<|im_start|>role``, line feed, text, ``<|im_end|>``, line feed.
Inside texts and roles every ``<|`` gets a backslash between its two characters
(``<\\|`` gets a second one, and so on), so text can never end or start a turn,
and taking one backslash out again gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_examples(turns: DataFrame) -> DataFrame:
    """Training examples of conversations given as rows (conv_id, turn, role, text).

    Turns are ordered by turn number, nulls first; turns with equal numbers by role
    and text. Null roles and texts are empty; repeated rows are repeated turns; rows
    with a null conv_id form one conversation. Other columns are ignored.

    Returns conv_id, example (0, 1, ...), text, and the range of code points that is
    trained on: loss_start and loss_chars (0 for the final example without a reply).
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"), body.alias("body"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Where each turn ends in the formatted conversation: a running sum of lengths.
    lengths = F.transform("turns", lambda t: F.length(t["head"]) + F.length(t["body"]) + len(END))
    talks = talks.select(
        "conv_id", "turns",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("whole"),
        F.aggregate(lengths, F.array().cast("array<int>"),
                    lambda ends, n: F.concat(ends, F.array(n + F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0))))).alias("ends"))
    places = F.transform(F.arrays_zip("turns", "ends"), lambda t: F.struct(
        (t["turns"]["role"] == "assistant").alias("reply"), t["ends"].alias("end"), F.length(t["turns"]["body"]).alias("chars")))
    last = F.size("turns") - 1
    wanted = F.filter(places, lambda p: p["reply"] | (p["end"] == F.element_at("ends", -1)))
    return talks.select("conv_id", "whole", F.posexplode(wanted).alias("example", "place")).select(
        "conv_id", "example", F.substring("whole", F.lit(1), F.col("place")["end"]).alias("text"),
        (F.col("place")["end"] - len(END) - F.col("place")["chars"]).alias("loss_start"),
        F.when(F.col("place")["reply"], F.col("place")["chars"]).otherwise(0).alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns in a formatted example, as an array of (role, text)."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda p: p != "")
    def turn(part: Column) -> Column:
        at = F.locate("\n", part)
        role = part.substr(F.lit(len(START) + 1), at - len(START) - 1)
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
                        unescape(part.substr(at + 1, F.length(part))).alias("text"))
    return F.transform(parts, turn)


def trained_text(text: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The text of an example that is trained on, as it was written."""
    return unescape(text.substr(loss_start + 1, loss_chars))


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: number and SHA-256 of its turns, and of the text trained on."""
    told = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.array_sort(F.collect_list(F.struct(
            "example", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"))
    loss = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    turns = read_turns(F.col("longest"))
    return told.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
