"""Conversations rendered as one training text each, with a mask over the assistant's words.

Grammar of the text, one turn after another:

    <|im_start|>ROLE line feed TEXT<|im_end|> line feed

A control string is ``<|name|>``. Content that the parser would not give back unchanged, or that holds
the beginning of any control string, is escaped: each ``<|``, also with backslashes between the two characters, gets one more backslash, and a line
feed inside a role becomes ``<|nl|>``. The parser takes one backslash away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, ROLE_BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"


def _escaped(content: Column) -> Column:
    return F.regexp_replace(content, r"<(\\*)\|", r"<\\$1|")


def unescape(content: Column) -> Column:
    """The original of a piece of turn text cut from the rendered text."""
    return F.regexp_replace(content, r"<\\(\\*)\|", "<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text)."""
    def turn(piece):
        role = F.substring_index(piece, "\n", 1)
        rest = F.substr(piece, F.length(role) + 2)
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
                        unescape(F.substring_index(rest, END, 1)).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans`` to train on.

    ``loss_spans`` lists (start, length) in code points of each assistant text inside ``formatted``.
    Each turn is rendered as it is and parsed again; if that does not return the same role and text, or if
    a tokenizer could read a control string in them, the turn is escaped. The finished conversation is parsed once more and must equal its turns, or
    the job fails. Missing roles and texts count as empty. Turns are ordered by ``order`` (missing
    first), ties by role and text; repeated turns stay. Rows without a conversation id form one
    conversation. Other columns are ignored.
    """
    source = turns.select(F.col(conversation).alias("conv"), F.col(order).alias("turn"),
                          F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    harmless = ~(F.contains("role", F.lit("<|")) | F.contains("text", F.lit("<|")))
    same = harmless & (parse_turns(F.col("plain")) == F.array(F.struct("role", "text")))
    safe_role = F.replace(_escaped(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK))
    rendered = (source.withColumn("plain", _render(F.col("role"), F.col("text")))
                .withColumn("same", same)
                .withColumn("out_role", F.when(F.col("same"), F.col("role")).otherwise(safe_role))
                .withColumn("out_text", F.when(F.col("same"), F.col("text")).otherwise(_escaped(F.col("text"))))
                .drop("plain", "same"))
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    frame = len(START) + 1 + len(END) + 1
    placed = (rendered
              .withColumn("n", F.row_number().over(in_order))
              .withColumn("turn_end", F.sum(F.length("out_role") + F.length("out_text") + frame)
                          .over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("span", F.when(F.col("role") == "assistant", F.struct(
                  (F.col("turn_end") - len(END) - 1 - F.length("out_text")).alias("start"),
                  F.length("out_text").cast("long").alias("length")))))
    whole = (placed.groupBy("conv")
             .agg(F.sort_array(F.collect_list(F.struct("n", "role", "text", "out_role", "out_text"))).alias("all"),
                  F.sort_array(F.collect_list("span")).alias("loss_spans"))
             .withColumn("formatted", F.array_join(F.transform("all", lambda t: _render(t.out_role, t.out_text)), "")))
    wanted = F.transform("all", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    checked = F.when(parse_turns(F.col("formatted")) == wanted, F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("turns are not recovered from conversation "), F.col("conv").cast("string"))))
    return whole.select(F.col("conv").alias(conversation), checked.alias("formatted"), "loss_spans")


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Fingerprints of what the formatted text holds, read back from the text alone."""
    turns = parse_turns(F.col("formatted"))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr("formatted", (s.start + 1).cast("int"), s.length.cast("int")))), "")
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (formatted.withColumn("turns", turns).withColumn("loss", loss)
            .select(conversation, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(all_turns, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
