"""Chat transcripts as training examples: one for each assistant reply, which alone is trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: A formatted turn is <|role|>, a line feed, its text, <|end|>, a line feed.
END = "<|end|>\n"


def escape(text: Column) -> Column:
    """Break up control strings in a text with a backslash: those of this template and `<s>`, `</s>`, `[INST]`, `[/INST]`."""
    return F.regexp_replace(text, r"\\|(?<=<)(?=\||/?s>)|(?<=\[)(?=/?INST\])", r"\\$0")


def unescape(text: Column) -> Column:
    """The text as it was before `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand(turns: DataFrame) -> DataFrame:
    """Turn conversations (conv_id, turn, role, text) into examples, one per assistant turn.

    An example holds all turns up to its target; the `loss_length` characters from
    `loss_start` (counted from 1) are the reply to learn, the rest is context.
    Turns after the last reply make one more example with nothing to learn, so the
    examples of a conversation always hold all of it. Columns: conv_id, example
    (number of its last turn, from 1), formatted, loss_start, loss_length.

    NULL roles and texts count as empty. Turns with the same number are ordered by
    role and text, and repeated rows stay. Rows with a NULL conv_id form one
    conversation. An empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit("<|"), F.replace(escape(role), F.lit("|>"), F.lit("|\\>")), F.lit("|>\n"))
    turn = F.struct(F.col("turn"), role.alias("role"), text.alias("text"), head.alias("head"), escape(text).alias("body"))
    all_turns = (turns.select("conv_id", turn.alias("t")).groupBy("conv_id")
                 .agg(F.sort_array(F.collect_list("t")).alias("turns")))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda k: (k == last) | (F.element_at("turns", k)["role"] == "assistant"))
    target = F.element_at("turns", F.col("example"))
    before = F.concat(F.array_join(F.transform(F.slice("turns", 1, F.col("example") - 1),
                                               lambda t: F.concat(t["head"], t["body"], F.lit(END))), ""), target["head"])
    reply = target["role"] == "assistant"
    return (all_turns.select("conv_id", "turns", F.explode(ends).alias("example"))
            .select("conv_id", "example", before.alias("before"), target["body"].alias("body"), reply.alias("reply"))
            .select("conv_id", "example", F.concat("before", "body", F.lit(END)).alias("formatted"),
                    (F.length("before") + 1).alias("loss_start"),
                    F.when(F.col("reply"), F.length("body")).otherwise(0).alias("loss_length")))


def read_back(examples: DataFrame) -> DataFrame:
    """Digest what the examples of each conversation say, from their formatted text alone.

    `turns_sha256` covers role, line feed, text, line feed of every turn, and
    `loss_sha256` all text under the loss mask, both with escapes undone.
    """
    masked = F.expr("substring(formatted, loss_start, loss_length)")
    by_conv = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", masked.alias("text")))), lambda x: unescape(x["text"])), "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    parts = F.split(F.col("whole"), r"<\|end\|>\n")
    turns = F.slice(parts, 1, F.size(parts) - 1)
    plain = F.transform(turns, lambda t: F.concat(unescape(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>\n", 1)), F.lit("\n"),
                                                  unescape(F.regexp_replace(t, r"(?s)^<\|.*?\|>\n", "")), F.lit("\n")))
    return by_conv.select(
        "conv_id", F.size(turns).cast("bigint").alias("n_turns"), F.sha2(F.array_join(plain, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and describe the result: one row per conversation."""
    return read_back(expand(turns))
