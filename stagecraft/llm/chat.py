"""Conversations as one marked-up training text each, with a loss mask, and back.

The turns of a conversation are sorted, adjacent turns of one role are merged into a
block, and the blocks are joined:

    <turn>user<text>First question.<next>And a second.</turn><turn>assistant<text>Answer.</turn>

``segments`` holds the same text in pieces, each with a flag that says whether a model
learns to write it: the texts of the trained role, without any marks. Backslashes and
marks that occur in a role or text are escaped, and ``unescape`` restores them exactly.
Everything is built-in Spark functions; one shuffle brings the turns of a conversation
together. A conversation becomes one value, so it must fit the 2 GB that Spark allows.

NULL roles and texts count as empty. Turns with a NULL number come first, and ties are
ordered by role and text; repeated rows stay repeated turns. Turns with a NULL
conversation id form one conversation. Other columns of the input play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double backslashes and put a single one inside each mark, so that no mark is left."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<(turn>|text>|next>|/turn>)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``: only escaped marks have a single backslash after ``<``."""
    return F.replace(F.regexp_replace(text, r"<\\(turn>|text>|next>|/turn>)", "<$1"), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """conv_id, segments (array of text and loss) and formatted text of every conversation."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # A block runs from one change of role to the next.
    starts = sorted_turns.select(
        "*",
        F.expr("filter(sequence(0, size(turns) - 1), i -> i = 0 or turns[i].role <> get(turns, i - 1).role)").alias("starts"),
    )
    blocks = F.expr(
        "transform(starts, (first, i) -> named_struct('role', turns[first].role, 'texts',"
        " transform(slice(turns, first + 1, coalesce(get(starts, i + 1), size(turns)) - first), t -> t.text)))"
    )

    def segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))

    def marked(block: Column) -> Column:
        texts = F.transform(
            block["texts"],
            lambda text, i: F.array(
                segment(F.when(i == 0, F.concat(F.lit("<turn>"), escape(block["role"]), F.lit("<text>"))).otherwise(F.lit("<next>")), False),
                segment(escape(text), block["role"] == trained_role),
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(F.lit("</turn>"), False)))

    segments = starts.select("conv_id", F.flatten(F.transform(blocks, marked)).alias("segments"))
    return segments.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted text, in order."""
    blocks = F.filter(F.split(formatted, "</turn>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, "<text>", 1), F.lit("<turn>"), F.lit("")))
        texts = F.split(F.substring_index(block, "<text>", -1), "<next>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_trained(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    trained = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(F.transform(trained, lambda segment: unescape(segment["text"])), "")


def summarize(chats: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what ``format_conversations`` wrote, read back from it."""
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_trained(F.col("segments")).alias("trained"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
