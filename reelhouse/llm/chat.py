"""Training text from chat logs that record events instead of final messages.

A log holds, for each conversation, numbered events: a message, streamed
additions to it, edits and regenerations.  Folding them gives the final messages,
which are rendered with marked turns and a loss mask over the assistant's text.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Kinds of events that put new text in the place of what the message held; a "delta" adds to it.
REPLACING = ("message", "edit", "regenerate")

# What follows the last "<" or "[" in a control string of this or another common chat template.
_REST = r"(?=\\*(?:/?s>|/?INST\]|/?SYS>>|\|im_(?:start|sep|end)\|>|\|endoftext\|>))"


def escape(text: Column) -> Column:
    """Put one backslash more after the last opening bracket of every control string in a text."""
    return F.regexp_replace(text, r"([<\[])" + _REST, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\" + _REST, "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of a log.

    ``events`` has ``conv_id``, ``seq`` (order in the conversation), ``message``
    (the message an event belongs to), ``kind`` ("message", "delta", "edit" or
    "regenerate"), ``role`` and ``text``.  A message stands where its first event
    does and has that event's role; its text is that of the last replacing event
    and all additions since.  Null roles and texts count as empty.  Returns
    ``conv_id``, ``position``, ``message``, ``role`` and ``text``.
    """
    replaced = F.max(F.when(F.col("kind").isin(*REPLACING), F.col("seq")))
    messages = (
        # A conversation becomes one row in the end, so its events come together once.
        events.repartition("conv_id")
        .groupBy("conv_id", "message")
        .agg(
            F.min("seq").alias("position"),
            F.min_by("role", "seq").alias("role"),
            replaced.alias("since"),
            F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("parts"),
        )
    )
    valid = F.filter("parts", lambda p: F.col("since").isNull() | (p["seq"] >= F.col("since")))
    text = F.array_join(F.transform(valid, lambda p: p["text"]), "")
    return messages.select("conv_id", "position", "message", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render each conversation as one training text with a loss mask.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start (from 0) and
    length, in characters of ``formatted``, of every text of ``trained_role``.
    Control strings inside roles and texts are escaped, so turns cannot be forged.
    """
    head = F.concat(F.lit(START), escape("role"), F.lit(SEPARATOR))
    order = Window.partitionBy("conv_id").orderBy("position", "message").rowsBetween(Window.unboundedPreceding, -1)
    turns = messages.select("conv_id", "position", "message", "role", head.alias("head"), escape("text").alias("body"))
    size = F.char_length("head") + F.char_length("body") + len(END)
    turns = turns.withColumn("offset", F.coalesce(F.sum(size).over(order), F.lit(0)) + F.char_length("head"))
    span = F.when(F.col("role") == trained_role, F.struct(F.col("offset").alias("start"), F.char_length("body").cast("long").alias("length")))
    rendered = F.struct("position", "message", F.concat("head", "body", F.lit(END)).alias("turn"))
    return (
        turns.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(rendered)).alias("turns"), F.array_sort(F.collect_list(span)).alias("loss_spans"))
        .select("conv_id", F.array_join(F.col("turns.turn"), "").alias("formatted"), "loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda t: t != "")

    def parse(turn: Column) -> Column:
        parts = F.split(turn, r"<\|im_sep\|>")
        role = F.substring(parts[0], len(START) + 1, 2**31 - 1)
        return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(turns, parse)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text of a formatted conversation under its loss mask, unescaped and joined."""
    # Four bytes for each character, so that a span is found without counting through the text before it.
    # The array of one hands the encoded text to the inner function, which would encode it for every span.
    encoded = F.array(F.encode(formatted, "UTF-32"))
    mark = F.unhex(F.lit("0000FEFF"))

    def under_mask(data: Column) -> Column:
        spans = F.transform(loss_spans, lambda s: F.substring(data, (s["start"] * 4 + 1).cast("int"), (s["length"] * 4).cast("int")))
        # The decoder takes a leading byte order mark as its own, so each span gets one for it.
        return F.array_join(F.transform(spans, lambda text: unescape(F.decode(F.concat(mark, text), "UTF-32"))), "")

    return F.transform(encoded, under_mask)[0]
