"""Conversations of typed content parts as training text.

A turn's content is a list of parts: text, image, audio or document.  A visitor flattens
them in order.  Text is escaped, so that it cannot contain a control string; every other
part leaves a placeholder in the text and an entry in the list of attachments, with the
number of tokens that it expands to.

The result is a list of segments whose texts joined together are the training text.  The
segments marked ``loss``, the assistant's contents, are the ones a model learns from.
Everything can be read back: :func:`read_back` recovers the turns from the joined text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.columns import let

#: Content parts.  ``units`` is the size of an attachment: pixels, milliseconds or characters.
PARTS = "array<struct<type: string, text: string, ref: string, units: bigint>>"
#: Units of an attachment per token.
UNITS = {"image": 784, "audio": 40, "document": 4}

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
#: What may follow < or [ in control strings of this template and of common others.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>)"


def escape(text: Column) -> Column:
    """Double every backslash, and put a single one inside every control string."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), r"([<\[])" + CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: a single backslash stands only inside control strings."""
    return F.regexp_replace(F.regexp_replace(text, r"(?<=[<\[])\\" + CONTROL, ""), r"\\\\", r"\\")


def text_part(text: Column) -> Column:
    """A content of one text part; null text is empty."""
    none = F.lit(None).cast("string")
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), none.alias("ref"), F.lit(None).cast("bigint").alias("units")))


def visit(parts: Column) -> Column:
    """``text`` with placeholders, and ``attachments`` in the order of their placeholders.

    A part of an unknown type counts as a document, and one of unknown size as one token.
    """
    parts = F.coalesce(parts, F.array().cast(PARTS))
    kind = lambda p: F.when(p["type"].isin("text", *UNITS), p["type"]).otherwise("document")
    units = lambda p: F.create_map(*[F.lit(x) for pair in UNITS.items() for x in pair])[kind(p)]
    flat = F.transform(parts, lambda p: F.when(kind(p) == "text", escape(F.coalesce(p["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), kind(p), F.lit("|>"))))
    attached = F.transform(
        F.filter(parts, lambda p: kind(p) != "text"),
        lambda p: F.struct(kind(p).alias("type"), p["ref"].alias("ref"), F.coalesce(F.greatest(F.ceil(p["units"] / units(p)), F.lit(1)), F.lit(1)).cast("bigint").alias("tokens")),
    )
    return F.struct(F.array_join(flat, "").alias("text"), attached.alias("attachments"))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``segments`` (text, loss) and ``attachments``.

    ``turns`` has one row per turn with ``role`` and ``content`` (:data:`PARTS`).  Turns of
    equal or missing number come in the order of role and text; a missing role is empty.
    """
    flat = turns.select(F.col(conversation), F.struct(F.col(order).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), visit(F.col("content")).alias("content")).alias("t"))
    mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
    segments = F.transform(
        "turns",
        lambda t: F.array(
            mark(F.concat(F.lit(TURN), escape(t["role"]), F.lit(CONTENT))),
            F.struct(t["content"]["text"].alias("text"), (t["role"] == learn_from).alias("loss")),
            mark(F.lit(END)),
        ),
    )
    grouped = flat.groupBy(conversation).agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return grouped.select(conversation, F.flatten(segments).alias("segments"), F.flatten(F.transform("turns", lambda t: t["content"]["attachments"])).alias("attachments"))


def read_back(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the training text says: ``turns`` (role, text) and ``learned``, the text under the loss mask.

    Placeholders of attachments read back as they stand in the text.
    """
    joined = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    pieces = lambda text, mark: F.split(text, mark.replace("|", r"\|"))
    turn = lambda x: let(pieces(F.substring_index(x, END, 1), CONTENT), lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return formatted.select(conversation, F.explode(F.array(joined)).alias("formatted"), F.array_join(learned, "").alias("learned")).select(
        conversation, "formatted", "learned", F.transform(F.filter(pieces(F.col("formatted"), TURN), lambda x: x != ""), turn).alias("turns")
    )


def digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and checksums of what each conversation's training text says."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted, conversation).select(
        conversation,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
