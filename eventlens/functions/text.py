"""Column functions for post text and for byte payloads of message transports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(payload: Column) -> Column:
    """Bytes to text as UTF-8, one U+FFFD per maximal ill-formed byte subpart.

    Nothing is trimmed, so a trailing ``\\n`` or ``\\r\\n`` stays in the line.
    ``decode(.., 'UTF-8')`` would fail on bad bytes; ``make_valid_utf8`` repairs them.
    """
    return F.make_valid_utf8(payload.cast("string"))


def post_tokens(text: Column) -> Column:
    """Tokens of a post: trailing U+0020 removed, then split on single U+0020.

    Empty pieces between spaces count; text of spaces alone gives no token; empty text
    gives one empty token; tabs and newlines do not split; NULL gives no token.
    """
    trimmed = F.rtrim(text)
    return (
        F.when(text.isNull(), F.array().cast("array<string>"))
        .when((F.length(text) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def is_hashtag(token: Column) -> Column:
    return token.startswith("#")


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def render_post(user_name: Column, text: Column) -> Column:
    """``[author]: text`` with a NULL author or text written as ``null``."""
    return F.concat(
        F.lit("["), F.coalesce(user_name, F.lit("null")), F.lit("]: "), F.coalesce(text, F.lit("null"))
    )


def escape_line_breaks(text: Column) -> Column:
    """Text on one line: a backslash becomes two, and a line feed a backslash and ``n``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescape_line_breaks(line: Column) -> Column:
    """Undo :func:`escape_line_breaks`."""
    between = F.split(line, r"\\\\", -1)
    return F.array_join(F.transform(between, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")
