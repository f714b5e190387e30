"""Column expressions that turn file bytes into text and text into lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT = "�"

# Line breaks of Python's str.splitlines: CRLF, LF, CR, VT, FF, FS, GS, RS,
# NEL, LINE SEPARATOR, PARAGRAPH SEPARATOR.
UNIVERSAL_BREAK = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"
# Line breaks of the Hadoop line reader used by Spark's text-based sources.
READER_BREAK = "\r\n|\n|\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(content: Column | str) -> Column:
    """Bytes decoded as UTF-8; each maximal invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(content).cast("string"))


def count_of(text: Column, needle: str) -> Column:
    """Occurrences of ``needle`` in ``text``, counted on bytes."""
    width = len(needle.encode("utf-8"))
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(needle), F.lit("")))) / width).cast("long")


def replaced_sequences(content: Column | str) -> Column:
    """Number of invalid byte sequences that decoding replaces with U+FFFD.

    Replacement characters already present as valid UTF-8 are not counted.
    """
    raw = _col(content).cast("string")
    return count_of(F.make_valid_utf8(raw), REPLACEMENT) - count_of(raw, REPLACEMENT)


def lf_line_count(text: Column) -> Column:
    """Lines when splitting at LF; a final LF starts no line; '' has 0 lines."""
    n_lf = count_of(text, "\n")
    return n_lf + F.when((text != "") & ~text.endswith("\n"), 1).otherwise(0)


def split_lf(text: Column) -> Column:
    """Lines split at LF; a final LF starts no line; '' gives no lines."""
    parts = F.split(text, "\n", -1)
    return (F.when(text == "", F.array().cast("array<string>"))
            .when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))


def split_universal(text: Column) -> Column:
    """Lines as Python's ``str.splitlines`` gives them (a final break adds no line)."""
    parts = F.split(text, UNIVERSAL_BREAK, -1)
    ends_with_break = text.rlike("(" + UNIVERSAL_BREAK + r")\z")
    return (F.when(text == "", F.array().cast("array<string>"))
            .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))


def split_reader_lines(text: Column) -> Column:
    """Lines as Spark's line-based file sources read them (LF, CR or CRLF).

    A final break adds no line; '' gives no lines.
    """
    closed = F.regexp_replace(text, f"(?:{READER_BREAK})\\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(closed, READER_BREAK, -1))


def strip_blanks(text: Column, chars: str = " \t\r") -> Column:
    """``text`` without leading and trailing characters from ``chars``."""
    cls = "[" + "".join("\\" + c if c in "\\]^-" else c for c in chars) + "]"
    return F.regexp_replace(text, f"^{cls}+|{cls}+\\z", "")


def java_trim(text: Column) -> Column:
    """Trim of every character at or below U+0020, as Java's ``String.trim``."""
    return F.regexp_replace(text, "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def ceil_div(n: Column, size: int | Column) -> Column:
    """Integer ceiling of n / size for n >= 0."""
    size_c = size if isinstance(size, Column) else F.lit(size)
    return F.floor((n + size_c - 1) / size_c).cast("long")
