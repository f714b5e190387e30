"""Declared schemas of the four landed formats and column parsers for them.

The parsers read a file's decoded text the way Spark's file sources read the
same file with the intake's reader options, but work on a column, so a whole
folder listing is parsed in one distributed job and every row keeps the
landing it came from.

* CSV: ``header=true``, all-string schema, positional columns, default
  quoting (backslash escape), one record per line.
* JSON lines: declared schema, permissive; an array of objects on one line
  gives one row per object; anything else that is not an object is a
  corrupt record (one row of nulls).
* XML: records are ``<listing>`` elements, nested declared schema.
* Paged documents: a text starting with ``%PDF-``; pages follow the first
  line, separated by form feeds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakedesk.functions.text import split_lf, split_reader_lines

# Movie-list CSV columns in declared (positional) order; all strings.
CSV_COLUMNS = ["Title", "Genre", "ReleaseDate", "Runtime", "IMDB Score", "Language", "Views", "AddedDate"]
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CSV_COLUMNS])

# Iris JSON-lines columns; the dots belong to the names.
JSON_SCHEMA = T.StructType([
    T.StructField("petal.length", T.DoubleType(), True),
    T.StructField("petal.width", T.DoubleType(), True),
    T.StructField("sepal.length", T.DoubleType(), True),
    T.StructField("sepal.width", T.DoubleType(), True),
    T.StructField("variety", T.StringType(), True),
])

XML_ROW_TAG = "listing"


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


# Auction-listing XML record, all leaves strings.
XML_SCHEMA = T.StructType([
    T.StructField("auction_info", T.StructType(
        _strings("bid_increment", "closed", "current_bid")
        + [T.StructField("high_bidder", T.StructType(_strings("bidder_name", "bidder_rating")), True)]
        + _strings("id_num", "location", "notes", "num_bids", "num_items", "opened", "started_at", "time_left")), True),
    T.StructField("bid_history", T.StructType(_strings("highest_bid_amount", "quantity")), True),
    T.StructField("buyer_protection_info", T.StringType(), True),
    T.StructField("item_info", T.StructType(_strings("brand", "cpu", "description", "hard_drive", "memory")), True),
    T.StructField("payment_types", T.StringType(), True),
    T.StructField("seller_info", T.StructType(_strings("seller_name", "seller_rating")), True),
    T.StructField("shipping_info", T.StringType(), True),
])

# Paged-document table columns.
PDF_SCHEMA = T.StructType(_strings("PDF_NAME", "PDF_TEXT"))
DOC_MAGIC = "%PDF-"
PAGE_BREAK = "\u000c"
HEAD_PAGES = 2

SCHEMAS = {"csv": CSV_SCHEMA, "json": JSON_SCHEMA, "xml": XML_SCHEMA, "pdf": PDF_SCHEMA}


def without_bom(text: Column) -> Column:
    """Text without a leading byte-order mark, as the line reader drops it."""
    return F.regexp_replace(text, "^\ufeff", "")


# --- CSV -------------------------------------------------------------------

def csv_data_lines(text: Column) -> Column:
    """Lines the CSV reader parses as records when ``header=true``.

    Blank lines (nothing above U+0020) are dropped and the first non-blank
    line is the header.  The header is cut off the text before it is split,
    so every text is split once, and each line looked at once.
    """
    body = F.regexp_replace(text, "^\ufeff?[\\x00-\\x20]*[^\\x00-\\x20][^\r\n]*", "")
    return F.filter(F.split(body, "[\r\n]+", -1), lambda l: l.rlike("[^\\x00-\\x20]"))


def ddl(schema: T.StructType) -> str:
    """DDL text of a schema with every name quoted (names may hold blanks and dots)."""
    return ", ".join("`" + f.name.replace("`", "``") + "` " + f.dataType.simpleString() for f in schema.fields)


def csv_parse(line: Column, schema: T.StructType = CSV_SCHEMA) -> Column:
    """One CSV line into a struct of the declared columns (short rows padded, long rows cut)."""
    return F.from_csv(line, ddl(schema), {"mode": "PERMISSIVE"})


# --- JSON lines --------------------------------------------------------------

def json_lines(text: Column) -> Column:
    """Lines the JSON reader sees (LF, CR or CRLF breaks)."""
    return split_reader_lines(without_bom(text))


def json_checked_lines(content: Column, lf_only: bool = False) -> Column:
    """Lines of a JSON-lines file with whether each line's bytes are valid UTF-8.

    Returns array<struct<line string, valid boolean>>.  The JSON reader hands
    each line's bytes to its parser, so a line with an invalid byte sequence
    is a corrupt record even where decoding would repair it.  Files that are
    valid UTF-8 take the plain path; the others are cut into lines on the hex
    form of their bytes (each byte followed by a blank, so breaks are found
    only on byte boundaries) and every line is checked on its own.
    ``lf_only`` cuts at LF only and keeps a leading byte-order mark.
    """
    raw = content.cast("string")
    text = F.make_valid_utf8(raw)
    plain_lines = split_lf(text) if lf_only else json_lines(text)
    plain = F.transform(plain_lines, lambda l: F.struct(l.alias("line"), F.lit(True).alias("valid")))
    hexed = F.hex(content) if lf_only else F.regexp_replace(F.hex(content), "^EFBBBF", "")
    spaced = F.regexp_replace(hexed, "(..)", "$1 ")
    breaks = "0A " if lf_only else "0D 0A |0A |0D "
    parts = F.split(spaced, breaks, -1)
    ends = spaced.rlike("(0A) $" if lf_only else "(0A|0D) $")
    hex_lines = (F.when(spaced == "", F.array().cast("array<string>"))
                 .when(ends, F.slice(parts, 1, F.size(parts) - 1))
                 .otherwise(parts))

    def one(h: Column) -> Column:
        line = F.unhex(F.replace(h, F.lit(" "), F.lit(""))).cast("string")
        return F.struct(F.make_valid_utf8(line).alias("line"), F.is_valid_utf8(line).alias("valid"))

    return F.when(F.is_valid_utf8(raw), plain).otherwise(F.transform(hex_lines, one))


def json_parse(line: Column, schema: T.StructType = JSON_SCHEMA) -> Column:
    """One JSON line into an array of records.

    An object gives one record, an array of objects one per element; a
    line that is neither gives null (a corrupt record).
    """
    return F.from_json(line, T.ArrayType(schema), {"mode": "PERMISSIVE"})


def json_line_is_blank(line: Column) -> Column:
    """Lines holding only JSON white space carry no record."""
    return ~line.rlike("[^ \t\r\n]")


# --- XML ---------------------------------------------------------------------

def xml_records(text: Column, row_tag: str = XML_ROW_TAG) -> Column:
    """Every ``<row_tag>`` record of a document, as text, in document order.

    Records are cut the way the XML file source cuts them: it counts nested
    start tags of the row tag, so a record that is not closed before the next
    record starts runs to the end of the file and becomes one malformed
    record.  Inner text is scanned tag by tag with possessive quantifiers, so
    long records do not deepen the regex engine's stack.
    """
    t = row_tag
    comment = "<!--(?s:.*?)-->"
    cdata = "<!\\[CDATA\\[(?s:.*?)\\]\\]>"
    start = f"<{t}(?:\\s[^>]*)?"
    other_tag = f"<(?!!--|!\\[CDATA\\[|{t}[\\s>/]|/{t}\\s*>)"
    inner = f"[^<]*+(?:(?:{comment}|{cdata}|{other_tag})[^<]*+)*+"
    self_closing = f"{start}/>"
    closed = f"{start}>{inner}</{t}\\s*>"
    to_end = f"{start}>(?s:.*)"
    found = F.regexp_extract_all(text, F.lit(f"{comment}|{cdata}|{self_closing}|{closed}|{to_end}"), 0)
    # Comments and character data outside records are matched only to be skipped.
    return F.filter(found, lambda x: ~x.startswith("<!"))


def xml_parse(record: Column, schema: T.StructType = XML_SCHEMA, row_tag: str = XML_ROW_TAG) -> Column:
    """One record element into a struct of the declared schema (malformed gives nulls)."""
    return F.from_xml(record, schema, {"rowTag": row_tag, "mode": "PERMISSIVE"})


# --- Paged documents -----------------------------------------------------------

def is_document(text: Column) -> Column:
    return text.startswith(DOC_MAGIC)


def document_pages(text: Column) -> Column:
    """Pages of a paged document: the text after the first LF split at form feeds.

    Null for texts that are not documents.
    """
    nl = F.instr(text, "\n")
    body = F.when(nl > 0, text.substr(nl + 1, F.length(text))).otherwise(F.lit(""))
    return F.when(is_document(text), F.split(body, PAGE_BREAK, -1))


def document_head(text: Column, pages: int = HEAD_PAGES) -> Column:
    """First ``pages`` pages joined with nothing; null for non-documents and empty texts."""
    return F.array_join(F.slice(document_pages(text), 1, pages), "")
