"""RFC 4180 records and JSON lines of texts held in a column.

Spark's file readers cut records with line breaks inside quotes only when they
read files themselves.  These columns do it for text already in a table with
built-in functions, so nothing leaves the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace characters, used where a preview trims text.
PY_SPACE = "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# A cell without quotes ends at a comma, LF or CRLF; a CR alone belongs to it.
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED = r'"(?:[^"]++|"")*+'
# A quote that is never closed runs to the end of the text.
_CELL = rf'(?:{_QUOTED}(?:"{_PLAIN}|\z)|{_PLAIN})'
_RECORD = rf"{_CELL}(?:,{_CELL})*+(?:\r?\n|\z)"


def py_strip(text: Column) -> Column:
    """Text without leading and trailing white space (Python's notion of white space)."""
    return F.regexp_replace(text, f"^[{PY_SPACE}]+|[{PY_SPACE}]+\\z", "")


def csv_records(text: Column) -> Column:
    """The RFC 4180 records of a text as stored; they end at LF or CRLF outside quotes."""
    found = F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0))
    # The last match is the empty one at the end of the text.
    return F.slice(found, 1, F.size(found) - 1)


def csv_cells(record: Column) -> Column:
    """The cells of one record, quotes resolved; an empty line has none."""
    def value(cell: Column) -> Column:
        inside = F.regexp_extract(cell, f"\\A({_QUOTED})", 1)
        after = F.substring(cell, F.length(inside) + 2, F.length(cell))
        return F.when(cell.startswith('"'), F.concat(F.replace(F.substring(inside, F.lit(2), F.length(inside)), F.lit('""'), F.lit('"')), after)) \
            .otherwise(cell)

    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), F.lit(1))
    return F.when(record.isin("", "\n", "\r\n"), F.array().cast("array<string>")).otherwise(F.transform(cells, value))


def csv_records_page(text: Column, start: int, count: int) -> Column:
    """Records ``start`` .. ``start + count - 1`` (0-based) of each text as cells, with the record total."""
    records = csv_records(text)
    return F.when(text.isNotNull(), F.struct(F.size(records).cast("long").alias("total"),
                                             F.transform(F.slice(records, start + 1, count), csv_cells).alias("records")))


def csv_first_record(text: Column) -> Column:
    """Cells of the first record of each text; null for empty or null texts."""
    return csv_cells(F.get(csv_records(text), F.lit(0)))


def is_json(line: Column) -> Column:
    """Whether a text is exactly one JSON value (NaN and infinities allowed).

    The reader ignores text behind a complete value, so the line is read as the
    first item of an array whose second item must come back too.  That item is
    new each time, so no line can bring it along.
    """
    end = uuid.uuid4().hex
    options = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}
    items = F.from_json(F.concat(F.lit("["), line, F.lit(f',"{end}"]')), "array<string>", options)
    return F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == end), F.lit(False))


def json_values_page(text: Column, start: int, count: int) -> Column:
    """JSON values ``start`` .. ``start + count - 1`` (0-based) of a JSON-lines text.

    Blank lines are dropped; any other line that is not one JSON value fails
    the whole text (``ok`` false, the rest null).
    """
    lines = F.filter(F.transform(F.split(text, "\n"), py_strip), lambda line: line != "")
    ok = F.forall(lines, is_json)
    return F.when(text.isNotNull(), F.struct(ok.alias("ok"), F.when(ok, F.size(lines)).cast("long").alias("total"),
                                             F.when(ok, F.slice(lines, start + 1, count)).alias("records")))
