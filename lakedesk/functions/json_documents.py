"""JSON documents of any layout: one per line, indented over many lines, or several in a row.

Spark's JSON source reads one value per line, or one per file. Here each text is
read from its start, and every whole object or array in it is a document.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = re.compile(r"\s*")
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{},:]|[^\s"\[\]{},:]+')
AT_ONCE = 64
# Whole numbers may be longer than Python converts; their value plays no part here.
_DECODER = json.JSONDecoder(parse_int=float)


def read_documents(text: str) -> Iterator[tuple[str, dict | list]]:
    """Each document of a text, as written and parsed.

    Where no document can be read, the rest of the line is skipped.  Documents
    nested deeper than the parser goes count as unreadable.
    """
    at, end = 0, len(text)
    if text.startswith("\ufeff"):
        at = 1
    while (at := _SPACE.match(text, at).end()) < end:
        if text[at] in "[{":
            try:
                value, after = _DECODER.raw_decode(text, at)
                yield text[at:after], value
                at = after
                continue
            except (ValueError, RecursionError):
                pass
        at = text.find("\n", at) + 1 or end


def indented(document: str) -> str:
    """A document with every member and element on its own line, two blanks deeper for each level; values stay as written."""
    out, depth, before = [], 0, ""
    for token in _TOKEN.findall(document):
        depth -= token in "]}"
        if before in ("[", "{", ",") and token not in "]}" or before not in ("[", "{") and token in "]}":
            out.append("\n" + "  " * depth)
        out.append(": " if token == ":" else token)
        depth += token in "[{"
        before = token
    return "".join(out)


def fields_of(documents: Iterator[dict | list]) -> Counter[tuple[tuple[str, ...], str]]:
    """How many values of each type every field has: its keys from the document down; elements count for their array's field."""
    types = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    found: Counter = Counter()
    for document in documents:
        waiting = [((), document)]
        while waiting:
            field, value = waiting.pop()
            found[field, types.get(type(value), "number")] += 1
            if isinstance(value, dict):
                waiting += [((*field, key), inner) for key, inner in value.items()]
            elif isinstance(value, list):
                waiting += [(field, inner) for inner in value]
    return found


def _documents(text: str) -> list[str]:
    return [indented(document) for document, _ in read_documents(text)]


def _fields(text: str) -> list[dict]:
    # A lone half of a surrogate pair, which JSON can escape, has no UTF-8 form.
    return [{"field": [key.encode("utf-8", "replace").decode() for key in field], "type": kind, "n": n}
            for (field, kind), n in fields_of(document for _, document in read_documents(text)).items()]


def each_text(function: Callable[[str], list], found: pa.DataType) -> Callable[[pa.Array], pa.Array]:
    """``function`` for every text of an array; only a few texts and their results are Python objects at a time."""
    def results(texts: pa.Array) -> pa.Array:
        parts = [pa.array([None if text is None else function(text) for text in texts.slice(start, AT_ONCE).to_pylist()], found)
                 for start in range(0, len(texts), AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], found)

    return results


def json_documents(text: Column) -> Column:
    """The documents of each text in order, indented; null for a null text."""
    def documents(texts: pa.Array) -> pa.Array:
        return each_text(_documents, pa.list_(pa.string()))(texts)

    return F.arrow_udf(documents, "array<string>")(text)


def json_fields(text: Column) -> Column:
    """``field, type, n`` for each field and value type in the documents of each text."""
    def fields(texts: pa.Array) -> pa.Array:
        field = pa.struct([("field", pa.list_(pa.string())), ("type", pa.string()), ("n", pa.int64())])
        return each_text(_fields, pa.list_(field))(texts)

    return F.arrow_udf(fields, "array<struct<field: array<string>, type: string, n: bigint>>")(text)
