"""Turns conversations of many record layouts into one training format.

Data sets store dialogues as prompt and completion, as instruction and output, as lists of messages, or a
turn per row. A record's nested field paths are hashed into a fingerprint, which selects a declarative
mapping to turns. The turns are then written between marks, with a loss mask over what the assistant says.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSISTANT = "assistant"
#: Other names that data sets use for the roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}


@dataclass(frozen=True)
class Layout:
    """How a record holds its turns: ``fields`` as (role, path) in order, or ``turns``, the paths of a list, a role and a text."""

    fields: tuple[tuple[str, str], ...] = ()
    turns: tuple[str, str, str] | None = None

    def paths(self) -> frozenset[str]:
        prefix = f"{self.turns[0]}[]." if self.turns and self.turns[0] else ""
        return frozenset([path for _, path in self.fields] + [prefix + path for path in (self.turns or ())[1:]])

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        for role, path in self.fields:
            if record[path]:  # an optional field, such as an empty input, is no turn
                yield role, str(record[path])
        if self.turns:
            items, role, text = self.turns
            for item in record[items] if items else [record]:
                name = str(item[role] if item[role] is not None else "")
                yield ROLE_NAMES.get(name, name), str(item[text] if item[text] is not None else "")


LAYOUTS = (
    Layout(turns=("", "role", "text")),
    Layout(turns=("", "role", "content")),
    Layout(turns=("messages", "role", "content")),
    Layout(turns=("conversations", "from", "value")),
    Layout(fields=(("user", "prompt"), (ASSISTANT, "completion"))),
    Layout(fields=(("user", "prompt"), (ASSISTANT, "response"))),
    Layout(fields=(("system", "system"), ("user", "prompt"), (ASSISTANT, "response"))),
    Layout(fields=(("user", "question"), (ASSISTANT, "answer"))),
    Layout(fields=(("user", "instruction"), (ASSISTANT, "output"))),
    Layout(fields=(("user", "instruction"), ("user", "input"), (ASSISTANT, "output"))),
)


def field_paths(value: object, prefix: str = "") -> Iterator[str]:
    """The paths of all leaves of a parsed JSON value; list items share the mark ``[]``."""
    if isinstance(value, dict) and value:
        for name, inner in value.items():
            yield from field_paths(inner, f"{prefix}.{name}" if prefix else name)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, f"{prefix}[]")
    else:
        yield prefix


def fingerprint(paths: frozenset[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode("utf-8", "replace"), digest_size=8).hexdigest()


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """The turns of JSON records: ``conv_id, position, item, role, text, fingerprint``.

    ``records`` has ``conv_id``, ``position`` (the record's place in its conversation) and ``record``. Fields that no layout
    names do not count for the fingerprint. A record that is null, no JSON, or of no known layout gives one row
    with null ``role`` and ``text``, so that its fingerprint can be looked up and mapped. Null roles and texts are read as empty.
    """
    by_print = {fingerprint(layout.paths()): layout for layout in layouts}
    known = frozenset(path for layout in layouts for path in layout.paths())
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("item", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fingerprint", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, position, record in zip(*(column.to_pylist() for column in batch.columns)):
                try:
                    value = json.loads(record or "null")
                except (ValueError, RecursionError):
                    value = None
                own = fingerprint(known.intersection(field_paths(value))) if isinstance(value, dict) else None
                turns = by_print[own].read(value) if own in by_print else [(None, None)]
                rows += [(conv_id, position, item, role, text, own) for item, (role, text) in enumerate(turns)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    return records.select(F.col("conv_id").cast("long"), F.col("position").cast("long"), F.col("record").cast("string")).mapInArrow(
        run, "conv_id long, position long, item long, role string, text string, fingerprint string")


def escaped(text):
    r"""Puts a backslash before backslashes and before the ``<`` of a mark, so that text can neither open nor close a turn."""
    return F.regexp_replace(text, r"(\\|<(?=/?turn))", r"\\$1")


def format_turns(turns: DataFrame) -> DataFrame:
    r"""Adds to every turn its place in the training text: ``formatted``, and ``loss_start`` and ``loss_chars`` in it.

    A turn is written as ``<turn ROLE>``, the text on the next line, and ``</turn>``. Turns joined in order are the conversation; it
    is kept in rows, as one conversation can be of any length. Loss is taken on an assistant's text alone; other turns
    have ``loss_chars`` 0. Line breaks in a role are escaped too. Turns of unknown layout are left out.
    """
    head = F.concat(F.lit("<turn "), F.regexp_replace(escaped(F.col("role")), "\n", "\\\\\n"), F.lit(">\n"))
    body = escaped(F.col("text"))
    return turns.where("role is not null").withColumns({
        "formatted": F.concat(head, body, F.lit("\n</turn>\n")),
        "loss_start": F.length(head),
        "loss_chars": F.when(F.col("role") == ASSISTANT, F.length(body)).otherwise(0)})


_TURN = re.compile(r"<turn ((?:[^\\\n]|\\.)*)>\n((?:[^\\<]|\\.|<(?!/?turn))*)\n</turn>\n", re.DOTALL)


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted string was made of."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and sums each up, to compare them with their source or with another run.

    ``turns_sha256`` is over the role and text of every turn, each with a line break after it; ``loss_sha256`` over all text under the loss mask.
    A conversation's rows are read in order, one at a time, so its length does not matter for memory.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def close():
            if state:
                done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        for batch in batches:
            for conv_id, text, start, chars in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or conv_id != current:
                    close()
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn in read_turns(text):
                    state[0] += 1
                    state[1].update("".join(f"{part}\n" for part in turn).encode("utf-8", "replace"))
                loss = unescaped(text[start:start + chars])
                state[2] += len(loss)
                state[3].update(loss.encode("utf-8", "replace"))
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*done), schema)], schema=schema)
                done.clear()
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*done), schema)], schema=schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position", "item", "role", "text")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_chars").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def digested_conversations(conversations: DataFrame, records: DataFrame) -> DataFrame:
    """Formats ``conversations``, a turn per row, together with other ``records``, and reads the result back."""
    rows = conversations.select("conv_id", F.col("turn").alias("position"), F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record"))
    return conversation_digests(format_turns(canonical_turns(rows.unionByName(records))))
