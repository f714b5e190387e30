"""Packs token streams into fixed-length training sequences with minimum bin slack.

Whole windows are cut from each document first. The rests wait in a pool, held as a histogram of
their lengths; each window takes the longest rest, and a subset-sum over the histogram, run on a
bit set whose bit ``s`` says that a sum of ``s`` tokens can be reached, finds the rests that come
closest to filling it. The choice is read back as counts per length and used again for as many
windows as the counts allow.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.llm.tokens import CACHED_WORDS, encoder, read_vocabulary

WINDOW = 2048
END_ID = 1
#: Rests that wait at once in a task: their ids take at most POOL * WINDOW * 4 bytes.
POOL = 4096
#: How many lengths are tried for a window before a rest is cut.
TRIED = 8
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_ARROW = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("token_ids", pa.binary())])


def closest_fill(counts: dict[int, int], capacity: int) -> Counter:
    """Counts per length, at most ``counts``, whose sum comes closest to ``capacity`` without passing it."""
    reached, mask, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        left, part = min(counts[length], capacity // length), 1
        while left > 0 and not reached >> capacity:
            take = min(part, left)
            steps.append((length, take, reached))
            reached |= reached << (length * take) & mask
            left, part = left - take, part * 2
        if reached >> capacity:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


class _Packer:
    """State of one task: the pool of rests by length, and the number of the next sequence."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.pool: dict[int, list] = defaultdict(list)
        self.waiting = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        n = len(ids) // 4
        whole = n - n % self.window
        for start in range(0, whole, self.window):
            yield from self.sequence([(doc_id, start, n, ids[4 * start:4 * (start + self.window)])])
        if whole < n:
            self.keep((doc_id, whole, n, ids[4 * whole:]))

    def keep(self, piece: tuple) -> None:
        self.pool[len(piece[3]) // 4].append(piece)
        self.waiting += 1

    def take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def sequence(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, n, ids in pieces:
            yield doc_id, start, len(ids) // 4, n, self.next_id, offset, ids
            offset += len(ids) // 4
        self.next_id += 1

    def fill(self, longest: int) -> tuple[Counter, int]:
        """The rests that fill a window best with one of the length ``longest``, and what stays free."""
        counts = {length: len(pieces) for length, pieces in self.pool.items()}
        counts[longest] -= 1
        chosen = closest_fill(counts, self.window - longest)
        chosen[longest] += 1
        return chosen, self.window - sum(length * k for length, k in chosen.items())

    def drain(self, down_to: int) -> Iterator[tuple]:
        """Fills windows until at most ``down_to`` rests wait; with 0, nothing stays.

        A window begins with the longest rest that others fill up exactly. If there is none among the TRIED longest, the
        longest gets the rests that fill it best, and another one is cut to size.
        """
        while self.waiting > down_to:
            for longest in sorted(self.pool, reverse=True)[:TRIED if down_to else 1]:
                chosen, slack = self.fill(longest)
                if not slack:
                    break
            else:
                yield from self.last(*reversed(self.fill(max(self.pool))))
                continue
            for _ in range(min(len(self.pool[length]) // k for length, k in chosen.items())):
                yield from self.sequence([self.take(length) for length, k in chosen.items() for _ in range(k)])

    def last(self, slack: int, chosen: Counter) -> Iterator[tuple]:
        """No rests fill the window: cut one to size, or, when none is left, end with sequences of a power of two."""
        pieces = [self.take(length) for length, k in chosen.items() for _ in range(k)]
        if self.waiting:
            head, tail = self.cut(self.take(min(n for n in self.pool if n > slack)), slack)
            self.keep(tail)
            yield from self.sequence([*pieces, head])
            return
        left = self.window - slack
        for size in (1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1):
            out = []
            while size:
                piece = pieces.pop()
                if len(piece[3]) // 4 > size:
                    piece, tail = self.cut(piece, size)
                    pieces.append(tail)
                out.append(piece)
                size -= len(piece[3]) // 4
            yield from self.sequence(out)

    @staticmethod
    def cut(piece: tuple, size: int) -> tuple[tuple, tuple]:
        doc_id, start, n, ids = piece
        return (doc_id, start, n, ids[:4 * size]), (doc_id, start + size, n, ids[4 * size:])


def pack(docs: DataFrame, vocabulary: bytes, window: int = WINDOW, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Packs every document's tokens into sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document's tokens are its
    text's ids and then id 1; null and empty texts have that id alone. One row per piece: the
    document, the piece's place in it (``start``, ``length``, ``doc_tokens`` in all), its place in the
    packed output (``sequence_id``, ``offset``), and ``token_ids``, little-endian unsigned 32-bit ids.

    Each input partition is packed where it is read, without a shuffle; a repeated task gives the
    same sequences. Repeated rows are packed as often as they occur. Only the last sequences of a
    partition can be shorter than the window, and their lengths are powers of two, so none needs padding.

    Python workers keep the ids of up to ``cached_words`` words from task to task, some 200 bytes each; fewer take more time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, cached_words).ids
        end = END_ID.to_bytes(4, "little")
        packer = _Packer(window, TaskContext.get().partitionId() << 36)
        rows: list[tuple] = []

        def flushed(least: int) -> Iterator[pa.RecordBatch]:
            if len(rows) > least:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
                rows.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.extend(packer.add(doc_id, encode(text.as_py() or "") + end))
                if packer.waiting >= POOL:
                    rows.extend(packer.drain(POOL // 2))
                yield from flushed(4000)
        rows.extend(packer.drain(0))
        yield from flushed(0)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
