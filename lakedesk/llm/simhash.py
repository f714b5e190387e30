"""SimHash near-duplicates: 64-bit fingerprints, linked within a Hamming distance by a trie self-join.

Two fingerprints that differ in at most ``d`` bits agree in two of ``d + 2`` blocks of bits, so each
distinct fingerprint is sent to one group for every pair of blocks. A group's fingerprints, sorted, are a
binary trie; node pairs are followed together from the root, adding up the bits in which their
branches differ, and are given up beyond the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.llm.components import connected_components
from lakedesk.llm.keys import document_key
from lakedesk.llm.tokens import forget_encoders
from lakedesk.session import checkpoint_dir

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Node pairs followed at once; more wait, which bounds memory.
FRONTIER = 1 << 17


def fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is set if more than half of the shingles' hashes have it; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    ends = ends[shingle_words - 1:].tolist() or [len(joined)]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), 1 << 16):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(ends), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, with_key: bool = False) -> DataFrame:
    """``doc_id, fingerprint`` of every row, the fingerprint as a signed long, and ``document_key`` if asked for. Null texts have no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            names = ["doc_id", "fingerprint"] + ["document_key"] * with_key
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64)), *batch.columns[2:]], names=names)

    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string")] + [document_key()] * with_key
    return docs.select(*columns).mapInArrow(run, "doc_id long, fingerprint long" + ", document_key binary" * with_key)


def block_keys(value: Column, max_distance: int) -> Column:
    """One key for each pair of the ``max_distance + 2`` blocks that the bits are cut into."""
    cuts = [BITS * i // (max_distance + 2) for i in range(max_distance + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    signed = [(a | b) - (1 << 64 if (a | b) >> 63 else 0) for a, b in combinations(masks, 2)]
    return F.array(*(F.struct(F.lit(i).alias("blocks"), value.bitwiseAND(F.lit(mask).cast("long")).alias("bits")) for i, mask in enumerate(signed)))


class _Forest:
    """The tries of several groups: ``values`` sorted within each group, ``bounds`` where groups begin and end."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values, self.bounds = values, bounds
        self.label = np.arange(len(values))

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Gives linked leaves, and all that carry their labels, the smallest of the labels."""
        while len(a):
            x, y = self.label[a], self.label[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            root = np.arange(len(self.label))
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := root[root], root):
                root = up
            self.label = root[self.label]

    def joined(self, a0, a1, b0, b1) -> np.ndarray:
        """Whether all leaves under both nodes carry one label already."""
        changes = np.r_[0, np.cumsum(self.label[1:] != self.label[:-1])]
        return (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (self.label[a0] == self.label[b0])

    def join(self, distance: int) -> None:
        """Links all leaves of a group that differ in at most ``distance`` bits."""
        lo, hi = self.bounds[:-1], self.bounds[1:]
        waiting = [(0, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
        while waiting:
            depth, *nodes = waiting.pop()
            if len(nodes[0]) > FRONTIER:
                half = len(nodes[0]) // 2
                waiting += [(depth, *(x[half:] for x in nodes)), (depth, *(x[:half] for x in nodes))]
                continue
            open_ = ~self.joined(*nodes[:4])
            a0, a1, b0, b1, apart = (x[open_] for x in nodes)
            leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
            left, right = a0[leaf], b0[leaf]
            near = np.bitwise_count(self.values[left] ^ self.values[right]) <= distance
            self.link(left[near], right[near])
            a0, a1, b0, b1, apart = (x[~leaf] for x in (a0, a1, b0, b1, apart))
            if not len(a0):
                continue
            ones = np.r_[0, np.cumsum((self.values >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int64)]
            am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
            same = (a0 == b0) & (a1 == b1)
            children = [(a0, am, b0, bm, apart), (am, a1, bm, b1, apart), (a0, am, bm, b1, apart + 1)]
            children.append(tuple(x[~same] for x in (am, a1, b0, bm, apart + 1)))
            nodes = [np.concatenate(x) for x in zip(*children)]
            keep = (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= distance)
            waiting.append((depth + 1, *(x[keep] for x in nodes)))


def group_links(values: np.ndarray, bounds: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, within each group, exactly the values that chains of near values join; fewer than there are values.

    Small distances come first: what they join already, the larger ones need not enter again.
    """
    forest = _Forest(values, bounds)
    for distance in range(1, max_distance + 1):
        forest.join(distance)
    linked = forest.label != np.arange(len(values))
    return values[linked], values[forest.label[linked]]


def near_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints whose components are those of all pairs within the distance."""
    keyed = distinct.select("fingerprint", F.inline(block_keys(F.col("fingerprint"), max_distance)))
    grouped = keyed.repartition("blocks", "bits").sortWithinPartitions("blocks", "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in _with_end(batches):
            if batch is not None:
                held.append(np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]))
                if np.array_equal(held[0][0, 1:], held[-1][-1, 1:]):
                    continue  # still the same group
            if not held:
                return
            rows = np.concatenate(held)
            new = np.flatnonzero((rows[1:, 1:] != rows[:-1, 1:]).any(1)) + 1
            done = len(rows) if batch is None else new[-1]
            held = [rows[done:]] if done < len(rows) else []
            bounds = np.r_[0, new[new < done], done]
            sizes = np.diff(bounds)
            chosen = np.repeat(sizes > 1, sizes)  # a fingerprint alone in its group has no partner there
            values, group = rows[:done, 0][chosen].view(np.uint64), np.repeat(np.arange(len(sizes)), sizes)[chosen]
            order = np.lexsort((values, group))
            bounds = np.r_[0, np.cumsum(sizes[sizes > 1])]
            a, b = group_links(values[order], bounds, max_distance) if len(values) else (values, values)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return grouped.mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or by others: ``doc_id, fingerprint, component_id``.

    One row per row of ``docs``, which needs ``doc_id`` and ``text``. ``component_id`` is the smallest doc_id
    of the group, the document's own if it has no near copy. Texts without words share fingerprint 0
    and so form a group. Equal fingerprints are joined once for all their documents, so large groups of
    copies cost no more than small ones.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    prints = fingerprints(docs, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(near_links(classes.select("fingerprint"), max_distance)).withColumnRenamed("node", "fingerprint")
    joined = classes.join(labels, "fingerprint")
    smallest = joined.groupBy("label").agg(F.min("first_id").alias("least_id"))
    linked = joined.join(smallest, "label").select("fingerprint", "least_id")
    roots = classes.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    roots = roots.checkpoint()  # a join with a stored table can split a fingerprint with very many documents
    return prints.join(roots, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """Of each group of near copies the row with the smallest ``doc_id``, once; rows without an id come last.

    Groups are told apart by their fingerprints, so ids may be null or stand for several texts.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, with_key=True).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "document_key"))
    classes = prints.groupBy("fingerprint").agg(first.alias("first"))
    labels = connected_components(near_links(classes.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    groups = classes.join(labels, "fingerprint", "left").groupBy(F.coalesce("label", "fingerprint").alias("group")).agg(F.min("first").alias("first"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), document_key()).dropDuplicates(["document_key"])
    return rows.join(groups.select("first.document_key"), "document_key").select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and the group of near copies it belongs to."""
    groups = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
