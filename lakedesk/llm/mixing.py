"""Interleaves sources by target weights with Pfair scheduling.

Each source is cut into blocks of equal size. With weight ``w``, its ``k``-th block (from 0) may not come
before slot ``floor(k / w)`` and must come before slot ``ceil((k + 1) / w)``. Giving each slot to the released
block with the earliest deadline meets them all, so after any number of slots every source is less than
one block away from its share. Weights are taken as the exact fractions that they are written as, so they
are whole shares of a cycle, after which the schedule repeats; one cycle, or as much of it as the text fills,
is scheduled, and every row finds its slot by arithmetic.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Characters in a block, and about how many rows are numbered in one task at once.
BLOCK_CHARS = 100_000
CELL_ROWS = 5_000


def cycle_shares(weights: Mapping[str, float], cycle: int | None = None) -> dict[str, int]:
    """Whole numbers of slots in the exact proportions of the positive weights, as small as can be.

    With ``cycle``, they sum up to it, by largest remainder, with at least one for each source.
    """
    positive = {source: Fraction(str(weight)) for source, weight in weights.items() if weight > 0}
    if not positive or cycle and len(positive) > cycle:
        raise ValueError(f"between 1 and {cycle or 'any number of'} sources need a positive weight")
    if not cycle:
        scale = Fraction(math.lcm(*(weight.denominator for weight in positive.values())), math.gcd(*(weight.numerator for weight in positive.values())))
        whole = {source: int(weight * scale) for source, weight in positive.items()}
        common = math.gcd(*whole.values())
        return {source: share // common for source, share in whole.items()}
    total, free = sum(positive.values()), cycle - len(positive)
    exact = {source: max(Fraction(0), weight / total * cycle - 1) for source, weight in positive.items()}
    scale = free / (sum(exact.values()) or 1)
    shares = {source: 1 + int(value * scale) for source, value in exact.items()}
    order = sorted(positive, key=lambda source: (int(exact[source] * scale) - exact[source] * scale, source))
    for source in (order * 2)[:cycle - sum(shares.values())]:
        shares[source] += 1
    return shares


def schedule(spark: SparkSession, shares: Mapping[str, int], slots: int | None = None) -> DataFrame:
    """One cycle, or its first ``slots``, a row per slot: ``source``, ``turn`` (its how-manieth block of the cycle, from 0), ``slot``, ``release`` and ``deadline``."""
    cycle, names = sum(shares.values()), sorted(shares)
    wanted = [shares[name] for name in names]
    waiting = [(0, i, 0) for i in range(len(names))]  # release, source and turn of each source's next block
    ready: list[tuple[int, int, int, int]] = []
    columns = [array("q") for _ in range(5)]
    for slot in range(cycle if slots is None else min(slots, cycle)):
        while waiting and waiting[0][0] <= slot:
            release, i, turn = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(turn + 1) * cycle // wanted[i]), i, turn, release))
        deadline, i, turn, release = heapq.heappop(ready)
        for column, value in zip(columns, (i, turn, slot, release, deadline)):
            column.append(value)
        if turn + 1 < wanted[i]:
            heapq.heappush(waiting, ((turn + 1) * cycle // wanted[i], i, turn + 1))
    source, *rest = (pa.array(column, pa.int64()) for column in columns)
    picked = pa.array(names, pa.string()).take(source)
    return spark.createDataFrame(pa.Table.from_arrays([picked, *rest], names=["source", "turn", "slot", "release", "deadline"]))


def running_start(rows: DataFrame, n_rows: int) -> DataFrame:
    """Adds ``start``: the size of all earlier rows of the source, in a fixed order that looks random.

    Rows are dealt by hash into cells of about CELL_ROWS; sums within cells are added to sums over them, so no
    task meets a whole source, however large.
    """
    cells = max(1, n_rows // CELL_ROWS)
    celled = rows.withColumn("cell", F.pmod(F.xxhash64("order_key", F.when(F.col("order_key").isNull(), F.col("size"))), F.lit(cells)))
    sums = celled.groupBy("source_key", "cell").agg(F.sum("size").alias("cell_size"))
    before = Window.partitionBy("source_key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source_key", "cell", F.coalesce(F.sum("cell_size").over(before), F.lit(0)).alias("cell_start"))
    inside = Window.partitionBy("source_key", "cell").orderBy(F.xxhash64("order_key"), "order_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    summed = celled.withColumn("inner_start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return summed.join(starts, ["source_key", "cell"]).withColumn("start", F.col("cell_start") + F.col("inner_start"))


def slots_of(docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = BLOCK_CHARS, with_row: bool = False) -> DataFrame:
    """The place of every document in the mix: ``doc_id, source, size, start, block, release, deadline, slot`` and, if asked for, ``row``, all of its columns.

    ``docs`` needs ``doc_id, source, text``. Order the rows by ``slot`` and ``start`` to get the mix; each row
    comes once. A null source is a source named ''. Sizes are characters, at least 1. A document lies in the
    block that it begins in. Without ``weights``, all sources weigh the same; sources not named in ``weights``
    follow after the mix, in order (``slot`` null). When a source has run out, the others keep their slots.
    Scheduling takes time in proportion to the cycle or, if that is shorter, to the slots until the last block.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").alias("order_key"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source_key"),
                       F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("long").alias("size"), *[F.struct(*(docs[c] for c in docs.columns)).alias("row")] * with_row)
    found = rows.groupBy("source_key").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()
    if weights is None:
        weights = {row.source_key: 1.0 for row in found}
    placed = running_start(rows, sum(row.n for row in found)).withColumn("block", F.expr(f"start div {block_chars}"))
    out = [F.col("order_key").alias("doc_id"), F.col("source_key").alias("source"), "size", "start", "block", *["row"] * with_row]
    if not weights:
        return placed.select(*out, *(F.lit(None).cast("long").alias(name) for name in ("release", "deadline", "slot")))
    shares = cycle_shares(weights)
    cycle = sum(shares.values())
    # Each source's last block is due at the latest in the slot that its number of blocks, over its weight, comes to.
    filled = max((-(-(row.size // block_chars + 1) * cycle // shares[row.source_key]) for row in found if row.source_key in shares), default=1)
    turns = schedule(spark, shares, filled).select(F.col("source").alias("source_key"), "turn", *(F.col(name).alias(f"first_{name}") for name in ("release", "deadline", "slot")))
    # A cycle that the text does not fill never comes again, so its length and shares may stop at what is filled.
    sources = spark.createDataFrame([(source, min(share, filled)) for source, share in shares.items()], "source_key string, share long")
    turned = placed.join(F.broadcast(sources), "source_key", "left").withColumn("turn", F.expr("block % share"))
    slotted = turned.join(F.broadcast(turns), ["source_key", "turn"], "left")
    return slotted.select(*out, *(F.expr(f"(block div share) * {min(cycle, filled)} + first_{name}").alias(name) for name in ("release", "deadline", "slot")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document comes in a mix that gives all sources the same share of characters."""
    return slots_of(spark.read.parquet(f"{tables_dir}/documents.parquet"))
