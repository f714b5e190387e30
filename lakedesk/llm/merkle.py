"""A dataset manifest: hash trees over all records, kept as a log in the order in which their nodes complete.

The records of each group are the leaves of one tree, and the groups' roots those of a last tree. RUN consecutive
nodes have one parent. Tasks build aligned subtrees of RUN ** BLOCK_HEIGHT leaves and write every node when its last
child is there, so a tree's log is its nodes in postorder. The place of any node in it follows from the sizes of the
subtrees before it, so the nodes that prove a record are found by their places, without walking the tree.
"""

from __future__ import annotations

import functools
import hashlib
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakedesk.session import checkpoint_dir

RUN, RUN_BITS = 16, 4
#: Levels that one task builds above the nodes it is given.
BLOCK_HEIGHT = 3
#: The number of the tree over the groups' roots; the groups' own trees count from 0.
TOP_TREE = -1
LOG_SCHEMA = "tree long, count long, height int, index long, digest string"
PATH = "array<struct<before: string, after: string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record's fields in lowercase hex: each as its UTF-8 byte count, a colon and its text, or as ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def tree_height(count: Column) -> Column:
    """How many levels a tree of ``count`` leaves has above them."""
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(14)), lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), RUN_BITS * h) < count))


def log_position(height: str, index: str, count: str) -> Column:
    """Where a tree's log has the ``index``-th node of a level, from 0; by the names of the columns.

    A node follows the nodes below it and all that completed before its last leaf: on each level as many as there are
    whole runs up to that leaf.
    """
    last = f"(least(shiftleft({index} + 1, {RUN_BITS} * {height}), {count}) - 1)"
    return F.expr(f"{height} + " + " + ".join(f"shiftright({last}, {RUN_BITS * level})" for level in range(16)))


def in_order(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds ``index``, a row's place within its group from 0, and ``count``, the group's rows; null groups and keys come first.

    The rows are sorted over all tasks, so one group may hold most of them; rows equal in all keys are split, too.
    """
    checkpoint_dir(rows.sparkSession)
    stored = rows.checkpoint().withColumn("entry", F.monotonically_increasing_id())
    ordered = stored.orderBy(*group, *order, "entry").drop("entry").checkpoint()
    placed = ordered.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy(*group, "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*(F.col(g).alias(f"{g}_") for g in group), F.col("part").alias("part_"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy(*group)).alias("count"))
    same = functools.reduce(lambda both, g: both & F.col(g).eqNullSafe(F.col(f"{g}_")), group, F.col("part") == F.col("part_"))
    return placed.join(starts, same).select(*rows.columns, (F.col("place") + F.col("shift")).alias("index"), "count")


def block_of(index: Column, height: int = 0) -> Column:
    return F.shiftright(index, RUN_BITS * (BLOCK_HEIGHT - height))


def completed(nodes: pa.Table, base: int) -> pa.Table:
    """The log of an aligned subtree over ``nodes``, which lie ``base`` levels above the leaves: each node once its last child is there."""
    tree, count = nodes["tree"][0].as_py(), nodes["count"][0].as_py()
    log: list[tuple[int, int, str]] = []
    runs: list[list[str]] = [[] for _ in range(BLOCK_HEIGHT + 1)]

    def close(level: int, index: int) -> None:
        digest = hashlib.sha256("".join(runs[level]).encode()).hexdigest()
        runs[level].clear()
        append(level + 1, index // RUN, digest)

    def append(level: int, index: int, digest: str) -> None:
        if level or not base:  # higher subtrees begin with nodes that are in the log already
            log.append((base + level, index, digest))
        runs[level].append(digest)
        if level < BLOCK_HEIGHT and len(runs[level]) == RUN:
            close(level, index)

    for index, digest in sorted(zip(nodes["index"].to_pylist(), nodes["digest"].to_pylist())):
        append(0, index, digest)
    for level in range(BLOCK_HEIGHT):  # the last runs of a tree may be short; its root has no parent
        if runs[level] and count > 1 << RUN_BITS * (base + level):
            close(level, index >> RUN_BITS * level)
    heights, indexes, digests = zip(*log) if log else ((), (), ())
    return pa.table({"tree": pa.array([tree] * len(log), pa.int64()), "count": pa.array([count] * len(log), pa.int64()), "height": pa.array(heights, pa.int32()), "index": pa.array(indexes, pa.int64()), "digest": pa.array(digests, pa.string())})


def builder(base: int) -> Callable[[pa.Table], pa.Table]:
    def build(nodes: pa.Table) -> pa.Table:
        return completed(nodes, base)

    return build


def append_log(leaves: DataFrame, folder: str) -> None:
    """Writes the logs of all trees over ``leaves`` (``tree, count, index, digest``) to a new folder, subtrees first: LOG_SCHEMA and ``position``."""
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("count")).first()[0] or 0
    nodes, base = leaves.select("tree", "count", "index", "digest"), 0
    while True:
        built = nodes.withColumn("block", block_of(F.col("index"))).groupBy("tree", "block").applyInArrow(builder(base), LOG_SCHEMA)
        built.withColumn("position", log_position("height", "index", "count")).write.parquet(f"{folder}/base={base}")
        base += BLOCK_HEIGHT
        if largest <= 1 << RUN_BITS * base:
            return
        nodes = spark.read.parquet(f"{folder}/base={base - BLOCK_HEIGHT}").where((F.col("height") == base) & (F.col("count") > 1 << RUN_BITS * base))


def write_manifest(records: DataFrame, folder: str, group: str = "source", order: str = "doc_id", digest: str = "leaf") -> tuple[DataFrame, str | None]:
    """Writes the manifest of ``records`` to the new ``folder``; returns each record with its place in it, and the root.

    The leaves of a group's tree are its records' digests, by ascending ``order``, null first; rows equal in it follow by
    digest. A null group is a group, and comes first. Without records there is no root. The records come back as
    ``tree, count, index, digest, groups`` (the number of groups) and ``row``, all their columns.
    """
    spark = records.sparkSession
    rows = records.select(F.col(group).alias("group"), F.col(order).alias("key"), F.col(digest).alias("digest"), F.struct(*(records[c] for c in records.columns)).alias("row"))
    placed = in_order(rows, ["group"], ["key", "digest"])
    groups = in_order(placed.select("group").distinct(), [], ["group"]).select(F.col("group").alias("group_"), F.col("index").alias("tree"), F.col("count").alias("groups"))
    leaves = placed.join(groups, F.col("group").eqNullSafe(F.col("group_"))).select("tree", "count", "index", "digest", "groups", "row")
    append_log(leaves, f"{folder}/groups")
    roots = spark.read.parquet(f"{folder}/groups").where(F.col("height") == tree_height(F.col("count"))).select("tree", "digest")
    append_log(in_order(roots, [], ["tree"]).select(F.lit(TOP_TREE).cast("long").alias("tree"), "count", "index", "digest"), f"{folder}/top")
    root = spark.read.parquet(f"{folder}/top").orderBy(F.desc("position")).first()
    return leaves, root and root["digest"]


def nodes_above(leaves: DataFrame, folder: str) -> DataFrame:
    """For each block of leaves the runs that its ancestors lie in, from the log by position: ``tree, block, level, own, index, digest``.

    ``level`` counts from the leaves to the root of all groups; ``own`` is the ancestor's index.
    """
    spark = leaves.sparkSession
    height, levels = tree_height(F.col("count")), F.sequence(F.lit(0), F.lit(14))

    def step(tree: Column, count: Column, h: Column, first: Column, level: Column) -> Column:
        return F.struct(tree.alias("in_tree"), count.alias("in_count"), h.alias("height"), first.alias("own"), level.alias("level"))

    inner = F.transform(F.filter(levels, lambda h: (h >= BLOCK_HEIGHT) & (h < height)), lambda h: step(F.col("tree"), F.col("count"), h, F.call_function("shiftright", F.col("block"), RUN_BITS * (h - BLOCK_HEIGHT)), h))
    outer = F.transform(F.filter(levels, lambda h: (h == 0) | (h < tree_height(F.col("groups")))), lambda h: step(F.lit(TOP_TREE).cast("long"), F.col("groups"), h, F.call_function("shiftright", F.col("tree"), RUN_BITS * h), height + h))
    blocks = leaves.select("tree", "count", "groups", block_of(F.col("index")).alias("block")).distinct()
    asked = blocks.select("tree", "block", F.explode(F.concat(inner, outer)).alias("x")).select("tree", "block", "x.*")
    first = F.shiftleft(F.shiftright("own", RUN_BITS), RUN_BITS)
    last = F.least(first + RUN - 1, F.call_function("shiftright", F.col("in_count") - 1, RUN_BITS * F.col("height")))
    asked = asked.select("*", F.explode(F.sequence(first, last)).alias("index")).withColumn("position", log_position("height", "index", "in_count"))
    log = spark.read.parquet(f"{folder}/groups").where(F.col("height") >= BLOCK_HEIGHT).unionByName(spark.read.parquet(f"{folder}/top"))
    return asked.join(log.select(F.col("tree").alias("in_tree"), "position", "digest"), ["in_tree", "position"]).select("tree", "block", "level", "own", "index", "digest")


def with_paths(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
    """Adds each leaf's ``subroot`` and ``path``; ``nodes`` are those of its block's inner levels and the runs above the block."""
    known: defaultdict[int, dict[int, str]] = defaultdict(dict)
    known[0] = dict(zip(leaves["index"].to_pylist(), leaves["digest"].to_pylist()))
    ancestor: dict[int, int] = {}
    for level, own, index, digest in zip(*(nodes[name].to_pylist() for name in ("level", "own", "index", "digest"))):
        known[level][index] = digest
        if own is not None:
            ancestor[level] = own

    @functools.cache
    def others(level: int, own: int) -> tuple[str, str]:
        run, first = known[level], own // RUN * RUN
        return "".join(run[i] for i in range(first, own)), "".join(run[i] for i in range(own + 1, first + RUN) if i in run)

    count, groups = leaves["count"][0].as_py(), leaves["groups"][0].as_py()
    height = next(h for h in range(16) if count <= 1 << RUN_BITS * h)
    above = [others(level, own) for level, own in sorted(ancestor.items()) if level < height or groups > 1]  # a lone group's root is the root
    paths = [[others(level, index >> RUN_BITS * level) for level in range(min(height, BLOCK_HEIGHT))] + above for index in leaves["index"].to_pylist()]
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    return leaves.append_column("subroot", pa.array([known[height][ancestor[height]]] * len(leaves), pa.string())).append_column("path", pa.array(paths, pa.list_(step)))


def proofs(leaves: DataFrame, folder: str) -> DataFrame:
    """Adds to records of a manifest (from write_manifest; whole blocks of them) ``subroot``, their group's root, and ``path``.

    A path has one entry for each level up to the root of all groups: the digests before and after the node in its run.
    """
    inner = leaves.sparkSession.read.parquet(f"{folder}/groups").where((F.col("height") > 0) & (F.col("height") < BLOCK_HEIGHT) & (F.col("height") < tree_height(F.col("count"))))
    block = F.call_function("shiftright", F.col("index"), RUN_BITS * (BLOCK_HEIGHT - F.col("height")))
    inner = inner.select("tree", block.alias("block"), F.col("height").alias("level"), F.lit(None).cast("long").alias("own"), "index", "digest")
    nodes = inner.unionByName(nodes_above(leaves, folder)).groupBy("tree", "block")
    blocked = leaves.withColumn("block", block_of(F.col("index")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocked.schema)
    return blocked.groupBy("tree", "block").cogroup(nodes).applyInArrow(with_paths, f"{schema}, subroot string, path {PATH}").drop("block")


def folded(digest: Column, path: Column) -> Column:
    """The root that a record's digest leads to along its path; it equals the manifest's root only for an unchanged record."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf's siblings up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
