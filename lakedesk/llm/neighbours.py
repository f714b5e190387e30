"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times) turns each unit vector; the
nearest signed axis names its bucket. Near vectors tend to share buckets. Several tables with other
rotations make up for those that do not, and a query also looks into the buckets of its next nearest axes.
All vectors found are compared with the query exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
TABLES = 8
#: Buckets that a query looks into in each table: this many, and more until they hold LEAST_FOUND vectors.
PROBES = 8
LEAST_FOUND = 1000
#: Vectors and queries compared in one group at most, about.
BLOCK = 8192
SEED = 20


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The table's pseudo-rotation of each row, padded with zeros to a power of two."""
    width = 1 << max(1, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([SEED, table, width]).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        out *= sign
        step = 1
        while step < width:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(out), width)
            step *= 2
        out /= np.sqrt(width)
    return out


def buckets(vectors: np.ndarray, table: int) -> np.ndarray:
    """The nearest signed axis: the axis' number, plus the width if the vector points against it."""
    turned = rotate(vectors, table)
    axis = np.abs(turned).argmax(1)
    return axis + turned.shape[1] * (turned[np.arange(len(axis)), axis] < 0)


def probed(vectors: np.ndarray, table: int, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """For each query, the buckets of its nearest signed axes. ``sizes`` has how many vectors each bucket holds."""
    turned = rotate(vectors, table)
    order = np.argsort(-np.hstack((turned, -turned)), axis=1, kind="stable")
    held = np.cumsum(sizes[order], axis=1)
    for own, before in zip(order, np.hstack((np.zeros((len(held), 1)), held[:, :-1]))):
        own = own[(np.arange(len(own)) < PROBES) | (before < LEAST_FOUND)]
        yield own[sizes[own] > 0]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of each batch, apart for each length of vector."""
    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        lengths = np.diff(vectors.offsets.to_numpy())
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            yield ids[lengths == length], flat[np.repeat(lengths == length, lengths)].reshape(-1, length)


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other vectors found for each query, by inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``, meant to be unit vectors; ``is_query`` picks the queries. Nearest
    first, ties to the smaller ``vec_id``. Rows without an id, and vectors that are null, zero or hold null or non-finite
    components, take no part; an empty table gives no rows. Only vectors of one length are compared. Of equal vectors,
    only the ``k + 1`` with the smallest ids can be among the nearest, so no more are searched. Large buckets are
    searched in blocks, by several tasks.
    """
    usable_ = vectors.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("is_query")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    held = usable_.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).select("vec_id", "embedding")
    queries = usable_.where("is_query").select("vec_id", "embedding")
    kind = "<f8" if "double" in vectors.schema["embedding"].dataType.simpleString() else "<f4"

    def counted(rows: DataFrame, keys) -> dict[tuple[int, int, int], int]:
        """How many rows have each key (length, table, bucket); keys are bounded, whatever the number of rows."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = Counter()
            for _, own in _batches(batches):
                for table in range(TABLES):
                    total.update((own.shape[1], table, int(bucket)) for bucket in keys(own, table))
            yield pa.RecordBatch.from_pylist([{"length": a, "table": b, "bucket": c, "n": n} for (a, b, c), n in total.items()], _COUNTED)

        sums = rows.mapInArrow(run, "length long, table long, bucket long, n long").groupBy("length", "table", "bucket").agg(F.sum("n").alias("n"))
        return {(row.length, row.table, row.bucket): row.n for row in sums.collect()}

    sizes = counted(held, buckets)

    def probes(own: np.ndarray, table: int) -> Iterator[np.ndarray]:
        length = own.shape[1]
        width = 1 << max(1, length - 1).bit_length()
        return probed(own, table, np.array([sizes.get((length, table, bucket), 0) for bucket in range(2 * width)]))

    asked = counted(queries, lambda own, table: (bucket for found in probes(own, table) for bucket in found))

    def dealt(is_asking: bool):
        """Sends every row to its buckets' blocks: a grid of blocks of vectors and blocks of queries for each bucket."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, own in _batches(batches):
                data = [row.tobytes() for row in own.astype(kind)]
                for table in range(TABLES):
                    rows = []
                    for i, found in enumerate(probes(own, table) if is_asking else buckets(own, table)[:, None]):
                        for bucket in found.tolist():
                            key = own.shape[1], table, bucket
                            down, across = -(-sizes[key] // BLOCK), -(-asked.get(key, 0) // BLOCK)
                            spot = int(ids[i]) * 0x9E3779B97F4A7C15 >> 20
                            blocks = ((x, spot % across) for x in range(down)) if is_asking else ((spot % down, x) for x in range(across))
                            rows += [(*key, *block, ids[i], data[i]) for block in blocks]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _DEALT)], schema=_DEALT)
        return run

    def search(asking: pa.Table, found: pa.Table) -> pa.Table:
        if not asking.num_rows or not found.num_rows:
            return _FOUND.empty_table()
        (q_ids, q), (v_ids, v) = ((t["vec_id"].to_numpy(), np.frombuffer(b"".join(t["data"].to_pylist()), kind).reshape(t.num_rows, -1).astype(float)) for t in (asking, found))
        out = []
        for start in range(0, len(q), 512):
            near = q[start:start + 512] @ v.T
            near[q_ids[start:start + 512, None] == v_ids] = -np.inf
            least = np.partition(near, -k, axis=1)[:, -k] if len(v_ids) > k else np.full(len(near), -np.inf)
            i, j = np.nonzero((near >= least[:, None] - 1e-9) & (near > -np.inf))
            score = np.einsum("ij,ij->i", q[start + i], v[j])  # in one order of addition, so that equal vectors tie
            order = np.lexsort((v_ids[j], -score, i))
            i, j, score = i[order], j[order], score[order]
            first = np.arange(len(i)) - np.searchsorted(i, i) < k
            out.append(pa.table([q_ids[start + i[first]], v_ids[j[first]], score[first]], schema=_FOUND))
        return pa.concat_tables(out)

    spread = "length long, table long, bucket long, across long, down long, vec_id long, data binary"
    key = ["length", "table", "bucket", "across", "down"]
    met = queries.mapInArrow(dealt(True), spread).groupBy(*key).cogroup(held.mapInArrow(dealt(False), spread).groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


_COUNTED = pa.schema([(name, pa.int64()) for name in ("length", "table", "bucket", "n")])
_DEALT = pa.schema([(name, pa.int64()) for name in ("length", "table", "bucket", "across", "down", "vec_id")] + [("data", pa.binary())])
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
