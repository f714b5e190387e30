"""Deals records to shards over fixed virtual slots.

A record's hash puts it into one of some thousand slots, for good. A small table says which shard holds each slot.
It is made from the bytes of each slot and kept in versions: when shards fill up unevenly, or their number changes,
the next version moves as few slots as it takes, and no record is hashed anew.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakedesk.session import checkpoint_dir

SLOTS = 4096
#: A shard keeps its slots until it holds this much more than its share.
SLACK = 0.01
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8
#: About how many rows of a shard are numbered at once.
CELL_ROWS = 5_000


def virtual_slot(*key: str) -> Column:
    """The slot of a record, by its key columns; rows that share one of them are told apart by the others."""
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS)).cast("int")


def latest_map(spark: SparkSession, folder: str) -> tuple[int, DataFrame | None]:
    """The number of the last whole version of the map in ``folder``, and its rows ``slot, shard``; 0 and None if there is none."""
    try:
        versions = spark.read.schema("slot int, shard int, version int").parquet(folder)
    except AnalysisException:  # nothing stored yet
        return 0, None
    last = versions.groupBy("version").count().where(F.col("count") == SLOTS).agg(F.max("version")).first()[0]
    return last or 0, versions.where(F.col("version") == last).select("slot", "shard") if last else None


def dealt(slots: DataFrame, shards: int) -> DataFrame:
    """``slot, shard`` for every row of ``slots`` (``slot, bytes, shard``), of which there are SLOTS at most.

    A shard keeps its largest slots as long as they fit into its share. What is left, and slots whose ``shard`` is null,
    go from the largest to the smallest to whichever shard holds least.
    """
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
    share = F.sum("bytes").over(Window.partitionBy()) / shards  # SLOTS rows at most
    stays = F.col("shard").isNotNull() & (F.col("shard") < shards) & (F.sum("bytes").over(largest_first) <= share * (1 + SLACK))
    marked = slots.select("slot", "bytes", F.when(stays, F.col("shard")).alias("shard"))
    gathered = marked.agg(F.sort_array(F.collect_list(F.when(F.col("shard").isNull(), F.struct("bytes", "slot"))), asc=False).alias("waiting"),
                          F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("shard", "bytes"))).alias("held"))

    def load(shard: Column) -> Column:
        own = F.filter("held", lambda slot: slot["shard"] == shard)
        return F.struct(F.aggregate(own, F.lit(0).cast("long"), lambda total, slot: total + slot["bytes"]).alias("load"), shard.alias("shard"))

    def put(state: Column, slot: Column) -> Column:
        lightest = state["loads"][0]
        grown = F.struct((lightest["load"] + slot["bytes"]).alias("load"), lightest["shard"].alias("shard"))
        return F.struct(F.sort_array(F.concat(F.slice(state["loads"], 2, shards), F.array(grown))).alias("loads"),
                        F.concat(state["chosen"], F.array(lightest["shard"])).alias("chosen"))

    loads = F.sort_array(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), load))
    start = F.struct(loads.alias("loads"), F.expr("cast(array() as array<int>)").alias("chosen"))
    chosen = F.aggregate("waiting", start, put, lambda state: state["chosen"])
    moved = gathered.select(F.explode(F.arrays_zip(F.col("waiting.slot").alias("slot"), chosen.alias("shard"))).alias("x")).select("x.*")
    return marked.where("shard is not null").select("slot", "shard").unionByName(moved)


def rebalance(slot_bytes: DataFrame, folder: str, shards: int) -> DataFrame:
    """Stores the next version of the slot map in ``folder`` and returns it: ``slot, shard`` for each of the SLOTS slots.

    ``slot_bytes`` has ``slot, bytes``; slots without records weigh nothing. The last version is edited, not replaced.
    A version that a lost run left unfinished is passed over, and its number is not used again.
    """
    spark = slot_bytes.sparkSession
    version, before = latest_map(spark, folder)
    every = spark.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    sized = every.join(slot_bytes, "slot", "left").select("slot", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
    known = sized.join(before, "slot", "left") if before else sized.withColumn("shard", F.lit(None).cast("int"))
    while True:
        version += 1
        path = f"{folder}/version={version}"
        try:
            dealt(known, shards).coalesce(1).write.parquet(path)
            return spark.read.schema("slot int, shard int").parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise


def shard_records(docs: DataFrame, folder: str, shards: int, key: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Every row of ``docs`` with ``size`` (bytes of its ``text`` and RECORD_BYTES), ``virtual_slot`` and ``shard``, from 0.

    The slot map in ``folder`` gets a new version, so that shards hold about the same bytes: they differ by a slot at
    most, or by SLACK after an edit. Null texts have no bytes; null ids, repeated ids and repeated rows are rows like any
    other. An empty table gives no rows, and a map all the same. Columns of ``docs`` named like the new ones are replaced.
    """
    new = {"size": (F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + RECORD_BYTES).cast("long"), "virtual_slot": virtual_slot(*key)}
    rows = docs.select(*(docs[c] for c in docs.columns if c.lower() not in (*new, "shard")), *(column.alias(name) for name, column in new.items()))
    slot_map = rebalance(rows.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes")), folder, shards)
    return rows.join(F.broadcast(slot_map.withColumnRenamed("slot", "virtual_slot")), "virtual_slot").select(*rows.columns, "shard")


def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``place`` to narrow rows with a ``shard``: their number in it, from 0 without gaps.

    Equal rows are counted before they are shuffled. Each shard is numbered in cells of about CELL_ROWS rows, so no
    task meets a whole one.
    """
    checkpoint_dir(rows.sparkSession)
    columns, rows = rows.columns, rows.checkpoint()
    counted = rows.groupBy(*columns).agg(F.count("*").alias("copies"))
    most = rows.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    celled = counted.withColumn("cell", F.pmod(F.xxhash64(*columns), F.lit(most // CELL_ROWS + 1)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = celled.groupBy("shard", "cell").agg(F.sum("copies").alias("held")).select("shard", "cell", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "cell").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    first = celled.withColumn("inner", F.coalesce(F.sum("copies").over(inside), F.lit(0))).join(starts, ["shard", "cell"]).withColumn("first", F.col("start") + F.col("inner"))
    return first.select(*columns, F.explode(F.expr("sequence(first, first + copies - 1)")).alias("place"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, and its place there: 24 shards of about equal bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    placed = shard_records(docs, f"{checkpoint_dir(spark)}/slot-map-{uuid.uuid4().hex}", 24)
    crc = F.crc32(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")).alias("text_crc32")
    rows = numbered(placed.select("doc_id", "size", crc, "virtual_slot", "shard"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
