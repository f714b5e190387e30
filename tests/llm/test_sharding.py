from pyspark.sql import functions as F

from lakedesk.llm.sharding import SLACK, SLOTS, latest_map, numbered, rebalance, shard_records, virtual_slot


def slot_bytes(spark, n=20_000, grown=0):
    """Sizes of made-up records by slot; the first ``grown`` slots have ten times as much."""
    sized = spark.range(n).select(virtual_slot("id").alias("slot"), (F.col("id") % 97 + 1).alias("size"))
    return sized.groupBy("slot").agg(F.sum(F.when(F.col("slot") < grown, F.col("size") * 10).otherwise(F.col("size"))).alias("bytes"))


def loads(slot_map, sizes):
    return {row.shard: row.bytes for row in slot_map.join(sizes, "slot", "left").groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}


def test_a_new_map_levels_the_shards(spark, scratch_dir):
    sizes = slot_bytes(spark)
    slot_map = rebalance(sizes, f"{scratch_dir}/map", 7)
    assert sorted(row.slot for row in slot_map.collect()) == list(range(SLOTS))
    held = loads(slot_map, sizes)
    assert sorted(held) == list(range(7)) and max(held.values()) - min(held.values()) <= 100


def test_an_edited_map_moves_only_what_it_must(spark, scratch_dir):
    folder, sizes = f"{scratch_dir}/map", slot_bytes(spark)
    first = dict(rebalance(sizes, folder, 7).collect())
    assert dict(rebalance(sizes, folder, 7).collect()) == first
    assert latest_map(spark, folder)[0] == 2
    more = rebalance(sizes, folder, 8)
    assert all(shard in (first[slot], 7) for slot, shard in more.collect())
    held = loads(more, sizes)
    assert max(held.values()) <= sum(held.values()) / 8 * (1 + SLACK)
    uneven = slot_bytes(spark, grown=400)
    held = loads(rebalance(uneven, folder, 8), uneven)
    assert max(held.values()) <= sum(held.values()) / 8 * (1 + 2 * SLACK)
    fewer = rebalance(sizes, folder, 3)
    assert {row.shard for row in fewer.collect()} == {0, 1, 2}


def test_an_unfinished_version_is_passed_over(spark, scratch_dir):
    folder, sizes = f"{scratch_dir}/map", slot_bytes(spark, 100)
    first = dict(rebalance(sizes, folder, 3).collect())
    spark.range(5).selectExpr("cast(id as int) slot", "0 shard").write.parquet(f"{folder}/version=2")
    assert latest_map(spark, folder)[0] == 1
    assert dict(rebalance(sizes, folder, 3).collect()) == first
    assert latest_map(spark, folder)[0] == 3


def test_every_row_gets_one_place(spark, scratch_dir):
    rows = [(i % 50 if i % 7 else None, None if i % 11 == 0 else "é" * (i % 13), "x") for i in range(400)] + [(1, "same", "x")] * 200
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = shard_records(docs, f"{scratch_dir}/map", 5)
    assert placed.columns == ["doc_id", "text", "size", "virtual_slot", "shard"]
    found = numbered(placed).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted((row[:2] for row in rows), key=str)
    assert all(r["size"] == len((r.text or "").encode()) + 8 for r in found)
    for shard in range(5):
        places = [r.place for r in found if r.shard == shard]
        assert sorted(places) == list(range(len(places)))


def test_no_records(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert numbered(shard_records(docs, f"{scratch_dir}/map", 5)).count() == 0
