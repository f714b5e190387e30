import hashlib
import random

from pyspark.sql import functions as F

from lakedesk.llm.merkle import folded, path_digest, proofs, record_digest, write_manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i:i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree: list[list[str]], i: int) -> list[str]:
    out = []
    for level in tree[:-1]:
        start = i // 16 * 16
        out += [x for j, x in enumerate(level[start:start + 16], start) if j != i]
        i //= 16
    return out


def expected(rows):
    """Each record's leaf, group root, root and siblings' digest, from whole trees in memory."""
    groups = sorted({source for source, *_ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([leaf for *_, leaf in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))]) for g in groups]
    top = levels([tree[-1][0] for tree in trees])
    return sorted((leaf, tree[-1][0], top[-1][0], sha("".join(siblings(tree, i) + siblings(top, g)))) for g, tree in enumerate(trees) for i, leaf in enumerate(tree[0]))


def audited(spark, rows, folder):
    records = spark.createDataFrame(rows, "source string, doc_id long, leaf string, path int, count int")
    leaves, root = write_manifest(records, folder)
    return proofs(leaves, folder), root


def test_proofs_equal_those_of_whole_trees(spark, scratch_dir):
    sizes = {None: 40, "": 1, "hot": 4_500, "é": 16, "z": 17, **{f"s{i}": 1 + i % 3 for i in range(15)}}
    rows = [(source, i // 2 if i % 5 else None, sha(f"{source}{i // 3}"), 1, 2) for source, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    found, root = audited(spark, rows, f"{scratch_dir}/m")
    got = found.select("digest", "subroot", F.lit(root), path_digest(F.col("path")), folded(F.col("digest"), F.col("path"))).collect()
    assert sorted(tuple(row)[:4] for row in got) == expected([row[:3] for row in rows])
    assert {row[4] for row in got} == {root}


def test_the_log_is_in_completion_order(spark, scratch_dir):
    rows = [("a", i, sha(str(i)), 0, 0) for i in range(300)]
    audited(spark, rows, f"{scratch_dir}/m")
    log = spark.read.parquet(f"{scratch_dir}/m/groups").orderBy("position").collect()
    assert [node.position for node in log] == list(range(300 + 19 + 2 + 1))
    done: list[list[str]] = [[], [], [], []]
    for node in log:
        if node.height:
            assert node.digest == sha("".join(done[node.height - 1]))
            done[node.height - 1].clear()
        done[node.height].append(node.digest)


def test_a_changed_record_does_not_lead_to_the_root(spark, scratch_dir):
    found, root = audited(spark, [("a", i, sha(str(i)), 0, 0) for i in range(20)], f"{scratch_dir}/m")
    seen = F.when(F.col("row.doc_id") == 3, F.lit(sha("other"))).otherwise(F.col("digest"))
    kept = found.select("row.doc_id", (folded(seen, F.col("path")) == root).alias("same")).collect()
    assert {row.doc_id for row in kept if not row.same} == {3}


def test_one_record_is_the_root_and_none_has_no_root(spark, scratch_dir):
    found, root = audited(spark, [(None, None, sha("x"), 0, 0)], f"{scratch_dir}/one")
    assert root == sha("x")
    assert found.select(path_digest(F.col("path")), folded(F.col("digest"), F.col("path"))).first() == (sha(""), root)
    found, root = audited(spark, [], f"{scratch_dir}/none")
    assert root is None and found.count() == 0


def test_record_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(5, None, "é-"), (5, "-", "é")], "a long, b string, c string").select(record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()
    assert [r[0] for r in row] == [sha("1:5-3:é-"), sha("1:51:-2:é")]
