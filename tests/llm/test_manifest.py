"""The hash tree: proofs fold to the root for every tree size, and odd rows have defined results."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from voltide.llm.manifest import BLOCK, folded, prove, row_digest


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha256("".join(nodes[i : i + 3]).encode()).hexdigest() for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_proofs_of_trees_of_all_sizes(spark):
    # One tree for each number of levels in a block, and one of several blocks.
    sizes = [1, 2, 3, 4, 10, 28, BLOCK, BLOCK + 1, 2 * BLOCK + 5]
    names = [None, *[f"s{i:02}" for i in range(1, len(sizes))]]
    rows = [(name, i, sha256(f"{name}{i}".encode()).hexdigest()) for name, n in zip(names, sizes) for i in range(n)]
    table = spark.createDataFrame(rows, "tree string, item int, digest string").repartition(5)
    found = prove(table, "tree", "item", "digest").select("row.*", "subroot", "root", folded(F.col("row.digest"), F.col("path")).alias("folded"), F.size("path").alias("n")).collect()
    subroots = {name: root_of([r[2] for r in rows if r[0] == name]) for name in names}
    root = root_of(list(subroots.values()))
    assert sorted((r.tree or "", r.item) for r in found) == sorted((r[0] or "", r[1]) for r in rows)
    assert all(r.subroot == subroots[r.tree] and r.root == r.folded == root for r in found)
    assert {r.n for r in found if r.tree is None} == {2} and {r.n for r in found if r.tree == names[-1]} == {8}


def test_odd_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string, position string, `a.b` int"
    rows = [(1, None, None, None, None, "x", 1), (1, None, None, None, None, "x", 1), (None, "", "", 0, "", None, None), (2, "-", "é", -5, "long " * 50_000, "y", 2)]
    table = spark.createDataFrame(rows, schema).withColumn("leaf", row_digest())
    found = prove(table, "source", "doc_id", "leaf").withColumn("ok", folded(F.col("row.leaf"), F.col("path")) == F.col("root")).collect()
    assert len(found) == 4 and all(r.ok for r in found) and len({r.root for r in found}) == 1
    assert {r.row["leaf"] for r in found if r.row["doc_id"] == 1} == {sha256(b"1:1----").hexdigest()}
    assert {r.row["leaf"] for r in found if r.row["doc_id"] is None} == {sha256(b"-0:0:1:00:").hexdigest()}
    assert prove(table.limit(0), "source", "doc_id", "leaf").count() == 0
