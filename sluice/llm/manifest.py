"""Merkle manifest of a dataset: one root digest for all rows, and for each row a proof that it belongs to it.

Rows are leaves of their source's tree, and the sources' roots are leaves of a top tree. Up to 16 nodes in a row become
one node above. Proofs are made for 4,096 neighbouring leaves at a time: such a block derives all nodes between its leaves
and its own top node by itself. What its proofs need from elsewhere is the same for all of its leaves, so the block asks
for that minimal set of nodes once, and then puts the single proofs together locally.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sluice.session import work_dir

#: How many nodes become one, as a power of two; levels within a block; levels of a tree, enough for 10^14 rows.
BITS, BLOCK_LEVELS, MOST_LEVELS = 4, 3, 12
FAN = 1 << BITS
PROOF = "array<struct<before:string, after:string>>"
_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and the value, or `-` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof. It equals the manifest's only if the leaf is in it."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's place in its tree, from 0, and the tree's size.

    Rows are sorted over all tasks and numbered within each. What comes before follows from the tasks' counts, so a tree
    with most of the rows is no burden to any task.
    """
    ordered = _written(leaves.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    ordered, of_tree = ordered.withColumn("task", F.shiftright("at", 33)), W.partitionBy("tree")
    counts = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    shifts = counts.select("tree", "task", (F.sum("n").over(of_tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
                           F.sum("n").over(of_tree).alias("size"))
    return ordered.join(shifts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def _nodes_above(digests: Column) -> Column:
    """One digest for each run of FAN digests."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(digests, i * FAN + 1, FAN), ""), 256))


def _raised(nodes: DataFrame, levels: int) -> DataFrame:
    """From the nodes of a level (tree, place, size, digest) those so many levels above, or the root of a lower tree."""
    rows = nodes.groupBy("tree", "size", F.shiftright("place", BITS * levels).alias("place")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"]).alias("digests"))
    for i in range(levels):
        rows = rows.withColumn("digests", F.when(F.col("size") > FAN**i, _nodes_above(F.col("digests"))).otherwise(F.col("digests")))
    return rows.select("tree", "place", F.ceil(F.col("size") / FAN**levels).alias("size"), F.col("digests")[0].alias("digest"))


def _tree(level: DataFrame, first: int) -> DataFrame:
    """The nodes of one level and all above them, with their `level`. A root is where `size` is 1."""
    found = level = _written(level.select("tree", "place", "size", "digest", F.lit(first).alias("level")), "manifest-nodes")
    for i in range(first + 1, MOST_LEVELS):
        level = level.where("size > 1")
        if level.isEmpty():
            break
        level = _written(_raised(level, 1).withColumn("level", F.lit(i)), "manifest-nodes")
        found = found.union(level)
    return found


def _path(tree: Column, place: Column, size: Column, first: int) -> Column:
    """The steps from a node of level `first` up to its root: the node's place in each level and that level's size."""
    steps = [F.struct(tree.alias("of"), F.lit(i).alias("level"), F.shiftright(place, BITS * (i - first)).alias("own"),
                      F.ceil(size / float(FAN ** (i - first))).alias("nodes")) for i in range(first, MOST_LEVELS)]
    return F.filter(F.array(*steps), lambda step: step["nodes"] > 1)


def _upper_proofs(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """What the proofs of all leaves of a block (tree, block, path) have in common: `above`, of type PROOF.

    Each block asks once for each node that its leaves need from outside of it.
    """
    steps = blocks.select("tree", "block", F.posexplode("path").alias("step", "at")).select("tree", "block", "step", "at.*")
    run = F.shiftleft(F.shiftright("own", BITS), BITS)
    others = F.filter(F.transform(F.sequence(F.lit(0), F.lit(FAN - 1)), lambda i: run + i), lambda p: (p != F.col("own")) & (p < F.col("nodes")))
    asked = steps.select("tree", "block", "step", "own", "of", "level", F.explode_outer(others).alias("place"))
    named = nodes.select(F.col("tree").alias("of"), "level", "place", "digest")
    side = lambda here: F.array_join(F.transform(F.filter("near", here), lambda x: x["digest"]), "")
    levels = asked.join(named, ["of", "level", "place"], "left").groupBy("tree", "block", "step", "own").agg(
        F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("near")).select(
        "tree", "block", "step", side(lambda x: x["place"] < F.col("own")).alias("before"), side(lambda x: x["place"] > F.col("own")).alias("after"))
    return levels.groupBy("tree", "block").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("step", "before", "after"))), lambda x: F.struct(x["before"], x["after"])).cast(PROOF).alias("above"))


def _proved(leaves: pa.Table, block: pa.Table) -> pa.Table:
    """Each leaf of a block with its proof: the nodes beside its path within the block, then what all its leaves share."""
    leaves = leaves.sort_by("place")
    size, above = leaves["size"][0].as_py(), block["above"][0].as_py() or []
    levels = [leaves["digest"].to_pylist()]
    for i in range(BLOCK_LEVELS):
        if size > FAN**i:
            nodes = levels[-1]
            levels.append([sha256("".join(nodes[at:at + FAN]).encode()).hexdigest() for at in range(0, len(nodes), FAN)])
    proofs = []
    for leaf in range(len(leaves)):
        proof = []
        for i, nodes in enumerate(levels[:-1]):
            own = leaf >> BITS * i
            run = own - own % FAN
            proof.append({"before": "".join(nodes[run:own]), "after": "".join(nodes[own + 1:run + FAN])})
        proofs.append(proof + above)
    return pa.table({"row": leaves["row"], "leaf": leaves["digest"], "subroot": pa.repeat(block["subroot"][0], len(leaves)),
                     "proof": pa.array(proofs, _PROOF)})


def with_proofs(rows: DataFrame, source: str, leaf: str, order: list[str]) -> DataFrame:
    """`row` (a struct of all columns of `rows`), leaf, subroot (of its source), root (of all) and `proof` of every row.

    Leaves of a source are in the given order, and then in that of their digests, so repeated rows are neighbours. Sources
    are in the order of their UTF-8 bytes, null first. A proof has, for each level up to the root, the digests before and
    after the own node in its run; `folded` gives the root again. An empty table has no rows and no root.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("-"))
    leaves = _placed(_written(rows.select(F.struct("*").alias("row"), F.col(leaf).alias("digest"), name.alias("tree")), "manifest-leaves"),
                     [*[f"row.`{c}`" for c in order], "digest"])
    nodes = _tree(_raised(leaves, BLOCK_LEVELS), BLOCK_LEVELS)
    roots = nodes.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = _placed(roots, ["name"])
    top = _tree(sources, 0)
    root = top.where("size = 1").first()
    own = nodes.where(F.col("level") == BLOCK_LEVELS).select("tree", F.col("place").alias("block"), "size")
    known = sources.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("place").alias("at"), F.col("size").alias("of"))
    path = F.concat(_path(F.col("tree"), F.col("block"), F.col("size"), BLOCK_LEVELS), _path(F.lit(""), F.col("at"), F.col("of"), 0))
    blocks = own.join(known, "tree").select("tree", "block", "subroot", path.alias("path"))
    shared = _written(blocks.drop("path").join(_upper_proofs(blocks, nodes.union(top)), ["tree", "block"], "left"), "manifest-blocks")
    row = leaves.schema["row"].dataType.simpleString()
    proved = leaves.withColumn("block", F.shiftright("place", BITS * BLOCK_LEVELS)).groupBy("tree", "block").cogroup(
        shared.groupBy("tree", "block")).applyInArrow(_proved, f"row {row}, leaf string, subroot string, proof {PROOF}")
    return proved.select("row", "leaf", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof")
