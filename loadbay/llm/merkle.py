"""Merkle manifest of a dataset: one digest for all rows, one for each source,
and for each row the digests that prove it belongs to them.

A source's leaves stand in the order of their ids; every 16 consecutive nodes
have a parent, up to one root a source, and the sources' roots have a tree of
their own. The leaves are cut into superblocks, which are whole subtrees of 256
leaves. Only the superblocks' roots take part in building the upper tree. Each
superblock then gets the nodes beside its path to the root: leaves and outer
nodes are cogrouped, and one function call reduces the subtree, joins the proofs
and folds them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from loadbay.llm.tables import stored

FANOUT = 16
#: Levels of the tree within a superblock.
DEPTH = 2
BLOCK = FANOUT**DEPTH
HEX = 64

#: The run of siblings at each level above a node, split by the node's place.
PATH = "array<struct<left: string, right: string>>"


def record_digest(*columns: Column | str) -> Column:
    """Digest of a row's values that no other values share: each is written with
    its length before it, and NULL as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """Add each leaf's ``position`` in its ``tree`` and the tree's ``size``. Sorting
    spreads a large tree over many tasks; each task's rows are numbered by
    themselves and moved behind those of the tasks before it."""
    serial = stored(leaves.orderBy("tree", *order).withColumn("serial", F.monotonically_increasing_id())
                    .withColumn("task", F.shiftright("serial", 33)), "sorted-leaves")
    of_tree = Window.partitionBy("tree")
    earlier = of_tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = serial.groupBy("tree", "task").agg(F.min("serial").alias("first"), F.count("*").alias("n")).select(
        "tree", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(of_tree).alias("size"))
    return serial.join(tasks, ["tree", "task"]).withColumn("position", F.col("serial") + F.col("shift")).drop("serial", "task", "shift")


def _outer_paths(nodes: DataFrame) -> DataFrame:
    """``tree``, ``position``, ``top`` (the tree's root) and ``path`` of every node.
    Levels are built upwards, then paths handed down from parents to children."""
    levels = [nodes.select("tree", "position", "size", "digest")]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while largest > 1:
        run = F.expr("transform(array_sort(collect_list(struct(position, digest))), x -> x.digest)")
        levels.append(stored(
            levels[-1].where("size > 1").groupBy("tree", F.expr(f"position div {FANOUT}").alias("parent"), "size")
            .agg(run.alias("run"))
            .select("tree", F.col("parent").alias("position"), F.ceil(F.col("size") / FANOUT).alias("size"),
                    F.sha2(F.array_join("run", ""), 256).alias("digest"), "run"), "tree-level"))
        largest = -(-largest // FANOUT)
    paths = None
    for level in reversed(levels):
        tops = level.where("size = 1").select("tree", "position", F.col("digest").alias("top"), F.expr(f"cast(array() as {PATH})").alias("path"))
        paths = tops if paths is None else tops.unionByName(paths)
        if level is levels[0]:
            return paths
        beside = F.expr("struct(array_join(slice(run, 1, place), '') as left, array_join(slice(run, place + 2, size(run)), '') as right)")
        paths = (paths.join(level.select("tree", "position", "run"), ["tree", "position"])
                 .select("*", F.posexplode("run").alias("place", "child"))
                 .select("tree", (F.col("position") * FANOUT + F.col("place")).alias("position"), "top",
                         F.concat(F.array(beside), "path").alias("path")))


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _subtree(leaves: list[str], size: int) -> list[str]:
    """Digests of a superblock's nodes by level, joined; the last level is its root."""
    levels = ["".join(leaves)]
    for _ in range(DEPTH):
        if size == 1:
            break
        below, size = levels[-1], -(-size // FANOUT)
        levels.append("".join(digest_of(below[at:at + FANOUT * HEX])
                              for at in range(0, len(below), FANOUT * HEX)))
    return levels


def _block_root(leaves: pd.DataFrame) -> pd.DataFrame:
    leaves = leaves.sort_values("position")
    first = leaves.iloc[0]
    return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // BLOCK],
                         "size": [-(-first["size"] // BLOCK)], "digest": _subtree(list(leaves["leaf"]), first["size"])[-1]})


def _proven(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Prove each leaf of a superblock and fold the digest held for it upwards."""
    leaves, outer = leaves.sort_values("position"), outer.iloc[0]
    subtree = _subtree(list(leaves["leaf"]), leaves["size"].iloc[0])[:-1]
    above = [(node["left"], node["right"]) for node in outer["path"]]
    proofs, folded = [], []
    for at, digest in enumerate(leaves["held"]):
        siblings = []
        for level in subtree:
            start, own = at // FANOUT * FANOUT * HEX, at * HEX
            siblings.append((level[start:own], level[own + HEX:start + FANOUT * HEX]))
            at //= FANOUT
        for left, right in siblings + above:
            digest = digest_of(left + digest + right)
        proofs.append("".join(left + right for left, right in siblings + above))
        folded.append(digest)
    return pd.DataFrame({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": outer["subroot"], "root": outer["root"],
                         "proof": proofs, "folded_root": folded})


def manifest(leaves: DataFrame) -> DataFrame:
    """Prove that the rows behind ``leaves`` belong to the dataset, and check the
    copies that someone holds of them.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (see :func:`record_digest`) and
    ``held``, the digest of the copy to check, which equals ``leaf`` if nothing was
    changed. Returns ``doc_id``, ``leaf``, ``subroot`` (of the source), ``root``,
    ``proof`` (the digests of all siblings on the way to the root, joined),
    ``folded_root`` (what ``held`` and the proof lead to) and ``verified``. A source
    of one row has its leaf for a subroot. NULL is a source of its own, before all
    others; rows that share a ``doc_id`` stand in the order of their leaves, and
    those without one come first.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    known = stored(leaves.select("doc_id", tree.alias("tree"), "leaf", "held"), "leaves")
    placed = _placed(known, "doc_id", "leaf").withColumn("block", F.expr(f"position div {BLOCK}"))
    blocks = stored(placed.select("tree", "block", "position", "size", "leaf").groupBy("tree", "block")
                    .applyInPandas(_block_root, "tree string, position long, size long, digest string"), "block-roots")
    inner = stored(_outer_paths(blocks), "source-paths")
    sources = inner.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("digest"))
    ranked = stored(_placed(sources, "source"), "source-roots")
    crown = ranked.join(_outer_paths(ranked), ["tree", "position"]).select(
        F.col("source").alias("tree"), F.col("top").alias("root"), F.col("path").alias("upper"))
    outer = inner.join(crown, "tree").select(
        "tree", F.col("position").alias("block"), F.col("top").alias("subroot"), "root", F.concat("path", "upper").alias("path"))
    text_ids = placed.withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas has no integers beside NULL
    proven = text_ids.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        _proven, "doc_id string, leaf string, subroot string, root string, proof string, folded_root string")
    return (proven.withColumn("doc_id", F.col("doc_id").cast(leaves.schema["doc_id"].dataType))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
