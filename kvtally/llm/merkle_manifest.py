"""A Merkle manifest of a dataset: one root for all rows, and for each row a proof that it belongs.

Rows are leaves, in order of their id within their source.  Every 16 neighbours
give a node of the next level, until a source has one node; the sources' nodes
give the root in the same way.

Leaves are handled in superblocks of 4,096, whose subtrees are three levels high.
A first pass gives each superblock's top node, from which the few nodes above are
built.  Then each superblock's leaves are cogrouped with the outer nodes that
their proofs need, and one function finishes the subtree, joins the proofs and
folds them back to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvtally.session import run_dir

FAN = 16
LOCAL_LEVELS = 3
BLOCK = FAN ** LOCAL_LEVELS

_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(text: str = "text") -> Column:
    """The leaf of a row: each field as its length in bytes, a colon and its value; ``-`` for null."""
    parts = []
    for name in _FIELDS:
        value = f"CAST({text if name == 'text' else name} AS string)"
        parts.append(f"coalesce(concat(octet_length({value}), ':', {value}), '-')")
    return F.expr(f"sha2(concat({', '.join(parts)}), 256)")


def numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with ``place``: 0, 1, 2, ... in the given order.

    Rows are dealt by ranges and sorted within them; a range's first place follows
    from the sizes of those before it.  ``path`` keeps the sorted rows, so that
    places stay the same when a task runs again.
    """
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("serial", F.monotonically_increasing_id()).write.parquet(path))
    stored = rows.sparkSession.read.parquet(path).withColumn("range", F.expr("serial >> 33"))
    ranges = stored.groupBy("range").agg(F.min("serial").alias("first"), F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("range")) - F.col("size")  # one row per range
    ranges = ranges.select("range", (before - F.col("first")).alias("shift"))
    return stored.join(ranges, "range").withColumn("place", F.col("serial") + F.col("shift")).drop("range", "serial", "shift")


def _digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def subtree(leaves: list[str], whole: bool) -> list[list[str]]:
    """The levels of a superblock's subtree, leaves first; a source that fits in it ends with one node."""
    levels = [leaves]
    while len(levels) <= LOCAL_LEVELS and (not whole or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([_digest(below[i:i + FAN]) for i in range(0, len(below), FAN)])
    return levels


def _levels_above(nodes: DataFrame, widest: int) -> tuple[DataFrame | None, DataFrame]:
    """The runs of nodes that each level hashes together, and each tree's last node.

    ``nodes`` has ``tree, at, node, width`` with ``width`` nodes in the tree.  Runs
    have ``tree, level, run, nodes``.
    """
    runs, tops, level = None, nodes.filter("width = 1"), 0
    while widest > 1:
        own = (nodes.filter("width > 1").groupBy("tree", "width", F.expr(f"at div {FAN}").alias("run"))
               .agg(F.sort_array(F.collect_list(F.struct("at", "node"))).getField("node").alias("nodes")).checkpoint())
        nodes = own.select("tree", F.col("run").alias("at"), F.sha2(F.array_join("nodes", ""), 256).alias("node"),
                           F.expr(f"(width + {FAN - 1}) div {FAN}").alias("width"))
        own = own.select("tree", F.lit(level).alias("level"), "run", "nodes")
        runs = own if runs is None else runs.union(own)
        tops = tops.union(nodes.filter("width = 1"))
        widest, level = -(-widest // FAN), level + 1
    return runs, tops.select("tree", "node")


def _paths(places: DataFrame, runs: DataFrame | None, widest: int, above: int) -> DataFrame:
    """For every ``tree, at, block, source_no`` the run it lies in on each level, with its place there.

    ``widest`` is the number of nodes of the widest tree, from which the levels follow.
    """
    if runs is None:
        return places.sparkSession.createDataFrame([], "source_no long, block long, level int, own int, nodes array<string>")
    levels = 1
    while FAN ** levels < widest:
        levels += 1
    steps = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))).selectExpr(
        "*", f"at div CAST(power({FAN}, level + 1) AS long) AS run", f"CAST(at div CAST(power({FAN}, level) AS long) % {FAN} AS int) AS own")
    return steps.join(runs, ["tree", "level", "run"]).select(
        "source_no", "block", (F.col("level") + above).alias("level"), "own", "nodes")


def _finish(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of all leaves of a superblock, folded back to the root."""
    leaves, outer = leaves.sort_values("at"), outer.sort_values("level")
    if leaves.empty:
        return pd.DataFrame(columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])
    own = leaves["leaf"].tolist()
    levels = subtree(own, whole=leaves["width"].iloc[0] <= BLOCK)
    above = [(int(i), list(nodes)) for i, nodes in zip(outer["own"], outer["nodes"])]
    in_source = [nodes for level, (_, nodes) in zip(outer["level"], above) if level < 100]
    subroot = _digest(in_source[-1]) if in_source else levels[-1][0]
    root = _digest(above[-1][1]) if above else subroot
    rows = []
    for i, (leaf, presented) in enumerate(zip(own, leaves["presented"])):
        folded, siblings, at = presented or leaf, [], i
        for nodes in levels[:-1]:
            start, place = at - at % FAN, at % FAN
            run = nodes[start:start + FAN]
            before, after = "".join(run[:place]), "".join(run[place + 1:])
            siblings += (before, after)
            folded, at = sha256(f"{before}{folded}{after}".encode()).hexdigest(), at // FAN
        for place, run in above:
            before, after = "".join(run[:place]), "".join(run[place + 1:])
            siblings += (before, after)
            folded = sha256(f"{before}{folded}{after}".encode()).hexdigest()
        rows.append((leaf, subroot, root, _digest(siblings), folded, folded == root))
    found = pd.DataFrame(rows, columns=["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])
    found.insert(0, "doc_id", leaves["doc_id"].to_numpy())
    return found


def merkle_manifest(spark: SparkSession, docs: DataFrame, presented: Column | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``docs``.

    ``presented`` is the leaf of the row as someone hands it in later (null: as it
    is); the row is ``verified`` if the proof leads from there to the root.
    ``proof_sha256`` is a digest of the proof, its nodes joined from the leaf up.

    Null fields are told from empty ones.  A null source comes first and is a
    source like any other; within a source rows come by ``doc_id``, null first,
    and rows that repeat an id by their leaf.  Other columns take no part.
    """
    path = run_dir(spark, "merkle-manifest")
    whole = docs.select(F.col("doc_id"), "source", leaf_hash().alias("leaf"),
                        (F.lit(None).cast("string") if presented is None else presented).alias("presented"))
    whole.write.parquet(f"{path}/leaves")
    leaves = numbered(spark.read.parquet(f"{path}/leaves"), ["source", "doc_id", "leaf", "presented"], f"{path}/sorted")
    sources = numbered(leaves.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("width")),
                       ["source"], f"{path}/sources").select(
        F.col("source").alias("of"), F.col("place").alias("source_no"), "first", "width")
    leaves = leaves.join(sources, F.expr("source <=> of")).selectExpr(
        "source_no", "width", f"(place - first) div {BLOCK} AS block", "place - first AS at",
        "CAST(doc_id AS string) AS doc_id", "leaf", "presented")

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        node = subtree(rows["leaf"].tolist(), whole=rows["width"].iloc[0] <= BLOCK)[-1][0]
        return pd.DataFrame({"tree": rows["source_no"].iloc[:1], "at": rows["block"].iloc[:1], "node": [node],
                             "width": [-(-rows["width"].iloc[0] // BLOCK)]})

    blocks = (leaves.select("source_no", "block", "at", "width", "leaf").groupBy("source_no", "block")
              .applyInPandas(top, "tree long, at long, node string, width long").checkpoint())
    widest, count = sources.agg(F.max("width"), F.count("*")).first()
    widest = -(-(widest or 0) // BLOCK)
    runs, subroots = _levels_above(blocks, widest)
    shelf = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "node",
                            F.lit(count).cast("long").alias("width")).checkpoint()
    top_runs, _ = _levels_above(shelf, count)
    places = blocks.select("tree", "at", F.col("tree").alias("source_no"), F.col("at").alias("block"))
    outer = _paths(places, runs, widest, 0).union(_paths(
        places.select(F.lit(0).cast("long").alias("tree"), F.col("source_no").alias("at"), "source_no", "block"),
        top_runs, count, 100))
    return (leaves.groupBy("source_no", "block").cogroup(outer.groupBy("source_no", "block")).applyInPandas(
        _finish, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))


def merkle_manifest_query(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, where every fifth comes back with its text in lower case."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    changed = leaf_hash("translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")
    return merkle_manifest(spark, docs, F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, changed))
