"""Merkle trees over tables, in which every row gets its proof.

The rows of each source form a tree, in order of their ids; the roots of the sources form one more
on top. Aligned blocks of rows build their lower levels apart. Then blocks exchange roots in a
butterfly: round by round, those that differ in one digit of their number (to the base of the fan-out) meet,
and each of them hashes their common ancestor. So every block climbs to the root by itself and
notes what it meets on the way, and nothing has to be handed down again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.text import stored
from taskpulse.operators.ordered import running_totals

FAN_OUT = 16
BLOCK_LEVELS = 2
BLOCK = FAN_OUT ** BLOCK_LEVELS
STEP = "array<struct<at: int, others: string>>"


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 over columns, each as `-` if null, else as its length in UTF-8 bytes, `:` and value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def climb(proof: str | Column, leaf: str | Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(F.concat(
        F.substr(step["others"], F.lit(1), step["at"] * 64), node, F.substr(step["others"], step["at"] * 64 + 1)), 256))


def block_levels(leaves: list[str], first: bool) -> list[list[str]]:
    """Levels of a block from its leaves to its root. Only a source's first block can be all of it,
    and then ends where one node is left."""
    levels = [leaves]
    while len(levels) <= BLOCK_LEVELS and not (first and len(levels[-1]) == 1):
        nodes = levels[-1]
        levels.append([hashlib.sha256("".join(nodes[i:i + FAN_OUT]).encode()).hexdigest()
                       for i in range(0, len(nodes), FAN_OUT)])
    return levels


def _block_root(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    root = block_levels(rows["leaf"].to_pylist(), rows["block"][0].as_py() == 0)[-1][0]
    return rows.slice(0, 1).select(["tree", "block"]).append_column("root", pa.array([root]))


def _row_proofs(rows: pa.Table, top: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    levels = block_levels(rows["leaf"].to_pylist(), rows["block"][0].as_py() == 0)
    above, proofs = top["proof"][0].as_py(), []
    for i in range(len(rows)):
        proof = []
        for nodes in levels[:-1]:
            run, at = i - i % FAN_OUT, i % FAN_OUT
            proof.append({"at": at, "others": "".join(nodes[run:i] + nodes[i + 1:run + FAN_OUT])})
            i //= FAN_OUT
        proofs.append(proof + above)
    kind = pa.list_(pa.struct([("at", pa.int32()), ("others", pa.string())]))
    ends = [pa.array(top[name].to_pylist() * len(rows), pa.string()) for name in ("subroot", "root")]
    return pa.Table.from_arrays([rows["row"], rows["leaf"], *ends, pa.array(proofs, kind)],
                                ["row", "leaf", "subroot", "root", "proof"])


def exchange(blocks: DataFrame, run: Column, at: Column) -> DataFrame:
    """One round: the nodes of each run swap their hashes, and every block moves up to their parent.

    Each node is held by all blocks below it. Their places among these are the lanes in which they
    meet one block of each other node. A node with fewer blocks serves several lanes with each.
    """
    blocks = blocks.withColumns({"run": run, "at": at.cast("int")})
    nodes = blocks.groupBy("run", "at").agg(F.min("number").alias("first"), F.count("*").alias("held"))
    lanes = nodes.groupBy("run").agg(F.max("held").alias("lanes"))
    blocks = blocks.join(nodes.join(lanes, "run"), ["run", "at"]).withColumn("lane", F.col("number") - F.col("first"))
    met = blocks.select("run", "at", "root", F.explode(F.sequence("lane", F.col("lanes") - 1, "held")).alias("lane")) \
        .groupBy("run", "lane").agg(F.sort_array(F.collect_list(F.struct("at", "root"))).alias("met"))
    others = F.filter("met", lambda node: node["at"] != F.col("at"))["root"]
    return blocks.join(met, ["run", "lane"]).withColumns({
        "root": F.sha2(F.array_join(F.col("met")["root"], ""), 256),
        "proof": F.concat("proof", F.array(F.struct("at", F.array_join(others, "").alias("others"))))}) \
        .drop("run", "at", "first", "held", "lanes", "lane", "met")


def _climbed(blocks: DataFrame) -> DataFrame:
    """`blocks` with subroot, root and the proof from the block's own root upwards."""
    sources = blocks.groupBy("tree").agg(F.count("*").alias("blocks")).withColumn("one", F.lit(1))
    sources = stored(running_totals(sources, "tree", ["one", "blocks"]), "manifest-sources")
    most, n_sources = sources.agg(F.max("blocks"), F.count("*")).first()
    blocks = blocks.join(sources, "tree").select(
        "tree", "block", "root", "blocks", (F.col("cum_one") - 1).alias("source"),
        (F.col("cum_blocks") - F.col("blocks") + F.col("block")).alias("number"), F.array().cast(STEP).alias("proof"))
    width = 1
    while width < (most or 0):
        node = F.floor(F.col("block") / width)
        climbing = exchange(blocks.where(F.col("blocks") > width),
                            F.struct("source", F.floor(node / FAN_OUT).alias("run")), node % FAN_OUT)
        blocks = stored(climbing.unionByName(blocks.where(F.col("blocks") <= width)), "manifest-blocks")
        width *= FAN_OUT
    blocks, width = blocks.withColumn("subroot", F.col("root")), 1
    while width < n_sources:
        node = F.floor(F.col("source") / width)
        blocks = stored(exchange(blocks, F.floor(node / FAN_OUT), node % FAN_OUT), "manifest-blocks")
        width *= FAN_OUT
    return blocks.select("tree", "block", "subroot", "root", "proof")


def manifest(rows: DataFrame) -> DataFrame:
    """Build the tree over `rows` (doc_id, source, leaf as made by `row_hash`, and any others).

    Returns `row` (all columns, unchanged), leaf, subroot (of the row's source), root and proof: the
    siblings from the leaf to the root, each level with the node's place among them. `climb` checks
    a leaf with it. Rows are ordered by source, then doc_id, nulls first in both; rows that repeat a doc_id,
    by their leaf. A null source is one of its own. Every column but `leaf` may hold nulls.
    """
    leaves = stored(rows.select(
        F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), "leaf", F.struct("doc_id", "leaf").alias("key"),
        F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("tree"), F.lit(1).alias("one")), "manifest-leaves")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.col("cum_one") - 1
    leaves = stored(running_totals(leaves, "key", ["one"], partitions=parts, group="tree").select(
        "row", "leaf", "tree", place.alias("place"), F.floor(place / BLOCK).alias("block")), "manifest-leaves")
    roots = stored(leaves.select("tree", "block", "place", "leaf").groupBy("tree", "block").applyInArrow(
        _block_root, "tree string, block long, root string"), "manifest-blocks")
    kind = leaves.schema["row"].dataType.simpleString()
    return leaves.groupBy("tree", "block").cogroup(_climbed(roots).groupBy("tree", "block")).applyInArrow(
        _row_proofs, f"row {kind}, leaf string, subroot string, root string, proof {STEP}")
