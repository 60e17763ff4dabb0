"""Approximate nearest neighbours with a forest of random-projection trees.

The trees' hyperplanes are fitted on a bounded sample and every vector is put into its leaf of
each tree. A query walks all trees with one shared priority queue: the branch comes next whose
hyperplanes leave it least far on the wrong side in sum, whichever tree it belongs to. The vectors of
the leaves reached are then ranked exactly. Largest inner products become nearest neighbours by
one more component, which gives all vectors the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm.text import stored

TREES = 8
LEAF = 32
SAMPLE = 16_384
# Enough for nine in ten true neighbours even where vectors have no clusters at all. Clustered
# vectors need far less.
VISITED_SHARE = 1.5
BLOCK = 16_384
# Queries that are ranked together at most; about a fifth of them reach any one block.
QUERIES = 65_536


@dataclass
class Forest:
    """For node i of a tree: its hyperplane, and its children 2i + 1 and 2i + 2. All trees have
    the same depth; the nodes below the last hyperplanes are the leaves."""

    planes: np.ndarray  # (tree, node, component)
    cuts: np.ndarray  # (tree, node)
    longest: float

    @property
    def inner(self) -> int:
        return self.cuts.shape[1]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree: (vector, tree)."""
        points, out = self.lifted(vectors), []
        for planes, cuts in zip(self.planes, self.cuts):
            node = np.zeros(len(points), np.int64)
            while node.size and node[0] < self.inner:
                side = np.einsum("ij,ij->i", points, planes[node]) > cuts[node]
                node = 2 * node + 1 + side
            out.append(node)
        return np.stack(out, 1)

    def search(self, query: np.ndarray, sizes: np.ndarray, share: float, least: int) -> list[tuple[int, int]]:
        """Leaves (tree, node) in the order of the shared queue, until one tree's hold at least
        `least` vectors and all trees' together hold `share` times the number of all."""
        point = np.append(query, 0.0)
        margins = self.planes @ point - self.cuts
        wanted = share * sizes[0].sum()
        queue = [(0.0, tree, 0) for tree in range(len(self.cuts))]
        found, held = [], np.zeros(len(self.cuts))
        while queue and (held.max() < least or held.sum() < wanted):
            far, tree, node = heapq.heappop(queue)
            while node < self.inner:
                margin = margins[tree, node]
                near = 2 * node + 1 + int(margin > 0)
                heapq.heappush(queue, (far + abs(margin), tree, 4 * node + 3 - near))
                node = near
            if sizes[tree, node - self.inner]:
                found.append((tree, node))
                held[tree] += sizes[tree, node - self.inner]
        return found


def fit_forest(vectors: np.ndarray, longest: float, trees: int = TREES, seed: int = 1) -> Forest:
    """Split the sample at the median along the difference of two random members, as often as
    leaves keep about `LEAF` members."""
    rng = np.random.default_rng(seed)
    depth = max(0, int(np.log2(max(1, len(vectors) / LEAF))))
    forest = Forest(np.zeros((trees, (1 << depth) - 1, vectors.shape[1] + 1)), np.zeros((trees, (1 << depth) - 1)), longest)
    points = forest.lifted(vectors)
    for tree in range(trees):
        members = {0: np.arange(len(points))}
        for node in range(forest.inner):
            own = members.pop(node)
            plane = rng.normal(size=points.shape[1])
            if len(own) > 1:
                a, b = points[rng.choice(own, 2, replace=False)]
                plane = a - b if (a != b).any() else plane
            plane /= np.linalg.norm(plane)
            side = points[own] @ plane
            cut = np.median(side) if len(own) else 0.0
            forest.planes[tree, node], forest.cuts[tree, node] = plane, cut
            members[2 * node + 1], members[2 * node + 2] = own[side <= cut], own[side > cut]
    return forest


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = VISITED_SHARE) -> DataFrame:
    """The `k` vectors with the largest inner products found for each query.

    Both tables need vec_id and embedding. Returns query_id, rank from 1, vec_id and score (the
    inner product in double precision), equal scores by the smaller vec_id; a query never finds
    its own vec_id. Vectors that are null, zero or hold null or non-finite components take no
    part, nor do those of another length than most. With at most `k` others, all are found.
    Leaves are ranked in blocks of bounded size, each against the queries that reach it, and these in
    turns if there are many.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        good = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
        return df.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where("vec_id is not null") \
            .where(good).withColumn("size", F.size("v"))

    every = usable(vectors)
    result = "query_id long, rank int, vec_id long, score double"
    common = every.groupBy("size").agg(F.count("*").alias("n"), F.max(F.aggregate(
        "v", F.lit(0.0), lambda a, x: a + x * x)).alias("longest")).orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], result)
    every = every.where(F.col("size") == common["size"])
    sample = every.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toArrow()["v"].combine_chunks()
    forest = fit_forest(_matrix(sample), float(np.sqrt(common["longest"])))
    known = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = known.value.leaves(_matrix(batch["v"]))
            for tree in range(leaves.shape[1]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), tree), pa.int32()), pa.array(leaves[:, tree]), batch["vec_id"], batch["v"]],
                    ["tree", "leaf", "vec_id", "v"])

    placed = stored(every.select(F.col("vec_id").cast("long").alias("vec_id"), "v").mapInArrow(
        place, "tree int, leaf long, vec_id long, v array<double>"), "leaves")
    counts = placed.groupBy("tree", "leaf").count().toPandas()
    sizes = np.zeros((TREES, forest.inner + 1), np.int64)
    sizes[counts["tree"], counts["leaf"] - forest.inner] = counts["count"]

    # Neighbouring leaves of a tree share a block; a leaf above the block size gets several.
    ends = np.cumsum(sizes, 1)
    first, spread = (ends - sizes) // BLOCK, np.maximum(1, -(-sizes // BLOCK))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, v in enumerate(_matrix(batch["v"])):
                wanted: dict[tuple[int, int], list[int]] = {}
                for tree, leaf in known.value.search(v, sizes, share, k + 1):
                    place = leaf - known.value.inner
                    for block in range(first[tree, place], first[tree, place] + spread[tree, place]):
                        wanted.setdefault((tree, block), []).append(leaf)
                rows += [(i, tree, block, leaves) for (tree, block), leaves in wanted.items()]
            at, tree, block, leaves = zip(*rows) if rows else [()] * 4
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(tree, pa.int32()), pa.array(block, pa.int64()), pa.array(leaves, pa.list_(pa.int64())),
                 batch["vec_id"].take(at), batch["v"].take(at)], ["tree", "block", "leaves", "vec_id", "v"])

    asked = usable(queries).where(F.col("size") == common["size"]).select(F.col("vec_id").cast("long").alias("vec_id"), "v") \
        .mapInArrow(walk, "tree int, block long, leaves array<long>, vec_id long, v array<double>")
    turns = max(1, -(-queries.count() // QUERIES))
    asked = asked.withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.lit(turns)))
    tree, leaf = np.nonzero(sizes)
    blocks = spark.createDataFrame(list(zip(*(x.tolist() for x in (
        tree, leaf + forest.inner, first[tree, leaf], spread[tree, leaf])))), "tree int, leaf long, first long, spread long")
    own = placed.join(F.broadcast(blocks), ["tree", "leaf"]).withColumn(
        "block", F.col("first") + F.pmod(F.xxhash64("vec_id"), "spread")).drop("first", "spread") \
        .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))))

    def rank(asking: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asking) and len(held):
            ids, leaves = held["vec_id"].to_numpy(), held["leaf"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, leaves, matrix = ids[order], leaves[order], _matrix(held["v"].combine_chunks())[order]
            own, place = np.unique(leaves, return_inverse=True)
            for i in range(0, len(asking), 128):
                part = asking.slice(i, 128)
                names = part["vec_id"].to_numpy()
                # Not a matrix product: its rounding can differ between equal vectors.
                scores = np.einsum("ik,jk->ij", _matrix(part["v"].combine_chunks()), matrix)
                open_leaves = np.stack([np.isin(own, x) for x in part["leaves"].to_pylist()])
                scores[~open_leaves[:, place] | (names[:, None] == ids)] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, best, 1)
                row, column = np.nonzero(found > -np.inf)
                out.append((names[row], ids[best[row, column]], found[row, column]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = asked.groupBy("tree", "block", "turn").cogroup(own.groupBy("tree", "block", "turn")).applyInArrow(
        rank, "query_id long, vec_id long, score double")

    def best_of(table: pa.Table) -> pa.Table:
        frame = table.to_pandas().sort_values(["score", "vec_id"], ascending=[False, True]) \
            .drop_duplicates("vec_id").head(k)
        return pa.table({"query_id": frame["query_id"].to_numpy(), "rank": pa.array(np.arange(1, len(frame) + 1), pa.int32()),
                         "vec_id": frame["vec_id"].to_numpy(), "score": frame["score"].to_numpy()})

    return found.groupBy("query_id").applyInArrow(best_of, result)


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest of all `embeddings` for each one whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
