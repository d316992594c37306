"""Hard negatives for training embeddings: exact search in score windows with a multiway hyperplane tree.

For an anchor, the positives are the best-scoring rows of its label. The hard negatives of a positive are the best rows
of other labels whose score lies in a window below the positive's. Scores are inner products of whole numbers.

The tree is fitted on a bounded sample. A node has several split points, and each row goes to the nearest one. Every
row is then put into the tree, and each split point stores how near and how far the rows of each sibling subtree are from
it. A score window is a ring around the anchor: with one more coordinate, which gives all rows the same length, a score
fixes the distance. A subtree is left out when, for some split point, its stored range can't meet the ring. The sample
also narrows a window, since the k-th best sampled row bounds the k-th best of all. What is left is compared exactly, leaf
by leaf. Large leaves are cut into blocks and many searches into groups, so a cluster of equal vectors is spread over
tasks. In data without clusters few subtrees can be left out, and most rows are compared.

Defined results: rows with a NULL label or vector, or a NULL or non-finite component, take no part. Of rows that share an
id, the smallest label and vector count. Shorter vectors are continued by zeros. Ties go to the smaller id. Anchors without
positives, and positives with a negative score or an empty window, have no negatives. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root

SAMPLE = 10_000
FAN_OUT = 16
LEAF_ROWS = 20_000
FAR = 1 << 62
SEARCH = "anchor_id long, label int, vector array<long>, positive_id long, positive_score long, low long, high long"
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, by floating point where that is exact."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores; of equal ones, the first."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        limit = np.partition(scores[at], len(at) - k)[len(at) - k]
        above = at[scores[at] > limit]
        at = np.concatenate((above, at[scores[at] == limit][:k - len(above)]))
    return at


@dataclass
class Tree:
    """Split points and children per node (a leaf is ``-1 - leaf``), and ranges of distances to sibling subtrees."""

    points: list
    children: list
    length: float  # squared length of all rows, once lifted
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    blocks: dict | None = None  # leaf: number of blocks

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        plain = vectors.astype(np.float64)
        return np.column_stack((plain, np.sqrt(np.maximum(0, self.length - (plain ** 2).sum(axis=1)))))

    @staticmethod
    def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T))

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, list]:
        """Leaf of each row, and (node, child, distances to all split points) on its way there."""
        rows, at, passed = self.lift(vectors), np.zeros(len(vectors), np.int64), []
        for node, (points, children) in enumerate(zip(self.points, self.children)):
            here = np.flatnonzero(at == node)
            if len(here):
                apart = self.distances(rows[here], points)
                child = apart.argmin(axis=1)
                passed.append((node, child, apart))
                at[here] = children[child]
        return -1 - at, passed

    def leaves(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, searches that may find something in it)."""
        plain = vectors.astype(np.float64)
        size = (plain ** 2).sum(axis=1) + self.length
        slack = 1e-6 * np.sqrt(size)  # rounding must not leave out a subtree
        inside, outside = (np.sqrt(np.maximum(0, size - 2.0 * s)) for s in (high, low))
        flat = np.column_stack((plain, np.zeros(len(plain))))
        open_at = {0: np.flatnonzero(low <= high)}
        for node, (points, children) in enumerate(zip(self.points, self.children)):
            here = open_at.pop(node, np.zeros(0, np.int64))
            apart = self.distances(flat[here], points)
            nearest = np.maximum(apart - outside[here, None], inside[here, None] - apart) - slack[here, None]
            farthest = apart + outside[here, None] + slack[here, None]
            for j, child in enumerate(children):
                meets = ((nearest <= self.far[node, :len(points), j]) & (farthest >= self.near[node, :len(points), j])).all(axis=1)
                if child < 0:
                    yield -1 - child, here[meets]
                else:
                    open_at[child] = here[meets]


def fit_tree(sample: np.ndarray, length: float, rows_each: float) -> Tree:
    """A tree over ``sample``; a node is split while it stands for more than ``LEAF_ROWS`` rows of ``rows_each``."""
    tree, pick = Tree([], [], length), np.random.default_rng(0)
    lifted = tree.lift(sample)
    todo, n_leaves = [(None, 0, np.arange(len(sample)))], 0
    while todo:
        parent, slot, members = todo.pop(0)
        points = np.unique(lifted[pick.choice(members, min(len(members), 4 * FAN_OUT), replace=False)], axis=0)
        if parent is None or len(members) * rows_each > LEAF_ROWS and len(points) > 1:
            chosen, apart = [0], tree.distances(points, points)
            while len(chosen) < min(FAN_OUT, len(points)):  # spread them: take the farthest from those chosen
                chosen.append(int(apart[:, chosen].min(axis=1).argmax()))
            own = len(tree.points)
            tree.points.append(points[chosen])
            tree.children.append(np.zeros(len(chosen), np.int64))
            child = tree.distances(lifted[members], points[chosen]).argmin(axis=1)
            todo += [(own, j, members[child == j]) for j in range(len(chosen))]
        else:
            n_leaves, own = n_leaves + 1, -1 - n_leaves
        if parent is not None:
            tree.children[parent][slot] = own
    return tree


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Arrays of equal length as rows of a matrix."""
    return np.asarray(vectors.combine_chunks().flatten() if isinstance(vectors, pa.ChunkedArray) else vectors.flatten()).reshape(-1, width)


@dataclass
class Index:
    """All rows in their leaves and blocks, the tree above them, and the sample."""

    rows: DataFrame
    tree: Tree
    sample_ids: np.ndarray
    sample_labels: np.ndarray
    sample: np.ndarray


def build_index(vectors: DataFrame) -> Index | None:
    """Index ``vectors`` (vec_id, label, vector of whole numbers); ``None`` if there are none."""
    checkpoint_root(vectors.sparkSession)
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return None
    even = vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x.cast("double"))
    length, count = even.agg(F.max(square), F.count(F.lit(1))).first()
    picked = even.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    sample = matrix(picked["vector"], width)
    tree = fit_tree(sample, length, count / len(sample))
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(shared.value.place(matrix(batch.column(2), width))[0]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, child, apart in shared.value.place(matrix(batch.column(0), width))[1]:
                for j in np.unique(child):
                    mine = apart[child == j]
                    yield pa.record_batch([pa.array([x]) for x in (node, int(j), mine.min(axis=0), mine.max(axis=0))],
                                          names=["node", "child", "near", "far"])

    # Rows of a leaf lie together, so a task meets few nodes.
    rows = (even.select("vec_id", "label", "vector").mapInArrow(place, "vec_id long, label int, vector array<long>, leaf long")
            .repartitionByRange("leaf", "vec_id").checkpoint())
    ranges = (rows.select("vector").mapInArrow(measure, "node long, child long, near array<double>, far array<double>")
              .select("node", "child", F.posexplode(F.arrays_zip("near", "far")))
              .groupBy("node", "child", "pos").agg(F.min("col.near"), F.max("col.far")).toArrow())
    tree.near, tree.far = (np.full((len(tree.points), FAN_OUT, FAN_OUT), x) for x in (np.inf, -np.inf))
    node, child, point, near, far = (np.asarray(c) for c in ranges.columns)
    tree.near[node, point, child], tree.far[node, point, child] = near, far
    sizes = rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / LEAF_ROWS).alias("blocks"))  # at most a leaf per sampled row
    tree.blocks = {leaf: blocks for leaf, blocks in sizes.collect()}
    blocked = (rows.join(F.broadcast(sizes), "leaf")
               .select("leaf", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), "vec_id", "label", "vector"))
    return Index(blocked, tree, np.asarray(picked["vec_id"]), np.asarray(picked["label"]), sample)


def search(index: Index, searches: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each of ``searches``, the first ``k`` rows of the same label, or of others, that score from low to high."""
    width, groups = index.sample.shape[1], searches.count() // LEAF_ROWS + 1
    shared = searches.sparkSession.sparkContext.broadcast((index.tree, index.sample_ids, index.sample_labels, index.sample))
    route_schema = f"{SEARCH}, leaf long, block long, part long"

    def allowed(row_scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: int, label: int, low: int, high: int) -> np.ndarray:
        return ((labels == label) == same_label) & (ids != anchor) & (row_scores >= low) & (row_scores <= high)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, ids, labels, sample = shared.value
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, len(whole), 1000)):
                vectors = matrix(batch.column(2), width)
                anchors, own, high = (np.asarray(batch.column(i)) for i in (0, 1, 6))
                low = np.array(batch.column(5))
                scores = inner(vectors, sample)
                for i, row in enumerate(scores):
                    seen = row[allowed(row, ids, labels, anchors[i], own[i], low[i], high[i])]
                    if len(seen) >= k:
                        low[i] = np.partition(seen, len(seen) - k)[len(seen) - k]
                for leaf, here in tree.leaves(vectors, low, high):
                    taken = batch.set_column(5, "low", pa.array(low)).take(pa.array(here)) if len(here) else batch.slice(0, 0)
                    for block in range(tree.blocks.get(leaf, 0)) if len(here) else ():
                        marks = [np.full(len(here), leaf), np.full(len(here), block), anchors[here] // 100 % groups]
                        yield pa.record_batch([*taken.columns, *map(pa.array, marks)], names=[*batch.schema.names, "leaf", "block", "part"])

    def compare(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list = []
        if len(rows) and len(wanted):
            rows = rows.sort_by("vec_id")
            ids, labels, vectors = np.asarray(rows["vec_id"]), np.asarray(rows["label"]), matrix(rows["vector"], width)
            columns = [wanted[c].to_pylist() for c in ("anchor_id", "label", "positive_id", "positive_score", "low", "high")]
            anchors = matrix(wanted["vector"], width)
            for at in range(0, len(wanted), 500):
                for row, (anchor, label, positive, score, low, high) in zip(inner(anchors[at:at + 500], vectors), zip(*(c[at:at + 500] for c in columns))):
                    for i in best(row, allowed(row, ids, labels, anchor, label, low, high), k):
                        out.append((anchor, positive, score, int(ids[i]), int(row[i])))
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 5,
                        names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    keys = ["leaf", "block", "part"]
    rows = index.rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    found = (rows.groupBy(*keys).cogroup(searches.mapInArrow(route, route_schema).groupBy(*keys)).applyInArrow(compare, FOUND))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``vectors``.

    A negative scores from 30 to 90 % of its positive.
    """
    index = build_index(vectors)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                        "positive_score long, negative_score long")
    anchors = index.rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    near = search(index, anchors.selectExpr("*", "bigint(null) positive_id", "bigint(null) positive_score", f"-{FAR} low", f"{FAR} high"),
                  positives, True).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = anchors.join(near.where("positive_score >= 0"), "anchor_id").selectExpr(
        "anchor_id", "label", "vector", "positive_id", "positive_score", "(3 * positive_score + 9) div 10 low", "9 * positive_score div 10 high")
    return search(index, windows.checkpoint(), negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, vector): usable rows, each component as a whole number of 256ths."""
    usable = F.col("label").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
                                            F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh row is first moved to the next label."""
    rows = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    moved = rows.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return mine(moved, F.col("vec_id") % 100 == 0)
