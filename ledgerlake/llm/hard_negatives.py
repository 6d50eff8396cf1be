"""Hard negatives for training embedding models, found with cover trees.

For an anchor and a positive example of the same label, a hard negative has
another label and an inner product with the anchor close to the positive's, yet
not so close that its label is in doubt. That window of scores is searched
exactly.

An inner product is no distance. One more coordinate gives all candidates of a
tree the same norm, so that its points lie on a sphere and a score falls with
the angle between anchor and point. Every node of a cover tree covers its points
up to some angle, which bounds their scores from both sides. Nodes are opened
best first, those outside the window are skipped, and the points of leaves are
scored exactly. Points that no ball of the next level gathers stay in a leaf,
which happens where vectors have no clusters.

Candidates are dealt to trees of bounded size, and every block of anchors is
compared with every tree.
"""

from __future__ import annotations

import heapq
import pickle
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.text import quoted, stored

TREE_POINTS = 16_384  # candidates of a tree, on average
BLOCK_ANCHORS = 512  # anchors compared with a tree in one go, on average
LEAF_POINTS = 64
SHRINK = 1.5  # each level covers balls smaller by this factor
LEVEL_BALLS = 64  # balls tried on a level before the other points stay in a leaf
EXACT = 2.0**53  # integers up to here are exact as floating-point numbers
FARTHEST = 1 << 62


class CoverTree(NamedTuple):
    """Points in an order in which every node holds a range, and the nodes, siblings side by side."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    norm: float  # of every point, with the additional coordinate
    centres: np.ndarray  # a point of each node
    angles: np.ndarray  # from the centre to the farthest point of the node
    ranges: np.ndarray  # first point and the one behind the last
    children: np.ndarray  # first child and the one behind the last; equal for a leaf


def build_tree(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> CoverTree:
    """A cover tree over integer ``points``."""
    squares = (points.astype(float) ** 2).sum(axis=1)
    norm = float(np.sqrt(squares.max()))
    sphere = np.column_stack([points, np.sqrt(np.maximum(squares.max() - squares, 0))]) / (norm or 1.0)

    def reach(centre: int, members: np.ndarray) -> np.ndarray:
        return np.linalg.norm(sphere[members] - sphere[centre], axis=1)

    everything = np.arange(len(ids))
    # Each entry: its points, its centre, its radius and whether to look for balls in it.
    nodes = [(everything, 0, float(reach(0, everything).max()), True)]
    children, waiting = [(0, 0)], deque([0])
    while waiting:
        k = waiting.popleft()
        members, centre, radius, divisible = nodes[k]
        if not divisible or len(members) <= LEAF_POINTS or radius < 1e-6:
            continue
        left, balls, scattered = members, [], []
        for _ in range(LEVEL_BALLS):
            if not len(left):
                break
            middle = int(left[0]) if balls or scattered else centre
            far = reach(middle, left)
            inside = far <= radius / SHRINK
            if inside.sum() * 8 >= LEAF_POINTS:
                balls.append((left[inside], middle, float(far[inside].max()), True))
            else:
                scattered.append(left[inside])
            left = left[~inside]
        if not balls:
            continue
        rest = np.concatenate([*scattered, left])
        if len(rest):
            balls.append((rest, int(rest[0]), float(reach(int(rest[0]), rest).max()), False))
        children[k] = (len(nodes), len(nodes) + len(balls))
        waiting.extend(range(len(nodes), len(nodes) + len(balls)))
        nodes += balls
        children += [(0, 0)] * len(balls)

    order, ranges, at = [], [(0, 0)] * len(nodes), 0
    stack = [(0, False)]
    while stack:
        k, done = stack.pop()
        first, last = children[k]
        if done:
            ranges[k] = (ranges[first][0], at)
        elif first == last:
            ranges[k] = (at, at + len(nodes[k][0]))
            order.append(nodes[k][0])
            at += len(nodes[k][0])
        else:
            stack.append((k, True))
            stack += [(c, False) for c in range(last - 1, first - 1, -1)]
    order = np.concatenate(order)
    angles = 2 * np.arcsin(np.minimum([n[2] / 2 for n in nodes], 1))
    centres = points[[n[1] for n in nodes]]
    return CoverTree(ids[order], labels[order], points[order], norm, centres, angles, np.array(ranges), np.array(children))


class Search:
    """The ``most`` best points of a tree in each of several windows of scores, for one anchor.

    Higher scores come first, then smaller ids. Only points whose label equals
    the anchor's count, or with ``same`` unset only the others. The anchor
    itself never counts.
    """

    def __init__(self, tree: CoverTree, anchor: int, label: int, vector: np.ndarray, same: bool, most: int):
        self.tree, self.anchor, self.label, self.vector, self.same, self.most = tree, anchor, label, vector, same, most
        self.size = float(np.linalg.norm(vector.astype(float))) * tree.norm
        self.slack = 1e-6 * self.size + 1e-6  # covers rounding of the bounds
        exact = self.size < EXACT
        self.kind = float if exact else np.int64
        self.query = vector.astype(self.kind)

    def run(self, lows: np.ndarray, highs: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Scores and ids of the best points with ``lows <= score <= highs``."""
        tree, cuts = self.tree, lows.copy()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in lows]
        queue = [(-np.inf, 0)]
        while queue:
            best, k = heapq.heappop(queue)
            if -best < cuts.min():
                break
            first, last = tree.children[k]
            if first == last:
                self._verify(slice(*tree.ranges[k]), cuts, highs, found)
                continue
            angle = np.arccos(np.clip(tree.centres[first:last] @ self.query / (self.size or 1.0), -1, 1))
            upper = self.size * np.cos(np.maximum(angle - tree.angles[first:last], 0)) + self.slack
            lower = self.size * np.cos(np.minimum(angle + tree.angles[first:last], np.pi)) - self.slack
            useful = ((upper[:, None] >= cuts) & (lower[:, None] <= highs)).any(axis=1)
            for c in np.flatnonzero(useful).tolist():
                heapq.heappush(queue, (-float(upper[c]), int(first) + c))
        return found

    def _verify(self, part: slice, cuts: np.ndarray, highs: np.ndarray, found: list) -> None:
        tree = self.tree
        scores = (tree.points[part].astype(self.kind, copy=False) @ self.query).astype(np.int64)
        ids = tree.ids[part]
        allowed = ((tree.labels[part] == self.label) == self.same) & (ids != self.anchor) & (scores >= cuts.min())
        scores, ids = scores[allowed], ids[allowed]
        for w, (known, known_ids) in enumerate(found):
            inside = np.flatnonzero((scores >= cuts[w]) & (scores <= highs[w]))
            if not len(inside):
                continue
            if len(inside) > 4 * self.most:
                least = np.partition(scores[inside], -self.most)[-self.most]
                inside = inside[scores[inside] >= least]
            all_scores, all_ids = np.append(known, scores[inside]), np.append(known_ids, ids[inside])
            order = np.lexsort((all_ids, -all_scores))[: self.most]
            found[w] = all_scores[order], all_ids[order]
            if len(order) == self.most:
                cuts[w] = found[w][0][-1]


def _matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Lists of integers as rows of one array; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _grow_trees(rows: DataFrame, trees: int, dims: int) -> DataFrame:
    """One row for each tree: its number and the tree."""

    def build(table: pa.Table) -> pa.Table:
        points = _matrix(table["vector"], dims)
        points = points.astype(np.min_scalar_type(-int(np.abs(points).max()) - 1))
        tree = build_tree(table["id"].to_numpy(), table["label"].to_numpy(), points)
        return pa.table({"tree": table["tree"][:1], "grown": pa.array([pickle.dumps(tuple(tree))], pa.binary())})

    dealt = rows.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int"))
    return dealt.groupBy("tree").applyInArrow(build, "tree int, grown binary")


def _best_in_windows(anchors: DataFrame, trees: DataFrame, n_trees: int, dims: int, same: bool, most: int) -> DataFrame:
    """For each anchor and window, the ``most`` best matches over all trees, with their ``rank``."""
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def search(key: tuple, block: pa.Table, grown: pa.Table) -> pa.Table:
        columns: dict[str, list] = {"id": [], "window": [], "match": [], "score": []}
        if grown.num_rows and block.num_rows:
            tree = CoverTree(*pickle.loads(grown["grown"][0].as_py()))
            if np.abs(tree.points).max(initial=0) < EXACT:
                tree = tree._replace(points=tree.points.astype(float), centres=tree.centres.astype(float))
            vectors = _matrix(block["vector"], dims)
            others = (block[c].to_pylist() for c in ("id", "label", "windows"))
            for vector, anchor, label, windows in zip(vectors, *others):
                lows, highs = (np.array([w[side] for w in windows], np.int64) for side in ("low", "high"))
                for w, (scores, ids) in zip(windows, Search(tree, anchor, label, vector, same, most).run(lows, highs)):
                    columns["id"] += [anchor] * len(ids)
                    columns["window"] += [w["window"]] * len(ids)
                    columns["match"] += ids.tolist()
                    columns["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in columns.items()})

    parts = min(blocks * n_trees, 20_000)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every_tree = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))
    left = anchors.withColumn("block", block).withColumn("tree", every_tree).repartition(parts, "block", "tree")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    right = trees.withColumn("block", every_block).repartition(parts, "block", "tree")
    met = left.groupBy("block", "tree").cogroup(right.groupBy("block", "tree"))
    found = met.applyInArrow(search, "id long, window long, match long, score long")
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "match")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "id",
    vector: str = "vector",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    lowest_percent: int = 50,
    highest_percent: int = 95,
) -> DataFrame:
    """Hard negatives of every anchor and positive: one row each, with ``rank`` from 1.

    ``vector`` holds integers, and a score is their inner product, which must
    fit a long. The positives of an anchor are the ``positives`` best other rows
    of its label. A negative has another label and a score from
    ``lowest_percent`` to ``highest_percent`` of the positive's. Rows with a
    null id, vector or label take no part; of rows with one id, the smallest
    label and vector counts; shorter vectors end in zeros. Anchors without
    positives, and positives without negatives, have no rows.
    """
    rows = vectors.select(
        F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(label)).cast("long").alias("label"),
        F.col(quoted(vector)).cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    one = F.min(F.struct("label", "vector", "is_anchor")).alias("row")
    rows = stored(rows.dropna().groupBy("id").agg(one).select("id", "row.*"), "vectors")
    n, dims = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    n_trees, dims = max(1, -(-n // TREE_POINTS)), max(1, dims or 0)
    trees = stored(_grow_trees(rows, n_trees, dims), "cover-trees")
    anchors = rows.where("is_anchor").select("id", "label", "vector")

    everything = F.array(F.struct(F.lit(0).cast("long").alias("window"), F.lit(-FARTHEST).alias("low"), F.lit(FARTHEST).alias("high")))
    best = _best_in_windows(anchors.withColumn("windows", everything), trees, n_trees, dims, True, positives)
    best = stored(best.select("id", F.col("match").alias("window"), F.col("score").alias("positive_score")), "positives")
    bounds = best.selectExpr(
        "id",
        "window",
        f"cast(ceil(positive_score * {lowest_percent} / cast(100 as decimal(3,0))) as long) low",
        f"cast(floor(positive_score * {highest_percent} / cast(100 as decimal(3,0))) as long) high",
    ).where("low <= high")
    windows = bounds.groupBy("id").agg(F.collect_list(F.struct("window", "low", "high")).alias("windows"))
    found = _best_in_windows(anchors.join(windows, "id"), trees, n_trees, dims, False, negatives)
    return found.join(best, ["id", "window"]).select(
        F.col("id").alias("anchor_id"),
        F.col("window").alias("positive_id"),
        "rank",
        F.col("match").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
