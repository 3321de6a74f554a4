"""Scores of a large random forest, computed for many rows at a time.

MLlib walks all trees for one row before it turns to the next, and so fetches hundreds of
trees from memory for every single row. Here a tree scores a block of rows before the next
tree does. The scores are the same to the last bit: votes are added in the same order.
"""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cardwatch import session

# Rows that a tree scores at once: enough that numpy's calls cost little, few enough that
# their features stay in the cache.
BLOCK = 16384
# Levels between two looks at which rows have reached a leaf.
LEVELS = 4

# Each feature's thresholds in ascending order.
Cuts = list[np.ndarray]
# A tree's nodes, and the share of each class in their vote. A node is one number, so that it
# takes one look into memory: from the top its feature, then the number of the threshold among
# the feature's and the left child (the right one follows it) in BITS each. A leaf is its own
# left child.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]
BITS = 26


# Forests that were read for scoring, as broadcasts.
_known: WeakKeyDictionary[RandomForestClassificationModel, Broadcast] = WeakKeyDictionary()


def probability_of_one(forest: RandomForestClassificationModel, features: Column) -> Column:
    """The probability of class 1 that a forest of two classes, split by numbers only, gives
    to a vector of features."""
    if forest not in _known:
        # Asking the model for its nodes one by one takes far longer than saving it.
        folder = session.run_folder(SparkSession.active(), "forest")
        forest.write().save(folder)
        prepare(forest, folder)
    known, score_block, block, width = _known[forest], block_scorer(), BLOCK, forest.numFeatures

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        parts = [score_block(*known.value, values[i:i + block]) for i in range(0, len(values), block)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(vector_to_array(features))


def prepare(forest: RandomForestClassificationModel, folder: str) -> None:
    """Read a forest that is saved in `folder`, for later scoring."""
    spark = SparkSession.active()
    _known[forest] = spark.sparkContext.broadcast(read_forest(spark, folder, forest.numFeatures))


def read_forest(spark: SparkSession, folder: str, features: int) -> tuple[Cuts, list[Tree]]:
    """All thresholds and trees of a saved forest."""
    node = F.col("nodeData")
    table = spark.read.parquet(f"{folder}/data").select(
        "treeID", node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"),
        node["split"]["featureIndex"].alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
        node["impurityStats"][0].alias("zeros"), node["impurityStats"][1].alias("ones"),
    ).toArrow()
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    order = np.lexsort((nodes["id"], nodes["treeID"]))
    nodes = {name: values[order] for name, values in nodes.items()}
    inner, nodes["cut"] = nodes["left"] >= 0, np.zeros(len(order), np.int32)
    cuts = []
    for feature in range(features):
        here = inner & (nodes["feature"] == feature)
        thresholds, nodes["cut"][here] = np.unique(nodes["threshold"][here], return_inverse=True)
        cuts.append(thresholds)
    ends = np.flatnonzero(np.diff(nodes["treeID"], append=-1)) + 1
    return cuts, [tree_of({name: values[a:b] for name, values in nodes.items()}) for a, b in zip([0, *ends], ends)]


def tree_of(nodes: dict[str, np.ndarray]) -> Tree:
    """A tree from its nodes in the order of their ids, laid out so that siblings are neighbours."""
    size, inner = len(nodes["id"]), np.flatnonzero(nodes["left"] >= 0)
    place = np.zeros(size, np.int32)
    place[nodes["left"][inner]] = 1 + 2 * np.arange(len(inner))
    place[nodes["right"][inner]] = 2 + 2 * np.arange(len(inner))
    feature, left = np.zeros(size, np.int64), np.arange(size)
    cut = np.full(size, (1 << BITS) - 1)
    feature[place[inner]] = nodes["feature"][inner]
    cut[place[inner]] = nodes["cut"][inner]
    left[place[inner]] = place[nodes["left"][inner]]
    votes, total = np.zeros((2, size)), nodes["zeros"] + nodes["ones"]
    votes[:, place] = np.stack([nodes["zeros"], nodes["ones"]]) / np.where(total == 0, 1, total)
    return feature << 2 * BITS | cut << BITS | left, votes[0], votes[1]


def block_scorer(levels: int = LEVELS, bits: int = BITS) -> Callable[[Cuts, list[Tree], np.ndarray], np.ndarray]:
    """The function that gives each row of a block its probability of class 1. It is defined
    in here so that it travels to the tasks, which then need nothing but numpy and pyarrow."""

    def score_block(cuts, trees, rows):
        n, width = rows.shape
        child, split = (1 << bits) - 1, (1 << 2 * bits) - 1
        # How many of the feature's thresholds a value is above. A missing number is above all.
        above = np.stack([np.searchsorted(cut, rows[:, i]) for i, cut in enumerate(cuts)], axis=1).ravel() << bits
        zeros, ones = np.zeros(n), np.zeros(n)
        for nodes, zero_votes, one_votes in trees:
            leaf, row = np.zeros(n, np.int64), np.arange(n)
            at, start = leaf, row * width
            while len(row):
                for _ in range(levels):
                    # Without bounds checks and booleans, which take longer than the rest. The
                    # sign of the difference, -1 or 0, tells right from left.
                    at = nodes.take(at, mode="clip")
                    value = at >> 2 * bits
                    value += start
                    side = above.take(value, mode="clip")
                    at &= split
                    np.subtract(at, side, out=side)
                    side >>= 63
                    at &= child
                    at -= side
                leaf[row] = at
                going = np.flatnonzero((nodes.take(at, mode="clip") & child) != at)
                row, at, start = row.take(going), at.take(going), start.take(going)
            zeros += zero_votes.take(leaf)
            ones += one_votes.take(leaf)
        return ones / (zeros + ones)

    return score_block
