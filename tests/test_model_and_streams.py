"""The fraud model pipeline and the streaming jobs."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cardwatch.operators import forest_scores
from cardwatch.plans import feed, training
from tests.conftest import data_dir

SMALL_FOREST = dict(numTrees=10, maxDepth=5)


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_train_fraud_model_beats_flagging_everything(spark):
    row = training.train_fraud_model(spark, data_dir("sf0.1"), numTrees=60, maxDepth=12).first()
    assert row["test_rows"] > 0 and row["train_rows"] > 0
    test = training.split_train_test(spark, data_dir("sf0.1")).where("split = 'test'")
    p = test.where("fraud_flag").count() / test.count()
    assert row["f1"] > 2 * p / (1 + p)
    assert row["roc_auc"] >= 0.6


def land_in_files(spark, base, folder, pieces=4):
    """Write the feed table into several files ordered by publish time, so a file
    stream sees it arrive in several micro-batches."""
    df = spark.read.parquet(os.path.join(base, "txn_feed.parquet"))
    df.repartitionByRange(pieces, "published_at").write.parquet(folder)
    files = sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
    # The file source takes files in modification-time order: land them in publish order.
    for i, path in enumerate(files):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return files


def labelled_vectors(spark, n):
    rows = [(Vectors.dense(i % 7, i % 11, i), float(i % 7 < 3 or i % 11 == 5)) for i in range(n)]
    return spark.createDataFrame(rows, ["features", "label"]).repartition(1)


def test_batched_forest_scores_equal_row_by_row_ones(spark, monkeypatch):
    forest = RandomForestClassifier(numTrees=12, maxDepth=12, seed=42).fit(labelled_vectors(spark, 300))
    rows = [(Vectors.dense(i % 7 + 0.5, float("nan") if i % 5 == 0 else i % 11, i * 1.0),) for i in range(350)]
    rows = spark.createDataFrame(rows, ["features"]).repartition(3)
    monkeypatch.setattr(forest_scores, "BLOCK", 32)
    ours = rows.select("features", forest_scores.probability_of_one(forest, F.col("features")).alias("p")).collect()
    monkeypatch.undo()
    theirs = forest.transform(rows).select("features", vector_to_array("probability")[1].alias("p")).collect()
    assert {str(r["features"]): r["p"] for r in ours} == {str(r["features"]): r["p"] for r in theirs}
    assert len({r["p"] for r in ours}) > 5


def test_a_tree_is_walked_with_one_number_per_node():
    # Feature 1 above 5.0, and then feature 0 above 2.0.
    nodes = {
        "id": np.arange(5), "left": np.array([1, -1, 3, -1, -1]), "right": np.array([2, -1, 4, -1, -1]),
        "feature": np.array([1, -1, 0, -1, -1]), "cut": np.zeros(5, np.int32),
        "zeros": np.array([4.0, 3.0, 1.0, 0.0, 1.0]), "ones": np.array([4.0, 1.0, 3.0, 3.0, 0.0]),
    }
    tree = forest_scores.tree_of(nodes)
    assert len(tree) == 3 and tree[0].dtype == np.int64
    rows = np.array([[9.0, 5.0], [2.0, 5.1], [2.1, 6.0], [np.nan, np.nan]])
    scores = forest_scores.block_scorer()([np.array([2.0]), np.array([5.0])], [tree], rows)
    assert scores.tolist() == [0.25, 1.0, 0.0, 0.0]
