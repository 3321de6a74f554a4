"""Grid search over random-forest settings with a fixed validation split.

Feature stages are fitted once on the fitting rows and their vectors are
materialised, so each grid point fits only a forest. Grid points that MLlib
cannot tell apart share one fit: MLlib has no minimum split size, and for a
classification forest its 'auto' feature subset is 'sqrt'. On more than a few
rows, forests that differ only in their number of trees share their first trees.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import session
from cardwatch.operators import metrics
from cardwatch.operators import model as fraud_model

# The searched grid.
GRID = {
    "num_trees": [300, 400, 500],
    "max_depth": [10, 20, 30, None],
    "min_split": [2, 5, 10],
    "min_leaf": [1, 2, 4],
    "feature_subset": ["auto", "sqrt"],
}
MLLIB_MAX_DEPTH = 30

RESULT_SCHEMA = T.StructType([
    T.StructField("num_trees", T.IntegerType()), T.StructField("max_depth", T.IntegerType()),
    T.StructField("min_split", T.IntegerType()), T.StructField("min_leaf", T.IntegerType()),
    T.StructField("feature_subset", T.StringType()), T.StructField("val_f1", T.DoubleType()),
])


def grid_points(grid: dict = GRID) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*grid.values())]


def forest_settings(point: dict) -> tuple:
    """The MLlib forest a grid point trains (identical tuples give identical forests)."""
    depth = MLLIB_MAX_DEPTH if point["max_depth"] is None else min(point["max_depth"], MLLIB_MAX_DEPTH)
    subset = "sqrt" if point["feature_subset"] == "auto" else point["feature_subset"]
    return (point["num_trees"], depth, point["min_leaf"], subset)


def _vectors(fit_rows: DataFrame, val_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    stages = fraud_model.feature_stages() + [
        VectorAssembler(inputCols=fraud_model.FEATURE_OUTPUTS, outputCol="features_raw", handleInvalid="keep"),
        StandardScaler(inputCol="features_raw", outputCol="features", withMean=True, withStd=True),
    ]
    fitted = Pipeline(stages=stages).fit(fit_rows)
    keep = ["features", F.col("label").cast("double").alias("label")]
    return (session.materialize(fraud_model.sized_for_training(fitted.transform(fit_rows).select(*keep))),
            session.materialize(fitted.transform(val_rows).select(*keep)))


def tune_forest(fit_rows: DataFrame, val_rows: DataFrame, grid: dict = GRID, seed: int = 42,
                parallelism: int = 4) -> DataFrame:
    """One row per grid point: its parameters, validation F1 of the fraud class,
    and `is_best` on the single best point (ties: fewer trees, then smaller depth,
    split and leaf, with no depth limit counting as the largest depth)."""
    spark: SparkSession = fit_rows.sparkSession
    fit_vec, val_vec = _vectors(fit_rows, val_rows)
    points = grid_points(grid)
    sizes = sorted({forest_settings(p)[0] for p in points})
    settings = sorted({forest_settings(p)[1:] for p in points})

    def score(setting: tuple) -> dict[tuple, float]:
        depth, leaf, subset = setting
        forest = RandomForestClassifier(featuresCol="features", labelCol="label", maxDepth=depth,
                                        minInstancesPerNode=leaf, featureSubsetStrategy=subset, seed=seed,
                                        maxMemoryInMB=fraud_model.FOREST_MEMORY_MB)
        f1 = {}
        for trees, model in zip(sizes, fraud_model.fit_forests(forest, fit_vec, sizes)):
            preds = model.transform(val_vec).select(
                F.col("label").cast("int").alias("actual"), F.col("prediction").cast("int").alias("predicted"))
            f1[trees, *setting] = metrics.classification_metrics(preds).first()["f1"]
        return f1

    # A forest that is fitted in parts keeps all cores busy by itself.
    at_once = parallelism if fit_vec.count() <= fraud_model.ROWS_FITTED_AT_ONCE else 1
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        f1_by_setting = {k: f1 for scored in pool.map(score, settings) for k, f1 in scored.items()}
    rows = [(p["num_trees"], p["max_depth"], p["min_split"], p["min_leaf"], p["feature_subset"],
             float(f1_by_setting[forest_settings(p)])) for p in points]
    scores = spark.createDataFrame(rows, RESULT_SCHEMA)
    depth_order = F.coalesce(F.col("max_depth"), F.lit(2 ** 31 - 1))
    best = scores.orderBy(F.col("val_f1").desc(), "num_trees", depth_order, "min_split", "min_leaf", "feature_subset").limit(1)
    marker = best.select(*[F.col(c).alias(f"_b_{c}") for c in ("num_trees", "max_depth", "min_split", "min_leaf", "feature_subset")])
    match = None
    for c in ("num_trees", "max_depth", "min_split", "min_leaf", "feature_subset"):
        cond = F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        match = cond if match is None else match & cond
    # The marker is one row: a bounded broadcast.
    return scores.join(F.broadcast(marker), match, "left").select(
        *[c for c in scores.columns], F.col("_b_num_trees").isNotNull().alias("is_best"))
