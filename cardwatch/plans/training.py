"""Jobs over the labelled history (`labelled_txns`): sampling, encodings,
metrics, the feature table and the fraud model."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema, session
from cardwatch.functions import casts, geo
from cardwatch.operators import dimensions, drift, encoding, metrics, ordered, sampling, tuning
from cardwatch.operators import model as fraud_model
from cardwatch.plans import feed
from cardwatch.sources.tables import read_table

# Forest size for the job entry points; tests and quick runs pass smaller ones.
DEFAULT_FOREST = dict(fraud_model.FOREST_PARAMS)


def labelled(spark: SparkSession, base: str) -> DataFrame:
    session.use_utc(spark)
    return read_table(spark, base, "labelled_txns")


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    return sampling.class_counts(labelled(spark, base))


def filter_labelled_class(spark: SparkSession, base: str, value: bool = True) -> DataFrame:
    return sampling.filter_class(labelled(spark, base), value)


def _class_sizes(df: DataFrame) -> tuple[int, int]:
    counts = {r["label"]: r["rows"] for r in sampling.class_counts(df).collect()}
    return counts.get(True, 0), counts.get(False, 0)


def sample_exact(spark: SparkSession, base: str, seed: int = sampling.SEED) -> DataFrame:
    """As many non-fraud rows as there are fraud rows, without replacement."""
    df = labelled(spark, base)
    fraud, _ = _class_sizes(df)
    return sampling.sample_exact(sampling.filter_class(df, False), fraud, seed)


def bootstrap_exact(spark: SparkSession, base: str, seed: int = sampling.SEED) -> DataFrame:
    """As many fraud rows as there are non-fraud rows, with replacement."""
    df = labelled(spark, base)
    _, normal = _class_sizes(df)
    return sampling.bootstrap_exact(sampling.filter_class(df, True), normal, seed)


def balance_classes(spark: SparkSession, base: str) -> DataFrame:
    return sampling.balance_classes(labelled(spark, base))


def split_train_test(spark: SparkSession, base: str) -> DataFrame:
    return sampling.split_train_test(labelled(spark, base))


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    return sampling.preview(labelled(spark, base), [F.col("transaction_id").asc(), F.col("transaction_date_time").asc_nulls_last()])


def label_encode(spark: SparkSession, base: str) -> DataFrame:
    df = encoding.with_training_device_fields(labelled(spark, base))
    return encoding.label_encode(df, encoding.LABEL_ENCODED, keep=["transaction_id"])


def scale_population(spark: SparkSession, base: str) -> DataFrame:
    return encoding.scale_population(labelled(spark, base), encoding.SCALED, keep=["transaction_id"])


def geodesic_distance_km(spark: SparkSession, base: str) -> DataFrame:
    df = labelled(spark, base)
    return df.select("transaction_id", "latitude", "longitude",
                     geo.geodesic_to_origin_km(F.col("latitude"), F.col("longitude")).alias("distance_km"))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return metrics.confusion_matrix(metrics.rule_predictions(labelled(spark, base)))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metrics.classification_metrics(metrics.rule_predictions(labelled(spark, base)))


def risk_score_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.roc_auc(metrics.rule_predictions(labelled(spark, base)))


def training_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The 17 features and the 0/1 label of every labelled row, feature stages
    fitted on these rows."""
    inputs = fraud_model.model_input_from_labelled(labelled(spark, base))
    fitted = fraud_model.fit_feature_stages(inputs)
    return _features_with_label(fitted, inputs)


def frequency_index(spark: SparkSession, base: str, codes_path: str | None = None) -> DataFrame:
    """The feed's categorical features coded by their frequency in the labelled history.

    The codes are stored in `codes_path`; codes that are there already are used as they are.
    """
    codes_path = codes_path or session.run_folder(spark, "frequency_codes")
    codes = session.stored_table(spark, codes_path, "feature string, value string, code bigint")
    if codes.isEmpty():
        history = fraud_model.model_input_from_labelled(labelled(spark, base))
        encoding.learn_frequency_codes(history, schema.CATEGORICAL_FEATURES).write.mode("append").parquet(codes_path)
        codes = session.stored_table(spark, codes_path, "feature string, value string, code bigint")
    keep = ["feed_partition", "feed_offset"]
    inputs = fraud_model.model_input_from_clean(feed.cleaned_rows(spark, base, "scoring"), keep=keep)
    return encoding.apply_frequency_codes(inputs, codes, schema.CATEGORICAL_FEATURES, keep)


def feature_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """How far each model feature of the feed has moved from the labelled history."""
    history = labelled(spark, base).withColumn("recurring", F.col("recurring_transaction_flag"))
    clean = feed.cleaned_rows(spark, base, "scoring").withColumn("recurring", F.col("`Recurring Transaction Flag`"))
    return drift.feature_drift(
        drift.raw_features(fraud_model.model_input_from_labelled(history, with_label=False, keep=["recurring"]), "recurring"),
        drift.raw_features(fraud_model.model_input_from_clean(clean, keep=["recurring"]), "recurring"),
    )


def customer_version_at_transaction(spark: SparkSession, base: str) -> DataFrame:
    """Labelled transactions with the customer attributes that were valid at their time."""
    rows = labelled(spark, base).select(
        "transaction_id", "customer_id", "card_type", casts.to_timestamp("transaction_date_time").alias("transaction_time")
    )
    return dimensions.version_at(rows, feed.customer_dimension_history(spark, base), "transaction_time")


def _features_with_label(fitted: PipelineModel, inputs: DataFrame) -> DataFrame:
    out = fraud_model.feature_table(fitted, inputs, keep=["transaction_id", "label"])
    return out.select("transaction_id", *schema.FEATURES, "label")


def split_model_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Labelled rows split 80/20, the training part balanced; both as model inputs.

    The rows are the ones that `split_train_test` and `balance_classes` draw from whole
    labelled rows. These are read once: each is stored as its model inputs and the hashes
    that the draws go by.
    """
    rows = ordered.with_row_hashes(labelled(spark, base), sampling.SEED, sampling.DRAWS)
    drawn_by = [sampling.LABEL, *ordered.row_hash_columns(rows)]
    inputs = session.materialize(fraud_model.model_input_from_labelled(rows, keep=drawn_by))
    split = session.materialize(sampling.split_train_test(inputs))
    train = sampling.balance_classes(split.where(F.col("split") == "train").drop("split"))
    test = split.where(F.col("split") == "test").drop("split")
    # The balanced rows are read by every stage fit and by later draws: materialised once.
    return session.materialize(train.drop(*drawn_by)), test.drop(*drawn_by)


def train_forest(spark: SparkSession, base: str, **forest_params) -> DataFrame:
    """Test-row predictions of the forest trained on balanced training rows."""
    train, test = split_model_inputs(spark, base)
    model = fraud_model.train_model(train, **{**DEFAULT_FOREST, **forest_params})
    scored = fraud_model.predict_fraud(model, test)
    return scored.select("transaction_id", "label", "predicted", F.col("probability_fraud").alias("probability"))


def holdout_evaluation(spark: SparkSession, base: str, **forest_params) -> DataFrame:
    preds = train_forest(spark, base, **forest_params)
    return metrics.confusion_matrix(preds, actual="label", predicted="predicted")


def train_fraud_model(spark: SparkSession, base: str, model_path: str | None = None, **forest_params) -> DataFrame:
    """Split, balance the training rows, fit feature stages and forest, save the
    one pipeline model, and report holdout metrics in one row."""
    train, test = split_model_inputs(spark, base)
    model = fraud_model.train_model(train, **{**DEFAULT_FOREST, **forest_params})
    path = model_path or session.run_folder(spark, "model")
    fraud_model.save_model(model, path)
    preds = session.materialize(fraud_model.predict_fraud(fraud_model.load_model(path), test))
    scores = metrics.classification_metrics(preds, actual="label", predicted="predicted")
    auc = metrics.roc_auc(preds.select(F.col("label").alias("actual"), F.col("probability_fraud").alias("score")))
    train_rows = train.count()
    report = scores.withColumn("roc_auc", auc.select("auc").scalar()).select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("bigint").alias("test_rows"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"), "precision", "recall", "f1", "roc_auc",
    )
    # The holdout metrics are kept next to the model they describe.
    report.write.json(f"{path}/holdout_metrics")
    return spark.read.schema(report.schema).json(f"{path}/holdout_metrics")


def tune_forest(spark: SparkSession, base: str, parallelism: int = 4) -> DataFrame:
    """Search the forest grid on the balanced training rows of `split_model_inputs`,
    holding out a fixed fifth of them (seed 42) for validation."""
    train, _ = split_model_inputs(spark, base)
    marked = session.materialize(ordered.mark_first_n(train, _validation_size(train), sampling.SEED, "tune", "_val"))
    fit_rows = marked.where(~F.col("_val")).drop("_val")
    val_rows = marked.where(F.col("_val")).drop("_val")
    return tuning.tune_forest(fit_rows, val_rows, parallelism=parallelism)


def _validation_size(df: DataFrame) -> int:
    return math.ceil(0.2 * df.count())
