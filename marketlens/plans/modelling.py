"""The modelling job over customer samples: regression and k-nearest-neighbour classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import ml
from marketlens.session import join_path, materialize, new_run_folder
from marketlens.sources.store import publish
from marketlens.sources.tables import read_table

SEED = 42
MAX_K = 20
FOLDS = 5
ZCOLS = [f"z_{f}" for f in ml.FEATURES]


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ml_samples")


def split_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples with their split, materialised because every later step reuses them."""
    return materialize(ml.train_test_split(_samples(spark, root), seed=SEED))


def above_median_label(spark: SparkSession, root: str) -> DataFrame:
    return ml.label_above_median(_samples(spark, root)).select("sample_id", "purchase_amount", "is_active")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return ml.train_test_split(_samples(spark, root), seed=SEED).select("sample_id", "split")


def _fit(split: DataFrame) -> dict:
    return ml.fit_linear_regression(split.where(F.col("split") == "train"))


def linear_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    return ml.coefficients_frame(spark, _fit(split_samples(spark, root)))


def _predictions(split: DataFrame, coefs: dict) -> DataFrame:
    return split.where(F.col("split") == "test").select(
        "sample_id", F.col(ml.TARGET).alias("actual"), ml.predict(coefs).alias("predicted"))


def regression_predict(spark: SparkSession, root: str) -> DataFrame:
    split = split_samples(spark, root)
    return _predictions(split, _fit(split))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    split = split_samples(spark, root)
    return ml.regression_metrics(_predictions(split, _fit(split)))


def feature_trends(spark: SparkSession, root: str) -> DataFrame:
    return ml.feature_trends(split_samples(spark, root).where(F.col("split") == "test"))


def score_records(spark: SparkSession, root: str, records: list[tuple]) -> DataFrame:
    """Score caller-supplied (age, income, purchases_cnt, time_on_site) records, in order."""
    coefs = _fit(split_samples(spark, root))
    rows = [(i, *r) for i, r in enumerate(records, start=1)]
    df = spark.createDataFrame(rows, "record_no int, age int, income int, purchases_cnt int, "
                                     "time_on_site double")
    return df.select("*", ml.predict(coefs).alias("predicted"))


def _scaled(split: DataFrame) -> DataFrame:
    labelled = ml.label_above_median(split)
    stats = ml.scaler_stats(labelled.where(F.col("split") == "train"))
    return ml.standard_scale(labelled, stats)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    return _scaled(split_samples(spark, root)).select("sample_id", "split", *ZCOLS)


def _prepared(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    scaled = materialize(_scaled(split_samples(spark, root)).select(
        "sample_id", "split", "is_active", *ZCOLS))
    return scaled.where(F.col("split") == "train"), scaled.where(F.col("split") == "test")


def _cross_validate(train: DataFrame) -> DataFrame:
    folded = materialize(ml.stratified_folds(train, "is_active", folds=FOLDS))
    neighbours = ml.nearest_neighbours(folded, folded, ZCOLS, "is_active", MAX_K, exclude_fold=True)
    return ml.choose_k(ml.vote(neighbours))


def knn_choose_k(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _prepared(spark, root)
    return _cross_validate(train)


def _predict_knn(train: DataFrame, test: DataFrame, k: int, exact: bool = True) -> DataFrame:
    neighbours = ml.nearest_neighbours(test, train, ZCOLS, "is_active", k, exact=exact)
    votes = ml.vote(neighbours).where(F.col("k") == k)
    # A query always has k neighbours when the training set holds at least k rows.
    return votes.select(F.col("qid").alias("sample_id"), F.col("qlabel").alias("actual"), "predicted")


def _chosen_k(cv: DataFrame) -> int:
    return int(cv.where("chosen").select("k").first()[0])


def knn_predict(spark: SparkSession, root: str) -> DataFrame:
    train, test = _prepared(spark, root)
    return _predict_knn(train, test, _chosen_k(_cross_validate(train)))


def knn_predict_approx(spark: SparkSession, root: str) -> DataFrame:
    """Like ``knn_predict``, from labelled rows of the same region only: quicker, and nearly always the same."""
    train, test = _prepared(spark, root)
    return _predict_knn(train, test, _chosen_k(_cross_validate(train)), exact=False)


def _accuracy(pred: DataFrame) -> DataFrame:
    return pred.agg(F.count_if(F.col("predicted") == F.col("actual")).cast("long").alias("correct"),
                    F.count(F.lit(1)).alias("total")).select(
        "correct", "total", (F.col("correct") / F.col("total")).alias("accuracy"))


def knn_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return _accuracy(knn_predict(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ml.confusion_matrix(knn_predict(spark, root))


def run(spark: SparkSession, samples: DataFrame, out_root: str) -> DataFrame:
    """Split, fit and evaluate the regression; tune and evaluate kNN; write every table."""
    split = materialize(ml.train_test_split(samples, seed=SEED))
    coefs = _fit(split)
    publish(ml.coefficients_frame(spark, coefs), join_path(out_root, "coefficients"))
    predictions = _predictions(split, coefs)
    publish(predictions, join_path(out_root, "regression_predictions"))
    metrics = ml.regression_metrics(spark.read.parquet(join_path(out_root, "regression_predictions")))
    scaled = materialize(_scaled(split).select("sample_id", "split", "is_active", *ZCOLS))
    train, test = scaled.where(F.col("split") == "train"), scaled.where(F.col("split") == "test")
    publish(_cross_validate(train), join_path(out_root, "cross_validation"))
    cv = spark.read.parquet(join_path(out_root, "cross_validation"))
    best_k = _chosen_k(cv)
    publish(_predict_knn(train, test, best_k), join_path(out_root, "knn_predictions"))
    knn_pred = spark.read.parquet(join_path(out_root, "knn_predictions"))
    publish(ml.confusion_matrix(knn_pred), join_path(out_root, "confusion_matrix"))
    accuracy = _accuracy(knn_pred).first()["accuracy"]
    return metrics.select("mae", "mse", "r2", F.lit(best_k).cast("int").alias("best_k"),
                          F.lit(accuracy).cast("double").alias("knn_accuracy"))


def ml_run(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, _samples(spark, root), new_run_folder(spark, "modelling"))
