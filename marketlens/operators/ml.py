"""Regression and nearest-neighbour classification on customer samples.

Fitting and scoring are Spark jobs: the regression is MLlib's normal-equation solver
(one distributed pass, a tiny local solve), scoring is a column expression, and the
neighbour search runs over cells of the feature space (see ``neighbours``).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.neighbours import NEIGHBOUR_SCHEMA, nearest_neighbours, training_rows
from marketlens.operators.ranking import exact_quantiles, global_rank, ntile_bucket

FEATURES = ("age", "income", "purchases_cnt", "time_on_site")
TARGET = "purchase_amount"
KEY = "sample_id"


def label_above_median(df: DataFrame, col: str = TARGET, out: str = "is_active") -> DataFrame:
    """1 when ``col`` is strictly above its exact median, else 0."""
    median = exact_quantiles(df, col, [Fraction(1, 2)]).first()[0]
    return df.withColumn(out, (F.col(col) > F.lit(median)).cast("int"))


def train_test_split(df: DataFrame, key: str = KEY, test_size: float | Fraction = Fraction(1, 5),
                     seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(test_size * n) rows are 'test'.

    Rows are ordered by a hash of (seed, key), so the split depends only on the keys
    and the seed, never on partitioning.
    """
    frac = test_size if isinstance(test_size, Fraction) else Fraction(str(test_size))
    order = [F.xxhash64(F.lit(seed), F.col(key)).asc(), F.col(key).asc()]
    ranked = global_rank(df, order, rank_col="_split_rank")
    n_test = F.floor((F.col("total_rows") * frac.numerator + frac.denominator - 1)
                     / frac.denominator)
    split = F.when(F.col("_split_rank") <= n_test, "test").otherwise("train")
    return ranked.withColumn("split", split).drop("_split_rank", "total_rows")


def fit_linear_regression(train: DataFrame, features=FEATURES, target: str = TARGET) -> dict:
    """Ordinary least squares with intercept, no regularisation; {term: coefficient}."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembled = VectorAssembler(inputCols=list(features), outputCol="_x").transform(
        train.select(*[F.col(c).cast("double") for c in features], F.col(target).cast("double")))
    model = LinearRegression(featuresCol="_x", labelCol=target, solver="normal", regParam=0.0,
                             elasticNetParam=0.0, fitIntercept=True, standardization=False
                             ).fit(assembled)
    coefs = {"intercept": float(model.intercept)}
    coefs.update({f: float(c) for f, c in zip(features, model.coefficients.toArray())})
    return coefs


def coefficients_frame(spark: SparkSession, coefs: dict) -> DataFrame:
    return spark.createDataFrame(list(coefs.items()), "term string, coefficient double")


def predict(coefs: dict, features=FEATURES) -> Column:
    """intercept + sum of coefficient x feature, as a column expression."""
    expr = F.lit(coefs["intercept"])
    for f in features:
        expr = expr + F.lit(coefs[f]) * F.col(f).cast("double")
    return expr


def regression_metrics(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """MAE, MSE and R^2 = 1 - SSE/SST in one aggregate (variance merged stably)."""
    err = F.col(actual) - F.col(predicted)
    stats = pred.agg(F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
                     F.sum(err * err).alias("_sse"),
                     (F.var_pop(actual) * F.count(F.col(actual))).alias("_sst"))
    return stats.select("mae", "mse", (1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def feature_trends(rows: DataFrame, features=FEATURES, target: str = TARGET) -> DataFrame:
    """One least-squares line of the target per feature, all in one aggregate."""
    aggs = []
    for f in features:
        aggs += [F.regr_slope(F.col(target), F.col(f).cast("double")).alias(f"{f}__slope"),
                 F.regr_intercept(F.col(target), F.col(f).cast("double")).alias(f"{f}__icpt")]
    wide = rows.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                           F.col(f"{f}__slope").alias("slope"),
                                           F.col(f"{f}__icpt").alias("intercept"))
                                  for f in features]))
    return wide.select(stacked.alias("t")).select("t.*")


def scaler_stats(train: DataFrame, features=FEATURES) -> dict:
    """Mean and population deviation per feature; a zero deviation becomes 1."""
    row = train.agg(*[F.avg(F.col(f).cast("double")).alias(f"{f}__m") for f in features],
                    *[F.stddev_pop(F.col(f).cast("double")).alias(f"{f}__s") for f in features]).first()
    return {f: (row[f"{f}__m"], row[f"{f}__s"] if row[f"{f}__s"] else 1.0) for f in features}


def standard_scale(df: DataFrame, stats: dict, features=FEATURES) -> DataFrame:
    cols = [((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f"z_{f}")
            for f, (m, s) in stats.items()]
    return df.select("*", *cols)


def stratified_folds(train: DataFrame, label: str, key: str = KEY, folds: int = 5) -> DataFrame:
    """Fold 1..folds: within each label, rows in key order cut into consecutive groups."""
    ranked = global_rank(train, [F.col(label).asc(), F.col(key).asc()], rank_col="_r")
    per_label = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_label.select(label, "_n", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    joined = ranked.drop("total_rows").join(F.broadcast(offsets), label)
    fold = ntile_bucket(F.col("_r") - F.col("_before"), F.col("_n"), folds)
    return joined.withColumn("fold", fold).drop("_r", "_n", "_before")


def vote(neighbours: DataFrame, labels=(0, 1), max_k: int | None = None) -> DataFrame:
    """Majority label among the first k neighbours for every k (ties to the smaller label).

    Output: qid, qfold, qlabel, k, predicted. A query's neighbours are marked as bits, 32 to a
    number, so that no row per neighbour is shuffled or sorted.
    """
    who, bit = ["qid", "qfold", "qlabel"], F.expr("shiftleft(1L, int((j - 1) % 32))")
    if max_k is not None:
        neighbours = neighbours.where(F.col("j") <= max_k)
    marks = neighbours.groupBy(*who, F.expr("int((j - 1) div 32)").alias("_part")).agg(
        F.bit_or(bit).alias("_known"),
        *[F.bit_or(F.when(F.col("nlabel") == lab, bit).otherwise(F.lit(0))).alias(f"_m{lab}") for lab in labels])
    before = Window.partitionBy(*who).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.select("*", *[F.coalesce(F.sum(F.bit_count(f"_m{lab}")).over(before), F.lit(0)).alias(f"_b{lab}")
                                for lab in labels])
    # Only now one row per k: the window above sorts one row per query.
    marks = marks.select("*", F.explode(F.sequence(F.lit(1), F.lit(32))).alias("_i"))
    first = F.expr("shiftleft(1L, _i) - 1")
    counts = marks.where("(shiftright(_known, _i - 1) & 1) = 1").select(
        *who, (32 * F.col("_part") + F.col("_i")).alias("k"),
        *[(F.col(f"_b{lab}") + F.bit_count(F.col(f"_m{lab}").bitwiseAND(first))).alias(f"_c{lab}") for lab in labels])
    best = F.greatest(*[F.col(f"_c{lab}") for lab in labels])
    predicted = None
    for lab in sorted(labels, reverse=True):
        predicted = F.when(F.col(f"_c{lab}") == best, lab) if predicted is None \
            else F.when(F.col(f"_c{lab}") == best, lab).otherwise(predicted)
    return counts.select("qid", "qfold", "qlabel", "k", predicted.cast("int").alias("predicted"))


def choose_k(votes: DataFrame) -> DataFrame:
    """Mean over folds of each fold's accuracy per k; the best k (smallest on ties) chosen."""
    per_fold = votes.groupBy("k", "qfold").agg(
        F.avg((F.col("predicted") == F.col("qlabel")).cast("double")).alias("_acc"))
    per_k = per_fold.groupBy("k").agg(F.avg("_acc").alias("mean_accuracy"))
    w = Window.orderBy(F.col("mean_accuracy").desc(), F.col("k").asc())
    return per_k.select(F.col("k").cast("int").alias("k"), "mean_accuracy",
                        (F.row_number().over(w) == 1).alias("chosen"))


def confusion_matrix(pred: DataFrame, labels=(0, 1)) -> DataFrame:
    """Counts of (actual, predicted), every cell of the label grid present."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual int, predicted int")
    counts = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("_n"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("rows"))


__all__ = ["label_above_median", "train_test_split", "fit_linear_regression", "predict",
           "regression_metrics", "feature_trends", "scaler_stats", "standard_scale",
           "stratified_folds", "NEIGHBOUR_SCHEMA", "training_rows", "nearest_neighbours", "vote", "choose_k",
           "confusion_matrix"]
