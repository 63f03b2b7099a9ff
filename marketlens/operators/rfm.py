"""RFM segmentation of buyers: recency, frequency and monetary terciles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import percent
from marketlens.operators.ranking import exact_quantiles, global_rank, quantiles_in_groups, rank_in_groups
from marketlens.session import materialize

# Exact rational positions (n-1)/3 and 2(n-1)/3: a float 1/3 could land just below an
# integer position and move a value to the next bin.
THIRDS = [Fraction(1, 3), Fraction(2, 3)]

# Recommended action per RFM code; codes not listed get no action.
RFM_ACTIONS = {
    "333": "retain",
    "111": "reactivate",
    "233": "encourage_repeat", "332": "encourage_repeat", "211": "encourage_repeat",
    "133": "exclusive_offer", "313": "exclusive_offer", "231": "exclusive_offer",
}


def rfm_metrics(purchases: DataFrame, user_col: str = "user_id", ts_col: str = "purchase_date",
                amount_col: str = "amount") -> DataFrame:
    """Per buyer: whole days since their last purchase, purchase count and amount sum.

    Recency is measured to the latest purchase in the data (a scalar subquery) and
    counts whole 24-hour periods, so 23:00 to 01:00 the next day is 0.
    """
    latest = F.lit(purchases.agg(F.max(ts_col)).first()[0]).cast("timestamp_ntz")
    per_user = purchases.groupBy(user_col).agg(
        F.max(ts_col).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(amount_col).cast("double").alias("monetary"),
    )
    return per_user.select(
        F.col(user_col).alias("user_id"),
        F.timestamp_diff("DAY", F.col("_last"), latest).cast("long").alias("recency_days"),
        "frequency", "monetary",
    )


def _scored(ranked: DataFrame, r1: Column, r2: Column, m1: Column, m2: Column, rows: str,
            keep: tuple[str, ...]) -> DataFrame:
    """Scores and code from the edges of recency and spend and from ``_f_rank`` among ``rows``."""
    r = F.col("_f_rank") - 1
    n1 = F.col(rows) - 1
    f_score = F.when(3 * r <= n1, 1).when(3 * r <= 2 * n1, 2).otherwise(3)
    r_score = (F.when(F.col("recency_days") <= r1, 3)
               .when(F.col("recency_days") <= r2, 2).otherwise(1))
    m_score = F.when(F.col("monetary") <= m1, 1).when(F.col("monetary") <= m2, 2).otherwise(3)
    scored = ranked.select(
        *keep, "recency_days", "frequency", "monetary",
        r_score.cast("int").alias("r_score"), f_score.cast("int").alias("f_score"),
        m_score.cast("int").alias("m_score"))
    return scored.withColumn(
        "rfm_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                             F.col("m_score").cast("string")))


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Tercile scores: R and M by interpolated quantile edges, F by rank.

    r_score is 3 for the most recent third; m_score is 3 for the largest spenders. F
    ranks buyers by (frequency, user_id) and cuts the ranks into thirds exactly.
    """
    edges = [*exact_quantiles(metrics, "recency_days", THIRDS).first(),
             *exact_quantiles(metrics, "monetary", THIRDS).first()]
    ranked = global_rank(metrics, [F.col("frequency").asc(), F.col("user_id").asc()],
                         rank_col="_f_rank")
    return _scored(ranked, *map(F.lit, edges), "total_rows", ("user_id",))


def rfm_segment_counts(scores: DataFrame) -> DataFrame:
    """Buyers per RFM code and their percent of all buyers."""
    counts = scores.groupBy("rfm_code").agg(F.count(F.lit(1)).alias("customers"))
    # At most 27 codes: a window over the aggregated table is cheap.
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select("rfm_code", "customers", percent(F.col("customers"), total).alias("pct"))


def rfm_actions(scores: DataFrame, actions: dict[str, str] | None = None) -> DataFrame:
    """Attach the recommended action of each buyer's code (NULL for unlisted codes)."""
    mapping = actions or RFM_ACTIONS
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return scores.select("user_id", "rfm_code",
                         F.try_element_at(lookup, F.col("rfm_code")).alias("action"))


def monthly_metrics(purchases: DataFrame) -> DataFrame:
    """RFM metrics of every buyer so far, at the end of each month that has a purchase.

    A buyer's purchases are summed per month, then up to each month in which they bought; those
    figures hold until their next such month. Recency runs to the latest purchase of the month.
    """
    per_month = materialize(purchases.groupBy("user_id", F.last_day(F.to_date("purchase_date")).alias("month_end")).agg(
        F.max("purchase_date").alias("last"), F.count(F.lit(1)).alias("frequency"), F.sum("amount").alias("monetary")))
    so_far = Window.partitionBy("user_id").orderBy("month_end")
    buyers = per_month.where("month_end IS NOT NULL").select(
        "user_id", F.col("month_end").alias("since"), F.lead("month_end").over(so_far).alias("until"),
        "last", F.sum("frequency").over(so_far).alias("frequency"), F.sum("monetary").over(so_far).alias("monetary"))
    # A few calendar months, so the join is a broadcast and its range condition is cheap.
    months = per_month.where("month_end IS NOT NULL").groupBy("month_end").agg(F.max("last").alias("latest"))
    held = (F.col("month_end") >= F.col("since")) & (F.col("until").isNull() | (F.col("month_end") < F.col("until")))
    return buyers.join(F.broadcast(months), held).select(
        "month_end", "user_id", F.timestamp_diff("DAY", "last", "latest").cast("long").alias("recency_days"),
        "frequency", F.col("monetary").cast("double").alias("monetary"))


def segment_trends(purchases: DataFrame) -> DataFrame:
    """Buyers per month end and RFM code, scored as if no later purchase existed.

    All months are ranked in one pass each, not one after the other.
    """
    metrics = materialize(monthly_metrics(purchases))
    edges = quantiles_in_groups(metrics, "month_end", "recency_days", "user_id", THIRDS, ["r1", "r2"]).join(
        quantiles_in_groups(metrics, "month_end", "monetary", "user_id", THIRDS, ["m1", "m2"]), "month_end")
    ranked = rank_in_groups(metrics, "month_end", [F.col("frequency").asc(), F.col("user_id").asc()], "_f_rank")
    scored = _scored(ranked.join(F.broadcast(edges), "month_end"), *map(F.col, ("r1", "r2", "m1", "m2")),
                     "group_rows", ("month_end", "user_id"))
    counts = scored.groupBy("month_end", "rfm_code").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("month_end"))
    return counts.select("month_end", "rfm_code", "customers", percent(F.col("customers"), total).alias("pct"))
