"""Marketing-platform reports: member totals, funnel, engagement, segments, retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start, seconds_to_clock
from marketlens.functions.numbers import div_round_half_away, ratio_round
from marketlens.operators.ranking import global_rank, ntile_bucket

TEST_ACCOUNT_LIMIT = 94  # ids below this are test accounts


def non_test(members: DataFrame, min_id: int = TEST_ACCOUNT_LIMIT) -> DataFrame:
    return members.where(F.col("id") >= min_id)


def eligible(members: DataFrame, min_id: int = TEST_ACCOUNT_LIMIT,
             active_only: bool = True) -> DataFrame:
    """Members that count in reports: not test accounts and, optionally, active (NULL is not)."""
    out = non_test(members, min_id)
    return out.where(F.col("is_active") == 1) if active_only else out


def cohort_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def _eligible_cohorts(members: DataFrame) -> DataFrame:
    return eligible(members).select(F.col("id").alias("user_id"),
                                    cohort_label(F.col("date_joined")).alias("cohort"))


def member_totals(metrics: DataFrame, members: DataFrame) -> DataFrame:
    """Summed campaign figures per eligible member (NULLs skipped)."""
    members_ok = eligible(members).select(F.col("id").alias("user_id"))
    per_user = metrics.groupBy("user_id").agg(
        F.sum("impressions").alias("total_impressions"), F.sum("clicks").alias("total_clicks"),
        F.sum("leads").alias("total_leads"), F.sum("purchases").alias("total_purchases"),
        F.sum("spent").cast("decimal(38,2)").alias("total_spent"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"))
    return per_user.join(members_ok, "user_id", "left_semi")


FUNNEL_RATES = (
    ("ctr", "clicks", "impressions"), ("cr1", "leads", "clicks"),
    ("purchases_per_click", "purchases", "clicks"), ("vcr", "valid_leads", "leads"),
    ("purchases_per_lead", "purchases", "leads"), ("vleads_per_click", "valid_leads", "clicks"),
    ("cr2", "purchases", "valid_leads"),
)


def funnel_by_cohort(metrics: DataFrame, members: DataFrame) -> DataFrame:
    """Seven conversion rates of sums per cohort, percent to 2 places; NULL on a 0 divisor."""
    counts = ("impressions", "clicks", "leads", "valid_leads", "purchases")
    per_user = metrics.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in counts])
    joined = per_user.join(_eligible_cohorts(members), "user_id")
    sums = joined.groupBy("cohort").agg(*[F.sum(c).alias(c) for c in counts])
    return sums.select("cohort", *[ratio_round(F.col(n), F.col(d), 2, 10, factor=100).alias(name)
                                   for name, n, d in FUNNEL_RATES])


def engagement_by_cohort(metrics: DataFrame, members: DataFrame) -> DataFrame:
    """Mean time on site as HH:MM:SS, mean pages and bounce rate per cohort (row means)."""
    per_user = metrics.groupBy("user_id").agg(
        F.count(F.col("time_on_site_sec")).alias("_n_time"), F.sum("time_on_site_sec").alias("_time"),
        F.count(F.col("pages_per_session")).alias("_n_pages"), F.sum("pages_per_session").alias("_pages"),
        F.count(F.col("bounce_rate_percent")).alias("_n_bounce"),
        F.sum("bounce_rate_percent").alias("_bounce"))
    joined = per_user.join(_eligible_cohorts(members), "user_id")
    sums = joined.groupBy("cohort").agg(*[F.sum(c).alias(c) for c in (
        "_n_time", "_time", "_n_pages", "_pages", "_n_bounce", "_bounce")])
    return sums.select(
        "cohort",
        seconds_to_clock(div_round_half_away(F.col("_time"), F.col("_n_time"))).alias("avg_time_on_site"),
        ratio_round(F.col("_pages"), F.col("_n_pages"), 2, 9, num_scale=2).alias("avg_pages"),
        ratio_round(F.col("_bounce"), F.col("_n_bounce"), 2, 5, num_scale=2).alias("avg_bounce_rate"))


def sessions_by_cohort(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Visits, visiting members and visits per member per cohort of eligible members."""
    per_user = entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("_visits"))
    joined = per_user.join(_eligible_cohorts(members), "user_id")
    sums = joined.groupBy("cohort").agg(F.sum("_visits").alias("total_sessions"),
                                        F.count(F.lit(1)).alias("unique_users"))
    return sums.select("cohort", F.col("total_sessions").cast("long"), "unique_users",
                       ratio_round(F.col("total_sessions"), F.col("unique_users"), 2, 18)
                       .alias("avg_sessions_per_user"))


def click_segments(metrics: DataFrame, low: int = 290, high: int = 535) -> DataFrame:
    """Per member: total clicks, equal-count quartile and activity segment.

    The quartile is a global order over members, computed with distributed ranks.
    """
    per_user = metrics.groupBy("user_id").agg(F.sum("clicks").alias("total_clicks"))
    ranked = global_rank(per_user, [F.col("total_clicks").asc_nulls_last(), F.col("user_id").asc()])
    segment = (F.when(F.col("total_clicks") <= low, "low")
               .when(F.col("total_clicks") <= high, "medium").otherwise("high"))
    return ranked.select("user_id", "total_clicks",
                         ntile_bucket(F.col("rank"), F.col("total_rows"), 4).alias("click_quartile"),
                         segment.alias("segment"))


def segments_by_cohort(metrics: DataFrame, members: DataFrame, low: int = 290,
                       high: int = 535) -> DataFrame:
    """Eligible members per cohort and click segment (segments cut over all members)."""
    per_user = metrics.groupBy("user_id").agg(F.sum("clicks").alias("total_clicks"))
    segment = (F.when(F.col("total_clicks") <= low, "low")
               .when(F.col("total_clicks") <= high, "medium").otherwise("high"))
    joined = per_user.select("user_id", segment.alias("segment")).join(
        _eligible_cohorts(members), "user_id")
    return joined.groupBy("cohort", "segment").agg(F.count(F.lit(1)).alias("users"))


def cohort_retention(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct active members per cohort month and later activity month.

    Visits are first reduced to distinct (member, month) pairs, then joined to the
    cohort on the member with the month >= cohort month kept inside the join condition,
    so members without such a month survive and form the NULL-month row.
    """
    cohorts = eligible(members).select(F.col("id").alias("user_id"),
                                       month_start(F.col("date_joined")).alias("cohort_month"))
    activity = entries.select("user_id", month_start(F.col("entry_at")).alias("activity_month")) \
        .distinct()
    a = activity.alias("a")
    c = cohorts.alias("c")
    joined = c.join(a, (F.col("c.user_id") == F.col("a.user_id"))
                    & (F.col("a.activity_month") >= F.col("c.cohort_month")), "left")
    per_month = joined.groupBy(F.col("c.cohort_month").alias("cohort_month"),
                               F.col("a.activity_month").alias("activity_month")).agg(
        F.count_distinct(F.col("a.user_id")).alias("active_users"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = per_month.join(sizes, "cohort_month")
    return out.select("cohort_month", "activity_month", "active_users", "cohort_size",
                      ratio_round(F.col("active_users"), F.col("cohort_size"), 2, 5, factor=100)
                      .alias("retention_pct"))


def active_share(members: DataFrame) -> DataFrame:
    """Non-test members active or not, with percent (NULL and other flags are inactive)."""
    status = F.when(F.col("is_active") == 1, "active").otherwise("inactive")
    counts = non_test(members).groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("user_count"))
    total = F.sum("user_count").over(Window.partitionBy())
    return counts.select("status", "user_count",
                         ratio_round(F.col("user_count"), total, 2, 5, factor=100).alias("percent"))


def new_members_by_month(members: DataFrame) -> DataFrame:
    """Non-test sign-ups per month that has any (no gap filling)."""
    return non_test(members).groupBy(month_start(F.col("date_joined")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_members"))


def aov_roi(metrics: DataFrame) -> DataFrame:
    """Average order value and revenue over spend of all rows; 0 on a zero divisor."""
    sums = metrics.agg(F.sum("revenue").alias("_rev"), F.sum("purchases").alias("_purch"),
                       F.sum("spent").alias("_spent"))
    zero = F.lit(0).cast("decimal(18,2)")
    aov = F.when(F.col("_purch") == 0, zero).otherwise(
        ratio_round(F.col("_rev"), F.col("_purch"), 2, 18, num_scale=2))
    roi = F.when(F.col("_spent") == 0, zero).otherwise(
        ratio_round(F.col("_rev"), F.col("_spent"), 2, 18, num_scale=2, den_scale=2))
    return sums.select(aov.alias("aov"), roi.alias("roi"))
