"""End-to-end jobs that read raw tables, write their results and can be re-run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import classify, cleaning, dashboard as db, marketing as mk, retail as rt, rfm
from marketlens.session import join_path, materialize, new_run_folder, shuffle_partitions
from marketlens.sources import jdbc
from marketlens.sources.store import SnapshotStore, publish, write_tables
from marketlens.sources.tables import read_table, schema_of

AS_OF = dt.datetime(2024, 7, 1)


# --- marketplace store ----------------------------------------------------------------

def load_marketplace_store(spark: SparkSession, users_raw: DataFrame, purchases_raw: DataFrame,
                           store_root: str, as_of=AS_OF) -> tuple[SnapshotStore, SnapshotStore]:
    """Clean both tables and upsert them, users first; orphan purchases are quarantined."""
    users = SnapshotStore(spark, join_path(store_root, "users"), schema_of("users"), "id").ensure()
    purchases = SnapshotStore(spark, join_path(store_root, "purchases"),
                              schema_of("purchases"), "id").ensure()
    users.upsert(cleaning.clean_users(users_raw, as_of))
    cleaned = materialize(cleaning.clean_purchases(purchases_raw, as_of).dropDuplicates(["id"]))
    known_ids = users.read().select(F.col("id").alias("user_id"))
    publish(cleaned.join(known_ids, "user_id", "left_anti"), join_path(store_root, "quarantine"))
    purchases.upsert(cleaned.join(known_ids, "user_id", "left_semi"))
    return users, purchases


def marketplace_store_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the store twice into the same folder; the second run changes nothing."""
    store_root = new_run_folder(spark, "marketplace_store")
    users_raw, purchases_raw = (read_table(spark, root, "shop_users_raw"),
                                read_table(spark, root, "shop_purchases_raw"))
    load_marketplace_store(spark, users_raw, purchases_raw, store_root)
    _, purchases = load_marketplace_store(spark, users_raw, purchases_raw, store_root)
    return purchases.read()


def marketplace_segments_run(spark: SparkSession, root: str) -> DataFrame:
    """Read the stores back, segment buyers (RFM) and categories (ABC-XYZ), write both."""
    out = new_run_folder(spark, "marketplace_segments")
    users, purchases = load_marketplace_store(
        spark, read_table(spark, root, "shop_users_raw"),
        read_table(spark, root, "shop_purchases_raw"), join_path(out, "store"))
    stored = purchases.read().join(users.read().select(F.col("id").alias("user_id")),
                                   "user_id", "left_semi")
    scores = rfm.rfm_scores(materialize(rfm.rfm_metrics(stored)))
    with_actions = scores.join(rfm.rfm_actions(scores).select("user_id", "action"), "user_id")
    publish(with_actions, join_path(out, "rfm_scores"))
    revenue = stored.groupBy("category").agg(F.sum("amount").cast("double").alias("revenue"))
    abc_part = classify.abc(revenue, "category", "revenue", bounded_items=True)
    xyz_part = classify.xyz(classify.monthly_values(stored, "category", "purchase_date", "amount"),
                            "category")
    classes = abc_part.join(xyz_part, "category", "left").select(
        "category", "abc_class", "xyz_class", F.concat("abc_class", "xyz_class").alias("code"))
    publish(classes, join_path(out, "abc_xyz"))
    return rfm.rfm_segment_counts(spark.read.parquet(join_path(out, "rfm_scores")))


def export_clean_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write cleaned users and purchases as named tables; report rows written."""
    target = out_root or new_run_folder(spark, "export")
    counts = write_tables({
        "users": cleaning.clean_users(read_table(spark, root, "shop_users_raw"), AS_OF),
        "purchases": cleaning.clean_purchases(read_table(spark, root, "shop_purchases_raw"), AS_OF),
    }, target)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def dashboard_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write all dashboard tables and the sales by every slice of the audience; return the sales."""
    out = out_root or new_run_folder(spark, "dashboard")
    users_raw = read_table(spark, root, "shop_users_raw")
    users = materialize(cleaning.clean_users(users_raw, AS_OF))
    purchases = materialize(cleaning.stored_purchases(users_raw, read_table(spark, root, "shop_purchases_raw"), AS_OF))
    period = ("2024-01-01", "2024-07-01")
    tables = {
        "age_distribution": db.age_distribution(users),
        "profession_share": db.profession_share(users),
        "user_growth": db.user_growth(users),
        "engagement_kpis": db.engagement_kpis(users, purchases, *period),
        "spend_per_user": db.spend_per_user(purchases),
        "audience_segments": db.audience_segments(users, purchases),
        "sales_in_period": db.sales_in_period(purchases, *period),
        "category_share": db.category_share(purchases),
        "top_buyers": db.top_buyers(users, purchases),
        "sliced_sales": db.sliced_sales(users, purchases),
    }
    for name, table in tables.items():
        publish(table, join_path(out, name))
    return spark.read.parquet(join_path(out, "sliced_sales")).drop("sliced_by")


USER_COLUMNS = {"ID": "BIGINT", "NAME": "VARCHAR(32000)", "AGE": "DOUBLE", "CITY": "VARCHAR(4000)",
                "PROFESSION": "VARCHAR(4000)", "JOIN_DATE": "TIMESTAMP"}
USERS_DDL = ", ".join(f"{c} {t}" + (" NOT NULL" if c == "ID" else "") for c, t in USER_COLUMNS.items())


def store_users_in_database(spark: SparkSession, users: DataFrame, url: str) -> DataFrame:
    """Create the keyed table if absent, upsert in batches, read back by id ranges."""
    jdbc.ensure_table(spark, url, "SHOP_USERS", USERS_DDL, "ID")
    upper = users.select(*[F.col(c).alias(c.upper()) for c in users.columns])
    jdbc.upsert(upper, url, "SHOP_USERS", USER_COLUMNS, "ID")
    back = jdbc.read_partitioned(spark, url, "SHOP_USERS", "ID", shuffle_partitions(spark))
    return back.select(*[F.col(c.upper()).alias(c) for c in users.columns]).select(
        "id", "name", "age", "city", "profession",
        F.col("join_date").cast("timestamp_ntz").alias("join_date"))


def store_to_database(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of cleaned users through an embedded database in the job's own process."""
    folder = new_run_folder(spark, "database")
    url = f"jdbc:derby:{folder.replace('file:', '')}/db;create=true"
    users = materialize(cleaning.clean_users(read_table(spark, root, "shop_users_raw"), AS_OF))
    store_users_in_database(spark, users, url)
    return store_users_in_database(spark, users, url)


# --- retail ---------------------------------------------------------------------------

def retail_report_run(spark: SparkSession, root: str, day: str = "2022-01-13",
                      out_root: str | None = None) -> DataFrame:
    """Read catalogue and lines with explicit schemas, write every report, return a summary."""
    out = out_root or new_run_folder(spark, "retail")
    raw_lines = read_table(spark, root, "receipt_lines")
    lines = materialize(rt.catalogue_lines(raw_lines, read_table(spark, root, "products")))
    units = rt.units_by_category(lines)
    margin = rt.margin_by_category(lines)
    publish(units, join_path(out, "units_by_category"))
    publish(rt.units_by_subcategory(lines), join_path(out, "units_by_subcategory"))
    publish(margin, join_path(out, "margin_by_category"))
    promo = lines.groupBy("level1").agg(
        F.sum(F.when(rt.is_promo(), F.col("quantity")).otherwise(0.0)).alias("_promo"),
        F.sum("quantity").alias("_units"))
    promo = promo.select("level1", F.round(F.when(F.col("_units") != 0, F.col("_promo") / F.col("_units")),
                                           2).cast("decimal(3,2)").alias("promo_share"))
    publish(promo, join_path(out, "promo_share"))
    publish(rt.multi_metric_abc(lines), join_path(out, "abc_by_subcategory"))
    publish(rt.average_check(raw_lines, day), join_path(out, "average_check"))
    summary = (spark.read.parquet(join_path(out, "units_by_category"))
               .join(spark.read.parquet(join_path(out, "margin_by_category")), "level1")
               .join(spark.read.parquet(join_path(out, "promo_share")), "level1"))
    return summary.select("level1", "units", "margin", "revenue", "margin_pct", "promo_share")


# --- marketing ------------------------------------------------------------------------

def marketing_reports_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Compute and write all nine marketing reports; return the funnel report."""
    out = out_root or new_run_folder(spark, "marketing")
    members = read_table(spark, root, "members")
    entries = read_table(spark, root, "member_entries")
    metrics = read_table(spark, root, "campaign_metrics")
    reports = {
        "member_totals": mk.member_totals(metrics, members),
        "funnel_by_cohort": mk.funnel_by_cohort(metrics, members),
        "engagement_by_cohort": mk.engagement_by_cohort(metrics, members),
        "sessions_by_cohort": mk.sessions_by_cohort(entries, members),
        "segments_by_cohort": mk.segments_by_cohort(metrics, members),
        "cohort_retention": mk.cohort_retention(members, entries),
        "active_share": mk.active_share(members),
        "new_members_by_month": mk.new_members_by_month(members),
        "aov_roi": mk.aov_roi(metrics),
    }
    for name, df in reports.items():
        publish(df, join_path(out, name))
    shares = spark.read.parquet(join_path(out, "active_share")).agg(F.sum("user_count")).first()[0]
    months = spark.read.parquet(join_path(out, "new_members_by_month")).agg(
        F.sum("new_members")).first()[0]
    if (shares or 0) != (months or 0):
        raise ValueError(f"active_share total {shares} differs from sign-ups {months}")
    return spark.read.parquet(join_path(out, "funnel_by_cohort"))
