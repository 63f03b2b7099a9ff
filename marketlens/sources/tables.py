"""Explicit schemas for the raw tables and a reader that applies them.

Dirty columns (dates and amounts typed by hand into a workbook, payload text) are read
as strings and parsed later by ``marketlens.functions``; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.session import join_path

SCHEMAS: dict[str, str] = {
    "grader_attempts": "user_id STRING, passback_params STRING, is_correct DOUBLE, "
                       "attempt_type STRING, created_at STRING",
    "forecast_responses": "doc_id BIGINT, fetched_at TIMESTAMP_NTZ, cod STRING, cnt INT, "
                          "city STRUCT<name: STRING, lat: DOUBLE, lon: DOUBLE, timezone: BIGINT>, "
                          "list ARRAY<STRUCT<dt: BIGINT, "
                          "main: STRUCT<temp: DOUBLE, feels_like: DOUBLE, humidity: INT>, "
                          "wind: STRUCT<speed: DOUBLE, deg: INT>, dt_txt: STRING>>",
    "shop_users_raw": "id BIGINT, name STRING, age DOUBLE, city STRING, profession STRING, "
                      "join_date STRING",
    "shop_purchases_raw": "id BIGINT, user_id BIGINT, purchase_date STRING, amount STRING, "
                          "category STRING",
    "products": "product_id BIGINT, level1 STRING, level2 STRING, name STRING",
    "receipt_lines": "order_id BIGINT, accepted_at TIMESTAMP_NTZ, product_id BIGINT, "
                     "quantity DOUBLE, regular_price DECIMAL(18,2), price DECIMAL(18,2), "
                     "cost_price DECIMAL(18,2)",
    "members": "id BIGINT, username STRING, first_name STRING, last_name STRING, is_active INT, "
               "date_joined TIMESTAMP_NTZ, email STRING, referal_user BIGINT, company_id BIGINT, "
               "tier INT, score INT",
    "member_entries": "id BIGINT, entry_at TIMESTAMP_NTZ, page_id BIGINT, user_id BIGINT",
    "campaign_metrics": "id BIGINT, user_id BIGINT, impressions BIGINT, clicks BIGINT, "
                        "leads BIGINT, valid_leads BIGINT, purchases BIGINT, "
                        "spent DECIMAL(18,2), revenue DECIMAL(18,2), time_on_site_sec INT, "
                        "pages_per_session DECIMAL(9,2), bounce_rate_percent DECIMAL(5,2)",
    "ml_samples": "sample_id BIGINT, age INT, income INT, purchases_cnt INT, "
                  "time_on_site DOUBLE, purchase_amount DOUBLE",
}

# Stored (cleaned) layouts of the marketplace store and the attempts store.
STORE_SCHEMAS: dict[str, str] = {
    "users": "id BIGINT, name STRING, age DOUBLE, city STRING, profession STRING, "
             "join_date TIMESTAMP_NTZ",
    "purchases": "id BIGINT, user_id BIGINT, purchase_date TIMESTAMP_NTZ, amount DOUBLE, "
                 "category STRING",
    "attempts": "id BIGINT, user_id STRING, oauth_consumer_key STRING, "
                "lis_result_sourcedid STRING, lis_outcome_service_url STRING, "
                "is_correct DOUBLE, attempt_type STRING, created_at TIMESTAMP_NTZ",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a raw or stored table."""
    ddl = SCHEMAS.get(name) or STORE_SCHEMAS[name]
    return StructType.fromDDL(ddl)


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root/name.parquet`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))
