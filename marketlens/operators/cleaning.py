"""Cleaning of the raw marketplace workbook tables; every input row is kept.

Each cleaner runs one statistics aggregate (the medians used for imputation) and then a
single projection; no row is dropped and no row leaves its partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import DATE_FORMATS, parse_date_multi
from marketlens.functions.numbers import clean_amount, nan_to_null
from marketlens.functions.stats import collect_stats, exact_median, micros_to_ntz, ntz_to_micros
from marketlens.functions.text import PROFESSIONS, clean_text, fix_one_letter_typos, normalize_label

EPOCH_DAY = "1970-01-01 00:00:00"


def _ts(value: dt.datetime | str) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def valid_date(parsed: Column, as_of: dt.datetime | str) -> Column:
    """A parsed date is usable when present, not the epoch placeholder and not after as_of."""
    return (parsed.isNotNull() & (parsed != _ts(EPOCH_DAY)) & (parsed <= _ts(as_of)))


def _median_micros(parsed: Column, as_of) -> Column:
    return exact_median(F.when(valid_date(parsed, as_of), ntz_to_micros(parsed)))


def _impute_date(parsed: Column, as_of, median_micros: float | None) -> Column:
    fill = micros_to_ntz(F.lit(None if median_micros is None else int(median_micros // 1)))
    return F.when(valid_date(parsed, as_of), parsed).otherwise(fill)


def clean_users(users_raw: DataFrame, as_of: dt.datetime | str,
                professions: tuple[str, ...] = PROFESSIONS,
                formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Trim names, impute ages and join dates, normalise city and profession.

    Ages outside [0, 100] or NULL take the median of the in-range ages; unusable join
    dates (unparsable, NULL, the epoch, after ``as_of``) take the median usable date.
    """
    age = nan_to_null(F.col("age").cast("double"))
    joined = parse_date_multi(F.col("join_date"), formats)
    stats = collect_stats(users_raw,
                          exact_median(F.when(age.between(0, 100), age)).alias("age"),
                          _median_micros(joined, as_of).alias("join"))
    return users_raw.select(
        "id",
        clean_text(F.col("name"), "Unknown").alias("name"),
        F.when(age.between(0, 100), age).otherwise(F.lit(stats["age"]).cast("double")).alias("age"),
        normalize_label(F.col("city")).alias("city"),
        F.coalesce(fix_one_letter_typos(F.upper("profession"), professions),
                   F.lit("UNKNOWN PROFESSION")).alias("profession"),
        _impute_date(joined, as_of, stats["join"]).alias("join_date"),
    )


def clean_purchases(purchases_raw: DataFrame, as_of: dt.datetime | str,
                    formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Parse and impute dates and amounts, normalise category; keeps repeats.

    NULL or unparsable amounts take the median of all parsed amounts (negatives too).
    """
    amount = clean_amount(F.col("amount"))
    bought = parse_date_multi(F.col("purchase_date"), formats)
    stats = collect_stats(purchases_raw, exact_median(amount).alias("amount"),
                          _median_micros(bought, as_of).alias("bought"))
    return purchases_raw.select(
        "id", "user_id",
        _impute_date(bought, as_of, stats["bought"]).alias("purchase_date"),
        F.coalesce(amount, F.lit(stats["amount"]).cast("double")).alias("amount"),
        normalize_label(F.col("category"), "UNKNOWN CATEGORY").alias("category"),
    )


def _known_user_ids(users_raw: DataFrame) -> DataFrame:
    return users_raw.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull())


def stored_purchases(users_raw: DataFrame, purchases_raw: DataFrame,
                     as_of: dt.datetime | str) -> DataFrame:
    """Purchases as the keyed store holds them after a load.

    Cleaned, one row per purchase id (rows sharing an id are copies), and only purchases
    whose user is a known user id; the others violate the parent key and are quarantined.
    """
    cleaned = clean_purchases(purchases_raw, as_of)
    known = cleaned.join(_known_user_ids(users_raw), "user_id", "left_semi")
    return known.dropDuplicates(["id"]).select(
        "id", "user_id", "purchase_date", "amount", "category")
