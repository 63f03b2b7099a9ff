"""Cohorts of buyers and members, entry pages and the daily weather outlook, against worked cases."""

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.operators import cohorts, forecast
from marketlens.sources.tables import schema_of

PURCHASE = "user_id long, category string, purchase_date timestamp_ntz, amount decimal(18,2)"


def day(month, date=1, year=2024, hour=12):
    return dt.datetime(year, month, date, hour)


def test_buyer_value_adds_up_over_empty_months(spark):
    bought = [(1, "a", day(5, 3), 10), (1, "a", day(7), 10), (2, "b", day(5, 30), 20), (3, "a", day(7, 9), -4)]
    found = cohorts.buyer_value(spark.createDataFrame([(*row[:3], Decimal(row[3])) for row in bought], PURCHASE))
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(2024, 5, 1), 0, 2, 30, 30, 15), (dt.date(2024, 5, 1), 1, 2, 0, 30, 15),
        (dt.date(2024, 5, 1), 2, 2, 10, 40, 20), (dt.date(2024, 7, 1), 0, 1, -4, -4, -4)]


def test_stability_counts_empty_months_and_keeps_years_apart(spark):
    bought = [(1, "gaps", day(1, year=2023), 100), (1, "gaps", day(1), 100), (1, "even", day(1), 50),
              *[(2, "even", day(month, year=2023), 50) for month in range(1, 13)], (1, None, day(3, year=2023), 0)]
    found = cohorts.calendar_stability(spark.createDataFrame([(*row[:3], Decimal(row[3])) for row in bought], PURCHASE))
    rows = {row.category: tuple(row)[1:] for row in found.collect()}
    assert rows["even"] == (13, 0, "X") and rows[None] == (13, None, "Z")
    assert rows["gaps"] == (13, pytest.approx(2.44097, abs=1e-5), "Z")


def test_entry_pages(spark):
    members = spark.createDataFrame([(i, int(i != 99)) for i in (5, 94, 95, 96, 97, 98, 99)], "id long, is_active int")
    visits = [(1, 94, 7, day(1, 1, hour=9)), (2, 94, 8, day(1, 1, hour=20)),  # a second visit on the first day
              (4, 95, 8, day(1, 2)), (3, 95, 7, day(1, 2)), (5, 95, 8, day(2, 1)),  # back on the last day that counts
              (6, 96, 7, day(1, 1)), (7, 96, 7, day(2, 1)),  # back a day too late
              (8, 97, 9, day(3, 1)), (9, 5, 7, day(1, 1)), (10, 99, 7, day(1, 1))]
    entries = spark.createDataFrame(visits * 2, "id long, user_id long, page_id long, entry_at timestamp_ntz")
    metrics = spark.createDataFrame([(94, Decimal(10)), (95, Decimal("0.01")), (95, Decimal(10)), (98, Decimal(5))],
                                    "user_id long, revenue decimal(18,2)")
    assert sorted(map(tuple, cohorts.entry_pages(members, entries, metrics).collect())) == [
        (7, 3, 1, Decimal("33.33"), Decimal("20.01"), Decimal("6.67")), (9, 1, 0, 0, 0, 0)]


def test_outlook_takes_the_newest_forecast_and_local_days(spark):
    def doc(doc_id, fetched, points, timezone=3600, cod="200"):
        return (doc_id, fetched, cod, len(points), ("Here", 1.0, 2.0, timezone), [
            (at, (temp, temp, 50), (wind, 10) if wind is not None else None, "") for at, temp, wind in points])

    late = 86_400 - 1800  # half past eleven at night in UTC, the next day an hour further east
    docs = [doc(1, day(1), [(0, 10.0, 3.0), (late, 1.0, 2.0)]), doc(2, day(2), [(0, 7.0, None), (3600, float("nan"), 4.0)]),
            doc(3, day(3), [(0, 99.0, 9.0)], cod="429"), doc(4, day(1), [(late, 5.0, 6.0), (late, None, 8.0)])]
    columns = {field.name: field for field in schema_of("forecast_responses")}
    names = ["doc_id", "fetched_at", "cod", "cnt", "city", "list"]
    table = spark.createDataFrame([dict(zip(names, row)) for row in docs + docs[:1]],
                                  type(schema_of("forecast_responses"))([columns[name] for name in names]))
    assert sorted(map(tuple, forecast.daily_outlook(table).collect())) == [
        ("Here", dt.date(1970, 1, 1), 2, 7.0, 7.0, 4.0), ("Here", dt.date(1970, 1, 2), 1, None, None, 8.0)]
