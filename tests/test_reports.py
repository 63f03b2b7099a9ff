"""Reports on members, receipts, buyers, attempts and forecasts, against worked cases and brute force."""

import datetime as dt
import json
import random
from decimal import Decimal
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import activity, attempts, baskets, dashboard, forecast, ranking, referrals, rfm
from marketlens.plans import forecast as forecast_jobs
from marketlens.plans import grader
from marketlens.sources.tables import schema_of

MEMBER = "id long, is_active int, date_joined timestamp_ntz, referal_user long"


def rows_of(df, *keys):
    return sorted(tuple(row) for row in df.select(*keys or df.columns).collect())


def test_referrals_follow_chains_and_leave_out_circles(spark):
    invited_by = {100: None, 5: None, 101: 100, 102: 100, 103: 101,  # one origin, three below
                  200: 200, 201: 200,  # inviting oneself is no invitation
                  300: 301, 301: 302, 302: 300, 303: 300,  # a circle and a member behind it
                  400: 5, 401: 400, 402: 99_999, 500: None}
    invited_by |= {1000 + i: 999 + i if i else None for i in range(1001)}
    members = spark.createDataFrame([(i, i % 2, None, by) for i, by in invited_by.items()], MEMBER)
    money = [(101, Decimal(3), None), (103, Decimal(4), Decimal(1)), (100, Decimal(50), Decimal(50)), (303, Decimal(9), None)]
    metrics = spark.createDataFrame(money * 2, "user_id long, revenue decimal(18,2), spent decimal(18,2)")
    assert rows_of(referrals.referral_report(members, metrics)) == [
        (100, 2, 3, 2, 14, 2), (200, 1, 1, 1, 0, 0), (400, 1, 1, 1, 0, 0), (1000, 1, 1000, 1000, 0, 0)]


def test_products_bought_together(spark):
    lines = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 2), (3, 1), (4, 3)]
    row = baskets.products_bought_together(spark.createDataFrame(lines, "order_id long, product_id long")).collect()
    assert len(row) == 1 and tuple(row[0])[:5] == (1, 2, 2, 3, 2)
    assert tuple(row[0])[5:] == pytest.approx((0.5, 2 / 3, 1, 4 / 3))


def test_large_receipts_lose_no_pair(spark):
    receipts = {1: range(60), 2: range(50, 55), 3: [7], 4: range(0, 90, 3)}
    items = spark.createDataFrame([(order, item) for order, held in receipts.items() for item in held], "order_id long, product_id long")
    expected = sorted(pair for held in receipts.values() for pair in combinations(sorted(held), 2))
    assert rows_of(baskets.product_pairs(items, block_size=7)) == expected


def test_rolling_actives_equal_a_count_for_every_date(spark):
    draws, start = random.Random(3), dt.date(2024, 1, 28)
    visits = [(draws.randrange(12), start + dt.timedelta(draws.choice([0, 1, 2, 5, 20, 21, 40, 80]) + draws.randrange(3))) for _ in range(90)]
    found = activity.rolling_actives(spark.createDataFrame(visits, "user_id long, date date"), {"day": 1, "week": 7, "month": 30})
    first, last = min(day for _, day in visits), max(day for _, day in visits)
    active = lambda day, length: len({user for user, seen in visits if 0 <= (day - seen).days < length})
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    assert rows_of(found) == [(day, active(day, 1), active(day, 7), active(day, 30)) for day in days]


def test_stickiness_of_eligible_members(spark):
    members = spark.createDataFrame([(i, int(i != 97), None, None) for i in (5, 94, 95, 96, 97)], MEMBER)
    entries = spark.createDataFrame([(i, dt.datetime(2024, 1, day, 23)) for i, day in ((5, 1), (94, 2), (95, 2), (96, 3), (97, 4), (94, 2))],
                                    "user_id long, entry_at timestamp_ntz")
    assert rows_of(activity.active_members_rolling(members, entries)) == [
        (dt.date(2024, 1, 2), 2, 2, 2, Decimal("100.00")), (dt.date(2024, 1, 3), 1, 3, 3, Decimal("33.33"))]


def test_sliced_sales_tell_missing_values_from_all(spark):
    users = [(1, 25.0, "DOCTOR"), (2, 31.0, None), (3, None, "DOCTOR"), (4, 39.0, None)]
    sales = [(user, dt.datetime(2024, month, 3), float(amount), category) for user, month, amount, category in (
        (1, 1, 10, "FOOD"), (1, 1, 5, "FOOD"), (2, 1, 7, None), (3, 2, 1, "TOYS"), (4, 2, 2, "FOOD"), (2, 2, -3, "FOOD"))]
    found = dashboard.sliced_sales(
        spark.createDataFrame(users, "id long, age double, profession string"),
        spark.createDataFrame(sales, "user_id long, purchase_date timestamp_ntz, amount double, category string"))
    known = {user: (None if age is None else int(age // 10 * 10), profession) for user, age, profession in users}
    expected = {}
    for user, day, amount, category in sales:
        values = (day.date().replace(day=1), category, *known[user])
        for kept in product((0, 1), repeat=4):
            key = (*[value if keep else None for value, keep in zip(values, kept)], int("".join(map(str, kept)), 2))
            count, buyers, total = expected.get(key, (0, set(), 0))
            expected[key] = count + 1, buyers | {user}, total + amount
    got = {(*row[:4], row.sliced_by): (row.purchases, row.buyers, row.total_amount) for row in found.collect()}
    assert got == {key: (count, len(buyers), total) for key, (count, buyers, total) in expected.items()}


def test_quantiles_in_groups_match_numpy(spark):
    draws = random.Random(2)
    values = {group: [draws.randrange(9) / 2 for _ in range(size)] for group, size in (("a", 1), ("b", 2), ("c", 31), ("d", 100))}
    rows = [(group, i, value) for group, held in values.items() for i, value in enumerate(held)]
    found = ranking.quantiles_in_groups(spark.createDataFrame(rows, "g string, k long, v double"), "g", "v", "k", rfm.THIRDS, ["x", "y"])
    for group, low, high in found.collect():
        assert (low, high) == pytest.approx(tuple(np.quantile(values[group], [1 / 3, 2 / 3])))


def test_segment_trends_score_each_month_as_if_it_were_the_last(spark):
    draws = random.Random(4)
    purchases = spark.createDataFrame(
        [(draws.randrange(15), dt.datetime(2023, draws.choice([1, 2, 4]), draws.randint(1, 28), draws.randrange(24)), float(draws.randrange(50)))
         for _ in range(80)], "user_id long, purchase_date timestamp_ntz, amount double")
    trends = rfm.segment_trends(purchases).collect()
    assert {row.month_end.month for row in trends} == {1, 2, 4}
    for month_end in {row.month_end for row in trends}:
        scores = rfm.rfm_scores(rfm.rfm_metrics(purchases.where(F.to_date("purchase_date") <= F.lit(month_end))))
        assert sorted(tuple(row)[1:] for row in trends if row.month_end == month_end) == rows_of(rfm.rfm_segment_counts(scores))


# --- attempts: users, exercises and payloads are made up ---------------------------------

def typed_rows(spark, rows):
    """Attempts from (user, exercise, time, type, correct)."""
    rows = [(i, user, exercise, None if time is None else dt.datetime.fromisoformat(f"2024-01-01 {time}"), kind, correct)
            for i, (user, exercise, time, kind, correct) in enumerate(rows)]
    return spark.createDataFrame(rows, "id long, user_id string, lis_outcome_service_url string, created_at timestamp_ntz, "
                                       "attempt_type string, is_correct double")


def test_learner_progress_and_exercise_report(spark):
    typed = typed_rows(spark, [
        ("a", "x", "10:00", "run", None), ("a", "x", "10:05", "submit", 0.0), ("a", "x", "10:09", "submit", 1.0),
        ("a", "x", "10:20", "submit", 1.0), ("b", "x", "09:00", "submit", 1.0), ("b", "x", "09:00", "run", 1.0),
        ("c", "x", "09:00", "Submit", 1.0), ("c", "X", "09:00", "run", 1.0), ("c", None, "09:00", "submit", 1.0), ("c", "x", None, "submit", 1.0)])
    progress = attempts.learner_progress(typed)
    at = lambda text: dt.datetime.fromisoformat(f"2024-01-01 {text}")
    assert {tuple(row) for row in progress.collect()} == {
        ("a", "x", 4, at("10:09"), 2), ("b", "x", 2, at("09:00"), 0), ("c", "x", 1, None, 1), ("c", "X", 1, None, 1)}
    assert rows_of(attempts.exercise_report(progress)) == [
        ("X", 1, 1, 0, Decimal("0.00"), None), ("x", 3, 7, 2, Decimal("66.67"), 1.0)]


def test_study_sessions_end_at_a_long_break(spark):
    typed = typed_rows(spark, [("a", "x", "10:00", "run", 1.0), ("a", None, "10:30", "run", None), ("a", "x", "11:00:00.000001", "run", 0.0),
                               ("a", "y", "11:00:00.000001", "run", 1.0), ("b", "x", "10:10", "run", 1.0), (None, "x", "10:10", "run", 1.0)])
    assert [(row.user_id, row.attempts, row.exercises, row.successes) for row in
            attempts.study_sessions(typed).orderBy("user_id", "started_at").collect()] == [("a", 2, 1, 1), ("a", 2, 2, 1), ("b", 1, 1, 1)]


RESPONSES = [
    [{"user_id": "a", "created_at": "2024-02-01 10:00:00", "attempt_type": "line\none \"é\"", "is_correct": 1},
     {"created_at": "2024-02-01 10:00:00", "user_id": "b", "more": [1, {"x": 2}]}],
    [{"user_id": "b", "created_at": "2024-02-01 10:00:00"}, {"user_id": "c", "created_at": None}, {"user_id": "d", "created_at": "2024-03-01 00:00:00"},
     {"user_id": "e", "created_at": "2024-03-05 00:00:00", "passback_params": "{'created_at': '2024-02-02 00:00:00'}"}], []]


def test_landed_attempts_load_once(spark, tmp_path):
    for i, response in enumerate(RESPONSES):
        (tmp_path / f"{i}.json").write_text(json.dumps(response, indent=i, ensure_ascii=i > 0))
    store = grader.attempts_store(spark, f"{tmp_path}/store")
    for _ in range(2):
        loaded = grader.load_json(spark, str(tmp_path / "*.json"), "2024-02-01", "2024-03-01", store)
        assert {(row.user_id, row.attempt_type, row.is_correct) for row in loaded.collect()} == {
            ("a", 'line\none "é"', 1.0), ("b", None, None), ("e", None, None)}
        assert loaded.count() == 3


@pytest.mark.parametrize("text", ['[{"user_id": "a"}, {"user_id":', "<html>Too many requests</html>", '[{"user_id": "a"}] and more', "[] []"])
def test_broken_response_stops_the_load(spark, tmp_path, text):
    (tmp_path / "0.json").write_text(text)
    with pytest.raises(Exception):
        grader.load_json(spark, str(tmp_path / "0.json"), "2024-02-01", "2024-03-01", grader.attempts_store(spark, f"{tmp_path}/store"))


def test_daily_run_takes_the_time_in_the_payload(spark, tmp_path):
    raw = spark.createDataFrame([("a", "{'created_at': '2024-02-02 00:00:00'}", 1.0, "run", "2023-01-01 00:00:00"),
                                 ("b", "{'created_at': '2023-02-02 00:00:00'}", 1.0, "run", "2024-02-02 00:00:00"),
                                 ("c", None, 1.0, "run", "2024-02-02 00:00:00\n")], schema_of("grader_attempts"))
    days = grader.daily_run(spark, raw, "2024-02-01", "2024-03-01", str(tmp_path), "2025-01-01")
    assert rows_of(days) == [(dt.date(2024, 2, 2), 1, 1, 1)]


# --- forecasts ------------------------------------------------------------------------------

def document(doc_id, hour, temps, **more):
    points = [{"dt": 86_400, "main": {"temp": temp}, "wind": {"speed": 3}} for temp in temps]
    return {"doc_id": doc_id, "fetched_at": f"1970-01-01T{hour:02d}:00:00", "cod": "200", "cnt": len(points), "city": {"name": " Öst "}, "list": points} | more


def test_forecast_documents_load_and_are_compared(spark, tmp_path):
    documents = [document(2, 6, [12]), document(1, 3, [10.0]), document(3, 9, [None, 11]), document(3, 9, [None, 11]),
                 document(4, 9, [99], cod="429"), document(5, 1, [], list=[{"dt": 0}, {"main": {"temp": 1}, "unknown": 5}])]
    for i, content in enumerate(documents):
        (tmp_path / f"{i}.json").write_text(json.dumps(content, indent=i, ensure_ascii=False))
    points = forecast_jobs.load_json(spark, str(tmp_path / "*.json"), f"{tmp_path}/_out")
    key = lambda row: (row.doc_id, str(row.point_ts), str(row.temp))
    assert [(row.doc_id, row.city_name, row.temp, row.speed_wind_s) for row in sorted(points.collect(), key=key)] == [
        (1, " Öst ", 10.0, 3.0), (2, " Öst ", 12.0, 3.0), (3, " Öst ", 11.0, 3.0), (3, " Öst ", None, 3.0),
        (5, " Öst ", None, None), (5, " Öst ", 1.0, None)]
    docs = spark.read.schema(schema_of("forecast_responses")).json(str(tmp_path / "*.json"), multiLine=True)
    changes = forecast.point_revisions(docs).where("doc_id < 5").orderBy("revision").collect()
    assert [(row.revision, row.temp_change, row.wind_change) for row in changes] == [(1, None, None), (2, 2.0, 0.0), (3, None, 0.0), (4, None, 0.0)]
