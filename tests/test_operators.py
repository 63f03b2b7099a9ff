"""Hand-worked cases for thresholds, ties and NULLs of the analysis operators."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlens.operators import (attempts, classify, cleaning, marketing, ml, neighbours, profiling,
                                  ranking, retail, rfm)
from marketlens.sources.store import DuplicateKeyError, SnapshotStore


def _classes(df, key, col):
    return [r[col] for r in df.orderBy(key).collect()]


def test_abc_presets(spark):
    items = spark.createDataFrame([("a", 80.0), ("b", 10.0), ("c", 6.0), ("d", 4.0)], "k string, v double")
    loose = classify.abc(items, "k", "v", 0.8, 0.9)
    strict = classify.abc(items, "k", "v", 0.8, 0.95, strict=True, bounded_items=True)
    assert _classes(loose, "k", "abc_class") == ["A", "B", "C", "C"]
    assert _classes(strict, "k", "abc_class") == ["B", "B", "C", "C"]


def test_xyz(spark):
    monthly = spark.createDataFrame(
        [("x", 1, 100.0), ("x", 2, 0.0), ("x", 3, 100.0), ("z", 1, 50.0), ("z", 2, 150.0), ("s", 1, 100.0)],
        "k string, month int, month_value double")
    got = {r.k: (r.cv, r.xyz_class) for r in classify.xyz(monthly, "k").collect()}
    assert got["x"] == (0.0, "X")
    assert abs(got["z"][0] - 0.7071) < 1e-3 and got["z"][1] == "Z"
    assert got["s"] == (None, "Z")


def test_global_rank_matches_window_with_ties(spark):
    pdf = pd.DataFrame({"k": range(1000), "v": [i % 7 for i in range(1000)]})
    df = spark.createDataFrame(pdf).repartition(5)
    got = ranking.global_rank(df, [F.col("v").desc(), F.col("k").asc()], value="v", partitions=6)
    got = got.toPandas().sort_values("rank")
    expect = pdf.sort_values(["v", "k"], ascending=[False, True]).reset_index(drop=True)
    assert list(got["k"]) == list(expect["k"])
    assert list(got["running"]) == list(expect["v"].cumsum())
    assert set(got["total_rows"]) == {1000}


def test_exact_quantiles_match_numpy(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = ranking.exact_quantiles(df, "x", [0.25, 0.5, 0.75]).first()
    assert list(got) == list(np.quantile(values, [0.25, 0.5, 0.75]))


def test_rfm_scores_ties_and_edges(spark):
    rows = [(i, 8 - i, 5, float(i)) for i in range(1, 8)]
    metrics = spark.createDataFrame(rows, "user_id long, recency_days long, frequency long, monetary double")
    scored = {r.user_id: r for r in rfm.rfm_scores(metrics).collect()}
    # recency 7..1 for users 1..7, so R read by recency 1..7 is 3,3,3,2,2,1,1
    assert [scored[u].r_score for u in (7, 6, 5, 4, 3, 2, 1)] == [3, 3, 3, 2, 2, 1, 1]
    five = spark.createDataFrame([(i, 1, 2, 1.0) for i in range(1, 6)],
                                 "user_id long, recency_days long, frequency long, monetary double")
    assert [r.f_score for r in rfm.rfm_scores(five).orderBy("user_id").collect()] == [1, 1, 2, 3, 3]


def test_recency_counts_whole_days(spark):
    p = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 23), 10.0), (2, dt.datetime(2024, 1, 2, 1), 5.0)],
                              "user_id long, purchase_date timestamp_ntz, amount double")
    got = {r.user_id: r.recency_days for r in rfm.rfm_metrics(p).collect()}
    assert got == {1: 0, 2: 0}


def test_average_check_and_promo(spark):
    lines = spark.createDataFrame([
        (1, dt.datetime(2022, 1, 13, 10), 1, 2.0, Decimal("10"), Decimal("10"), Decimal("5")),
        (1, dt.datetime(2022, 1, 13, 10), 2, 1.0, Decimal("5"), Decimal("5"), Decimal("1")),
        (2, dt.datetime(2022, 1, 13, 12), 1, 1.0, Decimal("15"), Decimal("15"), Decimal("5")),
    ], "order_id long, accepted_at timestamp_ntz, product_id long, quantity double, "
       "regular_price decimal(18,2), price decimal(18,2), cost_price decimal(18,2)")
    row = retail.average_check(lines, "2022-01-13").first()
    assert (row.receipts, row.average_check) == (2, Decimal("20.00"))
    empty = retail.average_check(lines, "2022-01-14").first()
    assert (empty.receipts, empty.average_check) == (0, None)
    promo = spark.createDataFrame([("Dairy", 3.0, Decimal("1"), Decimal("2")),
                                   ("Dairy", 1.0, Decimal("3"), Decimal("2")),
                                   ("Dairy", 1.0, None, Decimal("2"))],
                                  "level1 string, quantity double, price decimal(18,2), regular_price decimal(18,2)")
    assert retail.promo_share(promo, "Dairy").first().promo_share == Decimal("0.60")


def test_click_segments_and_quartiles(spark):
    metrics = spark.createDataFrame([(1, 290), (2, 291), (3, 535), (4, 536), (5, None)],
                                    "user_id long, clicks long")
    got = {r.user_id: (r.segment, r.click_quartile) for r in marketing.click_segments(metrics).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["low", "medium", "medium", "high", "high"]
    assert [got[i][1] for i in range(1, 6)] == [1, 1, 2, 3, 4]


def test_retention_keeps_never_active_row(spark):
    members = spark.createDataFrame([(100, 1, dt.datetime(2022, 1, 5)), (101, 1, dt.datetime(2022, 1, 9))],
                                    "id long, is_active int, date_joined timestamp_ntz")
    entries = spark.createDataFrame([(1, dt.datetime(2022, 2, 1), 100), (2, dt.datetime(2022, 2, 3), 100)],
                                    "id long, entry_at timestamp_ntz, user_id long")
    got = sorted(marketing.cohort_retention(members, entries).collect(),
                 key=lambda r: (r.activity_month is None, r.activity_month))
    assert [(r.activity_month, r.active_users, r.cohort_size, r.retention_pct) for r in got] == [
        (dt.date(2022, 2, 1), 1, 2, Decimal("50.00")), (None, 0, 2, Decimal("0.00"))]


def test_aov_roi_zero_and_empty(spark):
    zero = spark.createDataFrame([(Decimal("0"), 0, Decimal("0"))], "revenue decimal(18,2), purchases long, spent decimal(18,2)")
    assert tuple(marketing.aov_roi(zero).first()) == (Decimal("0.00"), Decimal("0.00"))
    assert tuple(marketing.aov_roi(zero.where("false")).first()) == (None, None)


def test_clean_users_imputes_age_with_in_range_median(spark):
    raw = spark.createDataFrame([(1, 20.0), (2, 30.0), (3, 100.0), (4, 101.0), (5, None)], "id long, age double")
    raw = raw.select("id", F.lit("x").alias("name"), "age", F.lit("c").alias("city"),
                     F.lit("doctor").alias("profession"), F.lit("2024-01-01").alias("join_date"))
    got = [r.age for r in cleaning.clean_users(raw, "2024-07-01").orderBy("id").collect()]
    assert got == [20.0, 30.0, 100.0, 30.0, 30.0]


def test_duplicates_and_orphans(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 2)], "a long, b long")
    assert profiling.duplicate_count(df).first()[0] == 1
    child = spark.createDataFrame([(1,), (1,), (1,), (9,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    row = profiling.orphan_summary(child, "k", parent, "k", "c.k").first()
    assert (row.child_keys, row.orphan_keys, row.orphan_pct) == (2, 1, Decimal("50.00"))


def test_month_spine(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 10),), (dt.datetime(2024, 3, 2),)], "d timestamp_ntz")
    got = [tuple(r) for r in profiling.month_spine_counts(df, "d", "n").orderBy("month_end").collect()]
    assert got == [(dt.date(2024, 1, 31), 1), (dt.date(2024, 2, 29), 0), (dt.date(2024, 3, 31), 1)]


def test_attempts_flatten_keeps_bad_payloads(spark):
    # Made-up grader rows for the test.
    raw = spark.createDataFrame([
        ("u1", None, None, "run", "2024-03-01 10:00:00"),
        ("u1", "{bad", 1.0, "submit", "2024-03-01 10:00:00"),
        ("u2", "5", None, "test", "2024-03-01 11:00:00"),
        ("u3", "{'lis_result_sourcedid': 's', 'attempt_type': 'submit'}", None, "run", "2024-03-02 09:00:00"),
    ], "user_id string, passback_params string, is_correct double, attempt_type string, created_at string")
    flat = attempts.flatten_attempts(raw).collect()
    assert len(flat) == 4
    assert flat[3].attempt_type == "submit" and flat[3].lis_result_sourcedid == "s"
    daily = {r.date: r for r in attempts.daily_metrics(attempts.typed_attempts(attempts.flatten_attempts(raw))).collect()}
    assert daily[dt.date(2024, 3, 1)].successful_attempts == 1
    assert daily[dt.date(2024, 3, 2)].successful_attempts == 0


def test_snapshot_store_upsert_is_idempotent(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"), spark.createDataFrame([], "id long, v string").schema, "id")
    store.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"))
    batch = spark.createDataFrame([(2, None), (3, "c")], "id long, v string")
    store.upsert(batch)
    first = sorted(tuple(r) for r in store.read().collect())
    store.upsert(batch)
    assert first == [(1, "a"), (2, None), (3, "c")]
    assert sorted(tuple(r) for r in store.read().collect()) == first
    try:
        store.upsert(spark.createDataFrame([(4, "x"), (4, "y")], "id long, v string"))
        raise AssertionError("duplicate keys must be rejected")
    except DuplicateKeyError:
        pass


def test_attempt_facts_tell_attempts_apart_like_typed_attempts(spark):
    # Made-up attempts: a repeat, a NULL that moves between columns, and a changed text.
    rows = [("u", "k", "s", None, 1.0, "run", "2024-02-01 10:00:00.000000")] * 2 + [
        ("u", "k", None, "s", 1.0, "run", "2024-02-01 10:00:00.000000"),
        ("u", "k", "t", None, 1.0, "run", "2024-02-01 10:00:00.000000"),
        (None, None, None, None, None, None, None)]
    flat = spark.createDataFrame(rows, ", ".join(
        f"{c} {'double' if c == 'is_correct' else 'string'}" for c in attempts.CONTENT))
    facts = attempts.attempt_facts(flat)
    assert facts.count() == attempts.typed_attempts(flat).count() == 4
    assert [(r.total_attempts, r.unique_users) for r in attempts.daily_metrics(facts).collect()] == [(3, 1)]


def test_knn_vote_ties_go_to_smaller_label(spark):
    neighbours = spark.createDataFrame([(1, 0, 1, 1, 10, 0, 0.1), (1, 0, 1, 2, 11, 1, 0.2)], ml.NEIGHBOUR_SCHEMA)
    got = {r.k: r.predicted for r in ml.vote(neighbours).collect()}
    assert got == {1: 0, 2: 0}


def test_knn_votes_count_any_number_of_neighbours(spark):
    labels = [int(j % 3 == 0 or j > 50) for j in range(1, 101)]
    rows = [(7, 2, 1, j, j, label, float(j)) for j, label in enumerate(labels, start=1)]
    got = {r.k: r.predicted for r in ml.vote(spark.createDataFrame(rows[::-1], ml.NEIGHBOUR_SCHEMA)).collect()}
    assert got == {k: int(2 * sum(labels[:k]) > k) for k in range(1, 101)}


def test_knn_cells_split_points_that_mostly_share_a_value():
    points = np.random.default_rng(3).random((4000, 2))
    points[:, 0] = np.where(points[:, 0] < 0.7, 0, 50 * points[:, 0])
    cells = np.bincount(neighbours.cell_of(points, *neighbours.cut_space(points, 5)))
    assert cells.max() < 400


def test_knn_compares_queries_with_the_rows_around_them_only():
    points, folds = np.random.default_rng(4).random((20000, 3)), np.zeros(20000, np.int64)
    groups = list(neighbours._close_rows(points, folds, np.full(20000, np.inf), points, folds, 5, False))
    assert sorted(np.concatenate([group for group, *_ in groups])) == list(range(20000))
    assert sum(near.size for _, _, near, _ in groups) < 20000 * 1000


def test_knn_search_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = rng.normal(size=(300, 4)).round(1)  # rounding creates exact distance ties
    labels = (pts[:, 0] > 0).astype(int)
    pdf = pd.DataFrame({"sample_id": range(300), "is_active": labels,
                        **{f"z{i}": pts[:, i] for i in range(4)}})
    df = spark.createDataFrame(pdf)
    train, test = df.where("sample_id >= 60"), df.where("sample_id < 60")
    zc = [f"z{i}" for i in range(4)]
    folded = df.withColumn("fold", (F.col("sample_id") % 3).cast("int"))
    for own_fold_out in (False, True):
        queries, known = (folded, folded) if own_fold_out else (test, train)
        got = ml.nearest_neighbours(queries, known, zc, "is_active", 5, exclude_fold=own_fold_out)
        found = {(r.qid, r.j): r.nid for r in got.collect()}
        for q in range(300 if own_fold_out else 60):
            ids = np.array([i for i in range(300) if (i % 3 != q % 3 if own_fold_out else i >= 60)])
            d = np.sqrt(((pts[ids] - pts[q]) ** 2).sum(axis=1))
            order = np.lexsort((ids, d))[:5]
            assert [found[(q, j + 1)] for j in range(5)] == list(ids[order])


def test_knn_from_a_bounded_sample_answers_every_query(spark):
    far = np.random.default_rng(3).standard_cauchy(size=(3000, 2))  # a few rows lie far from all others
    df = spark.createDataFrame(pd.DataFrame({"sample_id": range(3000), "is_active": 1, "z0": far[:, 0], "z1": far[:, 1]}))
    known = ml.training_rows(df, max_rows=500)
    assert 400 < known.count() < 600
    got = ml.nearest_neighbours(df, df, ["z0", "z1"], "is_active", 7, max_training_rows=500)
    assert got.groupBy("qid").count().where("count = 7").count() == 3000


def test_knn_search_over_many_cells_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(size=(6000, 3)).round(2), rng.standard_cauchy(size=(900, 3)), np.zeros((100, 3))])
    # Folds follow the first feature, so most rows have no neighbour of another fold close by.
    folds = np.argsort(np.argsort(pts[:, 0], kind="stable")) // 1800
    df = spark.createDataFrame(pd.DataFrame({
        "sample_id": range(7000), "is_active": (pts[:, 1] > 0).astype(int), "fold": folds,
        **{f"z{i}": pts[:, i] for i in range(3)}}))
    for own_fold_out in (False, True):
        got = ml.nearest_neighbours(df, df, ["z0", "z1", "z2"], "is_active", 6, exclude_fold=own_fold_out).toPandas()
        found = got.sort_values(["qid", "j"])["nid"].to_numpy().reshape(7000, 6)
        for q in range(0, 7000, 7):
            d = np.sqrt((pts[:, 0] - pts[q, 0]) ** 2 + (pts[:, 1] - pts[q, 1]) ** 2 + (pts[:, 2] - pts[q, 2]) ** 2)
            if own_fold_out:
                d[folds == folds[q]] = np.inf
            assert list(found[q]) == list(np.argsort(d, kind="stable")[:6])


def test_knn_learns_from_every_labelled_row(spark):
    known = spark.range(300_000).select(F.col("id").alias("sample_id"), F.lit(1).alias("is_active"), F.col("id").cast("double").alias("z0"))
    queries = known.where("sample_id % 30000 = 7")
    for exact in (True, False):
        got = ml.nearest_neighbours(queries, known, ["z0"], "is_active", 1, exact=exact).collect()
        assert len(got) == 10 and all(r.nid == r.qid for r in got)
