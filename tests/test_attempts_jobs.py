"""Jobs over attempts that are made up for these tests."""

from pyspark.sql import functions as F

from marketlens.operators import attempts as at
from marketlens.plans import grader


def _attempts(spark, ids, kind="run"):
    return spark.createDataFrame([(i, f"u{i}", kind) for i in ids], "id long, user_id string, attempt_type string").select(
        "id", "user_id", *[F.lit(None).cast("string").alias(name) for name in at.PAYLOAD_FIELDS],
        F.lit(1.0).alias("is_correct"), "attempt_type", F.lit("2024-02-01 10:00:00").cast("timestamp_ntz").alias("created_at"))


def _kinds(store):
    return {r.id: r.attempt_type for r in store.read().collect()}


def test_upsert_of_new_keys_moves_no_stored_rows(spark, tmp_path):
    store = grader.attempts_store(spark, str(tmp_path))
    store.upsert(_attempts(spark, [1, 2]))
    assert "Join" not in store._kept(_attempts(spark, [3]))._jdf.queryExecution().toString()
    store.upsert(_attempts(spark, [3]))
    store.upsert(_attempts(spark, [2, 4], "test"))
    assert _kinds(store) == {1: "run", 2: "test", 3: "run", 4: "test"}


def test_daily_run_parses_payloads_once(spark, tmp_path, monkeypatch):
    seen, report = [], at.check_report
    monkeypatch.setattr(at, "check_report", lambda raw, flat, *rest: seen.append(flat) or report(raw, flat, *rest))
    raw = spark.createDataFrame([("u", "{'user_id': 'v'}", 1.0, "run", "2024-02-01 10:00:00")],
                                "user_id string, passback_params string, is_correct double, attempt_type string, created_at string")
    days = grader.daily_run(spark, raw, "2024-02-01", "2024-02-02", str(tmp_path), "2025-01-01 00:00:00").collect()
    assert [(r.total_attempts, r.unique_users) for r in days] == [(1, 1)]
    assert "from_json" not in seen[0]._jdf.queryExecution().toString()


def test_sessions_are_found_without_long_texts(spark):
    flat = _attempts(spark, [1, 1, 2]).drop("id").withColumn("created_at", F.lit("2024-02-01 10:00:00")).withColumn(
        "lis_outcome_service_url", F.when(F.col("user_id") == "u1", F.repeat(F.lit("x"), 5000)))
    facts = at.practice_facts(flat)
    assert dict(facts.dtypes)["lis_outcome_service_url"] == "binary"
    found = {r.user_id: (r.attempts, r.exercises, r.successes) for r in at.study_sessions(facts).collect()}
    assert found == {"u1": (1, 1, 1), "u2": (1, 0, 1)}


def test_upsert_of_all_stored_keys_moves_no_stored_rows(spark, tmp_path):
    store = grader.attempts_store(spark, str(tmp_path))
    store.upsert(_attempts(spark, [1, 2]))
    again = _attempts(spark, [1, 2, 3], "submit")
    assert "Join" not in store._kept(again)._jdf.queryExecution().toString()
    store.upsert(again)
    assert _kinds(store) == {1: "submit", 2: "submit", 3: "submit"}
