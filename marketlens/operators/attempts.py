"""Auto-grader attempts: flatten the embedded payload, type, check and aggregate by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_timestamp_micros
from marketlens.functions.numbers import percent
from marketlens.functions.payload import payload_has, payload_map, payload_value
from marketlens.session import materialize

PAYLOAD_FIELDS = ("oauth_consumer_key", "lis_result_sourcedid", "lis_outcome_service_url")
# Top-level fields a payload key of the same name overrides ("nested wins").
OVERRIDABLE = ("user_id", "is_correct", "attempt_type", "created_at")
CONTENT = ("user_id", "oauth_consumer_key", "lis_result_sourcedid", "lis_outcome_service_url",
           "is_correct", "attempt_type", "created_at")
LAYOUT = ("id",) + CONTENT
LEGAL_ATTEMPT_TYPES = ("submit", "run", "test")


def _flag_to_double(text: Column) -> Column:
    """A payload value as a number; the literals true/false count as 1 and 0."""
    lowered = F.lower(text)
    return (F.when(lowered == "true", F.lit(1.0)).when(lowered == "false", F.lit(0.0))
            .otherwise(text.try_cast("double")))


def flatten_attempts(raw: DataFrame) -> DataFrame:
    """Lift the payload's keys to columns; every raw row is kept.

    A missing, empty, malformed or non-dictionary payload counts as empty.
    """
    payload = payload_map(F.col("passback_params"))
    with_payload = raw.withColumn("_p", payload)
    p = F.col("_p")

    def nested_or(name: str, top: Column, convert=lambda c: c) -> Column:
        return F.when(payload_has(p, name), convert(payload_value(p, name))).otherwise(top)

    return with_payload.select(
        nested_or("user_id", F.col("user_id")).alias("user_id"),
        *[payload_value(p, f).alias(f) for f in PAYLOAD_FIELDS],
        nested_or("is_correct", F.col("is_correct"), _flag_to_double).cast("double").alias("is_correct"),
        nested_or("attempt_type", F.col("attempt_type")).alias("attempt_type"),
        nested_or("created_at", F.col("created_at")).alias("created_at"),
    )


def in_range(created_at: Column, start: str, end: str) -> Column:
    """Whether a time lies in [start 00:00, end 00:00); NULL never does."""
    return (created_at >= F.lit(start).cast("timestamp_ntz")) & (created_at < F.lit(end).cast("timestamp_ntz"))


def content_id(cols: tuple[str, ...] = CONTENT) -> Column:
    """64-bit id from the content alone: equal content, equal id, in any run.

    Each value is hashed with its NULL flag, so (x, NULL) and (NULL, x) differ. Collisions
    are possible in principle; the check report counts them as ``duplicate_ids``.
    """
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(F.lit("attempt-v1"), *parts)


def typed_attempts(flat: DataFrame) -> DataFrame:
    """Eight-column layout: parsed created_at, exact repeats collapsed, content id."""
    typed = flat.withColumn("created_at", parse_timestamp_micros(F.col("created_at")))
    distinct = typed.dropDuplicates(list(CONTENT))
    return distinct.select(content_id().alias("id"), *CONTENT)


def attempt_facts(flat: DataFrame, facts: tuple[str, ...] = ("user_id", "is_correct", "created_at")) -> DataFrame:
    """Some columns of every distinct attempt, for counting.

    The long texts that tell attempts apart are shuffled as a 256-bit digest only.
    """
    texts = F.to_json(F.struct(*[c for c in CONTENT if c not in facts]))
    typed = flat.withColumn("created_at", parse_timestamp_micros(F.col("created_at")))
    return typed.select(*facts, F.unhex(F.sha2(texts, 256)).alias("_texts")).distinct().drop("_texts")


def daily_metrics(typed: DataFrame) -> DataFrame:
    """Attempts, successes (is_correct = 1) and distinct learners per calendar day."""
    dated = typed.where(F.col("created_at").isNotNull())
    return dated.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_if(F.col("is_correct") == 1).cast("long").alias("successful_attempts"),
        F.count_distinct("user_id").alias("unique_users"))


def daily_users_approx(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct learners per day (relative error ~rsd)."""
    dated = typed.where(F.col("created_at").isNotNull())
    return dated.groupBy(F.to_date("created_at").alias("date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def _illegal_type() -> Column:
    return ~F.coalesce(F.col("attempt_type").isin(list(LEGAL_ATTEMPT_TYPES)), F.lit(False))


def _illegal_correct() -> Column:
    return F.col("is_correct").isNotNull() & ~F.col("is_correct").isin(0.0, 1.0)


def domain_violations(flat: DataFrame) -> DataFrame:
    """Each illegal attempt_type or is_correct value with how many rows carry it."""
    types = flat.where(_illegal_type()).groupBy("attempt_type").agg(F.count(F.lit(1)).alias("rows"))
    correct = flat.where(_illegal_correct()).groupBy("is_correct").agg(
        F.count(F.lit(1)).alias("rows"))
    return types.select(F.lit("attempt_type").alias("column_name"),
                        F.col("attempt_type").alias("text_value"),
                        F.lit(None).cast("double").alias("number_value"), "rows").unionByName(
        correct.select(F.lit("is_correct").alias("column_name"),
                       F.lit(None).cast("string").alias("text_value"),
                       F.col("is_correct").alias("number_value"), "rows"))


def check_report(raw: DataFrame, flat: DataFrame, typed: DataFrame, as_of: str) -> DataFrame:
    """Warn-only checks: shape, repeats, id uniqueness, illegal values, future times."""
    later = F.col("created_at") > F.lit(str(as_of)).cast("timestamp_ntz")
    raw_rows = raw.agg(F.count(F.lit(1)).alias("v")).select(F.lit("rows").alias("check"), "v")
    columns = raw.sparkSession.range(1).select(F.lit("columns").alias("check"),
                                               F.lit(len(LAYOUT)).cast("long").alias("v"))
    dup_rows = flat.groupBy(*CONTENT).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v")).select(
        F.lit("duplicate_rows").alias("check"), "v")
    dup_ids = typed.groupBy("id").count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v")).select(
        F.lit("duplicate_ids").alias("check"), "v")
    # NULL is illegal and counts as one more distinct value.
    bad_type = flat.where(_illegal_type()).agg(
        (F.count_distinct("attempt_type")
         + F.coalesce(F.max(F.col("attempt_type").isNull().cast("int")), F.lit(0))).alias("v")
    ).select(F.lit("bad_attempt_type").alias("check"), "v")
    bad_correct = flat.where(_illegal_correct()).agg(
        F.count_distinct("is_correct").alias("v")).select(F.lit("bad_is_correct").alias("check"), "v")
    future = typed.agg(F.count_if(later).alias("v")).select(
        F.lit("future_created_at").alias("check"), "v")
    parts = [raw_rows, columns, dup_rows, dup_ids, bad_type, bad_correct, future]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.col("v").cast("long").alias("value"),
                      (F.col("check").isin("rows", "columns") | (F.col("v") == 0)).alias("ok"))


def learner_progress(typed: DataFrame) -> DataFrame:
    """Per learner and exercise: attempts, the first successful submit and the attempts before it.

    Attempts at the same moment as the first success are not before it.
    """
    success = (F.col("attempt_type") == "submit") & (F.col("is_correct") == 1)
    known = typed.where("user_id IS NOT NULL AND lis_outcome_service_url IS NOT NULL AND created_at IS NOT NULL")
    # One row per moment: copies and bursts are summed before the shuffle, long texts stay behind.
    moments = materialize(known.groupBy("user_id", F.col("lis_outcome_service_url").alias("exercise"), "created_at").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.coalesce(success, F.lit(False))).alias("success")))
    firsts = moments.where("success").groupBy("user_id", "exercise").agg(F.min("created_at").alias("first_success_at"))
    before = F.col("first_success_at").isNull() | (F.col("created_at") < F.col("first_success_at"))
    return moments.join(firsts, ["user_id", "exercise"], "left").groupBy("user_id", "exercise").agg(
        F.sum("attempts").alias("attempts"), F.max("first_success_at").alias("first_success_at"),
        F.sum(F.when(before, F.col("attempts")).otherwise(0)).alias("attempts_before"))


def exercise_report(progress: DataFrame) -> DataFrame:
    """Per exercise: learners, attempts, how many solved it, and the median of attempts before that."""
    solved = F.col("first_success_at").isNotNull()
    sums = progress.groupBy("exercise").agg(
        F.count(F.lit(1)).alias("learners"), F.sum("attempts").alias("attempts"), F.count_if(solved).alias("solved"),
        # Attempts of one learner at one exercise are a small number with few different values.
        F.percentile(F.when(solved, F.col("attempts_before")), F.lit(0.5)).alias("median_before"))
    return sums.select("exercise", "learners", "attempts", "solved",
                       percent(F.col("solved"), F.col("learners")).alias("solved_pct"), "median_before")


def practice_facts(flat: DataFrame) -> DataFrame:
    """What ``study_sessions`` needs of every distinct attempt; exercises are told apart by a digest of their address."""
    exercise = F.unhex(F.sha2("lis_outcome_service_url", 256))
    known = flat.where("user_id IS NOT NULL AND created_at IS NOT NULL").withColumn("lis_outcome_service_url", exercise)
    return attempt_facts(known, ("user_id", "is_correct", "created_at", "lis_outcome_service_url"))


def study_sessions(typed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Attempts of a learner grouped into sessions: each comes at most the gap after the one before."""
    known = typed.where("user_id IS NOT NULL AND created_at IS NOT NULL").select(
        "user_id", "created_at", F.col("lis_outcome_service_url").alias("exercise"), "is_correct")
    in_order = Window.partitionBy("user_id").orderBy("created_at")
    gap = F.timestamp_diff("MICROSECOND", F.lag("created_at").over(in_order), F.col("created_at"))
    starts = known.withColumn("starts", F.coalesce(gap > gap_minutes * 60_000_000, F.lit(True)).cast("int"))
    # All attempts of one moment are in the session that the first of them belongs to.
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"),
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("exercise").alias("exercises"),
        F.count_if(F.col("is_correct") == 1).alias("successes")).drop("session")
