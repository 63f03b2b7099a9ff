"""Quality rules whose doubtful failures are judged by the habits of the document's host.

Clear failures (too short, mostly repeated phrases) reject a document alone. Softer signs
(many symbols, many repeated lines, odd word lengths) also occur in good tables, code or
poems; they reject a document only where its host fails that rule often enough. A host with
few documents tells little, so its failure rate is shrunk towards that of all hosts with a
beta prior fitted to the hosts themselves.

NULL text counts as empty and fails. Documents without a host share one entry for NULL.
Repeated rows are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import join_groups, stored, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SOFT_RULES = ("many_symbols", "many_repeated_lines", "odd_word_length")
#: A soft failure counts where the host's shrunken failure rate reaches this.
HABIT_RATE = 0.02
#: All documents of a host are rejected when its shrunken rate of clear failures reaches this.
SPAM_HOST_RATE = 0.95


def with_text_statistics(rows: DataFrame) -> DataFrame:
    """Add word and line counts of column ``text``; all are 0 for NULL or empty text.

    ``n_repeat_words`` counts the words inside any three-word phrase that occurs at least
    twice in the text. Phrases are compared by a 64-bit hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumns({
        "_words": words(F.col("text")),
        "_lines": lines,
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
    })
    n_words = F.size("_words")
    phrases = F.slice(
        F.transform("_words", lambda word, i: F.xxhash64(
            word, F.get("_words", i + 1), F.get("_words", i + 2))),
        1, F.greatest(n_words - 2, F.lit(0)))
    rows = rows.withColumns({
        "n_words": n_words.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_phrases": phrases,
    }).drop("_words", "_lines")
    repeats = F.size(F.array_distinct("_phrases")) < F.size("_phrases")
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_phrases", lambda phrase, i: F.struct(phrase.alias("h"), i.alias("i"))))))
    found_twice = F.filter("_sorted", lambda x, i: (
        (x["h"] == F.get("_sorted", i + 1)["h"]) | (x["h"] == F.get("_sorted", i - 1)["h"])))
    rows = rows.withColumn("_starts", F.sort_array(F.transform(found_twice, lambda x: x["i"])))
    covered = F.transform("_starts", lambda at, i: F.least(
        F.lit(3), F.coalesce(F.get("_starts", i + 1) - at, F.lit(3))))
    n_repeat = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return (rows.withColumn("n_repeat_words", F.coalesce(n_repeat, F.lit(0).cast("long")))
            .drop("_phrases", "_sorted", "_starts"))


def with_rule_failures(rows: DataFrame) -> DataFrame:
    """Add ``base_failed`` and one boolean per soft rule to rows with text statistics."""
    return rows.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "many_symbols": 5 * F.col("n_symbols") > F.col("word_chars"),
        "many_repeated_lines": 10 * F.col("n_dup_lines") > F.col("n_words"),
        "odd_word_length": ~(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)))
        .between(2, 15),
    })


def host_rates(rows: DataFrame, host: str = "source") -> DataFrame:
    """Shrunken failure rate per host and rule, from rows with rule failures.

    The prior's mean and strength come from the mean and spread of the hosts' raw rates
    (method of moments), so hosts with few documents lean on the others.
    """
    rules = ("base_failed", *SOFT_RULES)
    counts = stored(rows.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(rule).cast("long")).alias(rule) for rule in rules]))
    moments = counts.agg(*[
        part for rule in rules for part in (
            F.avg(F.col(rule) / F.col("n")).alias(f"{rule}_mean"),
            F.var_pop(F.col(rule) / F.col("n")).alias(f"{rule}_var"))]).first()
    rates = []
    for rule in rules:
        mean, var = moments[f"{rule}_mean"] or 0.0, moments[f"{rule}_var"] or 0.0
        strength = min(max(mean * (1 - mean) / var - 1, 1.0), 1e6) if var > 0 else 1e6
        rates.append(((F.col(rule) + mean * strength) / (F.col("n") + strength))
                     .alias(f"{rule}_rate"))
    return counts.select("host", *rates)


def judge(rows: DataFrame, rates: DataFrame, host: str = "source") -> DataFrame:
    """Join the hosts' rates back to their documents and add the verdict ``kept``."""
    rows = join_groups(rows.withColumn("_host", F.col(host)), rates.withColumnRenamed("host", "_host"),
                       "_host", F.struct("n_words", "word_chars", "n_symbols"))
    habitual = F.lit(False)
    for rule in SOFT_RULES:
        habitual = habitual | (F.col(rule) & (F.col(f"{rule}_rate") >= HABIT_RATE))
    spam_host = F.col("base_failed_rate") >= SPAM_HOST_RATE
    return rows.withColumn("kept", ~F.col("base_failed") & ~habitual & ~spam_host)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics, rule failures, host rates and verdict per document (no text)."""
    rows = stored(with_rule_failures(with_text_statistics(
        docs.select("doc_id", "source", "text"))).drop("text"))
    return judge(rows, host_rates(rows))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    They are written once with their statistics, which would else be computed for the hosts
    and again for the verdicts.
    """
    rows = stored(with_rule_failures(with_text_statistics(
        docs.select(F.struct("*").alias("_row"), "source", "text"))).drop("text"))
    return judge(rows, host_rates(rows)).filter("kept").select("_row.*")
