"""Personal data in texts, found by labelers that vote and learn how far to trust each other.

Strict formats (mail and IP addresses, card and phone numbers) always count. Looser candidates
(phone numbers without a country code, mail addresses spelled out with "at" and "dot") are
ambiguous. Three labelers vote on every candidate: its format, a gazetteer of known prefixes
and endings, and the words before it. No truth is given: expectation-maximisation estimates
how reliable each labeler is from how they agree, and the resulting soft labels train the
classifier that decides on the loose candidates.

NULL text counts as empty. Every row gets one result row, so repeated rows give repeated results.
Offsets are in characters, the end exclusive.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored

#: Formats by kind, in the order in which spans are listed.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![\w.@-])[A-Za-z0-9._-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,64}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,64}){1,4}",
    "phone": r"(?<![\w+().-])(?<![\w+().-] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-]|[ .][0-9])",
}
#: Known endings of mail addresses, first digits of card and phone numbers, and addresses
#: that belong to no one.
KNOWN = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|at|ch|pl|us|ca)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]\.|2[34][0-9]\.|25[0-5]\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[4-7]|6011|65)",
    "phone": r"^\(?\+?[1-9]",
}
HINTS = {
    "email": r"(?i)(mail|contact|write|reach)",
    "ip": r"(?i)(\bip\b|address|login|visitor|client|from)",
    "card": r"(?i)(card|visa|credit|debit|pay|account)",
    "phone": r"(?i)(phone|call|tel\b|mobile|fax|contact|dial|reach)",
}
COUNTER_HINTS = r"(?i)(version|isbn|invoice|order|serial|section|page|example|ticket|\bid\b)"
CONTEXT_CHARS = 40
LABELERS = ("by_format", "by_gazetteer", "by_context")
ACCEPT = 0.9
EM_STEPS = 25


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate span, and one without a span for texts that have none.

    Texts are cut at the matches, so that a start is the length of all pieces before it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = []
    for loose, patterns in ((False, STRICT), (True, LOOSE)):
        for kind, pattern in patterns.items():
            matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
            pieces = F.zip_with(matches, F.split(text, pattern, -1), lambda match, gap: F.struct(
                F.lit(kind).alias("kind"), F.lit(loose).alias("loose"), match.alias("match"),
                F.length(gap).cast("long").alias("gap"),
                F.right(gap, F.lit(CONTEXT_CHARS)).alias("context")))
            pieces = F.filter(pieces, lambda piece: piece["match"].isNotNull())
            found.append(F.when(text.rlike(pattern), pieces).otherwise(F.array()))
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_no"))
    rows = rows.select("doc_id", "row_no", F.posexplode_outer(F.concat(*found)).alias("place", "span"))
    return rows.select("doc_id", "row_no", "place", "span.*")


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, each second one from the right doubled and reduced below 10."""
    def value(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    each = F.filter(F.split(F.reverse(digits), ""), lambda digit: digit != "")
    return F.aggregate(F.transform(each, value), F.lit(0), lambda total, n: total + n)


def well_formed(kind: Column, match: Column) -> Column:
    """Whether the numbers in a match are possible ones for its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    small = F.forall(F.split(match, r"\."), lambda part: part.rlike(
        r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(kind == "ip", small)
            .when(kind == "card", F.when(F.length(digits) <= 19, luhn_sum(digits) % 10 == 0).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def by_kind(patterns: dict[str, str], text: str) -> Column:
    return reduce(lambda rest, kind: F.when(F.col("kind") == kind, F.col(text).rlike(patterns[kind]))
                  .otherwise(rest), patterns, F.lit(None).cast("boolean"))


def with_votes(spans: DataFrame) -> DataFrame:
    """Add the labelers' votes: 1 for personal data, -1 against, 0 for no opinion."""
    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    known = by_kind(KNOWN, "match")
    return spans.withColumns({
        "valid": ~F.col("loose") & well_formed(F.col("kind"), F.col("match")),
        "by_format": vote(well_formed(F.col("kind"), F.col("match")),
                          ~well_formed(F.col("kind"), F.col("match"))),
        "by_gazetteer": vote(known, ~known),
        "by_context": vote(by_kind(HINTS, "context"), F.col("context").rlike(COUNTER_HINTS)),
    })


def label_softly(patterns: list[tuple[tuple[int, ...], int]], steps: int = EM_STEPS) -> list[float]:
    """Probability of each vote pattern to be personal data, from (votes, count) alone.

    Alternates between the probabilities given the labelers' reliabilities and the
    reliabilities given the probabilities. One pseudo-count of 4 right and 1 wrong vote keeps
    a labeler without opposition from being trusted blindly.
    """
    trust, share = [0.8] * len(LABELERS), 0.5
    chances: list[float] = []
    for _ in range(steps):
        chances = []
        for votes, _ in patterns:
            odds = log(share / (1 - share)) + sum(v * log(t / (1 - t)) for v, t in zip(votes, trust))
            chances.append(1 / (1 + exp(-odds)))
        total = sum(n for _, n in patterns)
        share = (1 + sum(p * n for p, (_, n) in zip(chances, patterns))) / (2 + total)
        for i in range(len(trust)):
            cast = [(p if votes[i] > 0 else 1 - p, n) for p, (votes, n) in zip(chances, patterns) if votes[i]]
            trust[i] = (4 + sum(p * n for p, n in cast)) / (5 + sum(n for _, n in cast))
    return chances


def classifier(spans: DataFrame) -> Column:
    """Train on all candidates; the probability of a span by its kind, votes and length.

    Only counts per combination of features reach the driver; there are a few thousand at most.
    """
    features = {"kind": F.col("kind"), **{name: F.col(name) for name in LABELERS},
                "size": F.least(F.length("match"), F.lit(40)) / 5}
    features = {name: column.cast("int" if name == "size" else "string").cast("string")
                for name, column in features.items()}
    table = (spans.filter("match IS NOT NULL").groupBy(*[c.alias(f"f_{n}") for n, c in features.items()])
             .count().collect())
    chances = label_softly([(tuple(int(row[f"f_{name}"]) for name in LABELERS), row["count"])
                            for row in table])
    yes = 1 + sum(p * row["count"] for p, row in zip(chances, table))
    no = 1 + sum((1 - p) * row["count"] for p, row in zip(chances, table))
    odds = F.lit(log(yes / no))
    for name, column in features.items():
        sums: dict[str, list[float]] = {}
        for p, row in zip(chances, table):
            entry = sums.setdefault(row[f"f_{name}"], [1.0, 1.0])
            entry[0] += p * row["count"]
            entry[1] += (1 - p) * row["count"]
        for value, (for_it, against) in sums.items():
            odds = odds + F.when(column == value, log(for_it / yes) - log(against / no)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans: kind, start, end, strict, probability; ordered by kind and start."""
    rows = stored(with_votes(candidates(docs)))
    before = (Window.partitionBy("row_no", "kind", "loose").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, 0))
    size = F.length("match").cast("long")
    start = F.sum(F.col("gap") + size).over(before) - size
    spans = rows.withColumns({"start": start, "probability": classifier(rows)})
    order = F.array_position(F.array(*map(F.lit, STRICT)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", (F.col("start") + size).alias("end"), "kind",
                    F.col("valid").alias("strict"), "probability")
    kept = F.col("valid") | (F.col("loose") & (F.col("by_format") > 0) & (F.col("probability") >= ACCEPT))
    return spans.groupBy("row_no", "doc_id").agg(
        F.sort_array(F.collect_list(F.when(kept, span))).alias("spans")).drop("row_no")
