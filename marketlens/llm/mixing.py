"""Mix the sources of a corpus to target weights, counted in words.

Each source gets a share of all words by its weight, but at most ``MAX_EPOCHS`` times what it
has; what it cannot take goes to the others. Documents stand in random, repeatable order
within their source. A source is read whole as often as its target allows, and the last
reading stops at the exact budget, inside one document.

Documents without text have size 0 and are never taken. A NULL source is a source of its own.
Rows that repeat a doc_id each count; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import WHITE_SPACE, join_groups, running_total, stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for NULL."""
    text = F.coalesce(text, F.lit(""))
    parts = F.size(F.split(text, WHITE_SPACE, -1))
    outer = (F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
             + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0))
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), parts - outer).otherwise(0).cast("long")


def share_out(sizes: list[int], weights: list[float], max_epochs: int) -> list[float]:
    """Targets that share the total by weight, none above ``max_epochs`` times its size."""
    targets = [0.0] * len(sizes)
    open_ones, left = [i for i, size in enumerate(sizes) if size], float(sum(sizes))
    while open_ones:
        unit = left / sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if unit * weights[i] > max_epochs * sizes[i]]
        if not full:
            for i in open_ones:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(max_epochs * sizes[i])
            left -= targets[i]
        open_ones = [i for i in open_ones if i not in set(full)]
    return targets


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its size and its target.

    Sources are the entries of a mixing recipe, so their list is small; only their totals
    come to the driver. Weights are dealt to the sources in name order, over and over.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    targets = share_out([row["size"] for row in totals],
                        [weights[i % len(weights)] for i in range(len(totals))], max_epochs)
    return sizes.sparkSession.createDataFrame(
        [(row["source"], row["size"], target) for row, target in zip(totals, targets)],
        T.StructType([sizes.schema["source"], T.StructField("source_size", T.LongType()),
                      T.StructField("target", T.DoubleType())]))


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words taken per document: doc_id, source, size, source_size, target, taken."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    placed = running_total(sizes, "source", "size", ["doc_id", "size"], "_before")
    rows = join_groups(placed, source_targets(sizes, weights, max_epochs), "source", F.col("doc_id"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rows = rows.withColumns({"_budget": budget, "_epochs": epochs.cast("long")})
    rest = F.col("_budget") - F.col("_epochs") * F.col("source_size") - F.col("_before")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return (rows.withColumn("taken", F.col("_epochs") * F.col("size") + last)
            .drop("_before", "_budget", "_epochs"))


def mixed_documents(docs: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: a document's row once per reading, with all its columns.

    The one document of a source at which its budget ends keeps, in the last reading, only
    the words that still fit.
    """
    taken = mix_sources(docs, weights, max_epochs).groupBy("doc_id").agg(
        F.max("taken").alias("_taken"), F.max("size").alias("_size")).filter("_taken > 0")
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"))
    rows = rows.join(taken.withColumnRenamed("doc_id", "_taken_id"),
                     F.col("_id").eqNullSafe(F.col("_taken_id")))
    rows = rows.withColumn("_reading", F.explode(F.sequence(
        F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))))
    left = F.col("_taken") - (F.col("_reading") - 1) * F.col("_size")
    whole = F.col("_row")["text"]
    starts = F.split(whole, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", -1)
    indent = F.when(whole.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    text = F.when(left >= F.col("_size"), whole).otherwise(
        F.array_join(F.slice(starts, F.lit(1), (left + indent).cast("int")), ""))
    return rows.withColumn("_text", text).select(*[
        F.col("_text").alias(name) if name == "text" else F.col("_row")[name].alias(name)
        for name in docs.columns])
