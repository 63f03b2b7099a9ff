"""Groups of spelling variants: words of a corpus that are one typing error apart.

Words are counted over all texts. Two words are near if one inserted, deleted or replaced
character turns one into the other. Near words are found by pivotal grams: a word's bigrams are
ordered from the rarest to the most common, and its prefix are its first three (and further
occurrences of the third). Two bigrams of the prefix that do not overlap are its pivots. One
error spoils at most one of them, so of two near words, the one whose prefix ends earlier in the
order has a pivot that stands in the prefix of the other, at most one place away. Which place
it can be follows from the lengths of the words. As an error also leaves one half of a word
whole, the index keeps prefix grams by length and half as well, and only words that agree in all
of them meet. Every such pair is verified by its distance.

A word's ``form`` is its near word with the most occurrences, if it has at least twice as many.
Following forms ends at the ``root``, the spelling that a whole group shares.

NULL and empty texts have no words. Repeated rows count each time. Very long texts are read
whole. Without any words the result is empty. Columns other than ``text`` are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.common import stored

MIN_LENGTH, MIN_COUNT = 5, 3
#: A form has at least so many times the occurrences of the word.
FORM_FACTOR = 2
#: Latin letters without and with accents, A-Z in lower case.
LETTERS, NO_LETTERS = re.compile("[a-zÀ-ÿ]+"), "[^a-zÀ-ÿ]+"
GRAM = 2
PREFIX_GRAMS = GRAM + 1


def lower_ascii(text: str) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n, its occurrences in all texts; summed per task before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), pattern=NO_LETTERS)
            counts = pc.value_counts(pc.list_flatten(words))
            yield pa.RecordBatch.from_arrays(counts.flatten(), names=["word", "n"])

    parts = docs.select("text").mapInArrow(run, "word string, n long")
    return parts.filter("word <> ''").groupBy("word").agg(F.sum("n").alias("n"))


def gram_order(words: DataFrame) -> dict[str, int]:
    """Place of each bigram from the rarest on. There are at most 90 x 90 of them."""
    starts = F.sequence(F.lit(1), F.length("word") - (GRAM - 1))
    grams = words.select(F.explode(F.transform(starts, lambda i: F.substring("word", i, GRAM))).alias("gram"))
    counts = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    return {row["gram"]: place for place, row in enumerate(counts)}


def choose_pivots(prefix: list[tuple[int, int]], wanted: int) -> tuple[tuple[int, int], ...]:
    """The ``wanted`` grams (place in the order, position) that do not overlap and are rarest in sum.

    ``best[i]`` is the cheapest choice among the first i grams by position, for one gram more
    in each round; a gram continues the best choice among those that end before it.
    """
    grams = sorted(prefix, key=lambda gram: gram[1])
    starts = [at for _, at in grams]
    best: list = [(0, ())] * (len(grams) + 1)
    for _ in range(wanted):
        longer = [None]
        for place, at in grams:
            before = best[bisect_right(starts, at - GRAM)]
            options = [longer[-1], before and (before[0] + place, (*before[1], (place, at)))]
            longer.append(min(filter(None, options), default=None))
        best = longer
    return best[-1][1]


def digest(*parts: int | str) -> int:
    return xxh64_intdigest(":".join(map(str, parts)).encode()) - 2**63


def prefix_keys(word: str, prefix: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(key, first position, last position) of a word's prefix grams; keys name gram, length and half."""
    half = len(word) // 2
    halves = digest(1, word[:half]), digest(2, word[half:])
    places: dict[int, list[int]] = {}
    for place, at in prefix:
        places.setdefault(place, []).append(at)
    return [(digest(place, len(word), part), min(ats), max(ats)) for place, ats in places.items() for part in halves]


def pivot_keys(word: str, pivots: tuple[tuple[int, int], ...]) -> list[tuple[int, int]]:
    """(key, position) under which a near word that shares a pivot is found: an error spares one half."""
    found = []
    for size in range(len(word) - 1, len(word) + 2):
        half = size // 2
        halves = digest(1, word[:half]), digest(2, word[half - size + len(word):])
        found += [(digest(place, size, part), at) for place, at in pivots for part in halves]
    return found


def with_keys(words: DataFrame, order: dict[str, int]) -> DataFrame:
    """word, n, the end of its prefix in the order of grams, and the keys of its prefix and pivots."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for word, n in zip(frame["word"], frame["n"]):
                grams = sorted((order[word[i:i + GRAM]], i) for i in range(len(word) - GRAM + 1))
                last = grams[PREFIX_GRAMS - 1][0]
                prefix = [gram for gram in grams if gram[0] <= last]
                pivots = pivot_keys(word, choose_pivots(prefix, 2))
                rows.append((word, n, last, *zip(*prefix_keys(word, prefix)), *zip(*pivots)))
            yield pd.DataFrame(rows, columns=["word", "n", "last", "key", "first", "final", "pivot_key", "at"])

    # Plain arrays pass from Python much faster than arrays of structs.
    longs = "array<long>"
    keyed = words.mapInPandas(run, f"word string, n long, last int, key {longs}, first {longs}, final {longs}, "
                                   f"pivot_key {longs}, at {longs}")
    return keyed.select("word", "n", "last", F.arrays_zip("key", "first", "final").alias("prefix"),
                        F.arrays_zip(F.col("pivot_key").alias("key"), "at").alias("pivots"))


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n: all pairs at one inserted, deleted or replaced character, both ways."""
    keyed = stored(with_keys(words, gram_order(words)))
    left, right = (keyed.select(*[F.col(name).alias(f"{name}_{side}") for name in ("word", "n", "last")],
                                F.inline(keys)) for side, keys in (("a", "pivots"), ("b", "prefix")))
    met = left.join(right, "key").filter("last_a <= last_b AND at BETWEEN first - 1 AND final + 1")
    met = met.filter(F.levenshtein("word_a", "word_b", 1) == 1)
    a, b = (F.struct(F.col(f"word_{side}").alias("word"), F.col(f"n_{side}").alias("n")) for side in "ab")
    pairs = met.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return pairs.select(F.inline(both)).select("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def roots_of(forms: DataFrame) -> DataFrame:
    """word and root: where following ``form`` from word to word ends.

    Each pass doubles the steps that are taken at once. Occurrences at least double from word to
    form, so chains are short and never closed.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.toDF("at", "next")
        longer = stored(links.join(ahead, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word, n, n_near, form, form_n and root of every word with the given length and count."""
    if min_length <= PREFIX_GRAMS:
        raise ValueError(f"words need more than {PREFIX_GRAMS} letters for two separate bigrams")
    words = stored(word_counts(docs).filter((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    first = F.struct((-F.col("near_n")).alias("order"), "near")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(first).alias("first"))
    best = words.join(near, "word", "left")
    good = -F.col("first.order") >= FORM_FACTOR * F.col("n")
    best = stored(best.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(good, F.col("first.near")).alias("form"),
        F.when(good, -F.col("first.order")).alias("form_n")))
    roots = roots_of(best.filter("form IS NOT NULL"))
    return best.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
