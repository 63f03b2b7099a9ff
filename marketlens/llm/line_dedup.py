"""Removal of repeated lines: of all lines that say the same or nearly the same, one stays.

Exact copies are found for every line that is not blank. Lines of at least twelve characters
are also compared with each other as sets of shingles: the twelve characters from each
character on. Two lines are similar if their sets have a Jaccard similarity of 0.8.

MinHash signatures are cut into bands; lines that agree in a band are candidates. Signatures of
short lines are taken over all shingles. Those of long lines are taken over the shingles at word
starts (from each character on in scripts without spaces, and late in very long words), which
are a sixth as many; lines of a length between have both. At a similarity of 0.8, sixteen bands
of three values miss one pair in 100,000, at 0.7 one in 1,000: the margin for word starts, which
can differ a little more than the whole sets.

Lines that share a bucket of a band are compared by exact Jaccard similarity, and the links are
followed to components. Few comparisons settle a group of near copies: each line first meets the
line with the smallest id in any of its buckets, then, where that left them apart, the two ends
of each bucket, then its neighbours in each bucket, by size and in a random order. Where a bucket still holds
several components, the lines outside its most frequent one meet all lines of other components.
A sketch of 2048 parity bits per line rules out most of these pairs where they meet, before their
texts are joined; it never rules out a similar one. Equal lines share one id, so a line that stands in many documents is compared once. Of each
component, the first occurrence by doc_id and line number stays.

Blank lines are left alone. NULL text has no lines. Documents that lose all their lines are
dropped; those that had none stay. Line ids are 64-bit hashes. Rows that repeat a doc_id are
treated as one document.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import join_groups, stored
from marketlens.llm.components import connected_components

SHINGLE_LENGTH = 12
SIMILARITY = 0.8
BANDS, ROWS = 16, 3
#: Lines from LONG characters on have a signature over word starts, those below SHORT one over
#: all shingles. Lines of similar sets differ by less than the overlap, or repeat themselves.
LONG, SHORT = 96, 120
#: A sketch has PARTS parts of 64 bits, folded from FOLDS times as many: in long lines, parities of few bits cancel out.
PARTS, FOLDS = 8, 4
SHINGLE = rf"(?s)(?=(.{{{SHINGLE_LENGTH}}}))."
#: Up to U+0DFF, scripts have spaces between words; from the 17th letter of a word on, each counts.
WORD_START = (rf"(?s)(?=([^\x20\x09-\x0D].{{{SHINGLE_LENGTH - 1}}}))"
              r"(?:(?<=[!-\u0DFF])(?<=[!-\u0DFF]{16})[!-\u0DFF]|[!-\u0DFF]{1,16}+|[^\x20\x09-\x0D])[\x20\x09-\x0D]*+")


def lines_of(docs: DataFrame) -> DataFrame:
    """doc_id, line_no, line and line_id of all lines that are not blank."""
    # The outer forms of explode spare a filter that would split every text twice.
    lines = docs.select("doc_id", F.posexplode_outer(F.split("text", "\n", -1)).alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("line_id", F.xxhash64("line"))


def shingles(line: Column, pattern: str = SHINGLE) -> Column:
    return F.regexp_extract_all(line, F.lit(pattern), F.lit(1))


def shingle_hashes(line: Column) -> Column:
    return F.transform(shingles(line), lambda shingle: F.xxhash64(shingle))


def shingle_set(line: Column) -> Column:
    return F.array_distinct(shingle_hashes(line))


def band_keys(lines: DataFrame) -> DataFrame:
    """One row per distinct line and band: line_id and band, a hash of some MinHash values.

    XOR with a constant reorders the shingle hashes, so each constant gives one MinHash.
    Lines are brought together once; their shingles are then aggregated where they are cut.
    """
    draws = random.Random(11)
    orders = [draws.getrandbits(32) - 2**31 for _ in range(BANDS * ROWS)]
    line, size = F.col("line"), F.length("line")
    short, long = (F.transform(shingles(line, pattern), lambda shingle: F.hash(shingle))
                   for pattern in (SHINGLE, WORD_START))
    samples = F.array(F.when(size < SHORT, short), F.when(size >= LONG, long))
    distinct = lines.filter(size >= SHINGLE_LENGTH).groupBy("line_id").agg(F.first("line").alias("line"))
    parts = distinct.select("line_id", F.posexplode_outer(samples).alias("sample", "hashes")).select(
        "line_id", "sample", F.explode_outer("hashes").alias("h")).filter("h IS NOT NULL")
    signed = parts.groupBy("line_id", "sample").agg(*[
        F.min(F.col("h").bitwiseXOR(F.lit(order))).alias(f"m{i}") for i, order in enumerate(orders)])
    keys = [F.xxhash64(F.lit(band), *[f"m{band * ROWS + row}" for row in range(ROWS)])
            for band in range(BANDS)]
    return signed.select("line_id", F.explode(F.array(*keys)).alias("band"))


def bucket_members(keys: DataFrame) -> DataFrame:
    """Different lines that share a band: band, line_id and the ends low and high of the bucket."""
    # Both uses read one shuffle. Few buckets hold two lines, so they are the side to hash.
    keys = keys.repartition("band")
    buckets = keys.groupBy("band").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"))
    return keys.join(buckets.filter("low < high").hint("shuffle_hash"), "band")


def member_texts(members: DataFrame, lines: DataFrame) -> DataFrame:
    """line_id and line of the lines in buckets.

    The shingle sets themselves would take far more room than the lines.
    """
    return (lines.select("line_id", "line").join(members.select("line_id").distinct(), "line_id", "left_semi")
            .dropDuplicates(["line_id"]))


def set_sketches(texts: DataFrame) -> DataFrame:
    """line_id, size (different shingles) and sketch: bits that are each the parity of the shingles that fall on them.

    Two sketches differ in at most as many bits as the sets differ in shingles. A sketch has 2048
    bits (fine), and the same folded to 512, which are quicker to compare.
    """
    shingle = texts.select("line_id", F.explode(shingle_set(F.col("line"))).alias("h"))
    bits = [F.expr(f"bit_xor(if((h & {PARTS - 1}) = {part}, shiftleft(1L, int(shiftright(h, 3) & 63)), 0L))")
            for part in range(PARTS)]
    names = [f"part{i}" for i in range(PARTS)]
    folds = shingle.groupBy("line_id", F.expr(f"int(shiftright(h, 9) & {FOLDS - 1})").alias("fold")).agg(
        F.count(F.lit(1)).alias("size"), *[part.alias(name) for part, name in zip(bits, names)])
    fine = [F.bit_xor(F.when(F.col("fold") == fold, F.col(name)).otherwise(F.lit(0)))
            for fold in range(FOLDS) for name in names]
    return folds.groupBy("line_id").agg(
        F.sum("size").alias("size"), *[F.bit_xor(name).alias(name) for name in names], F.array(*fine).alias("fine")).select(
        "line_id", "size", F.struct(*names, "fine").alias("sketch"))


def may_be_similar(size_a: Column, sketch_a: Column, size_b: Column, sketch_b: Column) -> Column:
    """Whether two sets can have the wanted similarity, by their sizes and sketches."""
    most = (1 - SIMILARITY) * (size_a + size_b) + 1e-6
    apart = sum(F.bit_count(sketch_a[f"part{i}"].bitwiseXOR(sketch_b[f"part{i}"])) for i in range(PARTS))
    fine = F.aggregate(F.zip_with(sketch_a["fine"], sketch_b["fine"], lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                       F.lit(0), lambda total, bits: total + bits)
    return ((F.least(size_a, size_b) >= SIMILARITY * F.greatest(size_a, size_b) - 1e-6)
            & ((1 + SIMILARITY) * apart <= most) & ((1 + SIMILARITY) * fine <= most))


def similar_pairs(pairs: DataFrame, texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least the wanted Jaccard similarity.

    Most others are told apart by their sketches, without their texts.
    """
    both = pairs.distinct().join(sketches.toDF("a", "size_a", "sketch_a"), "a").join(
        sketches.toDF("b", "size_b", "sketch_b"), "b")
    both = both.filter(may_be_similar(*map(F.col, ("size_a", "sketch_a", "size_b", "sketch_b"))))
    both = both.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes")).join(
        texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    shared = F.size(F.array_intersect(shingle_hashes(F.col("line_a")), shingle_hashes(F.col("line_b"))))
    return both.filter((1 + SIMILARITY) * shared >= SIMILARITY * F.col("sizes") - 1e-6).select("a", "b")


def with_roots(members: DataFrame, roots: DataFrame, line: str = "line_id", name: str = "root") -> DataFrame:
    """Add the component of a line; a line without links is its own."""
    roots = roots.toDF("_node", "_root")
    return members.join(roots, F.col(line) == F.col("_node"), "left").withColumn(
        name, F.coalesce("_root", line)).drop("_node", "_root")


def pairs_with_ends(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (a, b) of a line and an end of one of its buckets that are not linked yet."""
    ends = members.select("line_id", F.explode(F.array("low", "high")).alias("end")).filter(
        "line_id <> end").distinct()
    apart = with_roots(with_roots(ends, roots), roots, "end", "end_root").filter("root <> end_root")
    return apart.select(F.least("line_id", "end").alias("a"), F.greatest("line_id", "end").alias("b"))


def likely_pairs(members: DataFrame, roots: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines that are not linked yet and stand next to each other in a bucket.

    A bucket is put in two orders, by size and at random, and each bucket has its own random order:
    so a line meets likely ones and different ones. That links large groups without all their pairs.
    """
    placed = with_roots(members.select("band", "line_id"), roots)
    mixed = placed.groupBy("band").agg(F.min("root").alias("first"), F.max("root").alias("last")).filter(
        "first < last").select("band")
    shuffled = F.xxhash64("line_id", "band")
    following = F.array(*[F.lead(F.struct("line_id", "root")).over(Window.partitionBy("band").orderBy(*order))
                          for order in ([shuffled], ["size", shuffled])])
    met = placed.join(mixed, "band", "left_semi").join(sketches.select("line_id", "size"), "line_id").withColumn(
        "following", following).select("root", "line_id", F.explode("following").alias("other"))
    return met.filter("root <> other.root").select(
        F.least("line_id", "other.line_id").alias("a"), F.greatest("line_id", "other.line_id").alias("b"))


def pairs_between_components(members: DataFrame, roots: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of a bucket that are not linked yet and may be similar by their sketches."""
    placed = with_roots(members.select("band", "line_id"), roots)
    # Two lines alone in a bucket are its ends, which have been compared. Of buckets with the same lines, one is enough.
    mixed = placed.groupBy("band").agg(
        F.count(F.lit(1)).alias("lines"), F.min("root").alias("first"), F.max("root").alias("last"),
        F.bit_xor(F.xxhash64("line_id")).alias("content")).filter("lines > 2 AND first < last")
    mixed = mixed.groupBy("first", "last", "lines", "content").agg(F.min("band").alias("band")).select("band")
    open_ones = stored(placed.join(mixed, "band", "left_semi").join(sketches, "line_id"))
    main = open_ones.groupBy("band").agg(F.mode("root").alias("main"))
    names = ["band", "line_id", "root", "size", "sketch"]
    left = open_ones.join(main, "band").filter("root <> main").select(
        F.col("band").alias("place"), "main", *[F.col(name).alias(f"{name}_a") for name in names[1:]])
    right = open_ones.select(*[F.col(name).alias(f"{name}_b") for name in names])
    # A pair outside the main component stands on both sides in either order.
    met = left.join(right, (F.col("place") == F.col("band_b")) & (F.col("root_a") != F.col("root_b"))
                    & ((F.col("root_b") == F.col("main")) | (F.col("line_id_a") < F.col("line_id_b")))
                    & may_be_similar(*map(F.col, ("size_a", "sketch_a", "size_b", "sketch_b"))))
    return met.select(F.least("line_id_a", "line_id_b").alias("a"), F.greatest("line_id_a", "line_id_b").alias("b"))


def similar_lines(lines: DataFrame) -> DataFrame:
    """node (a line_id that has similar lines) and root (the smallest id of its component)."""
    members = stored(bucket_members(band_keys(lines)))
    texts = stored(member_texts(members, lines))
    sketches = stored(set_sketches(texts))
    lowest = members.groupBy(F.col("line_id").alias("b")).agg(F.min("low").alias("a")).filter("a < b")
    links = stored(similar_pairs(lowest.select("a", "b"), texts, sketches))
    for further in (pairs_with_ends, lambda *known: likely_pairs(*known, sketches),
                    lambda *known: pairs_between_components(*known, sketches)):
        roots = connected_components(links)
        links = stored(roots.toDF("a", "b").union(
            similar_pairs(further(members, roots), texts, sketches)))
    return connected_components(links)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Occurrences of lines to remove: doc_id and line_no."""
    lines = lines_of(docs)
    roots = similar_lines(lines)
    places = stored(lines.select("line_id", "doc_id", "line_no"))
    firsts = places.groupBy("line_id").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("places"))
    linked = firsts.join(roots, F.col("line_id") == F.col("node"), "left")
    linked = stored(linked.filter("places > 1 OR root IS NOT NULL").select(
        "line_id", "first", F.coalesce("root", "line_id").alias("root")))
    kept = linked.groupBy("root").agg(F.min("first").alias("kept"))
    kept = stored(linked.join(kept, "root").select("line_id", "kept"))
    return (join_groups(places, kept, "line_id", F.struct("doc_id", "line_no"), salts=8)
            .filter(F.struct("doc_id", "line_no") != F.col("kept")).select("doc_id", "line_no"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents with all their columns, their text without repeated lines."""
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("_removed"))
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"))
    rows = rows.join(removed.withColumnRenamed("doc_id", "_of"), F.col("_id") == F.col("_of"), "left")
    lines = F.split(F.col("_row")["text"], "\n", -1)
    left = F.array_join(F.filter(F.transform(lines, lambda line, i: F.when(
        ~F.array_contains("_removed", i), line)), lambda line: line.isNotNull()), "\n")
    text = F.when(F.col("_removed").isNull(), F.col("_row")["text"]).otherwise(left)
    rows = rows.withColumn("_text", text).filter(
        F.col("_removed").isNull() | F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
    return rows.select(*[F.col("_text").alias(name) if name == "text" else
                         F.col("_row")[name].alias(name) for name in docs.columns])
