"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority over the hashes of all word shingles. Two 64-bit
fingerprints that differ in at most 3 bits differ in at most 3 of their 8 bytes, so at least
5 bytes agree position by position. Of any 5 positions, 3 lie in the same half, so an index
on 3 positions of a half (8 posting lists per fingerprint) meets every such pair. Pairs that
share fewer than 5 positional bytes are dropped by counting, the rest by their exact distance.

NULL text and text without words have fingerprint zero and are linked like any other.
Equal fingerprints are one entry of the index, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored
from marketlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK = 1 << 16
#: Byte positions of the posting lists: three of the first or three of the last four.
POSTINGS = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text; white space splits words, A-Z count as a-z."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint of every row."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": np.array(
                [fingerprint(text, shingle_words) for text in frame["text"]], np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, fingerprint long")


def positional_byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b) of distinct ``fingerprint`` values within ``max_bits`` (at most 3)."""
    if max_bits > 3:
        raise ValueError("the byte index finds pairs of up to 3 differing bits")
    value = F.col("fingerprint")
    keys = []
    for number, positions in enumerate(POSTINGS):
        mask = sum(255 << 8 * p for p in positions)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(number).alias("list"), value.bitwiseAND(F.lit(mask)).alias("bytes")))
    postings = prints.select(value, F.explode(F.array(*keys)).alias("key"))
    left = postings.select(F.col("fingerprint").alias("a"), "key.*")
    right = postings.select(F.col("fingerprint").alias("b"), "key.*")
    shared = sum(F.when(positional_byte(F.col("a"), p) == positional_byte(F.col("b"), p), 1)
                 .otherwise(0) for p in range(8))
    return (left.join(right, ["list", "bytes"]).filter("a < b")
            .filter(shared >= 8 - max_bits)
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id reachable) of every row."""
    rows = stored(with_fingerprints(docs, shingle_words))
    groups = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_pairs(groups, max_bits))
    linked = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = stored(linked.join(smallest, "root").select("fingerprint", "component_id"))
    return rows.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """Documents without their near-duplicates: the smallest doc_id of each group stays.

    Rows that repeat a doc_id are copies of one document; one of them stays.
    """
    kept = near_duplicates(docs, shingle_words, max_bits).filter("doc_id = component_id")
    kept = kept.select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").dropDuplicates(["doc_id"])
