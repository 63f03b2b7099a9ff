"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into 16-bit segments, each with its own index. For a query, the segments are
looked up within a growing number of flipped bits. When segments 0 to j have been searched up
to radius r and the rest up to r - 1, every code not yet seen differs in more than
segments * r + j bits; once the k-th best verified distance is not above that, it is final.

The rows are dealt into shards and the queries into blocks, each pair being one task of
bounded size; the best of a query's shards are then merged. Ties go to the smaller id.
Vectors that are NULL have no code: they are neither found nor searched for. Missing values
and dimensions count as 0. Repeated ids are separate neighbours; a query never finds its id.
Repeated query rows are answered once; an id with several codes is answered for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored

NEIGHBOURS = 10
SEGMENT_BITS = 16
SHARD_ROWS = 100_000
BLOCK_QUERIES = 2_000
FOUND = "query_id long, query binary, vec_id long, distance int"


def sign_codes(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and code: one bit per dimension, set where the value is positive."""
    size = -(-dimensions // SEGMENT_BITS) * SEGMENT_BITS

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = np.zeros((len(frame), size), bool)
            for row, vector in zip(bits, frame["embedding"]):
                row[:len(vector)] = np.asarray(vector, float) > 0
            packed = np.packbits(bits, axis=1)
            yield pd.DataFrame({"vec_id": frame["vec_id"], "code": [c.tobytes() for c in packed]})

    return (vectors.select("vec_id", "embedding").filter("vec_id IS NOT NULL AND embedding IS NOT NULL")
            .mapInPandas(run, "vec_id long, code binary"))


@cache
def flips(radius: int) -> np.ndarray:
    """All segment values with exactly ``radius`` bits set."""
    values = np.arange(1 << SEGMENT_BITS)
    return values[np.bitwise_count(values) == radius]


class SegmentIndex:
    """Rows of one shard, findable by each segment of their codes."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        self.orders = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange((1 << SEGMENT_BITS) + 1))
                       for column, order in zip(codes.T, self.orders)]

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest rows other than the query itself."""
        segments = len(self.orders)
        seen = self.ids == query_id
        rows, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for j, (order, starts) in enumerate(zip(self.orders, self.starts)):
                values = flips(radius) ^ int(query[j])
                first, sizes = starts[values], starts[values + 1] - starts[values]
                first, sizes = first[sizes > 0], sizes[sizes > 0]
                inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                found = order[np.repeat(first, sizes) + inner]
                found = found[~seen[found]]
                seen[found] = True
                apart = np.bitwise_count(self.codes[found] ^ query).sum(axis=1, dtype=np.int64)
                rows, distances = np.append(rows, found), np.append(distances, apart)
                best = np.lexsort((self.ids[rows], distances))[:k]
                rows, distances = rows[best], distances[best]
                if len(rows) == k and distances[-1] <= segments * radius + j:
                    return self.ids[rows], distances
        return self.ids[rows], distances


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest other vectors of every query: query_id, rank, vec_id, distance."""
    dimensions = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    codes = stored(sign_codes(vectors, max(dimensions, 1)))
    queries = stored(codes.filter(is_query).distinct())
    shards = -(-codes.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    own, others = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.sequence(F.lit(0), F.lit(blocks - 1))
    rows = codes.withColumns({"shard": own, "block": F.explode(others)})
    own, others = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.sequence(F.lit(0), F.lit(shards - 1))
    asked = queries.withColumns({"block": own, "shard": F.explode(others)})

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            unpack = lambda codes: np.frombuffer(b"".join(codes), ">u2").reshape(len(codes), -1).astype("u2")
            index = SegmentIndex(shard["vec_id"].to_numpy(), unpack(shard["code"]))
            for query_id, code, query in zip(block["vec_id"].to_numpy(), block["code"], unpack(block["code"])):
                ids, distances = index.search(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "query": code, "vec_id": ids, "distance": distances}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "query", "vec_id", "distance"])

    keys = ["shard", "block"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id", "query").orderBy("distance", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))
