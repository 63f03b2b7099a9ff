"""From raw documents to packed training sequences, in stages that survive lost executors.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. All stages but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import line_dedup, mixing, packing, quality_rules, simhash
from marketlens.llm.common import stored
from marketlens.llm.queries import byte_pair_vocabulary, read


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, alone or by the habits of their host."""
    return quality_rules.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all lines that say nearly the same."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents until each source has its share of the words, some more than once."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and lay the pieces out in training sequences."""
    return packing.packed_documents(docs, byte_pair_vocabulary())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in a folder: pieces with tokens and their sequence."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
