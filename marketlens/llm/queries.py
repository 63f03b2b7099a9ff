"""Corpus reports over the tables in a folder: (session, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (hamming_search, html_extract, language_id, license_scan,
                            line_dedup, mixing, packing, quality_rules, simhash)
from marketlens.llm import personal_data as personal_data_spans
from marketlens.llm.common import stored
from marketlens.session import join_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(join_path(root, f"{table}.parquet"))


def byte_pair_vocabulary() -> str:
    """Rank file of the byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules per document."""
    return quality_rules.quality_verdicts(read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.mix_sources(read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of a tokenised document lies in the packed training sequences."""
    pieces = packing.token_pieces(read(spark, root, "documents"), byte_pair_vocabulary())
    digests = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.pack(digests).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates it is in."""
    groups = simhash.near_duplicates(read(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices per document, with the labels they stand for."""
    scans = license_scan.scan_licenses(read(spark, root, "documents"))
    exact = F.filter("spans", lambda span: span["exact"])
    starts = F.transform(exact, lambda span: span["first_word"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(
        F.transform(spans, lambda span: span["label"]))), ",")
    return scans.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span["similarity"])),
                   F.lit(0.0)).alias("score"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from training."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def nearest_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest binary codes of every fiftieth embedding, among all embeddings."""
    return hamming_search.nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def line_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the text that is left when each repeated line stays only once."""
    return line_dedup.without_repeated_lines(
        read(spark, root, "documents").select("doc_id", "text"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts and places of strict formats, and all places."""
    found = personal_data_spans.find_personal_data(read(spark, root, "documents"))
    strict = F.filter("spans", lambda span: span["strict"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"], span["end"])), ",")
    kinds = F.transform(strict, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data_spans.STRICT]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each web page, one block per line."""
    texts = html_extract.main_texts(read(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
