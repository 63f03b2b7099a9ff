"""The whole corpus pipeline over a small table made up for this test."""

import random

import numpy as np

import corpus_pipeline

WORDS = "amber birch cedar delta ember fjord grove heath inlet juniper knoll larch meadow north oak pine".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, _text string"


def prose(seed):
    draws = random.Random(seed)
    return " ".join(draws.choice(WORDS) + draws.choice(["", "s", "ed", "ing"]) for _ in range(90))


def test_from_documents_to_sequences(spark, tmp_path):
    good = [prose(i) for i in range(40)]
    texts = [*good, good[0], f"{good[1]}\n{prose(99)}", None, "", "too short", "again and again " * 60]
    rows = [(i, text, None, f"s{i % 3}" if i % 5 else None, None, None, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    left = {row.doc_id: row.text for row in kept.collect()}
    assert left == {**dict(enumerate(good)), 41: prose(99)}

    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    # The mix leaves documents out where their source has its share.
    assert len(pieces) and set(pieces["doc_id"]) <= set(left)
    assert (pieces["ids"].map(lambda ids: len(np.frombuffer(ids, "<u4"))) == pieces["length"]).all()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 2048


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
