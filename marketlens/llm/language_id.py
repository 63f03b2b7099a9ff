"""Language identification with error-correcting output codes.

Each language has a codeword of several bits. One binary classifier per bit, linear in the
character n-grams of the text, says which half of the languages the text belongs to. The
codeword with the least total loss wins, each bit weighing as much as its classifier can be
trusted; a close second marks the answer as ambiguous. A few wrong bits do no harm.

Texts that are NULL or have no letter are ``und`` with score 0. Repeated rows get equal
answers; without any labelled text every answer is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Labelled texts to learn from: about this many, picked by hash, if there are more.
MAX_TRAINING_ROWS = 20_000
#: n-grams of these numbers of UTF-8 bytes are hashed into 2 ** BUCKET_BITS weights.
GRAM_BYTES = (2, 4)
BUCKET_BITS = 15
BLOCK = 1 << 17
CLOSE_SECOND = 0.1
#: Digits, punctuation and control characters all count as a space.
LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def gram_blocks(text: str) -> Iterator[np.ndarray]:
    """Weight numbers of all n-grams of a whole text, in blocks."""
    codes = LETTERS[np.frombuffer(f" {text.lower()} ".encode(errors="replace"), np.uint8)]
    for at in range(0, len(codes), BLOCK):
        for size in GRAM_BYTES:
            part = codes[at:at + BLOCK + size - 1]
            if len(part) >= size:
                grams = part[:len(part) - size + 1].copy()
                for i in range(1, size):
                    grams = (grams << np.uint32(8)) | part[i:len(part) - size + 1 + i]
                yield (grams * np.uint32(2654435761) + np.uint32(size)) >> np.uint32(32 - BUCKET_BITS)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 per language; all splits for few languages, random ones for many."""
    if languages <= 5:
        splits = np.arange(1, max(2 ** (languages - 1), 2))
        return np.array([(splits >> i) & 1 for i in range(languages)]) * 2 - 1
    draws = np.random.default_rng(seed)
    bits = 15 * int(np.ceil(np.log2(languages)))

    def gap(code: np.ndarray) -> int:
        agree = code @ code.T
        np.fill_diagonal(agree, -bits)
        return -agree.max()

    return max((draws.choice([-1, 1], (languages, bits)) for _ in range(50)), key=gap)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # n-grams x bits
    trust: np.ndarray  # per bit, adding up to 1

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether a second language is close."""
        if text is None or not self.languages:
            return UNKNOWN, 0.0, True
        votes, count = np.zeros(self.codes.shape[1]), 0
        for grams in gram_blocks(text):
            votes += self.weights[grams].sum(axis=0, dtype=np.float64)
            count += len(grams)
        losses = np.logaddexp(0, -self.codes * votes / np.sqrt(count)) @ self.trust
        order = np.argsort(losses, kind="stable")
        if len(order) == 1:
            return self.languages[0], 1.0, False
        best, second = losses[order[0]], losses[order[1]]
        score = float(1 - best / second) if second > 0 else 0.0
        return self.languages[order[0]], score, score < CLOSE_SECOND


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Fit a model to columns text and lang. Only n-gram counts per language leave the tasks."""
    labelled = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    rows = labelled.select("lang").count()
    if rows > max_rows:
        share = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
        labelled = labelled.filter(share < int(1_000_000 * max_rows / rows))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                for grams in gram_blocks(text):
                    total += np.bincount(grams, minlength=1 << BUCKET_BITS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": total[seen]})

    table = (labelled.mapInPandas(count, "lang string, gram int, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(table["lang"].unique())
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    np.add.at(counts, (np.searchsorted(languages, table["lang"].to_numpy(str))
                       if languages else [], table["gram"].to_numpy(int)), table["n"].to_numpy(float))
    rates = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.zeros((0, 1))
    weights = np.zeros((1 << BUCKET_BITS, codes.shape[1]))
    if len(languages) > 1:
        for bit, code in enumerate(codes.T):
            weights[:, bit] = np.log(rates[code > 0].mean(axis=0) / rates[code < 0].mean(axis=0))
    # A bit is trusted by the margin it gives the language that it separates worst.
    margins = np.maximum((codes * (rates @ weights)).min(axis=0), 1e-6) if languages else np.ones(1)
    return LanguageModel(languages, codes, weights.astype(np.float32), margins / margins.sum())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every row, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shared.value.identify(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found], "ambiguous": [f[2] for f in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    with_letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
    return docs.select("doc_id", with_letters).mapInPandas(
        run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
