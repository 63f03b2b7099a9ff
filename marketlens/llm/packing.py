"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most ``SEQUENCE_LENGTH`` tokens. Pieces are packed by
their lengths alone: a histogram of lengths is filled into packing patterns, longest first,
each length going to the emptiest pattern that has room. The histogram has one entry per
length, so this step is equally small for any corpus. Patterns are then dealt back to the
pieces by their rank among the pieces of equal length.

NULL text counts as empty: such a document is its closing token alone. Rows that repeat a
doc_id are packed each; an empty table gives no pieces. Texts of any length are tokenised whole,
each in one task; white space of any length within them is one token sequence like any other.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import running_total, stored

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
PIECES = "start long, length long, doc_tokens long, ids binary"
SLOTS = "_length long, _from long, _to long, _each long, _sequence long, _offset long"
#: How this vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKEN = ("<|endoftext|>", 50256)
#: White space too long for the split pattern, which steps back through it character by character.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


@cache
def load_encoders(vocabulary: bytes):
    """Byte-pair encoders from the lines of a rank file (a base64 token and its id): for text, and for white space."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in vocabulary.splitlines() if line)}
    return [tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks,
                              special_tokens=dict([SPECIAL_TOKEN])) for pattern in (SPLIT_PATTERN, r"\s+")]


def token_ids(text: str, vocabulary: bytes) -> np.ndarray:
    """Ids of a whole text, with the closing token."""
    words, spaces = load_encoders(vocabulary)
    parts, at = [], 0
    for space in LONG_SPACE.finditer(text):
        # The last space before a word belongs to the word.
        end = space.end() - (space.end() < len(text))
        parts += [words.encode_to_numpy(text[at:space.start()], allowed_special="all"),
                  spaces.encode_to_numpy(text[space.start():end])]
        at = end
    parts += [words.encode_to_numpy(text[at:], allowed_special="all"), [END_OF_DOCUMENT]]
    return np.concatenate(parts).astype("<u4")


def token_pieces(docs: DataFrame, vocabulary_file: str, keep: tuple[str, ...] = ("doc_id",),
                 length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise whole texts and cut them: the ``keep`` columns, start, length, doc_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit numbers. ``vocabulary_file`` is read here
    once; tasks receive its content, as they may not see the file.
    """
    with open(vocabulary_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for *kept, text in frame.itertuples(index=False, name=None):
                ids = token_ids(text or "", shared.value)
                rows += [(*kept, at, len(piece := ids[at:at + length]), len(ids), piece.tobytes())
                         for at in range(0, len(ids), length)]
            yield pd.DataFrame(rows, columns=[*keep, "start", "length", "doc_tokens", "ids"])

    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return docs.select(*keep, "text").mapInPandas(cut, f"{schema}, {PIECES}")


def packing_patterns(histogram: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[tuple]:
    """Fill the counts of a length histogram into patterns: (count, lengths in order).

    Longest first; each length goes to the pattern with the most room left, or opens one.
    """
    by_room: dict[int, list[tuple[int, tuple]]] = {}
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        changed = []
        while left:
            room = max((r for r, patterns in by_room.items() if patterns), default=0)
            if room < size:
                fits = length // size
                whole, rest = divmod(left, fits)
                changed += [(length - size * n, count, (size,) * n)
                            for n, count in ((fits, whole), (rest, 1)) if n and count]
                break
            count, pattern = by_room[room].pop()
            used = min(count, left)
            if used < count:
                by_room[room].append((count - used, pattern))
            changed.append((room - size, used, (*pattern, size)))
            left -= used
            if room - size >= size:
                by_room.setdefault(room - size, []).append((used, (*pattern, size)))
                changed.pop()
        for room, count, pattern in changed:
            by_room.setdefault(room, []).append((count, pattern))
    return [entry for patterns in by_room.values() for entry in patterns]


def pattern_slots(patterns: list[tuple]) -> list[tuple]:
    """Where the pieces of each length go, as ranges of their ranks.

    A slot takes ranks ``from`` to ``to`` of a length, ``each`` of them per sequence, from
    sequence number ``sequence`` on, beginning at ``offset`` in each.
    """
    slots, next_rank, sequence = [], {}, 0
    for count, pattern in patterns:
        offset = 0
        for size in dict.fromkeys(pattern):
            each = pattern.count(size)
            first = next_rank.get(size, 0)
            next_rank[size] = first + count * each
            slots.append((size, first, next_rank[size], each, sequence, offset))
            offset += size * each
        sequence += count
    return slots


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which are read three times.

    The slots are as many as the lengths in all patterns, which ``length`` bounds.
    """
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        pattern_slots(packing_patterns(histogram, length)), SLOTS)
    ranked = running_total(pieces.withColumn("_one", F.lit(1)), "length", "_one",
                           ["doc_id", "start"], "_rank")
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("_length"))
                         & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    at = F.col("_rank") - F.col("_from")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(at / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + F.pmod(at, F.col("_each")) * F.col("length")).alias("offset"))


def packed_documents(docs: DataFrame, vocabulary_file: str,
                     length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces with their tokens and their place in a sequence."""
    return pack(stored(token_pieces(docs, vocabulary_file, length=length)), length)
