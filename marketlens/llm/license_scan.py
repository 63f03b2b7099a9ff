"""License notices in texts, exact and with small errors.

Exact phrases are counted word by word. Whole notices may carry a few wrong, missing or added
characters: a notice with k errors, split into k + 1 parts, has one part unchanged, so an
automaton over all parts finds every place worth a look, and a bounded-error regular
expression decides there. Where notices overlap, the one with the fewest errors stays.

NULL and empty text have no words and no spans. Every row is scanned alone, so repeated rows
give repeated results. Texts are scanned whole, in time proportional to their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Phrases counted exactly, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices found with up to the given number of wrong characters: text, label, errors.
NOTICES = (
    ("released under the mit license", "mit", 2),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 5),
    ("licensed under the apache license version 2 0", "apache-2", 3),
    ("licensed under the gnu general public license version 2", "gpl-2", 3),
    ("licensed under the gnu general public license version 3", "gpl-3", 3),
    ("licensed under the gnu lesser general public license", "lgpl", 3),
    ("licensed under the gnu affero general public license", "agpl", 3),
    ("subject to the terms of the mozilla public license", "mpl", 3),
    ("redistribution and use in source and binary forms", "bsd", 3),
    ("licensed under cc by 4 0", "cc-by", 1),
    ("licensed under cc by sa 4 0", "cc-by-sa", 1),
    ("licensed under cc by nd 4 0", "cc-by-nd", 1),
    ("licensed under cc by nc 4 0", "cc-by-nc", 1),
    ("licensed under cc by nc sa 4 0", "cc-by-nc-sa", 1),
    ("licensed under cc by nc nd 4 0", "cc-by-nc-nd", 1),
    ("all rights reserved", "all-rights-reserved", 1),
)
SPANS = ("array<struct<label: string, exact: boolean, first_word: long, end_word: long, "
         "errors: int, similarity: double>>")
#: All ASCII characters but digits and letters separate words.
SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


@cache
def matchers(notices: tuple):
    """Automaton over the parts of all notices, and a bounded-error pattern per notice."""
    import ahocorasick
    import regex

    parts: dict[str, list[tuple[int, int]]] = {}
    for number, (text, _, errors) in enumerate(notices):
        cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
        for start, end in zip(cuts, cuts[1:]):
            parts.setdefault(text[start:end], []).append((number, start))
    automaton = ahocorasick.Automaton()
    for part, uses in parts.items():
        automaton.add_word(part, (len(part), uses))
    automaton.make_automaton()
    patterns = [regex.compile(rf"(?b)(?<![^ ])(?:{text}){{e<={errors}}}(?![^ ])")
                for text, _, errors in notices]
    return automaton, patterns


def fuzzy_matches(text: str, notices: tuple = NOTICES) -> list[tuple[int, int, int, int]]:
    """(errors, start, end, notice number) of notices in a text of words and single spaces."""
    automaton, patterns = matchers(notices)
    windows: dict[int, list[list[int]]] = {}
    for last, (size, uses) in automaton.iter(text):
        for number, offset in uses:
            notice, _, errors = notices[number]
            start = last + 1 - size - offset - errors
            end = start + len(notice) + 2 * errors
            own = windows.setdefault(number, [])
            if own and start <= own[-1][1]:
                own[-1][0] = min(own[-1][0], start)
                own[-1][1] = max(own[-1][1], end)
            else:
                own.append([start, end])
    found = []
    for number, spans in windows.items():
        for start, end in spans:
            # No match reaches past the window. One more character shows whether its last word ends there.
            found += [(sum(m.fuzzy_counts), *m.span(), number) for m in
                      patterns[number].finditer(text, max(start, 0), min(end + 1, len(text)))]
    taken: list[tuple[int, int, int, int]] = []
    reach = -1
    group: list[tuple[int, int, int, int]] = []
    for match in sorted(found, key=lambda m: m[1]):
        if match[1] >= reach:
            taken += best_of(group)
            group = []
        group.append(match)
        reach = max(reach, match[2])
    return taken + best_of(group)


def best_of(group: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """From overlapping matches those with the fewest errors, then the longest, apart."""
    kept: list[tuple[int, int, int, int]] = []
    for match in sorted(group, key=lambda m: (m[0], m[1] - m[2], m[1], m[3])):
        if all(match[2] <= other[1] or match[1] >= other[2] for other in kept):
            kept.append(match)
    return kept


def scan_text(text: str | None, phrases: dict[str, str], notices: tuple) -> tuple[int, list[tuple]]:
    """Number of words and all spans of one text."""
    words = (text or "").encode().lower().translate(SEPARATORS).split()
    joined = b" ".join(words)
    padded = b" " + joined + b" "
    gaps = np.flatnonzero(np.frombuffer(padded, "u1") == 32)
    spans = []
    for phrase, label in phrases.items():
        wanted = f" {phrase} ".encode()
        at = padded.find(wanted)
        while at >= 0:
            first = int(np.searchsorted(gaps, at))
            spans.append((label, True, first, first + phrase.count(" ") + 1, 0, 1.0))
            at = padded.find(wanted, at + 1)
    plain = joined.decode(errors="replace")
    gaps = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), "<u4") == 32)
    for errors, start, end, number in fuzzy_matches(plain, notices):
        notice, label, _ = notices[number]
        first, last = (int(place) for place in np.searchsorted(gaps, [start, end]))
        spans.append((label, False, first, last + 1, errors,
                      1 - errors / len(notice)))
    return len(words), sorted(spans, key=lambda s: (s[2], s[3], s[0], s[1]))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: tuple = NOTICES) -> DataFrame:
    """doc_id, n_words and spans (exact phrases and fuzzy notices, in word positions)."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("label", "exact", "first_word", "end_word", "errors", "similarity")
        for frame in frames:
            scans = [scan_text(text, phrases, notices) for text in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_words": [n for n, _ in scans],
                "spans": [[dict(zip(names, span)) for span in spans] for _, spans in scans]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_words long, spans {SPANS}")
