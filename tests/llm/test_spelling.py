"""Spelling groups against a comparison of every word with every other one."""

import random
import re
from collections import Counter

import pytest

from marketlens.llm.spelling import choose_pivots, spelling_variants


def one_error_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_brute_force(texts):
    counts = Counter(word for text in texts if text for word in re.findall(
        "[a-zÀ-ÿ]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text)))
    counts = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    near = {a: [b for b in counts if one_error_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (counts[word], len(near[word]), form[word], counts.get(form[word]), root)
    return rows


def found(spark, rows, schema="text string"):
    result = spelling_variants(spark.createDataFrame(rows, schema)).collect()
    assert len({row.word for row in result}) == len(result)
    return {row.word: (row.n, row.n_near, row.form, row.form_n, row.root) for row in result}


def random_words(seed, letters, n):
    """Made-up words, many of them one or two errors apart, with very different counts."""
    draws = random.Random(seed)
    words = ["".join(draws.choices(letters, k=draws.randint(4, 9))) for _ in range(n)]
    for word in list(words):
        at, letter = draws.randrange(len(word)), draws.choice(letters)
        words += [word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]]
    return [word for word in words for _ in range(draws.choice([1, 3, 4, 7, 15, 40]))]


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "ÀÉaeßtrn"])
def test_groups_equal_brute_force(spark, letters):
    words = random_words(len(letters), letters, 60)
    random.Random(1).shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    expected = by_brute_force(texts)
    assert any(row[4] != word and row[2] != row[4] for word, row in expected.items())  # chains
    assert found(spark, [(text,) for text in texts]) == expected


def test_odd_rows(spark):
    long_word = "ab" * 10_000
    texts = [None, "", "...", "Ünder ünder", long_word, long_word, long_word, long_word + "a\n" * 3 + long_word + "a",
             f"{long_word}a {long_word}a", "aaaaaa aaaaaa aaaaaa aaaaa-aaaaa_aaaaa aaaaaaa aaaaaaa aaaaaaa",
             "HOUSE house House houSe houses houses houses", "HOUSE house House houSe"]
    expected = by_brute_force(texts)
    assert expected["house"][1] == 1 and expected["houses"][2] == "house"
    rows = [(text, "clash", 1) for text in texts]
    assert found(spark, rows, "text string, word string, n int") == expected


def test_empty_table(spark):
    assert found(spark, []) == {}
    assert found(spark, [("too few words here",)]) == {}


def test_pivots_are_the_rarest_pair_without_overlap():
    assert set(choose_pivots([(0, 4), (1, 5), (2, 3)], 2)) == {(1, 5), (2, 3)}
    assert set(choose_pivots([(0, 0), (1, 1), (5, 2), (9, 3)], 2)) == {(0, 0), (5, 2)}
