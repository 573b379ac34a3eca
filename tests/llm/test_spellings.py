"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from txmonitor.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_forms(counts: dict[str, int], least_length: int = 6, least_count: int = 5) -> set[tuple]:
    words = {word: n for word, n in counts.items() if n >= least_count and len(word) >= least_length}
    near = {word: sorted((-n, other) for other, n in words.items() if one_edit(word, other)) for word in words}
    form = {word: found[0][1] if (found := near[word]) and -found[0][0] >= 5 * n else None for word, n in words.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(near[word]), words.get(form[word])) for word, n in words.items()}


@pytest.mark.parametrize("group_words", [4096, 7])
def test_forms_equal_a_comparison_of_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(spellings, "GROUP_WORDS", group_words)
    monkeypatch.setattr(spellings, "BLOCK_WORDS", 16)
    rnd = random.Random(4)
    words = {"".join(rnd.choice("abé") for _ in range(rnd.randint(5, 8))) for _ in range(700)}
    words |= {"x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499}
    counts = {word: int(5 ** rnd.uniform(0.5, 5)) for word in words}
    table = spark.createDataFrame([*counts.items()], "word string, n long")
    assert {tuple(row) for row in spellings.spelling_forms(table).collect()} == plain_forms(counts)


def test_all_lengths_meet(spark):
    words = ["a", "b", "ab", "ba", "abc", "c", "xbc", "abcd"]
    found = spellings.near_words(spark.createDataFrame([(word, 1) for word in words], "word string, n long")).collect()
    assert sorted((row.word, row.near) for row in found) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_counts_and_odd_rows(spark):
    texts = [None, "", "Straße STRASSE straße ÀB àb", "x1y ... x", "don't", "Straße", "Straße"]
    docs = spark.createDataFrame([(text, "n") for text in texts], "text string, word string")
    expected = Counter(word.encode().lower().decode() for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert {row.word: row.n for row in spellings.count_words(docs).collect()} == expected
    assert spellings.spelling_forms(spellings.count_words(docs.limit(0))).collect() == []
