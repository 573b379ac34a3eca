from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from txmonitor.llm import suffixes


def plain_removal(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((bytes(b for b, g in zip(t, gone) if not g), runs))
    return found


def made_up_texts(seed: int) -> list[str | None]:
    """Random texts that share passages, repeat themselves or are copies of each other."""
    draw = random.Random(seed)
    word = lambda n: "".join(draw.choice("abcdeé ") for _ in range(n))
    shared = [word(40) for _ in range(4)]
    texts = [word(draw.randint(0, 60)) + draw.choice(shared) + word(draw.randint(0, 60)) for _ in range(40)]
    texts += [word(30) + shared[0][5:30] + word(5) + shared[0][3:33], texts[0], texts[0], texts[1][:-3] + "xyz", "a" * 70, "ab" * 30]
    return [*texts, "", None, "short"]


@pytest.mark.parametrize("crowd", [50_000, 3])  # the small limit sends common anchors the other way
def test_removal_equals_counting_every_string(spark, crowd):
    texts = made_up_texts(5)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, anchor string")
    found = suffixes.remove_repeats(docs, length=20, spread=8, crowd=crowd).orderBy("doc_id").collect()
    expected = plain_removal([(t or "").encode() for t in texts], 20)
    assert [(bytes(r.kept), len(r.removed)) for r in found] == expected
    assert [r.n_bytes for r in found] == [len((t or "").encode()) for t in texts]


def test_odd_ids_and_empty_table(spark):
    text = "the same passage twice over " * 3
    docs = spark.createDataFrame([(None, text), (None, "other"), (1, text[:40]), (1, text[:40]), (1, "else")], "doc_id int, text string")
    found = {(r.doc_id, bytes(r.kept)) for r in suffixes.remove_repeats(docs, 20, 8).collect()}
    assert found == {(None, b""), (None, b"other"), (1, b""), (1, b"else")}
    assert suffixes.removal_digests(suffixes.remove_repeats(docs.limit(0))).count() == 0


def test_long_text_is_cut_alike_in_pieces(monkeypatch):
    text = bytes(random.Random(3).choices(b"abcd", k=5000))
    monkeypatch.setattr(suffixes, "PIECE", 700)
    starts = [s for _, _, first, count, _ in suffixes.sections(text, 50, 20) for a, n in zip(first, count) for s in range(a, a + n)]
    assert starts == [*range(len(text) - 49)]


def test_least_between():
    values = np.random.default_rng(1).integers(0, 99, 200)
    start = np.random.default_rng(2).integers(0, 100, 500)
    end = start + np.random.default_rng(3).integers(1, 100, 500)
    assert suffixes._least_between(values, start, end).tolist() == [values[a:b].min() for a, b in zip(start, end)]
