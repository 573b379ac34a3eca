from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from itertools import combinations

import pytest

from txmonitor.llm import lattice
from txmonitor.llm.queries import PIECE_MODEL


def test_forward_sums_all_segmentations():
    weights = {b" ": -1.0, b"a": -2.0, b"b": -3.0, b" a": -2.5, b"ab": -1.5, b"ba": -4.0, b" ab": -3.5}
    text, total = b" aba", 0.0
    for size in range(len(text)):
        for cuts in combinations(range(1, len(text)), size):
            pieces = [text[a:b] for a, b in zip((0, *cuts), (*cuts, len(text)))]
            total += math.exp(sum(weights[p] for p in pieces)) if all(p in weights for p in pieces) else 0
    assert lattice.Lattice(weights).forward(b"aba")[-1] == pytest.approx(math.log(total))
    found = Counter()
    lattice.Lattice(weights).expected(b"aba", 3, found)
    assert sum(len(piece) * times for piece, times in found.items()) == pytest.approx(3 * len(text))


def test_counts_and_base_score_follow_their_formulas(spark):
    texts = ["The cat\tsat", "the dog", None, "", "  ", "Ärger the CAT zzz", "new words only here", "the " * 300, "x" * 500]
    rows = [(i, texts[i % len(texts)], "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score string")
    found = {r.doc_id: r for r in lattice.score_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t, _ in rows}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, own in tokens.items() if i not in held for t in own)
    total = sum(counts.values())
    assert {i for i, r in found.items() if r.held_out} == held and len(found) == 60
    for i, own in tokens.items():
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert -1e5 < row.score < 0
    assert lattice.score_documents(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).count() == 0
