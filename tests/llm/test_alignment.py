"""Alignment of two vocabularies' tokens against a plain search for common ends."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txmonitor.llm import alignment

PARTS = [" ", " ", "  ", "\n", "\t", "a", "the", "'s", "1", "23", "é", "漢字", "😀", "▁", "\x00", "\x85", "\r", ".", "<s>", "<|endoftext|>", "x" * 30, "\xa0", "ing"]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def tokens(files):
    """Both encodings of a whole text as ``(id, first byte, end)``, or None where bytes get lost."""
    left, right = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    left.encode_special_tokens = True

    def both(text: str | None):
        if not text:
            return None
        right_ids = right.encode(text)
        pieces = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(right_ids, map(right.id_to_piece, right_ids))]
        if b"".join(pieces) != f" {text}".encode():
            return None
        found = left.encode(f" {text}", add_special_tokens=False)
        starts = np.cumsum([0, *(len(token) for token in found.tokens)])  # an entry has one letter for each byte
        ends = np.cumsum([0, *map(len, pieces)])
        return [*zip(found.ids, starts, starts[1:])], [*zip(right_ids, ends, ends[1:])]

    return both


def plain(a: list, b: list) -> tuple[str, Counter]:
    cuts = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = [
        ",".join(str(i) for i, _, end in a if start < end <= cut) + "|" + ",".join(str(i) for i, _, end in b if start < end <= cut)
        for start, cut in zip([0, *cuts], cuts)
    ]
    return ";".join(groups), Counter((i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f))


def test_summary_equals_a_plain_alignment(spark, files, tokens):
    rnd = random.Random(3)
    texts = ["".join(rnd.choice(PARTS) for _ in range(rnd.randint(1, 14))) for _ in range(400)]
    texts += [None, "", " ", "the", "the", "once▁more", "word " * 5000]
    rows = [(i if i != 7 else None, text, "x", 1) for i, text in enumerate(texts)] + [(3, texts[3], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, n_a int")

    expected, linked = [], []
    for doc_id, text, *_ in rows:
        both = tokens(text)
        groups, links = plain(*both) if both and len(both[0]) < 100 else ("", Counter())
        if both and len(both[0]) >= 100:  # the long text repeats one word
            one, (pair,) = plain(*[[side[0]] for side in both])[0], plain(*[[side[0]] for side in both])[1]
            groups, links = ";".join([one] * 5000 + [f"{both[0][-1][0]}|{both[1][-1][0]}"]), Counter({pair: 5000, (both[0][-1][0], both[1][-1][0]): 1})
        linked.append(links)
        sizes = [*map(len, both)] if both else [0, 0]
        expected.append([doc_id, *sizes, len(groups.split(";")) if groups else 0, sum(links.values()), sha256(groups.encode()).hexdigest() if groups else ""])
    docs_with = Counter(pair for links in linked for pair in links)
    most = Counter()
    for (a, _), count in docs_with.items():
        most[a] = max(most[a], count)
    for row, links in zip(expected, linked):
        best = sum(times for pair, times in links.items() if docs_with[pair] == most[pair[0]])
        row[5:5] = [best, sum(times * docs_with[pair] for pair, times in links.items())]

    found = alignment.alignment_summary(alignment.align_documents(docs, *files)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr(tuple(map(lambda x: x if x is None or isinstance(x, str) else int(x), row))) for row in expected)


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_summary(alignment.align_documents(docs, *files)).collect() == []


def test_common_units_survive_a_full_memory(files, monkeypatch):
    aligner = alignment.Aligner(*files)
    monkeypatch.setattr(alignment, "KEPT_UNITS", 20)
    before = [next(aligner.align([f"the same {i} words"]))[0] for i in range(60)]
    assert before == [next(aligner.align([f"the same {i} words"]))[0] for i in range(60)]
    assert len(aligner.known) <= 30 and "same" in aligner.known
