"""Texts and columns that the document operators must not stumble over; all are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np

from txmonitor.llm import language, mixing, pieces, toxicity
from txmonitor.llm.queries import PIECE_MODEL


def test_long_words_are_encoded_as_the_library_does(monkeypatch):
    encoder = pieces.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    rnd = random.Random(6)
    texts = ["".join(rnd.choice("abcABC+/=019é漢") for _ in range(size)) for size in (499, 501, 40_000)]
    texts += [f"short {texts[1]} words {texts[0]} between", "the" * 5000, "x" * 30_000]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [[*ids, encoder.library.eos_id()] for ids in encoder.library.encode(texts)]
    monkeypatch.setattr(pieces, "LONG_WORD", 2)
    words = ["".join(rnd.choice("abthe ing漢▁") for _ in range(rnd.randint(1, 25))) for _ in range(3000)]
    assert [ids.tolist() for ids in encoder.encode(words)] == [[*ids, encoder.library.eos_id()] for ids in encoder.library.encode(words)]


def test_only_letters_have_a_language():
    model = language.LanguageModel({"en": "en"}, [], np.zeros((language.BUCKETS, 0)))
    assert [model.predict(text)[0] for text in (None, "", "5² = 25", "½ ① _ Ⅷ", "²x")] == ["und"] * 4 + ["en"]


def test_toxic_places_are_those_of_the_original_text():
    model = toxicity.ToxicityModel({"bad": 9.0}, -4.0, np.zeros((2, 2)))
    text = "İİİ é BAD word"
    chances, _ = model.marginals([text])
    (span,) = toxicity._runs(text, chances.tolist(), 0.5)
    assert text[span["start"] : span["end"]] == "BAD"


def test_mixing_keeps_columns_with_any_name(spark):
    names = ["_source", "_slot", "_block", "_of", "_part", "_named", "_row"]
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('s', id % 3) AS source", *(f"id AS {name}" for name in names))
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == 200 and all(row[name] == row.doc_id for row in mixed for name in names)
