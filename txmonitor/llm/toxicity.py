"""Toxic passages in documents, tagged word by word with a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor.llm.common import fold, saved, small_batches, whole_text

HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2
STEMS = (4, 5, 6, 7, 8)  # numbers of letters at the beginning of a word that are features
THRESHOLD = 0.3  # score from which a document counts as toxic
KEPT_WORDS = 1_000_000  # scored words that one worker remembers before it starts anew

_words = re.compile(r"[^\W\d_]+").findall
_places = re.compile(r"[^\W\d_]+").finditer
SAME_WORDS = r"([\p{L}\p{Nl}\p{No}]+)"  # the same words in Spark


def lower(text: str) -> str:
    """``text`` in lower case with every character in its place; only this letter would become two."""
    return text.replace("İ", "i").lower()


def word_features(word: str) -> tuple[str, ...]:
    """What the model sees of a word in lower case: the word itself and its beginnings of some length."""
    return (word, *(f"{word[:size]}*" for size in STEMS if len(word) > size))


def forward_backward(gain: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of many two-state chains at once.

    ``gain`` has, for all words of all chains in a row, how much more the word speaks for the toxic state
    than for the other, and ``moves[i, j]`` is the weight of state ``j`` behind state ``i``, both in logs.
    Returns the probability of the toxic state for each word, and the expected number of each move.
    """
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, longest = starts[order], int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), "left")  # chains with a word at each place
    step, emit = np.exp(moves), np.exp(np.clip(gain, -30, 30))
    ahead, behind = np.ones((2, len(gain))), np.ones((2, len(gain)))
    total = np.zeros((2, 2))
    for place in range(longest):
        at = starts[: active[place]] + place
        state = step.T @ ahead[:, at - 1] if place else np.ones((2, len(at)))
        state[1] *= emit[at]
        ahead[:, at] = state / state.sum(axis=0)
    for place in range(longest - 2, -1, -1):
        at = starts[: active[place + 1]] + place
        following = behind[:, at + 1].copy()
        following[1] *= emit[at + 1]
        state = step @ following
        behind[:, at] = state / state.sum(axis=0)
        pairs = ahead[:, None, at] * step[:, :, None] * following[None]
        total += (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)
    both = ahead * behind
    return both[1] / np.maximum(both.sum(axis=0), 1e-300), total


@dataclass
class ToxicityModel:
    """Weights of the features, of the moves between the states, and of the figures that make a document's score."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    scale: tuple[float, ...] = (0.0, 1.0, 0.0)
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def gains(self, words: list[str]) -> np.ndarray:
        """How much each word speaks for the toxic state."""
        for word in set(words).difference(self.known):
            self.known[word] = self.bias + sum(self.weights.get(feature, 0.0) for feature in word_features(word))
        return np.fromiter(map(self.known.__getitem__, words), "float64", len(words))

    def marginals(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the toxic state for all words of all texts, and the number of words of each text."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        words = [_words(lower(text)) for text in texts]
        lengths = np.fromiter(map(len, words), "int64", len(words))
        gains = self.gains([*chain.from_iterable(words)])
        return forward_backward(gains, lengths, self.moves)[0], lengths

    def scores(self, marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each text that it is labelled toxic."""
        return 1 / (1 + np.exp(-np.array(self.scale) @ summary(marginals, lengths)))


def summary(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What the score of a text rests on: the toxicity of its words taken together, and their number, both in logs.

    The first is minus the log of the probability that no word is toxic, taking words one by one.
    """
    sums = np.concatenate([[0.0], np.cumsum(-np.log1p(-np.minimum(marginals, 1 - 1e-9)))])
    ends = np.cumsum(lengths)
    toxic = np.maximum(sums[ends] - sums[ends - lengths], 0)
    return np.stack([np.ones(len(lengths)), np.log(toxic + 1e-6), np.log(lengths + 1.0)])


def toxic_features(labelled: DataFrame, least: int = 6, share: float = 0.6) -> DataFrame:
    """Features that stand in ``least`` toxic documents or more, and there with ``share`` of all their words."""
    words = F.explode(F.regexp_extract_all(F.lower(F.replace("text", F.lit("İ"), F.lit("i"))), F.lit(SAME_WORDS))).alias("word")
    counted = labelled.select("doc_id", "toxic", words).groupBy("doc_id", "toxic", "word").agg(F.count("*").alias("times"))
    stems = [F.when(F.length("word") > size, F.concat(F.left("word", F.lit(size)), F.lit("*"))) for size in STEMS]
    seen = counted.select("doc_id", "toxic", "times", F.explode(F.array("word", *stems)).alias("feature")).where("feature IS NOT NULL")
    by_document = seen.groupBy("feature", "doc_id", "toxic").agg(F.sum("times").alias("times"))
    counts = by_document.groupBy("feature").agg(
        F.sum("toxic").alias("documents"), F.sum("times").alias("times"), F.sum(F.col("times") * F.col("toxic")).alias("toxic_times")
    )
    return counts.where((F.col("documents") >= least) & (F.col("toxic_times") >= share * F.col("times")))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``doc_id, text, toxic`` of the documents behind ``rows`` labels of 0 or 1, those with the lowest hashes of their ids."""
    usable = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return saved(docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id"))


def fit_toxicity(labelled: DataFrame, chain_rows: int = 2000, rounds: int = 40) -> ToxicityModel:
    """Fit the model on ``doc_id, text`` and a ``toxic`` label of 0 or 1.

    The labels belong to documents, so words are labelled first: in toxic documents those with a feature that
    hardly occurs elsewhere, by counts over all the given documents; no word in the others. The random field
    then learns from the words of at most ``chain_rows`` of them, those with the lowest hashes of their ids,
    and a logistic curve turns what it finds into the probability of the document's label.
    """
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(chain_rows).toPandas()
    toxic = sample.toxic.to_numpy("float64")
    if len(np.unique(toxic)) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.0
        odds = float(np.log((share * len(toxic) + 0.5) / ((1 - share) * len(toxic) + 0.5)))
        return ToxicityModel({}, -5.0, np.zeros((2, 2)), (odds, 0.0, 0.0))
    marks = {feature for (feature,) in toxic_features(labelled).select("feature").collect()}

    words = [_words(lower(text)) for text in sample.text]
    lengths = np.fromiter(map(len, words), "int64", len(words))
    flat = [*chain.from_iterable(words)]
    names = {word: number for number, word in enumerate(dict.fromkeys(flat))}
    word_of = np.fromiter(map(names.__getitem__, flat), "int64", len(flat))
    marked = np.array([any(feature in marks for feature in word_features(word)) for word in names], bool)
    target = marked[word_of] & np.repeat(toxic > 0, lengths)

    features = {feature: number for number, feature in enumerate(dict.fromkeys(chain.from_iterable(map(word_features, names))))}
    owner, feature_of = np.array(
        [(number, features[feature]) for word, number in names.items() for feature in word_features(word)], "int64"
    ).T
    inner = np.ones(len(flat), bool)
    inner[np.cumsum(lengths[lengths > 0]) - 1] = False
    before = np.flatnonzero(inner)
    seen_moves = np.bincount(2 * target[before] + target[before + 1], minlength=4).reshape(2, 2)
    seen_words = np.bincount(word_of, target, len(names))

    weights, bias, moves = np.zeros(len(features)), -4.0, np.zeros((2, 2))
    squares, bias_square, move_squares = np.full(len(features), 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(rounds):  # adaptive gradient steps on the likelihood of the word labels, with a small penalty
        gain = bias + np.bincount(owner, weights[feature_of], len(names))
        found, expected_moves = forward_backward(gain[word_of], lengths, moves)
        by_word = seen_words - np.bincount(word_of, found, len(names))
        slope = np.bincount(feature_of, by_word[owner], len(features)) - 0.01 * weights
        move_slope = seen_moves - expected_moves - 0.01 * moves
        squares += slope**2
        move_squares += move_slope**2
        bias_square += by_word.sum() ** 2
        weights += slope / np.sqrt(squares)
        moves += 0.3 * move_slope / np.sqrt(move_squares)
        bias += 0.3 * by_word.sum() / np.sqrt(bias_square)
    heavy = np.abs(weights) > 0.05
    kept = {feature: float(weights[number]) for feature, number in features.items() if heavy[number]}
    model = ToxicityModel(kept, float(bias), moves)

    inputs = summary(*model.marginals(sample.text.tolist()))
    scale = np.zeros(len(inputs))
    for _ in range(25):  # Newton steps of a logistic regression, with a small penalty
        chance = 1 / (1 + np.exp(-scale @ inputs))
        curve = (inputs * (chance * (1 - chance))) @ inputs.T + 0.01 * np.eye(len(inputs))
        scale = scale + np.linalg.solve(curve, inputs @ (toxic - chance) - 0.01 * scale)
    model.scale = tuple(scale.tolist())
    model.known = {}
    return model


def toxic_spans(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """Score of every whole text, and where its toxic words are.

    Returns ``doc_id, score, spans``, one row for each input row. ``spans`` has the start and end of each run
    of words that are toxic with a probability of ``least`` or more, counted in characters of the text, with
    the highest probability among them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            marginals, lengths = model.marginals(texts)
            scores = model.scores(marginals, lengths)
            spans: list[list[dict]] = [[] for _ in texts]
            ends = np.cumsum(lengths)
            for number in np.unique(np.searchsorted(ends, np.flatnonzero(marginals >= least), "right")).tolist():
                chances = marginals[ends[number] - lengths[number] : ends[number]].tolist()
                spans[number] = _runs(texts[number], chances, least)
            kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, kinds)], ["doc_id", "score", "spans"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, score double, spans array<struct<start: int, end: int, chance: double>>")


def _runs(text: str, chances: list[float], least: float) -> list[dict]:
    runs: list[dict] = []
    going = False
    for word, chance in zip(_places(text), chances, strict=True):
        if chance >= least:
            if going:
                runs[-1] |= {"end": word.end(), "chance": max(chance, runs[-1]["chance"])}
            else:
                runs.append({"start": word.start(), "end": word.end(), "chance": chance})
        going = chance >= least
    return runs


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Toxicity of every document, learned from ``sample_rows`` labelled ones at most.

    ``labels`` has ``doc_id`` and ``toxic``; rows whose ``doc_id`` has a CRC-32 that leaves 2 when divided by
    four are never learned from. Returns one row for each row of ``docs``: ``doc_id, held_out, score,
    predicted, spans``. Missing and empty texts get the score of a text without toxic words. Without
    labels of both kinds, all scores are the share of toxic labels.
    """
    model = fit_toxicity(labelled_sample(docs, labels.where(fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD), sample_rows))
    return toxic_spans(docs, model).select(
        "doc_id",
        (fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )
