"""Likelihood of documents under a unigram model that counts every way to cut a word into pieces."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txmonitor.llm.common import fold, saved, small_batches, whole_text

HELD_OUT_FOLDS, HELD_OUT_FOLD = 7, 2
KEPT_WORDS = 500_000  # words whose probability one task remembers
CHUNK_ROWS = 10_000  # documents that are counted together, 65,536 at most

Weights = dict[bytes, float]


def vocabulary_weights(model_file: str) -> Weights:
    """Log-probabilities of the pieces of an existing SentencePiece vocabulary, and of all single bytes.

    The scores of a unigram vocabulary are log-probabilities. Those of a vocabulary with merges are minus the
    rank of a piece, which is taken to be as frequent as its rank says by Zipf's law.
    """
    library = SentencePieceProcessor(model_file=model_file)
    special = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
    usual = [i for i in range(len(library)) if not any(kind(i) for kind in special)]
    scores = {library.id_to_piece(i).replace("▁", " ").encode(): library.get_score(i) for i in usual}
    least = min(scores.values(), default=0.0)
    if least < -1000:
        scores = {piece: -math.log(50 - max(score, -1e6)) for piece, score in scores.items()}
        least = min(scores.values())
    for byte in range(256):
        scores.setdefault(bytes([byte]), least)
    return _normal(scores)


def _normal(scores: Weights) -> Weights:
    total = math.log(math.fsum(map(math.exp, scores.values())))
    return {piece: score - total for piece, score in scores.items()}


def _sum(logs: list[float]) -> float:
    most = max(logs)
    return most + math.log(sum([math.exp(value - most) for value in logs])) if len(logs) > 1 else most


class Lattice:
    """All ways to cut a word, with the space before it, into pieces."""

    def __init__(self, weights: Weights) -> None:
        self.weights, self.longest = weights, max(map(len, weights))

    def forward(self, word: bytes) -> list[float]:
        """For each place in the word, the log-probability of all ways to cut what stands before it, taken together."""
        text, weights, sums = b" " + word, self.weights, [0.0]
        for end in range(1, len(text) + 1):
            starts = range(max(0, end - self.longest), end)
            sums.append(_sum([sums[start] + weights[text[start:end]] for start in starts if text[start:end] in weights]))
        return sums

    def expected(self, word: bytes, times: int, into: Counter) -> None:
        """Add how often each piece is expected in ``times`` occurrences of the word."""
        text, weights, before = b" " + word, self.weights, self.forward(word)
        behind = [0.0] * len(before)
        for start in range(len(text) - 1, -1, -1):
            ends = [end for end in range(start + 1, min(len(text), start + self.longest) + 1) if text[start:end] in weights]
            ways = [weights[text[start:end]] + behind[end] for end in ends]
            behind[start] = _sum(ways)
            for end, way in zip(ends, ways):
                into[text[start:end]] += times * math.exp(before[start] + way - before[-1])


def words_of(text: str) -> list[bytes]:
    """What white space separates in the UTF-8 bytes of a text, with A-Z in lower case."""
    return text.encode().lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, times`` over the ``text`` of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, CHUNK_ROWS):
            counts: Counter = Counter()
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "times"])

    return docs.select("text").mapInArrow(run, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))


def fit_pieces(counts: DataFrame, weights: Weights) -> Weights:
    """Fit the weights to the words of a corpus, by one step of expectation maximisation over all their lattices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, found = Lattice(weights), Counter()
        for batch in batches:
            for word, times in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                lattice.expected(word, times, found)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.float64())], ["piece", "times"])

    pieces = counts.select("word", "times").mapInArrow(run, "piece binary, times double").groupBy("piece").agg(F.sum("times"))
    found = {bytes(piece): times for piece, times in pieces.collect()}  # as many rows as the vocabulary has pieces
    return _normal({piece: math.log(found.get(piece, 0.0) + 0.01) for piece in weights})


def _occurrences(docs: DataFrame) -> DataFrame:
    """For each chunk of documents one row for each distinct word, with the places in the chunk of its occurrences.

    One more row for each chunk, without a word, has the ids of its documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(small_batches(batches, CHUNK_ROWS)):
            numbers: dict[bytes, int] = {}
            texts = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                texts.append(np.fromiter([numbers.setdefault(word, len(numbers)) for word in words], "int64", len(words)))
            places = np.repeat(np.arange(len(texts), dtype="uint16"), [*map(len, texts)])
            words = np.concatenate([*texts, np.zeros(0, "int64")])
            ends = np.cumsum(np.bincount(words, minlength=len(numbers)))
            blob = places[np.argsort(words, kind="stable")].tobytes()
            offsets = np.append(0, 2 * ends).astype("int32")
            where = pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(offsets), pa.py_buffer(blob)])
            chunk = pa.array(np.full(len(numbers) + 1, TaskContext.get().partitionId() << 32 | number))
            ids = pa.concat_arrays([pa.nulls(len(numbers), pa.list_(pa.int64())), pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64()))])
            arrays = [pa.array([*numbers, None], pa.binary()), chunk, pa.concat_arrays([where, pa.nulls(1, pa.binary())]), ids]
            yield pa.RecordBatch.from_arrays(arrays, ["word", "chunk", "places", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "word binary, chunk long, places binary, ids array<bigint>")


def _document_sums(rows: DataFrame, weights: Weights, unseen: float) -> DataFrame:
    """Add up ``seen``, ``base`` and ``score`` of all words of each document; words without a score get theirs here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, known = Lattice(weights), {}
        current, ids, sums = None, [], np.zeros((4, 1 << 16))

        def finished() -> pa.RecordBatch:
            columns = [pa.array(ids, pa.int64()), *(pa.array(row[: len(ids)]) for row in sums)]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "words", "seen", "base", "score"])

        for batch in batches:
            chunks = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.append(True, chunks[1:] != chunks[:-1]))
            for start, end in zip(cuts, np.append(cuts[1:], len(chunks))):
                if chunks[start] != current:
                    if current is not None:
                        yield finished()
                    current, ids, sums = chunks[start], [], np.zeros((4, 1 << 16))
                part = batch.slice(start, end - start)
                for own in part.column(5).drop_null().to_pylist():
                    ids = own
                scores = part.column(4).to_numpy(zero_copy_only=False).copy()
                for row in np.flatnonzero(part.column(1).is_valid().to_numpy(zero_copy_only=False)):
                    word = part.column(1)[int(row)].as_py()
                    if word not in known:
                        if len(known) > KEPT_WORDS:
                            known.clear()
                        known[word] = unseen + lattice.forward(word)[-1] / math.log(10)
                    scores[row] = known[word]
                places = part.column(2).to_pylist()
                times = np.array([len(place or b"") // 2 for place in places])
                where = np.frombuffer(b"".join(filter(None, places)), "uint16")
                seen = part.column(3).to_numpy(zero_copy_only=False)
                values = (np.ones(len(times)), seen > 0, np.log10(seen + 1), scores)
                sums += [np.bincount(where, np.repeat(value, times), 1 << 16) for value in values]
        if current is not None:
            yield finished()

    ordered = rows.repartition("chunk").sortWithinPartitions("chunk")
    columns = ordered.select("chunk", "unknown", "places", "times", "score", "ids")
    return columns.mapInArrow(run, "doc_id long, words double, seen double, base double, score double")


def score_documents(docs: DataFrame, model_file: str, discount: float = 0.75) -> DataFrame:
    """Log10 probability of every whole text, learned from six sevenths of the documents.

    Words are what white space separates, with A-Z in lower case; each text ends with one more token. A word's
    probability is that of all its segmentations into the pieces of the vocabulary in ``model_file``,
    with weights fitted to all training words. A training word is also a piece of its own: it keeps its count
    less ``discount``, and what that leaves is shared by all words according to their pieces.

    Rows whose ``doc_id`` has a CRC-32 that leaves 2 when divided by seven are never learned from. Returns one
    row for each input row: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. ``n_known``
    counts tokens that occur in the training texts, ``train_tokens`` is their number of tokens, and ``base_score``
    comes from counts with one added. Missing and empty texts have the end alone. Without training
    documents, words get the probability of their pieces alone.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    training = texts.where(fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD)
    counts = saved(word_counts(training))
    ends = training.count()
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("times"), F.lit(0))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    weights = fit_pieces(counts, vocabulary_weights(model_file))
    spare = math.log10(discount * distinct / total) if total else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(weights)
        for batch in batches:
            pieces = [lattice.forward(word)[-1] / math.log(10) for word in batch.column(0).to_pylist()]
            scores = np.log10((batch.column(1).to_numpy() - discount) / total + 10 ** (spare + np.array(pieces)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], ["word", "times", "score"])

    scored = counts.mapInArrow(run, "word binary, times long, score double")
    rows = _occurrences(texts).join(scored, "word", "left").select(
        "chunk",
        F.when(F.col("score").isNull(), F.col("word")).alias("unknown"),
        "places",
        F.coalesce("times", F.lit(0)).alias("times"),
        "score",
        "ids",
    )
    base_end, base_all = math.log10(ends + 1), math.log10(total + distinct + 1)
    return _document_sums(rows, weights, spare).select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType),
        (fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        (F.col("words") + 1).cast("long").alias("n_tokens"),
        (F.col("seen") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + base_end - (F.col("words") + 1) * base_all).alias("base_score"),
        (F.col("score") + base_end - base_all).alias("score"),
    )
