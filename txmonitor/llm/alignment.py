"""Alignment of the tokens that a byte-level and a SentencePiece vocabulary make of the same text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from txmonitor.llm.common import small_batches, stored, whole_text

SPACE = "▁"  # stands for a space inside the pieces of a SentencePiece vocabulary
KEPT_UNITS = 700_000  # aligned units that one worker remembers at most, about 300 MB
BROADCAST_LINKS = 2_000_000  # linked pairs of ids that are sent to all executors at most, 48 MB

#: How byte-level vocabularies part a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Neither vocabulary joins characters across a single space with a text on both sides, so texts are cut there.
_cut = re.compile(r"(?<! ) (?=\S)").split
_odd_space = re.compile(r" (?:\s|\Z)").search


def shared_cuts(ends: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two tokenisations of the same bytes end a token together, as numbers of tokens before each such place.

    ``ends`` and ``other`` are the rising byte offsets behind the tokens; the last ones are equal. An
    interval of tokens is divided at the common end nearest to its middle, which a bisection of the
    other side finds, and both halves are divided again. What has no common end inside stays one group.
    All intervals of one depth are looked at together; each tries one more token in every round.
    """
    shared = np.zeros(len(ends), bool)
    shared[-1:] = True
    first, last, tried = np.zeros(1, "int64"), np.array([len(ends) - 1]), np.zeros(1, "int64")
    while True:
        divisible = tried < last - first
        first, last, tried = first[divisible], last[divisible], tried[divisible]
        if not len(first):
            break
        place = (first + last - 1) // 2 + (tried + 1) // 2 * np.where(tried % 2, 1, -1)
        found = other[np.searchsorted(other, ends[place])] == ends[place]
        cuts, rest = place[found], ~found
        shared[cuts] = True
        fresh = np.zeros(2 * len(cuts), "int64")
        first, last, tried = (
            np.concatenate([first[found], cuts + 1, first[rest]]),
            np.concatenate([cuts, last[found], last[rest]]),
            np.concatenate([fresh, tried[rest] + 1]),
        )
    places = np.flatnonzero(shared)
    return places + 1, np.searchsorted(other, ends[places]) + 1


def units(text: str) -> list[str]:
    """The parts of a space and ``text`` that both vocabularies encode on their own, each without its first space."""
    if not _odd_space(text) and text[:1].strip():
        return text.split(" ")
    first, *others = _cut(f" {text}")
    return [first[1:], *others] if first else others


class Aligner:
    """Tokens, groups and links of texts, learned once for each distinct unit of them.

    ``byte_file`` is the JSON file of a byte-level vocabulary that keeps white space, ``piece_file`` a
    SentencePiece model with byte fallback.
    """

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.right = right = SentencePieceProcessor(model_file=piece_file)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in an entry
        hidden = sorted(set(range(256)).difference(shown))
        spelled = {chr(byte): byte for byte in shown} | {chr(256 + place): byte for place, byte in enumerate(hidden)}
        vocabulary = Tokenizer.from_file(byte_file)
        entries = vocabulary.get_vocab()
        self.left_bytes = [b""] * (max(entries.values()) + 1)
        for entry, number in entries.items():
            self.left_bytes[number] = bytes(spelled[letter] for letter in entry) if spelled.keys() >= set(entry) else entry.encode()
        # Ids follow the order of merges, so they are ranks too; this encoder is several times faster for short texts.
        special = {token.content for token in vocabulary.get_added_tokens_decoder().values()}
        ranks = {self.left_bytes[number]: number for entry, number in entries.items() if entry not in special}
        self.left = Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.right_bytes = [
            bytes([int(piece[3:5], 16)]) if right.is_byte(number) else piece.replace(SPACE, " ").encode()
            for number, piece in enumerate(map(right.id_to_piece, range(len(right))))
        ]
        self.left_sizes, self.right_sizes = (np.fromiter(map(len, side), "int64") for side in (self.left_bytes, self.right_bytes))
        ids = [*map(str, range(max(len(self.left_bytes), len(self.right_bytes))))]
        self.names = np.array([[name + mark for name in ids] for mark in ",|;"], object)
        self.blank = right.piece_to_id(SPACE)
        self.known: dict[str, int] = {}
        self.groups: list[str] = []  # with a semicolon behind each group
        self.links: list[bytes] = []  # both ids of every link, as two 32-bit numbers
        self.sizes = np.zeros((0, 3), "int64")  # left tokens, right tokens, groups; none where bytes differ
        self.uses = np.zeros(0, "int64")

    def make_room(self) -> None:
        """Forget the less used half of the known units."""
        kept = np.flatnonzero(self.uses > np.median(self.uses))
        names, places = [*self.known], kept.tolist()
        self.known = {names[place]: number for number, place in enumerate(places)}
        self.groups, self.links = ([*map(column.__getitem__, places)] for column in (self.groups, self.links))
        self.sizes, self.uses = self.sizes[kept], np.zeros(len(kept), "int64")

    def learn(self, new: list[str]) -> None:
        texts = [f" {unit}" for unit in new]
        left = [*map(self.left.encode_ordinary, texts)]
        right = [ids or [self.blank] for ids in self.right.encode(new, num_threads=1)]
        same = self._same_bytes(texts, left, right)
        if not all(same):
            for place in np.flatnonzero(~np.array(same)):
                left[place] = right[place] = []
        a, b = (np.fromiter(chain.from_iterable(side), "int64") for side in (left, right))
        a_ends, b_ends = np.cumsum(self.left_sizes[a]), np.cumsum(self.right_sizes[b])
        a_cuts, b_cuts = shared_cuts(a_ends, b_ends)

        # The names of all ids in the order of the groups, with what follows each of them.
        a_marks, b_marks = np.zeros(len(a), "int64"), np.zeros(len(b), "int64")
        a_marks[a_cuts - 1], b_marks[b_cuts - 1] = 1, 2
        a_group, b_group = (np.cumsum(marks > 0) - (marks > 0) for marks in (a_marks, b_marks))
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        names = self.names[np.concatenate([a_marks, b_marks])[order], np.concatenate([a, b])[order]].tolist()

        # A token is linked to all that end behind its first byte and begin before its last one.
        first = np.searchsorted(b_ends, a_ends - self.left_sizes[a], "right")
        linked = np.searchsorted(b_ends, a_ends) - first + 1
        starts = np.cumsum(linked) - linked
        partner = np.arange(linked.sum()) - np.repeat(starts - first, linked)
        blob = np.stack([np.repeat(a, linked), b[partner]], axis=1).astype("int32").tobytes()

        counts = np.column_stack([np.fromiter(map(len, side), "int64", len(new)) for side in (left, right)])
        ends = np.cumsum(counts, axis=0)
        group_ends = np.searchsorted(a_cuts, ends[:, 0], "right")
        self.known.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        bounds = [0, *ends.sum(axis=1).tolist()]
        self.groups += ["".join(names[start:end]) for start, end in zip(bounds, bounds[1:])]
        bounds = [0, *(8 * np.append(0, np.cumsum(linked))[ends[:, 0]]).tolist()]
        self.links += [blob[start:end] for start, end in zip(bounds, bounds[1:])]
        self.sizes = np.concatenate([self.sizes, np.column_stack([counts, np.diff(group_ends, prepend=0)])])

    def _same_bytes(self, texts: list[str], *sides: list[list[int]]) -> list[bool]:
        """Whether both vocabularies give back the bytes of each text."""
        expected = "".join(texts).encode()
        tables = self.left_bytes, self.right_bytes
        if all(b"".join(map(table.__getitem__, chain.from_iterable(side))) == expected for table, side in zip(tables, sides)):
            return [True] * len(texts)
        return [
            all(b"".join(map(table.__getitem__, ids)) == text.encode() for table, ids in zip(tables, both))
            for text, *both in zip(texts, *sides)
        ]

    def align(self, texts: list[str]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """For each text its groups, the numbers of tokens and groups, and both ids of all links."""
        parts = [units(text) if text else [] for text in texts]
        if len(self.known) > KEPT_UNITS:
            self.make_room()
        if new := [*set(chain.from_iterable(parts)).difference(self.known)]:
            self.learn(new)
        self.uses = np.append(self.uses, np.zeros(len(self.known) - len(self.uses), "int64"))
        nothing = "", np.zeros(3, "int64"), np.zeros((0, 2), "int32")
        for part in parts:
            places = [*map(self.known.__getitem__, part)]
            rows = np.array(places, "int64")
            self.uses[rows] += 1
            sizes = self.sizes.take(rows, axis=0)
            if not places or not sizes[:, 0].all():
                yield nothing
                continue
            links = np.frombuffer(b"".join(map(self.links.__getitem__, places)), "int32").reshape(-1, 2)
            yield "".join(map(self.groups.__getitem__, places))[:-1], sizes.sum(axis=0), links


_aligners: dict[tuple[str, str], Aligner] = {}  # lives as long as the Python worker, so later tasks know its units


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Groups of tokens that both vocabularies end at the same byte, and the tokens linked within them.

    A space is put before every text. Both paths must be open to every executor. Returns one row for each
    input row: ``doc_id, groups, n_a, n_b, n_groups, n_links, links``. ``groups`` is text such as
    ``5,6|7;8|9,10``, byte-level ids before piece ids; ``links`` has every linked pair ``a, b`` of ids once,
    with the ``times`` that tokens of these ids share a byte. Missing and empty texts have no tokens, nor
    have texts that one of the vocabularies does not give back byte by byte. Repeated rows count each.
    """
    link = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = byte_file, piece_file
        if key not in _aligners:
            _aligners[key] = Aligner(*key)
        for batch in small_batches(batches, 200):
            groups, sizes, links = zip(*_aligners[key].align(batch.column(1).to_pylist()))
            packed = [np.unique(pairs[:, 0].astype("int64") << 32 | pairs[:, 1], return_counts=True) for pairs in links]
            pairs, times = (np.concatenate(column) for column in zip(*packed))
            ends = np.cumsum([0, *(len(found) for found, _ in packed)]).astype("int32")
            fields = [pa.array(column.astype("int32")) for column in (pairs >> 32, pairs & 0xFFFFFFFF, times)]
            counts = np.column_stack([np.array(sizes), [*map(len, links)]])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(groups, pa.string()),
                    *(pa.array(counts[:, column]) for column in range(4)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(link))),
                ],
                ["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "links"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long"
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        run, f"doc_id {kind}, groups string, {counts}, links array<struct<a: int, b: int, times: int>>"
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, docs, best``: how many documents link two ids, and whether no other ``b`` is linked to ``a`` more often."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("docs"))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def alignment_summary(aligned: DataFrame) -> DataFrame:
    """How well the links of each document agree with those of the whole corpus.

    Takes what :func:`align_documents` returns. ``groups`` becomes ``groups_sha256``, its digest, empty
    without tokens. ``n_best`` counts the links of a document that are the most frequent ones of their
    byte-level id, ties included, and ``count_sum`` adds up how many documents have each link.
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    table = stored(aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id()))
    counts = stored(link_counts(table))
    if counts.count() <= BROADCAST_LINKS:  # as a rule; the vocabularies limit them, however large the corpus is
        counts = F.broadcast(counts)
    sums = (
        table.select("row", F.inline("links"))
        .join(counts, ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    )
    none = F.lit(0).cast("long")
    return table.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"
    )
