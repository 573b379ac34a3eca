"""Removal of passages that occur more than once in a corpus, byte for byte.

A string of ``length`` bytes that occurs twice has the same lowest-hashed part both times. That part, the
anchor, tells which occurrences have to be compared, so strings around different anchors go to different
tasks. Around one anchor the texts are sorted as in a suffix array: column by column, from the last byte
to the first, each round puts one more byte in front of every text.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor.llm.common import saved, small_batches, whole_groups, whole_text

PIECE = 1 << 19  # bytes of a long text that are hashed together
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd numbers, so that they have an inverse
COLLECTION_ROWS = 20_000  # texts that a task sorts together
NO_BYTE = 256  # stands where a text has no more bytes; equal to nothing


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, base, "uint64")), dtype="uint64")


class Hashes:
    """Hashes of any stretch of some bytes, from their sums weighted by the powers of an odd number."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        size = PIECE + (1 << 12)
        self.down = _powers(pow(base, -1, 1 << 64), size)
        self.sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * _powers(base, size)[: len(data)], dtype="uint64"))

    def between(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.down[: len(self.sums)][start]
        value = (value ^ value >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ value >> np.uint64(32)


def sections(text: bytes, length: int, spread: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut the starts of all strings of ``length`` bytes into runs that share an anchor.

    An anchor has ``length - spread + 1`` bytes; a string's anchor is the one with the lowest hash among the
    ``spread`` it contains, the first of equal ones. Yields arrays of the anchor's hash, a second hash over all
    bytes of the run's strings, the first start, the number of starts and the bytes from there to the anchor.
    """
    anchor, data, low = length - spread + 1, np.frombuffer(text, "uint8"), np.uint64((1 << 20) - 1)
    for offset in range(0, len(data) - length + 1, PIECE):
        part = data[offset : offset + PIECE + length - 1].astype("uint64")
        starts = len(part) - length + 1
        grams = Hashes(part, BASES[0]).between(slice(0, len(part) - anchor + 1), slice(anchor, None))
        blocks = np.full(-(-len(grams) // spread) * spread, np.iinfo("uint64").max)
        blocks[: len(grams)] = grams & ~low | np.arange(len(grams), dtype="uint64")
        blocks = blocks.reshape(-1, spread)
        to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        from_start = np.minimum.accumulate(blocks, axis=1).ravel()
        at = (np.minimum(to_end[:starts], from_start[spread - 1 : spread - 1 + starts]) & low).astype("int64")
        heads = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        counts = np.diff(np.append(heads, starts))
        whole = Hashes(part, BASES[1]).between(heads, heads + counts - 1 + length) ^ counts.astype("uint64")
        yield grams[at[heads]].view("int64"), whole.view("int64"), heads + offset, counts, at[heads] - heads


def _least_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least of ``values[start:end]`` for many stretches, from minima over stretches of 1, 2, 4, ... values."""
    power = np.frexp((end - start).astype("float64"))[1] - 1
    found, level = np.empty(len(start), values.dtype), values
    for step in range(int(power.max(initial=-1)) + 1):
        if step:
            half = 1 << (step - 1)
            level = np.minimum(level[:-half], level[half:])
        now = power == step
        found[now] = np.minimum(level[start[now]], level[end[now] - (1 << step)])
    return found


def repeated_starts(before: list[bytes], behind: list[bytes], groups: np.ndarray, anchor: int, length: int) -> np.ndarray:
    """Which strings of ``length`` bytes occur in more than one text of a group.

    A text is the bytes ``before`` an anchor of ``anchor`` bytes that its group shares, the anchor, and the bytes
    ``behind`` it. ``groups`` are the sorted numbers of the groups. Row ``i``, column ``j`` of the result tells
    whether another text also has the string that starts ``j`` bytes before the anchor of text ``i``.

    The texts lie in a file, column by column, and are read one column a round, from the last byte to the
    first. A round sorts the texts by their new first byte; they keep their order where it is equal, so they
    stay sorted by all they have. Neighbours with the same new byte share one byte more than the least that
    the texts between them shared before. Equal strings of a group start in the same round, so a round
    only looks for neighbours that share ``length`` bytes by then.
    """
    side, count = length - anchor, len(groups)
    order, first = np.arange(count), np.append(True, groups[1:] != groups[:-1])
    shared = np.zeros(count, "int32")  # bytes that a text shares with the one before it in the order
    repeated = np.zeros((count, side + 1), bool)

    def mark(column: int) -> None:
        near = shared >= length
        near[:-1] |= near[1:].copy()
        repeated[order[near], column] = True

    with tempfile.TemporaryFile() as columns:
        for texts, direction in ((behind, -1), (before, -1)):  # nearest to the anchor: first byte behind it, last one before it
            padded = [text.ljust(side, b"\0") if texts is behind else text.rjust(side, b"\0") for text in texts]
            table = np.frombuffer(b"".join(padded), "uint8").reshape(count, side).astype("int16")
            sizes, places = np.fromiter(map(len, texts), "int64", count)[:, None], np.arange(side)
            table[(places if texts is behind else side - 1 - places) >= sizes] = NO_BYTE
            np.ascontiguousarray(table.T[::direction]).tofile(columns)
        columns.seek(0)
        for column in range(2 * side + 1):
            if column == side:  # all texts of a group get the same anchor in front
                shared = np.where(first, 0, shared + anchor).astype("int32")
                mark(0)
            if column == 2 * side:
                break
            new = np.fromfile(columns, "int16", count)[order]
            keys = groups * (NO_BYTE + 1) + new
            if (keys[1:] < keys[:-1]).any():
                moved = np.argsort(keys, kind="stable")
                keys, order, new = keys[moved], order[moved], new[moved]
            else:
                moved = np.arange(count)
            same = np.flatnonzero((keys[1:] == keys[:-1]) & (new[1:] != NO_BYTE)) + 1
            least = _least_between(shared, moved[same - 1] + 1, moved[same] + 1)
            shared = np.zeros(count, "int32")
            shared[same] = least + 1
            if column >= side:
                mark(column - side + 1)
    return repeated


def _cut(docs: DataFrame, length: int, spread: int) -> DataFrame:
    """One row for each run of :func:`sections`, with its start, number of starts and lead packed into ``place``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            found = [
                (anchor, whole, start << 20 | count << 10 | lead, np.full(len(start), owner), np.full(len(start), text_key))
                for owner, text_key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True)
                for anchor, whole, start, count, lead in sections(text, length, spread)
            ]
            if found:
                arrays = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["anchor", "whole", "place", "owner", "text_key"])

    rows = docs.where(F.length("bytes") >= length).select("owner", "text_key", "bytes")
    return rows.mapInArrow(run, "anchor long, whole long, place long, owner long, text_key long")


def _texts_around(docs: DataFrame, kinds: DataFrame, anchor: int, length: int) -> DataFrame:
    """``anchor, whole, before, behind``: the bytes around the anchor of one run of each kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            rows = []
            for text, runs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for one in runs:
                    start, count, lead = one["place"] >> 20, one["place"] >> 10 & 1023, one["place"] & 1023
                    middle = start + lead
                    rows.append((one["anchor"], one["whole"], text[start:middle], text[middle + anchor : start + count - 1 + length]))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], ["anchor", "whole", "before", "behind"]
            )

    wanted = kinds.groupBy("one.owner", "one.text_key").agg(F.collect_list(F.struct("anchor", "whole", "one.place")).alias("runs"))
    texts = docs.join(wanted, ["owner", "text_key"]).select("bytes", "runs")
    return texts.mapInArrow(run, "anchor long, whole long, before binary, behind binary")


def _repeats_around(texts: DataFrame, anchor: int, length: int) -> DataFrame:
    """``anchor, whole, leads``: for each kind of run the distances to the anchor at which repeated strings start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def same_anchor(table: pa.Table) -> np.ndarray:
            anchors = table["anchor"].to_numpy()
            return anchors[1:] == anchors[:-1]

        for table in whole_groups(batches, same_anchor, COLLECTION_ROWS):
            groups = np.cumsum(np.append(False, ~same_anchor(table)))
            before, behind = table["before"].to_pylist(), table["behind"].to_pylist()
            rows, leads = np.nonzero(repeated_starts(before, behind, groups, anchor, length))
            offsets = np.searchsorted(rows, np.arange(table.num_rows + 1)).astype("int32")
            lists = pa.ListArray.from_arrays(offsets, pa.array(leads.astype("int32")))
            columns = [table[name].combine_chunks() for name in ("anchor", "whole")]
            yield pa.RecordBatch.from_arrays([*columns, lists], ["anchor", "whole", "leads"])

    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "anchor long, whole long, leads array<int>")


def _counted_strings(texts: DataFrame, anchor: int, length: int) -> DataFrame:
    """The same as :func:`_repeats_around` by counting every single string, for anchors with too many texts for a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            found = []
            for number, (before, behind) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)):
                data = np.frombuffer(before + b"\0" * anchor + behind, "uint8").astype("uint64")
                starts = np.arange(len(data) - length + 1)
                keys = [Hashes(data, base).between(starts, starts + length).view("int64") for base in BASES]
                found.append((np.full(len(starts), number), (len(before) - starts).astype("int32"), *keys))
            rows, leads, first, second = map(np.concatenate, zip(*found, strict=True))
            kinds = [batch.column(place).take(pa.array(rows)) for place in (0, 1)]
            names = ["anchor", "whole", "lead", "first", "second"]
            yield pa.RecordBatch.from_arrays([*kinds, pa.array(leads), pa.array(first), pa.array(second)], names)

    strings = texts.mapInArrow(run, "anchor long, whole long, lead int, first long, second long")
    same = ["anchor", "lead", "first", "second"]
    often = strings.groupBy(*same).count().where(F.col("count") > 1).drop("count")
    return strings.join(often, same).groupBy("anchor", "whole").agg(F.sort_array(F.collect_list("lead")).alias("leads"))


def repeated_strings(docs: DataFrame, length: int, spread: int, crowd: int) -> DataFrame:
    """``owner, text_key, runs``: for each text the runs of starts of repeated strings, as first start and number."""
    anchor = length - spread + 1
    cut = _cut(docs, length, spread)
    mixture = F.min("whole") != F.max("whole")
    often = cut.groupBy("anchor").agg(F.when(mixture, F.count("*")).alias("size"), F.count("*").alias("all")).where("all > 1")
    often = saved(often.select("anchor", "size"))  # apart from the join, so that Spark can divide a common anchor there
    found = saved(cut.join(often, "anchor"))
    equal = found.where("size IS NULL").select("owner", "text_key", "place", F.lit(None).cast("array<int>").alias("leads"))

    mixed = found.where("size IS NOT NULL")
    one = F.min(F.struct("owner", "text_key", "place")).alias("one")
    kinds = saved(mixed.groupBy("anchor", "whole").agg(one, F.count("*").alias("copies"), F.first("size").alias("size")))
    few, many = (_texts_around(docs, kinds.where(chosen), anchor, length) for chosen in (F.col("size") <= crowd, F.col("size") > crowd))
    leads = _repeats_around(few, anchor, length).unionByName(_counted_strings(many, anchor, length))
    settled = kinds.join(leads, ["anchor", "whole"], "left").select(
        "anchor", "whole", F.when(F.col("copies") == 1, F.coalesce("leads", F.array().cast("array<int>"))).alias("leads")
    )
    apart = mixed.join(settled, ["anchor", "whole"]).where("leads IS NULL OR size(leads) > 0")
    runs = equal.unionByName(apart.select("owner", "text_key", "place", "leads"))
    return runs.groupBy("owner", "text_key").agg(F.collect_list(F.struct("place", "leads")).alias("runs"))


def remove_repeats(docs: DataFrame, length: int = 400, spread: int = 201, crowd: int = 50_000) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else in the corpus.

    Texts are taken as UTF-8 bytes; strings do not reach from one document into another, may overlap, and are
    judged on the texts as they came. The result is exact but for clashes of 128-bit hashes. ``spread`` is how
    many starts may share an anchor, 1,000 at most. Anchors with over ``crowd`` occurrences in different
    surroundings are settled by counting their strings one by one, which needs no common task.

    Returns one row for each input row: ``doc_id``, ``n_bytes``, ``removed``, the start and end of each maximal
    run of removed bytes, and ``kept``, the remaining bytes, which may begin or end inside a character.
    Missing and short texts lose nothing. Repeated rows count as two occurrences, so each of them loses its text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            kept, removed = [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                edges = np.zeros(len(text) + 1, "int32")
                for one in runs or ():
                    start, count, lead = one["place"] >> 20, one["place"] >> 10 & 1023, one["place"] & 1023
                    if one["leads"] is None:
                        edges[start] += 1
                        edges[start + count - 1 + length] -= 1
                    else:
                        starts = start + lead - np.array(one["leads"])
                        starts = starts[(starts >= start) & (starts < start + count)]
                        edges[starts] += 1
                        np.subtract.at(edges, starts + length, 1)
                covered = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                removed.append([{"start": start, "end": end} for start, end in turns.reshape(-1, 2).tolist()])
                kept.append(np.frombuffer(text, "uint8")[~covered].tobytes() if len(turns) else text)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, batch.column(1).to_pylist()), pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("owner"),
        F.xxhash64(whole_text()).alias("text_key"),
        whole_text().cast("binary").alias("bytes"),
    )
    repeats = repeated_strings(texts, length, spread, crowd)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(repeats, ["owner", "text_key"], "left")
        .select("doc_id", "bytes", "runs")
        .mapInArrow(run, f"doc_id {kind}, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary")
    )


def removal_digests(cleaned: DataFrame) -> DataFrame:
    """Counts and digests of what :func:`remove_repeats` returns, to compare results without their texts."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
