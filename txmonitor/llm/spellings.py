"""Grouping of spelling variants: frequent words that differ by one edit, and the form that most texts use."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor.llm.common import saved, whole_groups, whole_text

COUNTED_WORDS = 200_000  # distinct words that a task counts before it passes the counts on
BLOCK_WORDS = 128  # words on each side of a block pair
BLOCK_LETTERS = 1 << 20  # code points of a block at most, which makes blocks of very long words smaller
GROUP_WORDS = 4096  # words of a group that one task compares with each other

_words = re.compile("[A-Za-zÀ-ÿ]+").findall


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in all whole texts, with A-Z in lower case.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF. Missing and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            lower = [word.encode().lower() for word in counts]  # of bytes, only A-Z have a lower case
            return pa.RecordBatch.from_arrays([pa.array(lower).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for texts in batches:
            for text in texts.column(0):
                counts.update(_words(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield batch()
                    counts.clear()
        if counts:
            yield batch()

    return docs.select(whole_text().alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that one inserted, deleted or replaced code point makes equal.

    ``words`` has distinct words as ``word`` and their number ``n``. Such a pair shares the first or the
    last half of the shorter word, so only words with an equal half meet. They are compared as blocks of
    padded code points, each pair of blocks at once: one edit makes two words equal if their common prefix
    and suffix together reach the length of the longer word minus one. Groups of over ``GROUP_WORDS`` words
    are dealt to several tasks. Returns both directions of each pair: ``word, near, near_n``.
    """
    length = F.char_length("word")
    halves = [
        F.struct((length - less).alias("shorter"), F.lit(side).alias("side"), part((length - less) / 2).alias("half"))
        for less in (0, 1)
        for side, part in (("prefix", lambda size: F.substr("word", F.lit(1), size.cast("int"))), ("suffix", lambda size: F.right("word", size.cast("int"))))
    ]
    placed = words.select("word", "n", F.explode(F.array(*halves)).alias("group")).select("word", "n", "group.*").where("shorter > 0")
    group = ["shorter", "side", "half"]
    sizes = placed.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / GROUP_WORDS).cast("int")
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    dealt = (
        placed.join(sizes, group)
        .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), parts - 1))})
        .select("word", "n", *group, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    unit = [*group, "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def same_unit(table: pa.Table) -> np.ndarray:
            same = np.ones(table.num_rows - 1, bool)
            for name in unit:
                column = table[name]
                same &= pc.equal(column[1:].combine_chunks(), column[:-1].combine_chunks()).to_numpy(zero_copy_only=False)
            return same

        for table in whole_groups(batches, same_unit, GROUP_WORDS):
            table = table.combine_chunks()
            units = np.append(0, np.cumsum(~same_unit(table)))
            shorter, own, low, high = (table[name].to_numpy() for name in ("shorter", "own", "low", "high"))
            suffix = pc.equal(table["side"], "suffix").to_numpy()
            for left, right in _edit_pairs(table["word"].to_pylist(), units, shorter, suffix, np.where(low == high, -1, own)):
                word, near = np.append(left, right), np.append(right, left)
                yield pa.RecordBatch.from_arrays(
                    [table[name].combine_chunks().take(pa.array(rows)) for name, rows in (("word", word), ("word", near), ("n", near))],
                    ["word", "near", "near_n"],
                )

    return dealt.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(run, "word string, near string, near_n long")


def _edit_pairs(
    words: list[str], units: np.ndarray, shorter: np.ndarray, suffix: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of near words in the same unit, block pair by block pair.

    ``units`` rises. Each pair counts once: where the shorter word has the length ``shorter``, in the group of
    its prefix if it shares both halves, and between different ``sides`` of a unit unless these are negative.
    """
    sizes = np.fromiter(map(len, words), "int64", len(words))
    blocks, start = [], 0
    while start < len(words):
        width = int(sizes[start : start + BLOCK_WORDS].max())
        end = min(len(words), start + max(1, min(BLOCK_WORDS, BLOCK_LETTERS // width)))
        blocks.append((start, end))
        start = end

    def letters(start: int, end: int, width: int, backwards: bool) -> np.ndarray:
        chosen = [word[::-1] if backwards else word for word in words[start:end]]
        padded = "".join(word.ljust(width, "\0") for word in chosen)
        return np.frombuffer(padded.encode("utf-32-le"), "uint32").reshape(-1, width).T

    def common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the common beginning of all pairs of words."""
        running, total = True, 0
        for left, right in zip(one, other):
            running = running & (left[:, None] == right[None, :])
            if not running.any():
                break
            total = total + running.astype("int32")
        return total

    for number, (a, a_end) in enumerate(blocks):
        for b, b_end in blocks[number:]:
            if units[b] > units[a_end - 1]:
                break
            width = int(max(sizes[a:a_end].max(), sizes[b:b_end].max()))
            least = np.minimum(sizes[a:a_end, None], sizes[None, b:b_end])
            prefix, behind = (np.minimum(common(letters(a, a_end, width, way), letters(b, b_end, width, way)), least) for way in (False, True))
            longer = np.maximum(sizes[a:a_end, None], sizes[None, b:b_end])
            near = (prefix + behind >= longer - 1) & (longer - least <= 1) & (units[a:a_end, None] == units[None, b:b_end]) & (least == shorter[a:a_end, None])
            left, right = np.nonzero(near)
            prefix, least = prefix[near], least[near]
            left, right = left + a, right + b
            counts = (left < right) & ((sides[left] < 0) | (sides[left] != sides[right])) & ~(suffix[left] & (prefix >= least // 2))
            yield left[counts], right[counts]


def spelling_forms(counts: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of each word that is frequent and long enough.

    ``counts`` has distinct words as ``word`` and how often they occur as ``n``. Words of at least
    ``least_length`` code points that occur ``least_count`` times take part. The ``form`` of a word is
    the most frequent word one edit away (of equally frequent ones the first in code-point order), if it
    occurs at least ``ratio`` times as often; ``root`` is reached from form to form, and is the word itself
    without any. Returns one row for each of these words: ``word, form, root, n, n_near, form_n``, where
    ``n_near`` is the number of words one edit away.
    """
    words = saved(counts.where((F.col("n") >= least_count) & (F.char_length("word") >= least_length)).select("word", "n"))
    found = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    usual = -F.col("best.rank") >= ratio * F.col("n")
    forms = saved(
        words.join(found, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.rank")).alias("form_n"),
        )
    )
    # Counts rise by the ratio with each form, so paths are short; every round doubles what is followed.
    roots = saved(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
