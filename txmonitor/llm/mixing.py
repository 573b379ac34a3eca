"""Interleaving of sources so that every stretch of the corpus holds them in their target shares."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import accumulate
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmonitor.llm.common import free_name

BUCKETS = 4096  # each source is numbered in so many parts, so that no task orders a whole source
SENT_BLOCKS = 1 << 20  # up to so many blocks, every executor gets the whole schedule


class FairSchedule:
    """Pfair schedule of the blocks of all sources, one block a slot, by their exact weights.

    In the ideal corpus each source flows at its weight, relative to the sources that are not used up yet.
    A block is released in the slot in which its ideal flow begins and due by the slot in which it ends. Of
    the released blocks the one due first takes the next slot. So after any slot each source is less than
    one block away from its ideal, however long the corpus is and whichever sources have ended.
    """

    def __init__(self, blocks: list[int], weights: list[float]) -> None:
        exact = [Fraction(weight) for weight in weights]
        scale = lcm(*(weight.denominator for weight in exact))
        self.blocks, self.weights = blocks, [int(weight * scale) for weight in exact]
        ending = sorted(range(len(blocks)), key=lambda source: Fraction(blocks[source], self.weights[source]))
        self.ends = [blocks[source] / self.weights[source] for source in ending]
        self.ended = [0, *accumulate(blocks[source] for source in ending)]
        self.flow = [*accumulate((self.weights[source] for source in reversed(ending)), initial=0)][::-1]

    def ideal(self, source: int, block: int) -> tuple[int, int]:
        """Slots, as whole number and rest, after which the ideal corpus has so many blocks of a source."""
        weight = self.weights[source]
        over = min(bisect_left(self.ends, block / weight), len(self.ends) - 1)  # sources that have ended by then
        return divmod(self.ended[over] * weight + self.flow[over] * block, weight)

    def window(self, source: int, block: int, begins: int) -> tuple[int, int, int, int]:
        """First slot that a block may take, the slot by which it must be placed, its source, and where the next begins."""
        ends, rest = self.ideal(source, block + 1)
        return begins, ends + (rest > 0), source, ends

    def run(self, placed: list[int], start: int, stop: int) -> Iterator[int]:
        """The sources that take the slots from ``start`` to ``stop``; counts on in ``placed``, their blocks so far."""
        left = [(source, done) for source, done in enumerate(placed) if done < self.blocks[source]]
        waiting = [self.window(source, done, self.ideal(source, done)[0]) for source, done in left]
        heapify(waiting)
        ready: list[tuple[int, int, int]] = []
        for slot in range(start, stop):
            while waiting and waiting[0][0] <= slot:
                heappush(ready, heappop(waiting)[1:])
            _, source, begins = heappop(ready)
            placed[source] += 1
            if placed[source] < self.blocks[source]:
                heappush(waiting, self.window(source, placed[source], begins))
            yield source


def scheduled_blocks(docs: DataFrame, blocks: dict[str, int], weights: dict[str, float], period: int) -> DataFrame:
    """Slot of every block, as ``_of, _block, _slot``.

    The driver only notes how many blocks each source has placed before each period; tasks then list the
    slots of the periods.
    """
    names = [*blocks]
    plan = FairSchedule([*blocks.values()], [weights[name] for name in names])
    total, placed, periods = sum(blocks.values()), [0] * len(names), []
    length = max(period, 16 * len(names))  # so that the notes stay small beside the schedule
    for start in range(0, total, length):
        periods.append((start, [*placed]))
        for _ in plan.run(placed, start, min(start + length, total)):
            pass

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, before in zip(batch.start.tolist(), batch.placed, strict=True):
                counts = [int(count) for count in before]
                rows = [(names[of], counts[of] - 1, start + n) for n, of in enumerate(plan.run(counts, start, min(start + length, total)))]
                yield pd.DataFrame(rows, columns=["_of", "_block", "_slot"])

    noted = docs.sparkSession.createDataFrame(periods, "start long, placed array<long>")
    found = noted.mapInPandas(listed, "_of string, _block long, _slot long")
    return F.broadcast(found) if total <= SENT_BLOCKS else found


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 16, period: int = 1000, flatten: float = 0.5
) -> DataFrame:
    """Give every document its place in a corpus that interleaves the sources by weight.

    Each source is shuffled by a hash of ``doc_id`` and cut into blocks of ``block_rows`` documents, the
    last one maybe shorter. The blocks are interleaved by :class:`FairSchedule`, so each source's number of
    blocks is always less than one away from its target share. No document is dropped or repeated: once a
    source is used up, the others keep their relative weights.

    ``weights`` maps source names to target weights above zero. Sources it does not name weigh their number
    of documents to the power of ``flatten``, relative to all such weights, as do all sources without
    ``weights``. Documents without a source form one source of their own. Only the sources' names and counts
    reach the driver, which goes through the schedule once; tasks list it in stretches of ``period`` slots
    or more.

    Returns the columns of ``docs`` and ``mix_slot``, the place of the block, and ``mix_position``, the place
    of the document, which is unique, increases along the corpus and has gaps behind short blocks.
    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("mix_slot", "mix_position")
    source, bucket, row, before, block = (free_name(docs, name) for name in ("_source", "_bucket", "_row", "_before", "_block_of"))
    named, part, of, number, slot = (free_name(docs, name) for name in ("_named", "_part", "_of", "_block", "_slot"))
    order = F.xxhash64("doc_id")
    keyed = docs.withColumns({source: F.coalesce(F.col("source").cast("string"), F.lit("")), bucket: F.pmod(order, F.lit(BUCKETS))})
    sizes = keyed.groupBy(source, bucket).agg(F.count("*").alias("size"))
    counts = dict(sorted((name, count) for name, count in sizes.groupBy(source).agg(F.sum("size")).collect()))
    if not counts:
        return docs.withColumns({"mix_slot": F.lit(0).cast("long"), "mix_position": F.lit(0).cast("long")})
    own = {name: count**flatten for name, count in counts.items()}
    whole = sum(own.values())
    aim = {name: (weights or {}).get(name, share / whole) for name, share in own.items()}
    schedule = scheduled_blocks(docs, {name: -(-count // block_rows) for name, count in counts.items()}, aim, period).toDF(of, number, slot)

    earlier = Window.partitionBy(source).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(source).alias(named), F.col(bucket).alias(part), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias(before)
    )
    numbered = keyed.withColumn(row, F.row_number().over(Window.partitionBy(source, bucket).orderBy(order, "doc_id")) - 1)
    placed = numbered.join(
        F.broadcast(offsets), (F.col(source) == F.col(named)) & (F.col(bucket) == F.col(part))  # sources x BUCKETS rows
    ).withColumn(row, F.col(row) + F.col(before))
    placed = placed.withColumn(block, F.floor(F.col(row) / block_rows)).join(
        schedule, (F.col(source) == F.col(of)) & (F.col(block) == F.col(number))
    )
    return placed.select(
        *(docs[name] for name in docs.columns),
        F.col(slot).alias("mix_slot"),
        (F.col(slot) * block_rows + F.col(row) % block_rows).alias("mix_position"),
    )


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """The documents sorted so that their files hold the sources in their target shares; see :func:`mix_sources`.

    ``mix_position`` stays with them, as Spark does not read several files in the order they were written in.
    """
    return mix_sources(docs).drop("mix_slot").sort("mix_position")
