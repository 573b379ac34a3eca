"""Near-duplicate documents by SimHash fingerprints, joined with themselves over a binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor.llm.common import keep_chosen, row_key, saved, small_batches, whole_groups, whole_text
from txmonitor.llm.components import components, star_roots

NODE_PAIRS = 1 << 20  # pairs of trie nodes that one task looks at together


def fingerprint(text: str, words_in_shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of a text: a bit is set if over half of their XXH64 hashes set it.

    Words are what white space separates, with A-Z in lower case. Repeated shingles count each time. A
    text with fewer words is one shingle, and a text without words has the fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1) - 1
    size = min(words_in_shingle, len(words))
    starts = np.concatenate([[0], ends[:-size] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[start:end], seed) for start, end in zip(starts, ends[size - 1 :].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, ">u8").view("uint8").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words_in_shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of the whole text as a signed number; see :func:`fingerprint`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [fingerprint(text, words_in_shingle, seed) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def trie_links(values: np.ndarray, depth: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``values`` whose numbers differ in ``distance`` bits or fewer, below nodes at ``depth``.

    ``values`` are sorted, distinct 64-bit numbers; a node of their trie is a range of places that share
    their first bits. The join starts from each node at ``depth`` paired with itself. It goes down both
    nodes of a pair together, adds the bits in which they differ, and gives a pair up once these are more
    than ``distance``. Two leaves are compared in all their remaining bits at once.
    """
    nodes = values >> np.uint64(64 - depth)
    heads = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
    ends = np.append(heads[1:], len(values))
    several = ends - heads > 1
    stack = [(depth, np.stack([heads, ends, heads, ends, np.zeros_like(heads)])[:, several])]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > NODE_PAIRS:
            stack += [(depth, part) for part in np.array_split(pairs, -(-pairs.shape[1] // NODE_PAIRS), axis=1)]
            continue
        a, a_end, b, b_end, errors = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        if leaves.any():
            left, right = a[leaves], b[leaves]
            near = np.bitwise_count(values[left] ^ values[right]) <= distance
            if near.any():
                yield left[near], right[near]
            a, a_end, b, b_end, errors = pairs[:, ~leaves]
        if not len(a):
            continue
        bit = np.uint64(63 - depth)
        a_cut, b_cut = (
            np.clip(np.searchsorted(values, (values[node] >> bit | np.uint64(1)) << bit), node, end)
            for node, end in ((a, a_end), (b, b_end))
        )
        below = np.concatenate(
            [
                np.stack([a, a_cut, b, b_cut, errors]),
                np.stack([a_cut, a_end, b_cut, b_end, errors]),
                np.stack([a, a_cut, b_cut, b_end, errors + 1]),
                np.stack([a_cut, a_end, b, b_cut, errors + 1])[:, a != b],  # of a node with itself, one order is enough
            ],
            axis=1,
        )
        a, a_end, b, b_end, errors = below
        stack.append((depth + 1, below[:, (a < a_end) & (b < b_end) & (errors <= distance) & ((a != b) | (a_end - a > 1))]))


@dataclass(frozen=True)
class Way:
    """A stretch of ``size`` bits from bit ``start`` on, and the mask of the bits that members of a group share."""

    start: int
    size: int
    mask: int

    def divided(self, parts: int) -> list[Way]:
        """The same stretch, where a group also shares one of ``parts`` parts of the other bits."""
        rest, after = 64 - self.size, self.start + self.size
        edges = [rest * part // parts for part in range(parts + 1)]
        return [
            Way(self.start, self.size, self.mask | bits(after + start, end - start)) for start, end in zip(edges, edges[1:])
        ]


def bits(start: int, size: int) -> int:
    """Mask of ``size`` bits behind the first ``start`` bits of 64, going on at the first bit."""
    return sum(1 << (63 - bit % 64) for bit in range(start, start + size))


def near_fingerprints(distinct: DataFrame, distance: int = 2, group_rows: int = 1 << 16) -> DataFrame:
    """Links that connect all fingerprints which differ in ``distance`` bits or fewer.

    ``distinct`` has one column of distinct 64-bit numbers. Cut into ``distance + 1`` parts, two such
    fingerprints agree in one part at least. So each fingerprint goes once for each part to the task that
    has all fingerprints with the same bits there, and only needs to be joined below that node of the trie.
    A group of over ``group_rows`` is divided again in the same way by the rest of its bits.

    A group that is linked in itself returns a link from each member to the smallest one, not all its
    pairs. Returns ``left, right``.
    """
    (column,) = distinct.columns
    parts = distance + 1
    edges = [64 * part // parts for part in range(parts + 1)]
    ways = [Way(start, end - start, bits(start, end - start)) for start, end in zip(edges, edges[1:])]
    ways += [finer for way in ways for finer in way.divided(parts)]

    def dealt(rows: DataFrame, chosen: list[int]) -> DataFrame:
        """One row for each of the ways, with the bits that the group shares."""
        masks = {way: ways[way].mask - (ways[way].mask >> 63 << 64) for way in chosen}
        to = [F.struct(F.lit(way).alias("way"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("node")) for way, mask in masks.items()]
        return rows.select("fingerprint", F.explode(F.array(*to)).alias("to")).select("fingerprint", "to.*")

    rows = dealt(distinct.select(F.col(column).cast("long").alias("fingerprint")), [*range(parts)])
    crowded = rows.groupBy("way", "node").count().where(F.col("count") > group_rows).drop("count")
    spread = rows.join(crowded, ["way", "node"], "left_anti")
    for way in range(parts):
        again = rows.where(F.col("way") == way).join(crowded, ["way", "node"], "left_semi")
        spread = spread.unionByName(dealt(again, [*range(parts * (way + 1), parts * (way + 2))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def same_node(table: pa.Table) -> np.ndarray:
            way, node = (table[name].to_numpy() for name in ("way", "node"))
            return (way[1:] == way[:-1]) & (node[1:] == node[:-1])

        for table in whole_groups(batches, same_node, group_rows):
            own, way_of = (table[name].to_numpy() for name in ("fingerprint", "way"))
            for way in np.unique(way_of):
                chosen, start = own[way_of == way], ways[way].start
                values = chosen.view("uint64")
                values = values << np.uint64(start) | values >> np.uint64(64 - start) if start else values
                order = np.argsort(values)
                roots = np.arange(len(order))
                for left, right in trie_links(values[order], ways[way].size, distance):
                    roots = star_roots(np.append(left, np.arange(len(roots))), np.append(right, roots), len(roots))
                moved = np.flatnonzero(roots != np.arange(len(roots)))
                ends = chosen[order[moved]], chosen[order[roots[moved]]]
                yield pa.RecordBatch.from_arrays([pa.array(end) for end in ends], ["left", "right"])

    return spread.repartition("way", "node").sortWithinPartitions("way", "node").mapInArrow(run, "left long, right long")


def near_duplicates(docs: DataFrame, words_in_shingle: int = 3, distance: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of ``distance`` bits or fewer.

    Documents with equal fingerprints count as one while links are searched, so large groups of copies
    cost no more than one document. Returns one row for each input row: ``doc_id``, ``fingerprint`` as 16
    hexadecimal digits and ``component_id``, the smallest ``doc_id`` of the group. Missing, empty and blank
    texts have the fingerprint 0 and are linked like any other. Rows without an id take part and are never
    the smallest.
    """
    prints = saved(fingerprints(docs, words_in_shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_fingerprints(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(grouped, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, the one with the smallest id, for each group of :func:`near_duplicates`.

    Ids may be missing or repeated; of rows with the same id the one with the smallest digest stays.
    """
    groups = near_duplicates(docs.select(row_key().alias("doc_id"), "text"))
    return keep_chosen(docs, groups.select(F.col("doc_id").alias("key"), (F.col("doc_id") == F.col("component_id")).alias("kept")))
