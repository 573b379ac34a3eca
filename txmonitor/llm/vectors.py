"""Near-duplicate embeddings by p-stable hashing, with exact cosines for all candidates."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor.llm.common import saved, whole_groups
from txmonitor.llm.components import components, star_roots

BLOCK_ROWS = 2048  # vectors of a bucket that are compared with each other in one step


def same_cell(distance: float, width: float) -> float:
    """Probability that a random projection puts two vectors at this distance into one cell of this width."""
    ratio = width / distance
    tail = math.erfc(ratio / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-(ratio**2) / 2))


def table_plan(rows: int, cosine: float, recall: float, width: float) -> tuple[int, int]:
    """Projections of a table and number of tables.

    The projections make unrelated vectors share a bucket about once among ``rows``; the tables make pairs
    at exactly ``cosine`` share a bucket with probability ``recall``. Closer pairs are found more surely.
    """
    near, far = same_cell(math.sqrt(2 - 2 * cosine), width), same_cell(math.sqrt(2), width)
    projections = max(1, math.ceil(math.log(max(rows, 2)) / -math.log(far)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near**projections))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``label, vector, vec_id, copies``: distinct vectors that may have links, with their smallest id and count."""
    values = F.col("embedding").cast("array<double>")
    fit = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))) & F.exists(values, lambda x: x != 0)
    rows = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(fit, F.lit(False)))
    return rows.select("label", F.transform(values, lambda x: x + F.lit(0.0)).alias("vector"), "vec_id")


def bucket_keys(distinct: DataFrame, projections: int, tables: int, width: float, seed: int) -> DataFrame:
    """``distinct`` with ``keys``, the bucket of each vector in every table.

    A table projects the normalised vector on Gaussian directions, shifts each projection by a random part
    of ``width`` and rounds it down to whole widths; the cells of all projections together are the bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("vector"))
            values, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            keys = np.zeros((len(sizes), tables), "int64")
            for size in np.unique(sizes).tolist():
                if size not in drawn:
                    random = np.random.default_rng([seed, size])
                    drawn[size] = (
                        random.standard_normal((size, tables * projections)),
                        random.uniform(0, width, tables * projections),
                        random.integers(-(2**62), 2**62, (tables, projections)) | 1,
                    )
                directions, shifts, factors = drawn[size]
                at = np.flatnonzero(sizes == size)
                rows = values[starts[at, None] + np.arange(size)]
                rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares stay finite
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                cells = np.floor((rows @ directions + shifts) / width).astype("int64").reshape(-1, tables, projections)
                keys[at] = (cells * factors).sum(axis=2) ^ size
            offsets = np.arange(0, keys.size + 1, tables, dtype="int32")
            arrays = [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, "keys"])

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in distinct.schema)
    return distinct.mapInArrow(run, f"{schema}, keys array<bigint>")


def bucket_links(keyed: DataFrame, cosine: float) -> DataFrame:
    """Links between vectors that share a bucket in any table and are at least ``cosine`` alike.

    Buckets with one vector drop out before the vectors are sent. The vectors of a large bucket are dealt to
    blocks of about ``BLOCK_ROWS``, and each pair of blocks is a task's work of its own. A pair of vectors
    counts in the first table only where it shares a bucket. Returns, for each vector and pair of blocks,
    ``vec_id``, ``n_links``, the number of vectors linked to it there, and ``least_id``, the smallest vector
    that it reaches over these links. So all vectors that the links connect stay connected.
    """
    spots = keyed.select("vec_id", "label", F.posexplode("keys").alias("place", "key"))
    sizes = spots.groupBy("label", "place", "key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
    shared = (
        spots.join(sizes, ["label", "place", "key"])
        .select("vec_id", "place", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("vec_id", "place", "key", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    group = ["label", "place", "key", "low", "high"]
    work = shared.join(keyed, "vec_id").repartition(*group).sortWithinPartitions(*group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def same_group(table: pa.Table) -> np.ndarray:
            columns = [table[name].to_numpy() for name in group]
            return np.logical_and.reduce([column[1:] == column[:-1] for column in columns])

        for table in whole_groups(batches, same_group, 2 * BLOCK_ROWS):
            heads = np.append(0, np.flatnonzero(~same_group(table)) + 1) if table.num_rows > 1 else np.zeros(1, int)
            ids, copies, sides = (table[name].to_numpy() for name in ("vec_id", "copies", "own"))
            lows, highs, places = (table[name].to_numpy() for name in ("low", "high", "place"))
            vectors, keys = (table[name].combine_chunks() for name in ("vector", "keys"))
            found = []
            for start, end in zip(heads, np.append(heads[1:], table.num_rows)):
                rows = np.arange(start, end)
                left = rows[sides[rows] == lows[start]]
                right = rows[sides[rows] == highs[start]]
                if len(rows) < 2 or not len(left) or not len(right):
                    continue
                first, other = (_matrix(vectors, part) for part in (left, right))
                near = first @ other.T >= cosine
                if lows[start] == highs[start]:
                    near &= ~np.eye(len(left), dtype=bool)
                a, b = np.nonzero(near)
                place = places[start]
                if place and len(a):  # not again what an earlier table has found
                    tables = len(keys[0])
                    buckets = keys.flatten().to_numpy().reshape(-1, tables)[:, :place]
                    new = ~(buckets[left[a]] == buckets[right[b]]).any(axis=1)
                    a, b = a[new], b[new]
                if lows[start] != highs[start]:
                    a, b = np.append(left[a], right[b]), np.append(right[b], left[a])
                else:
                    a, b = left[a], right[b]
                if len(a):
                    order = np.argsort(a, kind="stable")
                    a, b = a[order], b[order]
                    cuts = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
                    nodes, ends = np.unique(ids[np.append(a, b)], return_inverse=True)
                    roots = star_roots(*np.split(ends, 2), len(nodes))
                    found.append((ids[a[cuts]], np.add.reduceat(copies[b], cuts), nodes[roots[ends[cuts]]]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*found)], ["vec_id", "n_links", "least_id"]
                )

    return work.mapInArrow(run, "vec_id long, n_links long, least_id long")


def _matrix(vectors: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    """The chosen vectors, all of one size, scaled to length 1 in double precision."""
    chosen = vectors.take(pa.array(rows))
    matrix = chosen.flatten().to_numpy().reshape(len(rows), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.99, width: float = 2.0, seed: int = 42) -> DataFrame:
    """Groups of embeddings of the same label that are linked by steps of a cosine of ``cosine`` or more.

    Equal vectors of a label count as one with many copies while links are searched. Candidates come from
    :func:`table_plan` hash tables; their cosines are then computed in double precision, so no pair below
    ``cosine`` is linked, and a pair exactly at it is found with probability ``recall``.

    Vectors that are missing, zero or hold a missing or infinite number have no links, nor do rows without
    a label. Returns one row for each input row: ``vec_id, n_links, component_id, kept``, where ``n_links``
    is the number of other vectors linked directly and ``component_id`` the smallest id that can be reached.
    """
    usable = usable_vectors(vectors)
    distinct = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    rows = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    projections, tables = table_plan(rows, cosine, recall, width)
    keyed = saved(bucket_keys(distinct, projections, tables, width, seed))
    links = saved(bucket_links(keyed, cosine))
    roots = components(links.select("vec_id", "least_id"))
    counted = links.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    groups = (
        keyed.select("label", "vector", "vec_id", "copies")
        .join(counted, "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("label", "vector", F.coalesce("root", "vec_id").alias("root"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    found = usable.join(groups, ["label", "vector"]).groupBy("vec_id").agg(F.min("root").alias("root"), F.max("links").alias("links"))
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "vec_id").cast("long").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("root", "vec_id")).alias("kept"),
    )
