"""Materialised intermediate tables shared by the jobs.

The cleaned table ``tx``, the deduplicated table ``px``, the current scores and
the scored table are read by dozens of queries. Recomputing them per query
would repeat the same shuffles, so the store writes each one once, as Parquet,
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``). A
written table also cuts the lineage, so a lost executor re-reads files instead
of recomputing the cleaning plan.

Tables are keyed by a fingerprint of the input files (path, size, modification
time) and of this package's source, so new data or new code never reads a stale
table. Without a checkpoint folder the store keeps persisted DataFrames in
memory instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from txmonitor.session import checkpoint_root
from txmonitor.sources import sinks

_MEMORY: dict[tuple[str, str], object] = {}


def _source_digest() -> str:
    digest = hashlib.sha256()
    package = Path(__file__).resolve().parent.parent
    for path in sorted(package.rglob("*.py")):
        digest.update(path.relative_to(package).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


SOURCE_DIGEST = _source_digest()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, checked through Spark's file listing (no job is run)."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException:
        return False


def input_fingerprint(spark: SparkSession, paths: list[str], code: str = SOURCE_DIGEST) -> str:
    """Digest of the files behind ``paths`` (names, sizes and modification times) and of the ``code`` reading them."""
    digest = hashlib.sha256("|".join([code, *sorted(paths)]).encode())
    # One listing job for all inputs; only file metadata is read, never content.
    read = spark.read.format("binaryFile")
    try:
        files = read.load(paths)
    except AnalysisException:  # some input is missing
        present = [path for path in paths if path_exists(spark, path)]
        files = read.load(present) if present else None
    if files is not None:
        for row in sorted(files.select("path", "length", "modificationTime").collect()):
            digest.update(f"{row['path']}|{row['length']}|{row['modificationTime']}".encode())
    return digest.hexdigest()[:20]


class TableStore:
    """Write-once intermediate tables for one fingerprint of inputs."""

    def __init__(self, spark: SparkSession, key: str, root: str | None = None):
        self.spark = spark
        self.key = key
        base = root or checkpoint_root(spark)
        self.root = f"{base}/txmonitor-store/{key}" if base else None

    @property
    def durable(self) -> bool:
        return self.root is not None

    def path(self, name: str) -> str:
        if self.root is None:
            raise RuntimeError("no checkpoint folder configured; set spark.checkpoint.dir")
        return f"{self.root}/{name}"

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return table ``name``, building and writing it on first use."""
        if self.root is None:
            cache_key = (self.key, name)
            if cache_key not in _MEMORY:
                _MEMORY[cache_key] = build().persist()
            return _MEMORY[cache_key]
        path = self.path(name)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            sinks.write_table(build(), path)
        return self.spark.read.parquet(path)

    def has(self, name: str) -> bool:
        if self.root is None:
            return (self.key, name) in _MEMORY
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def record(self, name: str, build: Callable[[], dict]) -> dict:
        """Return small JSON record ``name``, computing and writing it on first use."""
        if self.root is None:
            cache_key = (self.key, "record:" + name)
            if cache_key not in _MEMORY:
                _MEMORY[cache_key] = build()
            return _MEMORY[cache_key]
        cache_key = (self.key, "record:" + name)
        if cache_key in _MEMORY:
            return _MEMORY[cache_key]
        path = self.path(name)
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            value = sinks.read_record(self.spark, path)
        else:
            value = build()
            sinks.write_record(self.spark, value, path)
        _MEMORY[cache_key] = value
        return value

    def put_record(self, name: str, value: dict) -> None:
        if self.root is not None:
            sinks.write_record(self.spark, value, self.path(name))
        _MEMORY[(self.key, "record:" + name)] = value

    def remember(self, name: str, build: Callable[[], object]) -> object:
        """Keep a driver-side object (a fitted model) for this process."""
        cache_key = (self.key, "object:" + name)
        if cache_key not in _MEMORY:
            _MEMORY[cache_key] = build()
        return _MEMORY[cache_key]
