"""Tables that other applications read by name.

A published table must be whole at any moment and replaceable by the next run.
Each run therefore writes its tables to a new folder and then, in one small
append, records which folder holds the current version of every name. Readers
look the name up there, so they see either all of a run's tables or none, and a
reader that is busy with the previous version is not disturbed. Folders of
earlier versions stay until an operator of the cluster removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmonitor.plans.store import path_exists
from txmonitor.sources import sinks

VERSIONS_SCHEMA = "name string, version string, published_at timestamp"


class PublishedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _versions(self) -> dict[str, str]:
        """The current version of every published name."""
        path = f"{self.root}/versions"
        if not path_exists(self.spark, path):
            return {}
        log = self.spark.read.schema(VERSIONS_SCHEMA).parquet(path)
        return {r["name"]: r["version"] for r in log.groupBy("name").agg(F.max_by("version", "published_at").alias("version")).collect()}

    def replace(self, version: str, tables: dict[str, DataFrame]) -> None:
        """Make ``tables`` the current ones under their names; nothing changes where ``version`` is current already."""
        current = self._versions()
        stale = [name for name in tables if current.get(name) != version]
        for name in stale:
            path = f"{self.root}/{name}/{version}"
            if not path_exists(self.spark, f"{path}/_SUCCESS"):
                sinks.write_table(tables[name], path)
        if stale:
            log = self.spark.createDataFrame([(name, version) for name in stale], "name string, version string")
            log.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def has(self, name: str) -> bool:
        return name in self._versions()

    def read(self, name: str) -> DataFrame:
        """The current version of table ``name``."""
        versions = self._versions()
        if name not in versions:
            raise LookupError(f"no table {name!r} has been published below {self.root}")
        return self.spark.read.parquet(f"{self.root}/{name}/{versions[name]}")
