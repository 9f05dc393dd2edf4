"""Keyed stores whose files are bucketed and sorted by key, so that merges never shuffle them.

A store is a folder of versions. Each merge joins the current version with its
updates bucket by bucket and writes the next one: only the updates are dealt out
by key. A version counts once a small commit record is written after its files,
so a merge that fails leaves the store as it was. Merges are named, and one
whose name has been committed is not applied again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 4_000_000
COMMITS = "commits"
COMMIT_SCHEMA = "number INT, name STRING, files STRING, key STRING, buckets INT"
#: Holds, for each key, what the last merge did to it.
CHANGES = "_changes"


@dataclass(frozen=True)
class BucketedStore:
    """The current version of a keyed store; ``number`` counts the merges and ``name`` is the last one's."""

    spark: SparkSession
    root: str
    number: int
    name: str
    files: str
    key: str
    buckets: int

    def _table(self) -> DataFrame:
        """The version's files as a bucketed table, which only the catalog can describe."""
        name = f"store_{self.files.replace('-', '_')}"
        if not self.spark.catalog.tableExists(name):
            path = f"{self.root}/{self.files}"
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) "
                           f"SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)

    def rows(self) -> DataFrame:
        """One row per key."""
        return self._table().drop(CHANGES)

    def changes(self) -> DataFrame:
        """``key`` and ``changes`` of the keys that the last merge touched, if that merge noted them."""
        rows = self._table()
        if CHANGES not in rows.columns:
            raise ValueError(f"merge {self.name!r} noted no changes")
        return rows.where(F.col(CHANGES).isNotNull()).select(self.key, F.col(CHANGES).alias("changes"))

    def merged(self, updates: DataFrame, values: Sequence[str], changes: Column | None = None) -> DataFrame:
        """The rows after ``updates``, which hold one row per key, are put: the plan of :meth:`merge`.

        The named ``values`` of a key are replaced, even by null; its other columns stay. New
        keys get null for those. ``changes`` may refer to the old row as ``old``
        and to the update as ``new``; it is null for keys without an update.
        """
        old, new = self.rows(), updates.repartition(self.buckets, self.key)
        joined = old.alias("old").join(new.withColumn("_put", F.lit(True)).alias("new"), F.col(f"old.{self.key}") == F.col(f"new.{self.key}"), "full_outer")
        column = lambda c: F.when(F.col("new._put"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")) if c in values else F.col(f"old.{c}")
        columns = [column(c).alias(c) for c in old.columns if c != self.key]
        if changes is not None:
            columns.append(F.when(F.col("new._put"), changes).alias(CHANGES))
        return joined.select(F.coalesce(f"old.{self.key}", f"new.{self.key}").alias(self.key), *columns)

    def merge(self, name: str, updates: DataFrame, values: Sequence[str], changes: Column | None = None) -> BucketedStore:
        """Write and return the next version; the present one if ``name`` has been merged before."""
        if self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/{COMMITS}").where(F.col("name") == name).count():
            return self
        return _commit(self.merged(updates, values, changes), self.root, self.number + 1, name, self.key, self.buckets)


def _commit(rows: DataFrame, root: str, number: int, name: str, key: str, buckets: int) -> BucketedStore:
    files = f"version-{uuid.uuid4().hex}"
    (rows.write.format("parquet").bucketBy(buckets, key).sortBy(key)
         .option("path", f"{root}/{files}").saveAsTable(f"store_{files.replace('-', '_')}"))
    version = (number, name, files, key, buckets)
    rows.sparkSession.createDataFrame([version], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")
    return BucketedStore(rows.sparkSession, root, *version)


def open_store(spark: SparkSession, root: str) -> BucketedStore | None:
    """The current version of the store at ``root``, or None where there is no store."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/{COMMITS}")
    except AnalysisException:
        return None
    last = commits.orderBy(F.desc("number")).first()
    return BucketedStore(spark, root, *last) if last else None


def create_store(rows: DataFrame, root: str, key: str, buckets: int | None = None) -> BucketedStore:
    """Lay out ``rows``, one per key, as a new store. This is the only time that they are shuffled.

    By default the number of buckets follows from the number of rows.
    """
    if open_store(rows.sparkSession, root) is not None:
        raise ValueError(f"there is a store at {root}")
    buckets = buckets or -(-rows.count() // ROWS_PER_BUCKET) or 1
    return _commit(rows.repartition(buckets, key), root, 0, "", key, buckets)
