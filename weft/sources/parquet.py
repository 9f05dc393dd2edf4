"""Parquet readers: declared schemas and packing of many small files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.operators.records import conform

DEFAULT_MAX_SPLIT_BYTES = 1 << 20
PIECES_PER_TASK = 8


def read_parquet_declared(spark: SparkSession, path: str, schema: T.StructType,
                          required: Sequence[str] = (), on_missing: str = "fail") -> DataFrame:
    """Read Parquet under a declared record schema.

    Only the declared columns are read (the rest are pruned at the scan);
    stored values are cast to the declared types, declared columns the files
    lack come back null, and a null in a ``required`` column fails the job
    (or drops the row with ``on_missing='drop'``).
    """
    return conform(spark.read.parquet(path), schema, required=required, on_missing=on_missing)


def total_file_bytes(spark: SparkSession, path: str, glob: str = "*.parquet") -> int:
    """Total size of the files below ``path``, listed by a Spark job.

    The binary-file source returns each file's length without reading its
    content when only ``length`` is selected.
    """
    sizes = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(path)
             .agg(F.sum("length").alias("total")))
    total = sizes.first()["total"]
    return int(total or 0)


def read_compacted(spark: SparkSession, path: str,
                   max_split_bytes: int = DEFAULT_MAX_SPLIT_BYTES) -> DataFrame:
    """Read a folder of many small Parquet files into few read tasks, rows unchanged.

    There are at most ``ceil(total bytes / max_split_bytes)`` read tasks (at
    least one). The scan plans pieces of a small part of ``max_split_bytes``,
    and ``coalesce`` joins them evenly without a shuffle. Row groups are never
    divided, so that few tasks can't always stay within the maximum. They exceed
    it by about one file where files are small, and may reach twice the maximum
    where files are nearly as large as it is.

    The size of the pieces is a session setting, so the rows belong to a session
    of their own that has all other settings of ``spark``.
    """
    if max_split_bytes <= 0:
        raise ValueError("max_split_bytes must be positive")
    tasks = max(1, math.ceil(total_file_bytes(spark, path) / max_split_bytes))
    reader = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if reader.conf.isModifiable(name):
            reader.conf.set(name, value)
    reader.conf.set("spark.sql.files.maxPartitionBytes", max(1, max_split_bytes // PIECES_PER_TASK))
    reader.conf.set("spark.sql.files.openCostInBytes", 0)
    reader.conf.set("spark.sql.files.minPartitionNum", 1)
    return reader.read.parquet(path).coalesce(tasks)
