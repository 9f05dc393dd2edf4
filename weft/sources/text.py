"""Text readers: one row per line in a ``value`` column.

Only a line feed ends a line; a carriage return before it belongs to the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str | list[str], column: str | None = None) -> DataFrame:
    """One row per line of a file or folder; ``column`` renames ``value``."""
    df = spark.read.option("lineSep", "\n").text(path)
    return df.withColumnRenamed("value", column) if column else df


def read_lines_recursive(spark: SparkSession, paths: str | list[str],
                         skip_bad_files: bool = False) -> DataFrame:
    """Lines of several roots, subfolders included.

    ``paths`` may be a list or a comma-separated string. A file that cannot
    be read fails the job unless ``skip_bad_files`` is set.
    """
    roots = [p for p in paths.split(",") if p] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n")
    if skip_bad_files:
        reader = reader.option("ignoreCorruptFiles", True).option("ignoreMissingFiles", True)
    return reader.text(roots)
