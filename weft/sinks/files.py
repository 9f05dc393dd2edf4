"""File sinks: text lines, delimited lines, CSV, Parquet and routed folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import new_work_path, output_path


def with_file_count(df: DataFrame, num_files: int | None) -> DataFrame:
    """Spread rows round-robin over ``num_files`` write tasks when asked.

    No repartition is forced by default: the write keeps the partitioning the
    plan already has, which avoids a shuffle.
    """
    if num_files is None:
        return df
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    return df.repartition(num_files)


def write_lines(df: DataFrame, line: Column | str, path: str,
                num_files: int | None = None, mode: str = "errorifexists") -> None:
    """Write one text line per row. ``line`` must not be null."""
    line_col = F.col(line) if isinstance(line, str) else line
    out = with_file_count(df.select(line_col.alias("value")), num_files)
    out.write.mode(mode).text(path)


def write_sorted_lines(df: DataFrame, key: str, line: Column | str, path: str,
                       num_files: int | None = None, mode: str = "errorifexists",
                       unique_keys: bool = False) -> None:
    """Write lines so that each key lands in exactly one file, each file sorted by key.

    Rows are hash-partitioned on ``key`` (one file per partition), then sorted
    inside each partition by the key's bytes. With ``unique_keys`` (one row
    per key, as after an aggregation) and no file count, the existing
    partitioning is kept and no shuffle is added.
    """
    line_col = F.col(line) if isinstance(line, str) else line
    if num_files:
        parts = df.repartition(num_files, key)
    elif unique_keys:
        parts = df
    else:
        parts = df.repartition(key)
    (parts.sortWithinPartitions(key)
          .select(line_col.alias("value"))
          .write.mode(mode).text(path))


def write_csv(df: DataFrame, path: str, header: bool = True,
              mode: str = "errorifexists") -> None:
    """Write CSV with a header line in every part file and values untrimmed.

    Values holding the separator, a quote or a line break are quoted, with
    quotes inside doubled (standard CSV; Spark's default would escape them
    with a backslash); other values are written as they are.
    """
    (df.write.mode(mode)
       .option("header", header)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet; by default fail when the target already exists."""
    df.write.mode(mode).parquet(path)


def write_ordered(df: DataFrame, order: list[str], path: str, num_files: int | None = None) -> DataFrame:
    """Write Parquet files that stand in one order: read by name, their rows ascend by ``order``.

    Rows are dealt out by ranges of sampled keys. Put enough columns into
    ``order`` to tell the rows of a common key apart, and they spread over
    several files. Returns the written rows. A filter on the first column skips
    all row groups outside its range.
    """
    ranges = df.repartitionByRange(num_files, *order) if num_files else df.repartitionByRange(*order)
    return save(ranges.sortWithinPartitions(*order), path)


def number_ordered(rows: DataFrame, order: list[str], name: str, groups: list[str] | None = None,
                   weight: Column | None = None) -> DataFrame:
    """Number rows returned by :func:`write_ordered` from 1 in column ``name``, for each of ``groups`` apart.

    ``order`` is theirs, without the groups. With ``weight`` a row takes up so
    many numbers and gets its last one. Only totals of each file are compared
    across files, so a group of any size is numbered by many tasks.
    """
    groups = groups or []
    weight = F.lit(1) if weight is None else weight
    placed = rows.withColumn("_file", F.col("_metadata.file_name")).withColumn("_weight", weight.cast("bigint"))
    totals = placed.groupBy(*groups, "_file").agg(F.sum("_weight").alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_file").alias("_in"),
                           F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = F.sum("_weight").over(Window.partitionBy(*groups, "_file").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    same = F.col("_file") == F.col("_in")
    for group in groups:
        same = same & F.col(group).eqNullSafe(F.col(f"_{group}"))
    numbered = placed.withColumn("_inside", inside).join(totals, same)
    return numbered.select(*rows.columns, (F.col("_before") + F.col("_inside")).alias(name))


def save(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet (failing when the target exists) and return the written rows, so the plan runs once."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_with_lines(df: DataFrame, line: str, output: str | None, label: str,
                    num_files: int | None = None) -> DataFrame:
    """Compute the rows once, write their ``line`` column as text files and return the rows."""
    spark = df.sparkSession
    rows = save(df, new_work_path(spark, f"{label}-rows"))
    write_lines(rows, line, output_path(spark, output, label), num_files=num_files)
    return rows


def write_routed(df: DataFrame, route: Column | str, path: str,
                 line: Column | str | None = None, mode: str = "errorifexists") -> None:
    """Write every row under ``<path>/route=<value>/`` in a single pass.

    ``partitionBy`` routes rows inside each write task, so no shuffle is
    needed. When ``line`` is given, the folders hold text lines, otherwise
    Parquet.
    """
    route_col = F.col(route) if isinstance(route, str) else route
    routed = df.withColumn("route", route_col)
    if line is not None:
        line_col = F.col(line) if isinstance(line, str) else line
        (routed.select(line_col.alias("value"), "route")
               .write.mode(mode).partitionBy("route").text(path))
    else:
        routed.write.mode(mode).partitionBy("route").parquet(path)
