"""Equi-joins with explicit handling of duplicates and of broadcast sizes.

The four single-key inner joins differ only in how repeated rows count.
For a key with a left row twice and a matching right row three times:
:func:`equi_join` returns 6 rows, :func:`join_lookup_set` 2 and
:func:`join_distinct_pairs` 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 << 20


def _row_bytes(df: DataFrame):
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(F.struct(f.name))), F.lit(0)))
        else:
            parts.append(F.lit(16))
    return sum(parts[1:], parts[0]) if parts else F.lit(0)


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and payload bytes of ``df``, summed up by each task."""
    probe = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")).first()
    return int(probe["rows"]), int(probe["bytes"] or 0)


def _file_bytes(df: DataFrame) -> int:
    """Size on disk of the columns that ``df`` reads, if it only filters and selects stored rows; else 0."""
    plan = node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.children().head()
    return int(plan.stats().sizeInBytes()) if node.nodeName().startswith(("Relation", "LogicalRelation")) else 0


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only when it is measured to fit the bounds.

    Returns the (possibly hinted) DataFrame and whether the hint was placed.
    Beyond the bounds the side is left to a shuffle join, where adaptive
    execution still splits skewed partitions. A side read from files that are
    larger than the bound is not read to be measured.
    """
    if _file_bytes(df) > max_bytes:
        return df, False
    rows, size = measured_size(df)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df), True
    return df, False


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              how: str = "inner", broadcast_right: bool = False) -> DataFrame:
    """Join on ``left[left_key] == right[right_key]``, keeping both key columns.

    Null keys match nothing. Every matching pair is one row, so repeats on
    either side multiply. With ``broadcast_right`` the right side is
    broadcast when its measured size allows it.
    """
    if broadcast_right:
        right, _ = broadcast_if_small(right)
    if how == "full_outer":
        return full_join(left, right, left_key, right_key)
    return left.join(right, left[left_key] == right[right_key], how)


def full_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Full outer join that survives a hot key: columns of the left side, then of the right.

    Adaptive execution splits the hot key of a left outer join but not of a
    full outer one, so the right rows without a match are added apart.
    """
    names = [f"l{k}" for k in range(len(left.columns))] + [f"r{k}" for k in range(len(right.columns))]
    one, two = left.toDF(*names[:len(left.columns)]), right.toDF(*names[len(left.columns):])
    a, b = one.columns[left.columns.index(left_key)], two.columns[right.columns.index(right_key)]
    matched = one.join(two, one[a] == two[b], "left")
    alone = two.join(one.select(F.col(a).alias("found")).distinct(), F.col(b) == F.col("found"), "left_anti")
    return matched.unionByName(alone, allowMissingColumns=True).toDF(*left.columns, *right.columns)


def join_lookup_set(left: DataFrame, right: DataFrame, key: str, value: str,
                    right_key: str | None = None) -> DataFrame:
    """Map-side one-to-many join: each left row times the distinct values of its key.

    The right side is reduced to distinct ``(key, value)`` pairs and
    broadcast when small enough; left rows keep their repeats. Left rows
    whose key has no value give nothing. The key column is dropped.
    """
    rk = right_key or key
    pairs = right.select(F.col(rk).alias("_k"), F.col(value)).distinct()
    pairs, _ = broadcast_if_small(pairs)
    return left.join(pairs, left[key] == pairs["_k"], "inner").drop("_k", key)


def join_distinct_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Per key, the distinct left rows paired with the distinct right rows.

    Both sides are made distinct first (a partial aggregate, so a hot key
    shrinks to its distinct values before the shuffle). The key is not
    output, so a pair reached through two keys appears twice.
    """
    return left.distinct().join(right.distinct(), key, "inner").drop(key)


def pair_by_key_full(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Like :func:`join_distinct_pairs` but keeping keys found on one side only.

    A key only on the left gives its distinct left values with null right
    values, and the reverse; the key is output with every row.
    """
    pairs = full_join(left.distinct(), right.distinct().withColumnRenamed(key, "_other"), key, "_other")
    rest = [c for c in (*left.columns, *right.columns) if c != key]
    return pairs.select(F.coalesce(key, "_other").alias(key), *rest)
