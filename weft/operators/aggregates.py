"""Aggregations: word counts, per-key sums, collected lines, arg-max records.

Every aggregate here is a declarative Spark aggregate, so the physical plan
has a partial (map-side) step before the shuffle. A key that holds a large
share of the rows is reduced inside each task first and cannot overload the
reducer that owns it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.text import render_list


def count_words(df: DataFrame, words: Column, word_name: str = "word",
                count_name: str = "n") -> DataFrame:
    """Explode an array of words per row and count each distinct word (BIGINT)."""
    return (df.select(F.explode(words).alias(word_name))
              .groupBy(word_name)
              .agg(F.count(F.lit(1)).alias(count_name)))


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str,
               sum_name: str = "sum", rows_name: str | None = "rows") -> DataFrame:
    """Sum ``value`` per key (nulls ignored, all-null gives null) as BIGINT.

    With ``rows_name`` set, the number of rows of each group is returned too.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.sum(F.col(value).cast("bigint")).alias(sum_name)]
    if rows_name:
        aggs.append(F.count(F.lit(1)).alias(rows_name))
    return df.groupBy(*keys).agg(*aggs)


def collect_by_key(df: DataFrame, key: Column, item: Column,
                   key_name: str = "key", items_name: str = "items") -> DataFrame:
    """List every item of each key, repeats kept, sorted by the item's bytes.

    Repeated (key, item) pairs are first counted with a partial aggregate, so
    the per-key list is built from distinct items and their counts; only the
    final expansion restores the repeats. The list itself still holds all of
    a key's items, as the result requires.
    """
    counted = (df.select(key.alias(key_name), item.alias("_item"))
                 .groupBy(key_name, "_item")
                 .agg(F.count(F.lit(1)).cast("int").alias("_n")))
    grouped = counted.groupBy(key_name).agg(
        F.sort_array(F.collect_list(F.struct("_item", "_n"))).alias("_pairs"))
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["_item"], p["_n"])))
    return grouped.select(key_name, expanded.alias(items_name))


def render_key_list(key: Column | str, items: Column | str) -> Column:
    """``(key,[a, b, c])``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit("("), key, F.lit(","), render_list(items), F.lit(")"))


def max_per_key(df: DataFrame, key: str, value: str,
                order: Sequence[str] = ()) -> DataFrame:
    """One row per key carrying the greatest non-null ``value`` of the key.

    The other columns are copied together from one input row: the row with
    the greatest ``value``, ties broken by ``order`` columns, so columns are
    never mixed across rows. ``max_by`` carries the whole row as a struct
    through a partial aggregate.
    """
    others = [c for c in df.columns if c not in (key, value)]
    rank = F.struct(F.col(value), *[F.col(c) for c in order])
    agg = df.groupBy(key).agg(
        F.max_by(F.struct(*others), rank).alias("_row"),
        F.max(value).alias(value),
    )
    out = [F.col(key)]
    for c in df.columns:
        if c == key:
            continue
        out.append(F.col(value) if c == value else F.col(f"_row.{c}").alias(c))
    return agg.select(*out)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole row with the greatest ``order`` tuple for each key.

    Rows are compared on the ``order`` columns in turn; a row that ties on
    all of them is still taken whole from one input row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order])).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
