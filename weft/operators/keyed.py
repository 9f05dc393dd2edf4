"""Keyed tables: upserts, key lookups and wide-column cell fetches.

A keyed table is a DataFrame with one row per key and one column per bin
(or, for wide-column tables, one map column per column family). Writes
that a key-value store would apply one put at a time become set
operations: the winning update per key, then a full outer join with the
current table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.text import is_blank
from weft.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from weft.sinks import files


def latest_values(updates: DataFrame, key: str, values: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """The winning update per key: the row with the greatest ``order`` tuple.

    ``max_by`` runs as a partial aggregate, so a key with many updates is
    reduced inside each task before the shuffle.
    """
    win = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return (updates.groupBy(key).agg(win.alias("_win"))
                   .select(key, *[F.col(f"_win.{v}").alias(v) for v in values]))


def upsert(target: DataFrame, updates: DataFrame, key: str, values: Sequence[str],
           order: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite the ``values`` bins of existing keys.

    The winning update of each key (greatest ``order``) replaces the named
    bins, even with null; other bins of the target survive; keys only in the
    updates get null for the other bins. Both sides hold one row per key when
    they meet, so the join has no skew.
    """
    latest = latest_values(updates, key, values, order).withColumn("_updated", F.lit(True))
    joined = target.alias("t").join(latest.alias("u"), F.col(f"t.{key}") == F.col(f"u.{key}"),
                                    "full_outer")
    cols = [F.coalesce(F.col(f"t.{key}"), F.col(f"u.{key}")).alias(key)]
    for c in target.columns:
        if c == key:
            continue
        if c in values:
            cols.append(F.when(F.col("u._updated"), F.col(f"u.{c}"))
                        .otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    for c in values:
        if c not in target.columns:
            cols.append(F.col(f"u.{c}").alias(c))
    return joined.select(*cols)


def lookup(keys: DataFrame, table: DataFrame, key: str, table_key: str,
           bins: Sequence[str], on_missing: str = "drop") -> DataFrame:
    """Fetch ``bins`` of ``table`` for every row of ``keys``.

    One output row per key row (repeats kept). A key the table lacks is
    dropped (``'drop'``), kept with null bins (``'null'``) or fails the job
    (``'fail'``). The table side is broadcast when its measured size allows;
    otherwise a shuffle join lets adaptive execution split a hot key.
    """
    side = table.select(F.col(table_key).alias("_tk"), *bins, F.lit(True).alias("_found"))
    side, _ = broadcast_if_small(side)
    how = "inner" if on_missing == "drop" else "left"
    joined = keys.join(side, keys[key] == side["_tk"], how)
    if on_missing == "fail":
        # A filter, unlike a projected column, is never pruned away.
        joined = joined.where(F.when(
            F.col("_found").isNull(),
            F.raise_error(F.concat(F.lit("key not found: "), F.col(key).cast("string"))))
            .otherwise(F.lit(True)))
    return joined.drop("_tk", "_found")


def fetch_selected(keys: DataFrame, table: DataFrame, key: str, table_key: str, bins: Sequence[str],
                   path: str, least_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Look up few keys in a table too large to copy, and write the rows found to ``path``.

    One row per key row that the table holds. While the job runs, a Bloom filter of the keys
    drops the table's rows that no key matches, so only the rest is shuffled. Spark builds it
    for tables of at least ``least_bytes`` and for ``keys`` read through a
    filter that picks rows by value, such as a comparison or a pattern.
    """
    side = table.select(F.col(table_key).alias("_tk"), *bins)
    found = keys.join(side, keys[key] == side["_tk"]).drop("_tk")
    wanted = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": str(least_bytes),
    }
    conf = keys.sparkSession.conf
    before = {name: conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            conf.set(name, value)
        return files.save(found, path)
    finally:
        for name, value in before.items():
            conf.set(name, value)


def family_cells(rows: DataFrame, row_key: str, family: str,
                 qualifiers: Sequence[str] | None = None) -> DataFrame:
    """Non-blank cells of one column family as ``(row_key, qualifier, value)``.

    With ``qualifiers`` only those are kept. Blank cells (null, empty or
    white space only) are dropped; kept values are not trimmed. A null or
    empty family gives nothing.
    """
    fam = F.col(family)
    if qualifiers is not None:
        wanted = F.array(*[F.lit(q) for q in qualifiers])
        fam = F.map_filter(fam, lambda k, v: F.array_contains(wanted, k))
    cells = rows.select(F.col(row_key).alias("row_key"),
                        F.explode(fam).alias("qualifier", "value"))
    return cells.where(~is_blank("value"))


def fetch_cells(keys: DataFrame, key: str, rows: DataFrame, row_key: str, family: str,
                qualifiers: Sequence[str]) -> DataFrame:
    """For each key row, the non-blank requested cells of the matching table row.

    Unknown keys give nothing; repeated keys repeat their cells. Cells are
    extracted before the join so each table row contributes at most
    ``len(qualifiers)`` narrow rows.
    """
    cells = family_cells(rows, row_key, family, qualifiers)
    return (keys.select(F.col(key).alias("_k"))
                .join(cells, F.col("_k") == cells["row_key"], "inner")
                .select("row_key", "qualifier", "value"))
