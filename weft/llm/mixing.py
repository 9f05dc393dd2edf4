"""Mixing sources to target weights by iterative proportional fitting.

Documents are summed up to cells, one for each combination of source, language
and topic. Raking scales the cells until the tokens to keep add up to the wanted
share of every source, every language and every topic at once; no cell keeps
more than it has. A cell's kept share is the probability with which each of its
documents is sampled, so the expected mixture meets the targets.

All of it runs on the cell table, which is small beside the documents and holds
each combination once; single numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.words import blocks, find_words, map_arrow, stored


def profile_rows(docs: DataFrame, dimensions: list[str], topics: int, id_column: str = "doc_id", text_column: str = "text", whole: bool = False) -> DataFrame:
    """``id``, the dimensions as ``dim0``, ``dim1``..., ``n_tokens`` and ``slices`` of each row; ``row``: all its columns, if ``whole``.

    ``n_tokens`` counts words and one end. ``slices`` counts the words that fall
    in each of ``topics`` parts of the vocabulary, drawn by hash.
    """
    kept = [F.struct(*[docs[c] for c in docs.columns]).alias("row")] if whole else []
    named = [docs[c].alias(f"dim{k}") for k, c in enumerate(dimensions)]
    source = docs.select(*kept, docs[id_column].alias("id"), *named, docs[text_column].cast("binary").alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            words = find_words(texts, lower=True)
            part = words.text * topics + (words.hashes % np.uint64(topics)).astype(np.int64)
            slices = np.bincount(part, minlength=len(texts) * topics)
            lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * topics, pa.array(slices, pa.int64()))
            tokens = pa.array(slices.reshape(-1, topics).sum(1) + 1, pa.int64())
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), tokens, lists], [*names, "n_tokens", "slices"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name not in ("text", "row"))
    row = f"row {source.schema['row'].dataType.simpleString()}, " if whole else ""
    return map_arrow(source, profile, f"{row}{columns}, n_tokens bigint, slices array<bigint>")


def topic_column(profiles: DataFrame, topics: int) -> Column:
    """The part of the vocabulary that a row uses most beyond its share in all rows, from 0; ties go to the first."""
    sums = profiles.agg(F.sum("n_tokens"), *[F.sum(F.col("slices")[k]) for k in range(topics)]).first()
    total = max(1, sum(n or 0 for n in sums[1:]))
    excess = []
    for k in range(topics):
        expected = (F.col("n_tokens") - 1) * F.lit((sums[k + 1] or 0) / total)
        excess.append((F.col("slices")[k] - expected) / F.sqrt(expected + 1))
    return (F.array_position(F.array(*excess), F.array_max(F.array(*excess))) - 1).cast("int")


def with_tempered_target(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Add ``share_<dimension>``: the target of the cell's value, its present share to a power. 1 keeps shares, 0 evens them out."""
    sums = cells.groupBy(dimension).agg(F.sum("mass").alias("sum"))
    total = sums.agg(F.sum(F.pow("sum", F.lit(power)))).first()[0] or 1.0
    present = F.sum("mass").over(Window.partitionBy(dimension))
    return cells.withColumn(f"share_{dimension}", F.pow(present, F.lit(power)) / total)


def rake(cells: DataFrame, dimensions: list[str], keep: float, tolerance: float = 0.01, max_sweeps: int = 12) -> DataFrame:
    """Add ``wanted``, the tokens to keep of each cell, so that each dimension's sums follow its targets.

    ``cells`` has ``mass``, the dimensions, and for each of them the target
    ``share_<dimension>`` of the cell's value (null: nothing). In total ``keep``
    of all tokens are wanted. The sweeps end once none changes a cell by more
    than ``tolerance`` of its mass, or after ``max_sweeps`` where the targets
    cannot all be met.
    """
    total = cells.agg(F.sum("mass")).first()[0] or 0
    current = cells.withColumn("wanted", F.col("mass") * keep)
    for sweep in range(max_sweeps):
        current = current.withColumn("before", F.col("wanted"))
        for dimension in dimensions:
            goal = F.coalesce(f"share_{dimension}", F.lit(0.0)) * keep * total
            factor = F.coalesce(F.try_divide(goal, F.sum("wanted").over(Window.partitionBy(dimension))), F.lit(0.0))
            current = current.withColumn("wanted", F.least(F.col("mass").cast("double"), F.col("wanted") * factor))
        if sweep % 3 == 2 or sweep == max_sweeps - 1:
            current = stored(current, "raked-cells")
            change = current.agg(F.max(F.abs(F.col("wanted") - F.col("before")) / F.col("mass"))).first()[0]
            if change is None or change <= tolerance:
                break
    return current.drop("before")


def sampling_plan(profiles: DataFrame, dimensions: int, topics: int, power: float, keep: float) -> tuple[Column, DataFrame]:
    """The topic expression, and the sampling ``probability`` of each cell."""
    topic = topic_column(profiles, topics)
    names = [*(f"dim{k}" for k in range(dimensions)), "topic"]
    cells = stored(profiles.withColumn("topic", topic).groupBy(*names).agg(F.sum("n_tokens").alias("mass")), "cells")
    for name in names:
        cells = with_tempered_target(cells, name, power)
    raked = rake(stored(cells, "cell-targets"), names, keep)
    return topic, raked.select(*[F.col(n).alias(f"cell_{n}") for n in names], (F.col("wanted") / F.col("mass")).alias("probability"))


def _sampled(profiles: DataFrame, topic: Column, plan: DataFrame, seed: int) -> DataFrame:
    rows = profiles.withColumn("topic", topic)
    same = [rows[c.removeprefix("cell_")].eqNullSafe(plan[c]) for c in plan.columns if c != "probability"]
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) / F.lit(1 << 30)
    return rows.join(plan, same).withColumn("kept", draw < F.col("probability"))


def mix_report(
    docs: DataFrame, dimensions: tuple[str, ...] = ("source", "lang"), topics: int = 8, power: float = 0.8, keep: float = 0.7, seed: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id``, the dimensions as ``dim0``..., ``topic``, ``n_tokens``, ``probability`` and ``kept`` of each row.

    Targets are tempered shares (see ``with_tempered_target``); ``keep`` is the
    share of all tokens to keep. Null is a value like others in each dimension.
    A null or empty text has one token. Rows that repeat an id share one draw.
    """
    profiles = stored(profile_rows(docs, list(dimensions), topics, id_column, text_column), "profiles")
    topic, plan = sampling_plan(profiles, len(dimensions), topics, power, keep)
    return _sampled(profiles, topic, plan, seed).select("id", *[f"dim{k}" for k in range(len(dimensions))], "topic", "n_tokens", "probability", "kept")


def sample_mixture(
    docs: DataFrame, dimensions: tuple[str, ...] = ("source", "lang"), topics: int = 8, power: float = 0.8, keep: float = 0.7, seed: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The sampled rows with all their columns; the same choice as ``mix_report`` makes.

    Texts are profiled a second time rather than joined, so none is shuffled
    while the cell table is small enough to be sent to every task.
    """
    profiles = stored(profile_rows(docs, list(dimensions), topics, id_column, text_column), "profiles")
    topic, plan = sampling_plan(profiles, len(dimensions), topics, power, keep)
    rows = profile_rows(docs, list(dimensions), topics, id_column, text_column, whole=True)
    return _sampled(rows, topic, plan, seed).where("kept").select("row.*")
