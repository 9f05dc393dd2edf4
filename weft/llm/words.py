"""Words of whole texts as numpy arrays, and small helpers shared by the corpus operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts arrive as UTF-8 bytes, so words are found and
hashed for many documents at once without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.session import new_work_path, ship_package

#: Maps the bytes of A-Z to a-z and leaves all others.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_HASH_BLOCK = 1 << 20


class Words(NamedTuple):
    """Words of a list of texts in order: hash, index of the text, and byte positions in ``data``."""

    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def find_words(texts: list[bytes | None], lower: bool = False) -> Words:
    """Find and hash the words of all texts; a null text has none."""
    lengths = np.fromiter((len(t) if t else 0 for t in texts), np.int64, len(texts))
    joined = b" ".join(t or b"" for t in texts)
    data = np.frombuffer(joined.translate(LOWER_ASCII) if lower else joined, np.uint8)
    text_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        # Blocks bound the memory of the running sums, however long a text is.
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _HASH_BLOCK, "right")))
        origin, size = starts[first], int(ends[last - 1] - starts[first])
        table = 1 << max(20, (size - 1).bit_length())
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[origin : origin + size] + np.uint64(1)) * _powers(int(_BASE), table)[:size], out=sums[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = (sums[b] - sums[a]) * _powers(int(_BASE_INVERSE), table)[a] + (b - a).astype(np.uint64)
        first = last
    text = np.searchsorted(text_starts, starts, "right") - 1
    return Words(mix(hashes), text, starts, ends, data, text_starts)


def windows(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that lie within one text, and the index of each run's first word."""
    if len(hashes) < width:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = len(hashes) - width + 1
    combined = np.zeros(count, np.uint64)
    for k in range(width):
        combined = combined * _BASE + hashes[k : k + count]
    first = np.flatnonzero(text[:count] == text[width - 1 :])
    return mix(combined[first]), first


def add_up(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the sum of each one's counts."""
    order = np.argsort(values)
    values = values[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return values[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 21) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Slices of Arrow batches whose texts hold about ``max_bytes`` at most, with the texts; a longer text comes alone."""
    for batch in batches:
        texts = batch.column(column).to_pylist()
        start = held = 0
        for k, text in enumerate(texts):
            size = len(text) if text else 0
            if k > start and held + size > max_bytes:
                yield batch.slice(start, k - start), texts[start:k]
                start, held = k, 0
            held += size
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def texts_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns ``id`` and ``text`` (UTF-8 bytes; null stays null), whatever other columns there are."""
    return docs.select(docs[id_column].alias("id"), docs[text_column].cast("binary").alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared work folder and read it back: it is computed once and outlives lost executors."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(id_column: Column | str, divisor: int) -> Column:
    """``crc32(id written as text) mod divisor``, which splits documents into training and held-out folds."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(column.cast("string").cast("binary")) % divisor
