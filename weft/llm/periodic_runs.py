"""Detection of periodic runs: stretches of words that repeat the same few words over and over.

The start of every repeated root is found from Lyndon words. Suffixes are
grouped by the longest Lyndon word that they begin with, from the greatest group
to the least; each group, once its turn comes, is final and lengthens the words
before it. This first phase of suffix sorting yields all Lyndon words of the
text and shows which of them are equal. It is done under the order of the words
and under its reverse, since every run has Lyndon roots under one of the two.
Equal roots that follow each other are then extended to both sides as far as
the words go on repeating.

A run that repeats its root several times repeats all its triples of words as
often. Only stretches of such triples are searched, which in ordinary prose are
few; no run can reach beyond them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weft.llm.words import Words, blocks, find_words, map_arrow, windows



def lyndon_words(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of the longest Lyndon word that starts at each place, and its group: equal numbers mean equal words."""
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    firsts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    sizes = np.zeros(count, np.int64)
    sizes[firsts] = np.diff(np.append(firsts, count))
    group_of = np.empty(count, np.int64)
    group_of[order] = np.repeat(firsts, sizes[firsts])
    place_of = np.empty(count, np.int64)
    place_of[order] = np.arange(count)
    suffixes, places, group, size = order.tolist(), place_of.tolist(), group_of.tolist(), sizes.tolist()
    length, before = [1] * count, [-1] * count

    end = count
    while end:
        start = group[suffixes[end - 1]]
        grown: Counter[int] = Counter()
        for suffix in sorted(suffixes[start:end]):
            # The nearest place to the left whose word is smaller so far; it absorbs this word.
            smaller = suffix - 1
            while smaller >= 0 and group[smaller] >= start:
                smaller = before[smaller]
            before[suffix] = smaller
            if smaller >= 0:
                grown[smaller] += 1
        step = length[suffixes[start]]
        by_times: dict[int, list[int]] = {}
        for suffix, times in grown.items():
            by_times.setdefault(times, []).append(suffix)
        # Words that absorbed more copies are greater, so they leave for the upper end of their group first.
        for times in sorted(by_times, reverse=True):
            moved = by_times[times]
            for suffix in moved:
                old = group[suffix]
                size[old] -= 1
                last, own = old + size[old], places[suffix]
                other = suffixes[last]
                suffixes[own], suffixes[last] = other, suffix
                places[other], places[suffix] = own, last
            upper = {old: old + size[old] for old in {group[suffix] for suffix in moved}}
            for suffix in moved:
                group[suffix] = new = upper[group[suffix]]
                size[new] += 1
                length[suffix] += times * step
        end = start
    return np.array(length, np.int64), np.array(group, np.int64)


def _common(one: np.ndarray, two: np.ndarray) -> int:
    """How many words two sequences have in common from their starts on."""
    limit, done, step = min(len(one), len(two)), 0, 32
    while done < limit:
        differs = one[done : min(done + step, limit)] != two[done : min(done + step, limit)]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + step, step * 2
    return limit


def find_runs(symbols: np.ndarray, copies: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all maximal runs that hold ``copies`` (3 or more) times their period and ``least`` symbols."""
    found = set()
    for ordered in (symbols, symbols.max(initial=0) - symbols):
        length, group = lyndon_words(ordered)
        following = np.arange(len(symbols)) + length
        repeats = np.zeros(len(symbols), bool)
        inside = following < len(symbols)
        repeats[inside] = group[following[inside]] == group[inside]
        again = np.zeros(len(symbols), bool)
        again[following[repeats]] = True
        # A run of several periods holds at least one root fewer in full, whatever place it begins at.
        several = repeats.copy()
        for _ in range(copies - 3):
            several[repeats] &= several[following[repeats]]
        for root in np.flatnonzero(several & ~again).tolist():
            period = int(length[root])
            end = root + period + _common(symbols[root:], symbols[root + period :])
            start = root - _common(symbols[:root][::-1], symbols[: root + period][::-1])
            if end - start >= max(least, copies * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(hashes: np.ndarray, text: np.ndarray, often: int) -> list[tuple[int, int]]:
    """Word ranges, each within one text, whose triples of words all occur ``often`` times or more in their text."""
    triples, first = windows(hashes, text, 3)
    own = triples ^ (text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    ranked = own[order]
    edges = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1], [True]])) if len(ranked) else np.zeros(1, np.int64)
    frequent = np.zeros(len(own), bool)
    frequent[order] = np.repeat(np.diff(edges) >= often, np.diff(edges))
    starts = first[frequent]
    if not len(starts):
        return []
    cuts = np.flatnonzero((np.diff(starts) != 1) | (np.diff(text[starts]) != 0)) + 1
    return [(int(part[0]), int(part[-1]) + 3) for part in np.split(starts, cuts)]


LIST = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _joined(words: Words, kept: np.ndarray, count: int) -> list[str]:
    """The kept words of each text, joined by single spaces."""
    shown = np.zeros(len(words.data) + 1, np.int8)
    shown[words.starts[kept]] = 1
    shown[words.ends[kept]] = -1
    shown = np.cumsum(shown, dtype=np.int8).astype(bool)
    data = np.append(words.data, np.uint8(32))
    spaces = words.ends[kept]
    data[spaces], shown[spaces] = 32, True
    joined = data[shown].tobytes()
    lengths = np.bincount(words.text[kept], words.ends[kept] - words.starts[kept] + 1, count).astype(np.int64)
    ends = np.cumsum(lengths)
    return [joined[end - length : max(end - 1, end - length)].decode(errors="replace") for end, length in zip(ends.tolist(), lengths.tolist())]


def periodic_runs(docs: DataFrame, copies: int = 4, least: int = 6, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``runs`` (by start, then period) and ``collapsed`` of every text.

    A run is a stretch of at least ``least`` words in which words one period
    apart are equal, that holds its smallest period ``copies`` times or more
    (at least 4) and that no neighbouring word extends. ``collapsed`` joins the words by single
    spaces and leaves out all that a run repeats after its first period.
    Words are runs of characters other than ASCII white space and are compared exactly as
    written. Null texts count as empty: no runs, empty ``collapsed``. Each row is searched on its own.
    """
    if copies < 4:
        raise ValueError("runs of fewer than four copies are not searched for")
    source = docs.select(docs[id_column].alias("id"), docs[text_column].cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            words = find_words(texts)
            sizes = np.bincount(words.text, minlength=len(texts))
            origins = np.cumsum(sizes) - sizes
            kept = np.ones(len(words.hashes), bool)
            runs: list[list[dict[str, int]]] = [[] for _ in texts]
            for first, last in _stretches(words.hashes, words.text, min(copies, max(copies, least) - 1) - 1):
                if last - first < least:
                    continue
                owner = words.text[first]
                symbols = np.unique(words.hashes[first:last], return_inverse=True)[1]
                for start, length, period in find_runs(symbols, copies, least):
                    kept[first + start + period : first + start + length] = False
                    runs[owner].append({"start": first + start - int(origins[owner]), "length": length, "period": period})
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(runs, LIST), pa.array(_joined(words, kept, len(texts)), pa.string())],
                ["id", "n_words", "runs", "collapsed"],
            )

    return map_arrow(source, search, f"id {id_type}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
