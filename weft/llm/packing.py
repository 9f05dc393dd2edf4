"""Packing documents into training sequences with their lexical neighbours.

Documents are taken in shards of bounded size. Each shard gets an inverted
index of its token ids with BM25 weights. A seed document opens a window; the
unused documents that BM25 ranks nearest to it fill the window up. The last one
is cut where the window ends, and its rest opens the next window as the new
seed. Windows are therefore full, but for the last of each task.

Shards follow the input's partitions, so nothing is shuffled. Rows whose text
is null or empty consist of the end id alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from weft.llm.tokens import encoding, read_ranks
from weft.llm.words import map_arrow

END_ID = 0
K1, B = 1.2, 0.75


class ShardIndex:
    """BM25 over one shard: postings sorted by token id, and the most telling tokens of each document as its query."""

    def __init__(self, documents: list[np.ndarray], query_terms: int):
        uniques = [np.unique(ids, return_counts=True) for ids in documents]
        terms = np.concatenate([u for u, _ in uniques])
        counts = np.concatenate([c for _, c in uniques]).astype(np.float32)
        owners = np.repeat(np.arange(len(documents)), [len(u) for u, _ in uniques])
        lengths = np.fromiter(map(len, documents), np.float32, len(documents))
        frequency = np.bincount(terms)
        idf = np.log(1 + (len(documents) - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        weights = idf[terms] * counts * (K1 + 1) / (counts + norm[owners])
        order = np.argsort(terms, kind="stable")
        self.owners, self.weights = owners[order], weights[order]
        self.bounds = np.concatenate([[0], np.cumsum(frequency)])
        self.queries, start = [], 0
        for unique, _ in uniques:
            own = np.where(frequency[unique] > 1, weights[start : start + len(unique)], 0)
            start += len(unique)
            best = np.argpartition(-own, query_terms)[:query_terms] if len(own) > query_terms else np.arange(len(own))
            self.queries.append(unique[best[own[best] > 0]])
        self.unused = np.ones(len(documents), bool)
        self.next = 0

    def take(self, document: int) -> int:
        self.unused[document] = False
        return document

    def first_unused(self) -> int | None:
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        return self.next if self.next < len(self.unused) else None

    def neighbour(self, seed: int) -> int | None:
        """The unused document nearest to the seed; the next one in order if none shares a token with it."""
        slices = [slice(self.bounds[t], self.bounds[t + 1]) for t in self.queries[seed]]
        if slices:
            owners = np.concatenate([self.owners[s] for s in slices])
            weights = np.concatenate([self.weights[s] for s in slices])
            scores = np.bincount(owners, weights, len(self.unused)) * self.unused
            best = int(scores.argmax())
            if scores[best] > 0:
                return best
        return self.first_unused()


def pack_shard(documents: list[np.ndarray], window: int, filled: int, query_terms: int) -> Iterator[tuple[int, int, int, bool]]:
    """``(document, start, length, opens)`` of each piece in order; ``opens``: the piece begins a new window.

    ``filled`` is how much of the current window earlier shards have used.
    """
    index = ShardIndex(documents, query_terms)
    seed = None
    while index.first_unused() is not None:
        document = index.take(index.first_unused() if seed is None else index.neighbour(seed))
        seed = document if seed is None else seed
        start, size = 0, len(documents[document])
        while start < size:
            opens = filled == window
            if opens:
                filled, seed = 0, document
            length = min(size - start, window - filled)
            yield document, start, length, opens
            start += length
            filled += length


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    shard_tokens: int = 1_000_000,
    shard_documents: int = 8_192,
    query_terms: int = 16,
    ranks_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The pieces of all documents: ``id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers. Each document's ids end with one ``END_ID``, and each of its ids
    lies in exactly one piece. A shard closes once it holds ``shard_tokens`` or
    ``shard_documents``; the latter bounds the search where documents are tiny.
    """
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    ranks = read_ranks(ranks_path)
    id_type = source.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        sequence = TaskContext.get().partitionId() << 40
        filled = 0

        def packed(shard: list[np.ndarray], ids: list[pa.Array]) -> pa.RecordBatch:
            nonlocal sequence, filled
            rows = []
            for document, start, length, opens in pack_shard(shard, window, filled, query_terms):
                if opens:
                    sequence, filled = sequence + 1, 0
                rows.append((document, start, length, shard[document][start : start + length].tobytes(), len(shard[document]), sequence, filled))
                filled += length
            document, *columns = zip(*rows)
            types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            own = pa.concat_arrays(ids).take(pa.array(document))
            return pa.RecordBatch.from_arrays(
                [own, *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        shard: list[np.ndarray] = []
        ids: list[pa.Array] = []
        held = 0
        for batch in batches:
            first = 0
            for k, text in enumerate(batch.column("text")):
                encoded = encoder.encode(text.as_py() or "", allowed_special="all")
                shard.append(np.array([*encoded, END_ID], "<u4"))
                held += len(encoded) + 1
                if held >= shard_tokens or len(shard) >= shard_documents:
                    ids.append(batch.column("id").slice(first, k + 1 - first))
                    yield packed(shard, ids)
                    shard, ids, held, first = [], [], 0, k + 1
            if first < batch.num_rows:
                ids.append(batch.column("id").slice(first))
        if shard:
            yield packed(shard, ids)

    return map_arrow(source, pack, schema)
