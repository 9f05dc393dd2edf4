"""A keyed table kept up to date by a stream, in the stream's own state.

For each key the state holds the row with the greatest order so far. A batch
hands on only the keys whose values it changed. Each task first reduces the rows it
reads to the best one of each key, so neither the shuffle nor the state meets the others,
however many rows a key has. State and progress are committed
together, so a restarted stream or a replayed batch changes nothing, repeated
and late messages included. The table can be read from the state at any time; it is
that of the last completed batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import AtomicType

from weft.session import ship_package

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
WINNER = "winner"
#: Bytes of rows that a task gathers before it reduces them.
GATHERED_BYTES = 1 << 22


def best_rows(rows: pa.Table, key: str, order: Sequence[str]) -> pa.Table:
    """The row with the greatest ``order`` of each key, the first one of equals. All rows if an order is null."""
    if any(rows[c].null_count for c in order):
        return rows
    places = pc.sort_indices(rows, [(c, "descending") for c in order]).to_numpy()
    keys = rows[key].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    _, firsts = np.unique(keys[places], return_index=True)
    return rows.take(places[firsts])


def reduce_batches(batches: Iterator[pa.RecordBatch], key: str, order: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """:func:`best_rows` of a task's rows. Best rows that fill half of the gathered bytes are handed on; a key can then come again."""
    gathered, size = [], 0
    for batch in batches:
        gathered.append(batch)
        size += batch.nbytes
        if size >= GATHERED_BYTES:
            best = best_rows(pa.Table.from_batches(gathered), key, order)
            gathered, size = best.to_batches(), best.nbytes
            if size >= GATHERED_BYTES // 2:
                yield from gathered
                gathered, size = [], 0
    if gathered:
        yield from best_rows(pa.Table.from_batches(gathered), key, order).to_batches()


class LatestRow(StatefulProcessor):
    """Keeps the row with the greatest ``order`` of each key; emits it when one of its ``values`` changes."""

    def __init__(self, key: str, schema: str, order: Sequence[str], values: Sequence[str]):
        self.schema, self.order, self.values = schema, list(order), list(values)
        self.columns = [key, *order, *values]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.winner = handle.getValueState(WINNER, self.schema)

    def handleInputRows(self, key, rows: Iterator[Row], timer_values) -> Iterator[Row]:
        best = max((tuple(row[c] for c in self.order + self.values) for row in rows), key=lambda row: row[: len(self.order)])
        held = self.winner.get()
        if held is not None and tuple(held)[: len(self.order)] >= best[: len(self.order)]:
            return
        self.winner.update(best)
        if held is None or tuple(held)[len(self.order):] != best[len(self.order):]:
            yield Row(**dict(zip(self.columns, (*key, *best))))

    def close(self) -> None:
        pass


@contextmanager
def _rocksdb(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, on local disks and in the checkpoint rather than in memory."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(PROVIDER) if before is None else spark.conf.set(PROVIDER, before)


def keep_latest(stream: DataFrame, key: str, order: Sequence[str], values: Sequence[str], changes: str,
                checkpoint: str) -> StreamingQuery:
    """Keep the winning ``values`` of each key and append those that change to Parquet at ``changes``.

    ``order`` columns must not be null; of rows with equal order the one that
    came first stays. Everything that has arrived is processed, then the query
    stops; start it again with the same ``checkpoint`` to go on.
    """
    ship_package(stream.sparkSession)
    rows = stream.select(key, *order, *values)
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    processor = LatestRow(key, ", ".join(columns[1:]), order, values)
    if all(isinstance(rows.schema[c].dataType, AtomicType) for c in (key, *order)):  # Arrow sorts and groups no others
        rows = rows.mapInArrow(lambda batches: reduce_batches(batches, key, order), rows.schema)
    changed = rows.groupBy(key).transformWithState(processor, ", ".join(columns), "append", "none")
    with _rocksdb(stream.sparkSession):
        return (changed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start(changes))


def latest_rows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keyed table after the last completed batch of :func:`keep_latest`: the key, its order columns and values."""
    state = spark.read.format("statestore").option("stateVarName", WINNER).load(checkpoint)
    return state.select("key.*", "value.*")
