"""User callbacks run on executors: row callbacks, per-task clients, group reducers.

These are the escape hatch for logic that built-in expressions cannot
state. Data moves to Python in Arrow batches, never row by row through
the JVM, and each callback runs inside the task that owns the rows.
"""

from __future__ import annotations

import functools
import itertools
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Combiners that a task holds before it passes them on.
HELD_KEYS = 100_000
RESULT_ROWS = 10_000


def _schema(schema: T.StructType | str, spark) -> T.StructType:
    from weft.session import ship_package

    ship_package(spark)
    if isinstance(schema, T.StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def map_rows(df: DataFrame, fn: Callable[[dict], Iterable[Any]],
             schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); it returns zero or more output rows.

    Output rows are tuples or dicts matching ``schema``. Rows are handed to
    Python in Arrow batches through ``mapInArrow``; no shuffle is added.
    """
    out_schema = _schema(schema, df.sparkSession)
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                for res in fn(row) or ():
                    out.append(res if isinstance(res, dict) else dict(zip(names, res)))
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def register_row_function(spark: SparkSession, name: str, fn: Callable[[dict], Iterable[Any]],
                          schema: T.StructType | str) -> None:
    """Make a row callback, as for :func:`map_rows`, a table function of SQL.

    ``SELECT r.*, f.* FROM rows r, LATERAL name(struct(r.a, r.b)) f`` joins each row with
    those that ``fn`` makes of the given columns. With a table argument,
    ``name(TABLE(rows) PARTITION BY k ORDER BY t)``, all rows of a key go
    through one instance of the function, in order.
    """
    out_schema = _schema(schema, spark)
    names = out_schema.fieldNames()

    class RowFunction:
        def eval(self, row):
            for found in fn(row.asDict(recursive=True)) or ():
                yield tuple(found[n] for n in names) if isinstance(found, dict) else tuple(found)

    spark.udtf.register(name, F.udtf(RowFunction, returnType=out_schema))


REPORT_SCHEMA = T.StructType([
    T.StructField("task", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("batches", T.LongType()),
    T.StructField("failed_batches", T.LongType()),
    T.StructField("refused_rows", T.LongType()),
    T.StructField("opened", T.IntegerType()),
    T.StructField("closed", T.IntegerType()),
])


def call_per_partition(df: DataFrame, open_client: Callable[[], Any], batch_size: int,
                       on_error: str = "fail") -> DataFrame:
    """Send the rows of each task to a client in batches of ``batch_size``.

    Per task the client is opened once (``open_client()``), receives full
    batches through ``client.send(rows)``, then the remainder, and is
    closed even when a batch fails. With ``on_error='fail'`` a failing batch
    fails the task (and Spark retries it); with ``'count'`` it is counted and
    the task goes on without its rows. With ``'isolate'`` it is counted and its
    rows are sent again one by one, so only those refused on their own are left
    out; these go to ``client.refuse(row)``. A batch must then fail as a whole,
    having stored nothing. Returns one report row per task: rows sent, batches,
    failed batches, refused rows, and open/close counts.

    A retried or speculative task sends its batches again, so delivery is
    at least once; clients should make their writes idempotent (keyed puts,
    or one output per task partition as ``NumberFileClient`` does).
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    if on_error not in ("fail", "count", "isolate"):
        raise ValueError(f"unknown on_error {on_error!r}")
    _schema(REPORT_SCHEMA, df.sparkSession)
    arrow_schema = to_arrow_schema(REPORT_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        report = {"task": ctx.partitionId() if ctx else 0, "rows": 0, "batches": 0,
                  "failed_batches": 0, "refused_rows": 0, "opened": 0, "closed": 0}
        pending: list[dict] = []
        client = open_client()
        report["opened"] = 1

        def flush():
            if not pending:
                return
            report["batches"] += 1
            try:
                client.send(list(pending))
                report["rows"] += len(pending)
            except Exception:
                if on_error == "fail":
                    raise
                report["failed_batches"] += 1
                if on_error == "isolate":
                    send_singly()
            pending.clear()

        def send_singly():
            for row in pending:
                try:
                    client.send([row])
                    report["rows"] += 1
                except Exception:
                    client.refuse(row)
                    report["refused_rows"] += 1

        try:
            for batch in batches:
                for row in batch.to_pylist():
                    pending.append(row)
                    if len(pending) >= batch_size:
                        flush()
            flush()
        finally:
            client.close()
            report["closed"] = 1
        yield pa.RecordBatch.from_pylist([report], schema=arrow_schema)

    return df.mapInArrow(run, REPORT_SCHEMA)


def reduce_groups(df: DataFrame, key: str, reducer: Callable[[Any, list[dict]], Iterable[Any]],
                  schema: T.StructType | str) -> DataFrame:
    """Apply a whole-group reducer ``reducer(key, rows)`` to each key's rows.

    Every row of a key meets in one call, so this suits groups of bounded
    size; for large or skewed groups use :func:`combine_by_key`, which
    merges partial results instead.
    """
    out_schema = _schema(schema, df.sparkSession)
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.fieldNames()

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = []
        if rows:
            for res in reducer(rows[0][key], rows) or ():
                out.append(res if isinstance(res, dict) else dict(zip(names, res)))
        return pa.Table.from_pylist(out, schema=arrow_schema)

    return df.groupBy(key).applyInArrow(run, out_schema)


def combine_by_key(df: DataFrame, key: str, value: str,
                   create: Callable[[Any], Any], merge_value: Callable[[Any, Any], Any],
                   merge_combiners: Callable[[Any, Any], Any],
                   result_type: T.DataType | str,
                   finish: Callable[[Any], Any] = lambda c: c,
                   held_keys: int = HELD_KEYS) -> DataFrame:
    """Per-key aggregation with user create / merge-value / merge-combiner functions.

    Each task first folds its rows into one combiner per key (``create``
    for the first value, ``merge_value`` for the rest); only those
    combiners are shuffled, and ``merge_combiners`` joins those of each key.
    ``finish`` maps the final combiner to a value of ``result_type``. A key
    holding most rows therefore moves a few small combiners per task, not its
    rows.

    Memory is bounded however many keys there are: a task passes its combiners
    on once it holds ``held_keys`` of them, and the last step reads them sorted
    by key, holding one at a time. Keys must be of a type that Spark can sort.
    """
    if held_keys < 1:
        raise ValueError("held_keys must be at least 1")
    spark = df.sparkSession
    _schema(T.StructType([]), spark)
    key_type = df.schema[key].dataType
    partial_schema = T.StructType([T.StructField("key", key_type),
                                   T.StructField("combiner", T.BinaryType())])
    partial_arrow = to_arrow_schema(partial_schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict = {}

        def combiners() -> pa.RecordBatch:
            rows = [{"key": k, "combiner": pickle.dumps(c)} for k, c in acc.items()]
            acc.clear()
            return pa.RecordBatch.from_pylist(rows, schema=partial_arrow)

        for batch in batches:
            keys = batch.column(key).to_pylist()
            vals = batch.column(value).to_pylist()
            for k, v in zip(keys, vals):
                if k in acc:
                    acc[k] = merge_value(acc[k], v)
                    continue
                if len(acc) >= held_keys:
                    yield combiners()
                acc[k] = create(v)
        yield combiners()

    rtype = result_type if isinstance(result_type, T.DataType) else \
        spark.createDataFrame([], f"r {result_type}").schema["r"].dataType
    final_schema = T.StructType([T.StructField(key, key_type), T.StructField("result", rtype)])
    final_arrow = to_arrow_schema(final_schema)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = ((k, pickle.loads(raw)) for batch in batches
                 for k, raw in zip(batch.column("key").to_pylist(), batch.column("combiner").to_pylist()))
        results = ({key: k, "result": finish(functools.reduce(merge_combiners, (c for _, c in same)))}
                   for k, same in itertools.groupby(pairs, key=operator.itemgetter(0)))
        while rows := list(itertools.islice(results, RESULT_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, schema=final_arrow)

    partials = df.select(key, value).mapInArrow(partial, partial_schema)
    return partials.repartition("key").sortWithinPartitions("key").mapInArrow(final, final_schema)
