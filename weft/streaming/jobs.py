"""Streaming jobs: topic copy, value archive, keyed upsert, framed-message ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.functions.avro_schema import Schema
from weft.operators.aggregates import latest_per_key
from weft.operators.framing import decode_frames
from weft.streaming.topics import distinct_messages, with_key_ip

# Winning message per key: latest ts, then partition, offset and topic.
KEY_IP_ORDER = ["ts", "partition", "offset", "topic"]

# Ends an archived value. Values may hold line feeds, but not this character before one.
ARCHIVE_END = "\x1e\n"

UPDATES = "updates"
ARCHIVE = "archive"
REJECTS = "rejects"
DECODED = "decoded"


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def copy_topic(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Append every record of the stream, repeats included, to Parquet at ``output``."""
    writer = stream.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time).start(output)


def archive_values(stream: DataFrame, output: str, checkpoint: str, writers: int,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Archive each distinct message's non-null value unchanged as text, to be read by :func:`read_archive`.

    Messages are spread round-robin over ``writers`` tasks, each writing its
    own files; the file sink's log makes a restart neither lose nor repeat
    a line.
    """
    values = distinct_messages(stream).where(F.col("value").isNotNull()).select("value")
    writer = values.repartition(writers).writeStream.format("text").option("lineSep", ARCHIVE_END).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time).start(output)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived value, byte for byte, line feeds included."""
    return spark.read.option("lineSep", ARCHIVE_END).text(path)


def _batch_path(root: str, kind: str, batch_id: int) -> str:
    return f"{root}/{kind}/batch_id={batch_id}"


def write_key_ip_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write one batch of distinct messages: latest ip per key, raw values, rejects.

    Each output overwrites ``<root>/{updates,archive,rejects}/batch_id=N``,
    so writing the same batch again leaves the same files.
    """
    batch = batch.persist()
    try:
        parsed = with_key_ip(batch.select("topic", "partition", "offset", "ts", "value")) \
            .withColumnRenamed("value_key", "key")
        good = parsed.where(F.col("reason").isNull()).select("key", "ip", *KEY_IP_ORDER)
        latest_per_key(good, "key", KEY_IP_ORDER) \
            .write.mode("overwrite").parquet(_batch_path(root, UPDATES, batch_id))
        batch.where(F.col("value").isNotNull()).select("value") \
            .write.mode("overwrite").option("lineSep", ARCHIVE_END).text(_batch_path(root, ARCHIVE, batch_id))
        parsed.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason") \
            .write.mode("overwrite").parquet(_batch_path(root, REJECTS, batch_id))
    finally:
        batch.unpersist()


def upsert_key_ip(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Parse ``key,ip`` messages; per batch write the latest ip per key, the raw
    values and the malformed messages (see :func:`write_key_ip_batch`).

    The keyed table is :func:`current_key_ip` over the update folders.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_key_ip_batch(batch, batch_id, root)

    writer = distinct_messages(stream).writeStream.foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, processing_time).start()


SNAPSHOTS = "snapshots"


def _latest_snapshot(spark, root: str):
    """The newest folded snapshot as ``(rows, through_batch)``, or ``None``."""
    from pyspark.errors import AnalysisException

    try:
        snaps = spark.read.parquet(f"{root}/{SNAPSHOTS}")
    except AnalysisException:
        return None
    through = snaps.agg(F.max("through")).first()[0]
    if through is None:
        return None
    return snaps.where(F.col("through") == through).drop("through"), int(through)


def _winning_rows(spark, root: str, upto: int | None = None) -> DataFrame:
    updates = spark.read.parquet(f"{root}/{UPDATES}")
    snap = _latest_snapshot(spark, root)
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    if snap is not None:
        rows, through = snap
        updates = updates.where(F.col("batch_id") > through).drop("batch_id").unionByName(rows)
    else:
        updates = updates.drop("batch_id")
    return latest_per_key(updates, "key", KEY_IP_ORDER)


def current_key_ip(spark, root: str) -> DataFrame:
    """The keyed table: for each key, the ip of its winning message over all batches.

    Reads the newest snapshot written by :func:`fold_key_ip` plus only the
    batches after it (the batch folders are pruned by ``batch_id``).
    """
    return _winning_rows(spark, root).select("key", "ip")


def fold_key_ip(spark, root: str) -> int | None:
    """Fold all batches written so far into ``<root>/snapshots/through=N``.

    The snapshot keeps the ordering columns, so later folds and reads merge
    it with newer batches exactly. Returns ``N``, the last folded batch.
    """
    through = spark.read.parquet(f"{root}/{UPDATES}").agg(F.max("batch_id")).first()[0]
    if through is None:
        return None
    snap = _latest_snapshot(spark, root)
    if snap is not None and snap[1] >= through:
        return snap[1]
    _winning_rows(spark, root, upto=through).write.mode("overwrite") \
        .parquet(f"{root}/{SNAPSHOTS}/through={through}")
    return int(through)


def ingest_framed(stream: DataFrame, schemas: DataFrame, reader: Schema, root: str,
                  checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Decode framed messages per batch; write typed rows and quarantined messages.

    Each batch overwrites ``<root>/decoded/batch_id=N`` and
    ``<root>/rejects/batch_id=N``.
    """
    names = [f["name"] for f in reader.fields]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_frames(batch, schemas, reader).persist()
        try:
            decoded.where(F.col("reason").isNull()).select("msg_id", "schema_id", *names) \
                .write.mode("overwrite").parquet(_batch_path(root, DECODED, batch_id))
            decoded.where(F.col("reason").isNotNull()) \
                .select("msg_id", "schema_id", "reason", "payload", "ts") \
                .write.mode("overwrite").parquet(_batch_path(root, REJECTS, batch_id))
        finally:
            decoded.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, processing_time).start()
