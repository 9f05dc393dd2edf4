"""Topic sources, message parsing and stream running."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.functions.text import split_fields
from weft.session import is_folder

MESSAGE_SCHEMA = ("topic STRING, partition INT, offset BIGINT, key STRING, value STRING, "
                  "ts TIMESTAMP")
MESSAGE_ID = ["topic", "partition", "offset"]


def message_schema(value_type: str = "STRING") -> str:
    """Declared schema of message files; ``value_type`` is STRING or BINARY."""
    return MESSAGE_SCHEMA.replace("value STRING", f"value {value_type}")


def _topic_filter(topic: str | list[str]) -> Column:
    topics = [topic] if isinstance(topic, str) else list(topic)
    return F.col("topic").isin(topics)


def read_topic_stream(spark: SparkSession, source: str, topic: str | list[str],
                      file_glob: str | None = None,
                      kafka_options: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None,
                      value_type: str = "STRING") -> DataFrame:
    """Stream the records of one topic (or a list of topics) from the earliest offset.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) the
    Kafka source is used and ``source`` is ignored; key and value are cast
    to text. Otherwise ``source`` is a folder of message files read under
    the declared :data:`MESSAGE_SCHEMA` (``file_glob`` narrows the files;
    a folder of that name is read as a whole),
    and the topic filter is pushed to the file scan.
    """
    if kafka_options is not None:
        raw = (spark.readStream.format("kafka")
               .option("subscribe", topic if isinstance(topic, str) else ",".join(topic))
               .option("startingOffsets", "earliest")
               .options(**kafka_options).load())
        return raw.select("topic", "partition", "offset",
                          F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("ts"))
    stream = stream_files(spark, source, message_schema(value_type), file_glob, max_files_per_trigger)
    return stream.where(_topic_filter(topic))


def stream_files(spark: SparkSession, source: str, schema: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder; ``file_glob`` names a single file or a folder within it."""
    if file_glob and is_folder(spark, f"{source}/{file_glob}"):
        source, file_glob = f"{source}/{file_glob}", None
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def publish_to_folder(messages: DataFrame, folder: str, topic: str, partitions: int = 12) -> None:
    """Append ``(key, value)`` messages to a topic folder that :func:`read_topic_stream` reads.

    Each message gets the topic, a partition chosen by hashing its key
    (null keys spread round-robin by row position), an offset that is unique
    and increasing within the write, offset past every offset already in
    the folder, and the publish time. Offsets are not dense.
    """
    from pyspark.errors import AnalysisException

    spark = messages.sparkSession
    try:
        done = spark.read.parquet(folder).agg(F.max("offset")).first()[0]
    except AnalysisException:
        done = None
    base = 0 if done is None else int(done) + 1
    row_id = F.monotonically_increasing_id()
    part = F.when(F.col("key").isNull(), F.pmod(row_id, F.lit(partitions)).cast("int")) \
        .otherwise(F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    out = messages.select(F.lit(topic).alias("topic"), part.alias("partition"),
                          (row_id + F.lit(base)).alias("offset"), "key", "value",
                          F.current_timestamp().alias("ts"))
    out.write.mode("append").parquet(folder)


def read_topic_batch(spark: SparkSession, source: str, topic: str | list[str],
                     file_glob: str | None = None) -> DataFrame:
    """The same records as :func:`read_topic_stream`, read once as a batch."""
    path = f"{source}/{file_glob}" if file_glob else source
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path).where(_topic_filter(topic))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each message once, identified by ``(topic, partition, offset)``.

    A batch is de-duplicated with ``dropDuplicates``. A stream keeps the
    offsets it has seen as intervals per partition and offset bucket (see
    :mod:`weft.streaming.dedup`), so its state follows the gaps in the
    offsets rather than the number of messages; no watermark is used, so
    late copies are still caught.
    """
    if messages.isStreaming:
        from weft.streaming.dedup import distinct_offsets
        return distinct_offsets(messages)
    return messages.dropDuplicates(MESSAGE_ID)


def with_key_ip(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``value_key``, ``ip`` and ``reason`` parsed from ``key,ip`` message values.

    The value is split once at every comma with trailing empty fields
    dropped and nothing trimmed; later fields are ignored. ``reason`` is
    ``'null'`` for a null value, ``'fields'`` for fewer than two fields,
    ``'key'`` for an empty first field, and null for a valid value; the
    parsed key and ip are null unless the value is valid.
    """
    from weft.operators.records import evaluate_once

    split = messages.select("*", evaluate_once(split_fields(value, ",")).alias("_parts"))
    parts, v = F.col("_parts"), F.col(value)
    reason = (F.when(v.isNull(), F.lit("null"))
               .when(F.size(parts) < 2, F.lit("fields"))
               .when(F.get(parts, 0) == "", F.lit("key")))
    valid = F.col("reason").isNull()
    return (split.withColumn("reason", reason)
                 .withColumn("value_key", F.when(valid, F.get(parts, 0)))
                 .withColumn("ip", F.when(valid, F.get(parts, 1)))
                 .drop("_parts"))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
