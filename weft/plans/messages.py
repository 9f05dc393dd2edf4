"""Message-topic jobs over ``messages`` (topics ``ip-events`` and
``ip-events-retry``) and ``framed_messages``.

The table folder stands in for the topic: streams read the table's file
with a declared schema from the earliest record, run until they have
caught up (``availableNow``) and keep their progress in a checkpoint
folder. Outputs and checkpoints go to a fresh folder under the session's
``spark.checkpoint.dir`` unless a location is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.avro_encode import encode_framed
from weft.plans.employees import EMPLOYEE_SCHEMA_ID, employee_schema
from weft.session import new_work_path, output_path, table
from weft.streaming import jobs
from weft.streaming.topics import distinct_messages, publish_to_folder, with_key_ip, \
    read_topic_batch, read_topic_stream, run_until_caught_up, \
    stream_files

IP_EVENTS = "ip-events"
IP_EVENTS_RETRY = "ip-events-retry"
DEFAULT_ARCHIVE_WRITERS = 4
FRAMED_SCHEMA = "msg_id BIGINT, payload BINARY, ts TIMESTAMP"

_IP_EVENTS = "SELECT DISTINCT topic, partition, \"offset\", key, value, ts FROM messages WHERE topic = 'ip-events'"
_FIELDS = ("CASE WHEN value = '' THEN [''] "
           "ELSE string_split(regexp_replace(value, ',+$', ''), ',') END")

STREAM_TOPIC_READ_SQL = """
SELECT topic, partition, "offset", key, value, ts FROM messages WHERE topic = 'ip-events'
"""

STREAM_ARCHIVE_SQL = f"SELECT value FROM ({_IP_EVENTS}) WHERE value IS NOT NULL"

STREAM_IP_UPSERT_SQL = f"""
WITH m AS ({_IP_EVENTS}),
f AS (SELECT partition, "offset", ts, {_FIELDS} AS f FROM m WHERE value IS NOT NULL),
ok AS (SELECT f[1] AS key, f[2] AS ip, ts, partition, "offset" FROM f WHERE len(f) >= 2 AND f[1] <> ''),
ranked AS (SELECT key, ip, row_number() OVER (PARTITION BY key ORDER BY ts DESC, partition DESC,
                                                   "offset" DESC) AS rn FROM ok)
SELECT key, ip FROM ranked WHERE rn = 1
"""

STREAM_IP_UPSERT_WITH_RETRIES_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", key, value, ts FROM messages
           WHERE topic IN ('ip-events', 'ip-events-retry')),
f AS (SELECT topic, partition, "offset", ts,
             CASE WHEN value = '' THEN [''] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
      FROM m WHERE value IS NOT NULL),
ok AS (SELECT f[1] AS key, f[2] AS ip, ts, partition, "offset", topic FROM f
       WHERE len(f) >= 2 AND f[1] <> ''),
ranked AS (SELECT key, ip, row_number() OVER (PARTITION BY key ORDER BY ts DESC, partition DESC,
                                                   "offset" DESC, topic DESC) AS rn FROM ok)
SELECT key, ip FROM ranked WHERE rn = 1
"""

STREAM_IP_REJECTS_SQL = f"""
WITH m AS ({_IP_EVENTS}),
f AS (SELECT partition, "offset", value, CASE WHEN value IS NULL THEN NULL ELSE {_FIELDS} END AS f FROM m)
SELECT partition, "offset", value,
       CASE WHEN value IS NULL THEN 'null' WHEN len(f) < 2 THEN 'fields' ELSE 'key' END AS reason
FROM f WHERE value IS NULL OR len(f) < 2 OR f[1] = ''
"""

STREAM_PUBLISH_SQL = """
SELECT emp_id::VARCHAR AS key, emp_id::VARCHAR || ',' || emp_name AS value
FROM employee_store WHERE emp_name IS NOT NULL
"""


def _ip_events_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic_stream(spark, base_dir, IP_EVENTS, file_glob="messages.parquet")


def stream_topic_read(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Every record of topic ``ip-events`` (repeats included), read as a stream."""
    root = output or new_work_path(spark, "topic-read")
    run_until_caught_up(jobs.copy_topic(_ip_events_stream(spark, base_dir), f"{root}/data",
                                        f"{root}/_checkpoint"))
    return spark.read.schema("topic STRING, partition INT, offset BIGINT, key STRING, "
                             "value STRING, ts TIMESTAMP").parquet(f"{root}/data")


def stream_archive(spark: SparkSession, base_dir: str, output: str | None = None,
                   writers: int = DEFAULT_ARCHIVE_WRITERS) -> DataFrame:
    """Each distinct ``ip-events`` message's value archived once as text."""
    root = output or new_work_path(spark, "archive")
    run_until_caught_up(jobs.archive_values(_ip_events_stream(spark, base_dir), f"{root}/data",
                                            f"{root}/_checkpoint", writers))
    return jobs.read_archive(spark, f"{root}/data")


def stream_ip_upsert(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Latest ip per key of the ``key,ip`` messages of ``ip-events``.

    The stream writes per-batch updates, the raw value archive and the
    quarantined messages under ``output``; the keyed table is folded from
    the updates.
    """
    root = output or new_work_path(spark, "ip-upsert")
    run_until_caught_up(jobs.upsert_key_ip(_ip_events_stream(spark, base_dir), root,
                                           f"{root}/_checkpoint"))
    return jobs.current_key_ip(spark, root)


def stream_ip_upsert_with_retries(spark: SparkSession, base_dir: str,
                                  output: str | None = None) -> DataFrame:
    """Latest ip per key over ``ip-events`` and its retry topic ``ip-events-retry``.

    Retried deliveries are ordinary messages of a second topic; both topics
    are read as one stream, each message once, and a key's winner is the
    message with the latest ``ts`` whichever topic carried it.
    """
    root = output or new_work_path(spark, "ip-upsert-retries")
    stream = read_topic_stream(spark, base_dir, [IP_EVENTS, IP_EVENTS_RETRY], file_glob="messages.parquet")
    run_until_caught_up(jobs.upsert_key_ip(stream, root, f"{root}/_checkpoint"))
    return jobs.current_key_ip(spark, root)


def stream_ip_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ip-events`` messages whose value is not a valid ``key,ip``, with the reason."""
    messages = distinct_messages(read_topic_batch(spark, base_dir, IP_EVENTS, "messages.parquet"))
    parsed = with_key_ip(messages.select("partition", "offset", "value"))
    return parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def _publish(messages: DataFrame, target: str | None, kafka_options: dict | None, topic: str | None):
    topic = topic or "employees"
    if kafka_options is not None:
        (messages.write.format("kafka").options(**kafka_options).option("topic", topic).save())
    else:
        publish_to_folder(messages, output_path(messages.sparkSession, target, "topic"), topic)


def stream_publish(spark: SparkSession, base_dir: str, target: str | None = None,
                   kafka_options: dict | None = None, topic: str | None = None) -> DataFrame:
    """Keyed store rows as ``id,name`` text messages keyed by id; null names are not sent.

    With ``kafka_options`` the messages are sent to Kafka; otherwise they are
    appended to ``target``, the folder a stream reads, by default a fresh one
    below the session's work folder.
    """
    store = table(spark, base_dir, "employee_store")
    key = F.col("emp_id").cast("string")
    messages = store.where(F.col("emp_name").isNotNull()).select(
        key.alias("key"), F.concat(key, F.lit(","), F.col("emp_name")).alias("value"))
    _publish(messages, target, kafka_options, topic)
    return messages


def stream_publish_framed(spark: SparkSession, base_dir: str, target: str | None = None,
                          kafka_options: dict | None = None, topic: str | None = None) -> DataFrame:
    """Employee records as registry-framed Avro messages (schema 102) keyed by id."""
    schema = employee_schema(spark, base_dir)
    records = table(spark, base_dir, "employee_records")
    messages = records.select(F.col("emp_id").cast("string").alias("key"),
                              encode_framed(schema, EMPLOYEE_SCHEMA_ID).alias("value"))
    _publish(messages, target, kafka_options, topic)
    return messages


def stream_framed_ingest(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Framed employee messages arriving as a stream, decoded into typed rows.

    Undecodable messages are quarantined with their reason under
    ``<output>/rejects``.
    """
    root = output or new_work_path(spark, "framed-ingest")
    stream = stream_files(spark, base_dir, FRAMED_SCHEMA, "framed_messages.parquet")
    reader = employee_schema(spark, base_dir)
    run_until_caught_up(jobs.ingest_framed(stream, table(spark, base_dir, "schema_versions"), reader,
                                           root, f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/{jobs.DECODED}").drop("batch_id")
