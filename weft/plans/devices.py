"""Device jobs over ``ip-events``: address history, hourly counts, compaction of the keyed table, resumed reads.

Message values are ``key,ip`` texts parsed by
:func:`weft.streaming.topics.with_key_ip`. Files go to fresh folders below the
session's work folder unless a path is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.session import new_work_path, output_path, table
from weft.sinks import files
from weft.streaming import jobs
from weft.streaming.keyed import keep_latest, latest_rows
from weft.streaming.topics import MESSAGE_SCHEMA, distinct_messages, read_topic_batch, read_topic_stream, \
    run_until_caught_up, stream_files, with_key_ip

IP_EVENTS = "ip-events"
HOUR_MICROS = 3_600_000_000

_VALID_MESSAGES = """
SELECT f[1] AS key, f[2] AS ip, ts, partition, "offset"
FROM (SELECT DISTINCT ON (partition, "offset") *, string_split(regexp_replace(value, ',+$', ''), ',') AS f
      FROM messages WHERE topic = 'ip-events')
WHERE value IS NOT NULL AND len(f) >= 2 AND f[1] <> ''
"""

DEVICE_ADDRESS_HISTORY_SQL = f"""
WITH m AS ({_VALID_MESSAGES}),
steps AS (SELECT *, CASE WHEN ip IS DISTINCT FROM lag(ip) OVER w THEN 1 ELSE 0 END AS step
          FROM m WINDOW w AS (PARTITION BY key ORDER BY ts, partition, "offset")),
runs AS (SELECT *, sum(step) OVER (PARTITION BY key ORDER BY ts, partition, "offset")::BIGINT AS run FROM steps),
spans AS (SELECT key, run, min(ip) AS ip, min(ts) AS valid_from, count(*)::BIGINT AS messages
          FROM runs GROUP BY key, run)
SELECT key, run, ip, valid_from, lead(valid_from) OVER (PARTITION BY key ORDER BY run) AS valid_to, messages
FROM spans
"""

ADDRESS_HOLDERS_SQL = """
WITH f AS (
  SELECT ts, partition, "offset",
         CASE WHEN value = '' THEN [''] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM messages WHERE topic = 'ip-events' AND value IS NOT NULL),
w AS (
  SELECT f[1] AS device, f[2] AS ip FROM f WHERE len(f) >= 2 AND f[1] <> ''
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY ts DESC, partition DESC, "offset" DESC) = 1)
SELECT ip, list(device ORDER BY device) AS devices FROM w GROUP BY ip
"""

DEVICE_LOG_FILES_SQL = """
WITH f AS (
  SELECT DISTINCT ON (partition, "offset") ts, partition, "offset", value,
         CASE WHEN value = '' THEN [''] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM messages WHERE topic = 'ip-events' AND value IS NOT NULL)
SELECT f[1] AS key, row_number() OVER (PARTITION BY f[1] ORDER BY ts, partition, "offset") AS line,
       ts, partition, "offset", value
FROM f WHERE len(f) >= 2 AND f[1] <> ''
"""

DEVICE_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, key, count(*)::BIGINT AS messages
FROM ({_VALID_MESSAGES}) GROUP BY ALL
"""

KEYED_STORE_COMPACTION_SQL = """
WITH entries AS (
  SELECT device_id, ip, ts, partition, "offset" FROM ip_snapshot
  UNION ALL SELECT device_id, ip, ts, partition, "offset" FROM ip_updates),
winners AS (
  SELECT * FROM entries
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, partition DESC, "offset" DESC, ip DESC) = 1)
SELECT w.*, s.ip AS previous_ip, s.device_id IS NULL OR w.ip IS DISTINCT FROM s.ip AS changed
FROM winners w LEFT JOIN ip_snapshot s USING (device_id)
"""

REMAINING_MESSAGES_SQL = """
SELECT DISTINCT m.* FROM backlog_messages m LEFT JOIN consumer_positions p USING (topic, partition)
WHERE m."offset" >= coalesce(p.next_offset, m."offset")
"""


def _hour(ts: str) -> Column:
    """Start of the full UTC hour that holds a timestamp, in microseconds."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(HOUR_MICROS))


def device_address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ip each device held from when to when: one row per run of messages with the same ip.

    A device may send a large share of all messages, so no step orders a
    device's messages in one task. Runs are first found within each hour; then
    the hours of a device, one small row each, tell where a run goes on from
    the hour before and how many runs came earlier.
    """
    messages = distinct_messages(read_topic_batch(spark, base_dir, IP_EVENTS, "messages.parquet"))
    valid = (with_key_ip(messages.select("partition", "offset", "ts", "value")).where(F.col("reason").isNull())
             .select(F.col("value_key").alias("key"), "ip", "ts", "partition", "offset", _hour("ts").alias("hour")))
    in_hour = Window.partitionBy("key", "hour").orderBy("ts", "partition", "offset")
    moved = F.coalesce((F.col("ip") != F.lag("ip").over(in_hour)).cast("bigint"), F.lit(0))
    pieces = (valid.withColumn("moved", moved).withColumn("piece", F.sum("moved").over(in_hour))
              .groupBy("key", "hour", "piece")
              .agg(F.min("ip").alias("ip"), F.min("ts").alias("valid_from"), F.count(F.lit(1)).alias("messages")))
    pieces = files.save(pieces, new_work_path(spark, "address-pieces"))

    hours = pieces.groupBy("key", "hour").agg(
        F.min_by("ip", "piece").alias("first_ip"), F.max_by("ip", "piece").alias("last_ip"),
        F.max("piece").alias("moves"))
    by_hour = Window.partitionBy("key").orderBy("hour")
    starts = F.coalesce((F.col("first_ip") != F.lag("last_ip").over(by_hour)).cast("bigint"), F.lit(1))
    hours = (hours.withColumn("starts", starts)
             .withColumn("first_run", F.sum(F.col("starts") + F.col("moves")).over(by_hour) - F.col("moves"))
             .select("key", "hour", "first_run"))
    runs = (pieces.join(hours, ["key", "hour"])
            .groupBy("key", (F.col("first_run") + F.col("piece")).alias("run"))
            .agg(F.min("ip").alias("ip"), F.min("valid_from").alias("valid_from"),
                 F.sum("messages").alias("messages")))
    runs = files.save(runs, new_work_path(spark, "address-runs"))
    following = runs.select("key", (F.col("run") - 1).alias("run"), F.col("valid_from").alias("valid_to"))
    return (runs.join(following, ["key", "run"], "left")
                .select("key", "run", "ip", "valid_from", "valid_to", "messages"))


def stream_device_hourly_counts(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Messages of each device per UTC hour of message time, counted as they stream in.

    Each batch writes its own counts under ``<output>/counts/batch_id=N``, and
    a replayed batch overwrites them; the counts of an hour are summed over the
    batches, so a late message corrects its hour however late it comes.
    """
    root = output_path(spark, output, "hourly-counts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid = with_key_ip(batch.select("ts", "value")).where(F.col("reason").isNull())
        counts = (valid.groupBy(F.timestamp_micros(_hour("ts")).alias("hour"), F.col("value_key").alias("key"))
                       .agg(F.count(F.lit(1)).alias("messages")))
        counts.write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")

    stream = distinct_messages(read_topic_stream(spark, base_dir, IP_EVENTS, file_glob="messages.parquet"))
    run_until_caught_up(stream.writeStream.foreachBatch(write_batch)
                        .option("checkpointLocation", f"{root}/_checkpoint")
                        .trigger(availableNow=True).start())
    counts = spark.read.schema("hour TIMESTAMP, key STRING, messages BIGINT").parquet(f"{root}/counts")
    return counts.groupBy("hour", "key").agg(F.sum("messages").alias("messages"))


def keyed_store_compaction(spark: SparkSession, base_dir: str, output: str | None = None,
                           report: str | None = None) -> DataFrame:
    """Fold the updates of the keyed ip table into a new snapshot and tell what changed.

    A device's winner has the greatest time, then partition, offset and ip,
    whichever batch brought it. One aggregate finds the winner and the ip of
    the last snapshot together, so nothing is joined. The snapshot is written
    to ``output``, the changed devices to ``report``.
    """
    order = ["ts", "partition", "offset", "ip"]
    old = table(spark, base_dir, "ip_snapshot").select("device_id", *order, F.lit(True).alias("old"))
    new = table(spark, base_dir, "ip_updates").select("device_id", *order, F.lit(False).alias("old"))
    folded = old.unionByName(new).groupBy("device_id").agg(
        F.max(F.struct(*order)).alias("last"), F.max("old").alias("known"),
        F.max(F.when(F.col("old"), F.col("ip"))).alias("previous_ip"))
    result = folded.select(
        "device_id", "last.ip", "last.ts", "last.partition", "last.offset", "previous_ip",
        (~F.col("known") | ~F.col("last.ip").eqNullSafe(F.col("previous_ip"))).alias("changed"))
    result = files.save(result, new_work_path(spark, "folded"))
    files.write_parquet(result.drop("previous_ip", "changed"), output_path(spark, output, "ip-snapshot"))
    files.write_parquet(result.where("changed").drop("changed"), output_path(spark, report, "ip-changes"))
    return result


def stream_resume_from_positions(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Deliver once every message that a stopped consumer has not read, and store its new positions.

    Messages at or past the stored position of their topic partition are
    delivered to ``<output>/data``; a partition without a position is read from
    its first message. ``<output>/positions`` then holds the next offset of
    every partition. The stream's own checkpoint lets a stopped run go on.
    """
    root = output_path(spark, output, "resumed")
    positions = (table(spark, base_dir, "consumer_positions").groupBy("topic", "partition")
                 .agg(F.max("next_offset").alias("next_offset")))
    backlog = stream_files(spark, base_dir, MESSAGE_SCHEMA, "backlog_messages.parquet")
    unread = (backlog.join(positions, ["topic", "partition"], "left")
              .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
              .select(backlog.columns))
    run_until_caught_up(jobs.copy_topic(distinct_messages(unread), f"{root}/data", f"{root}/_checkpoint"))
    delivered = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/data")
    reached = delivered.select("topic", "partition", (F.col("offset") + 1).alias("next_offset"))
    (positions.unionByName(reached).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))
     .write.mode("overwrite").parquet(f"{root}/positions"))
    return delivered


def stream_address_holders(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Which devices hold each address, kept current while ``ip-events`` stream in.

    The stream's state holds each device's winning message (latest time, then
    partition and offset), so repeated deliveries need no de-duplication. Each
    batch appends only the devices that moved to ``<output>/moves``.
    """
    root = output_path(spark, output, "address-holders")
    stream = with_key_ip(read_topic_stream(spark, base_dir, IP_EVENTS, file_glob="messages.parquet"))
    valid = stream.where(F.col("reason").isNull()).select(F.col("value_key").alias("device"), "ts", "partition", "offset", "ip")
    run_until_caught_up(keep_latest(valid, "device", ["ts", "partition", "offset"], ["ip"], f"{root}/moves", f"{root}/_checkpoint"))
    return (latest_rows(spark, f"{root}/_checkpoint").groupBy("ip")
            .agg(F.array_sort(F.collect_list("device")).alias("devices")))


def device_log_files(spark: SparkSession, base_dir: str, output: str | None = None,
                     num_files: int | None = None) -> DataFrame:
    """Each device's ``ip-events`` messages as one log in time order, whatever its length.

    The files at ``output`` are sorted by device and time over all files, so a
    device with many messages fills several files that follow each other by name.
    """
    messages = distinct_messages(read_topic_batch(spark, base_dir, IP_EVENTS, "messages.parquet"))
    valid = with_key_ip(messages.select("partition", "offset", "ts", "value")).where(F.col("reason").isNull())
    order = ["ts", "partition", "offset"]
    logs = files.write_ordered(valid.select(F.col("value_key").alias("key"), *order, "value"), ["key", *order],
                               output_path(spark, output, "device-logs"), num_files)
    return files.number_ordered(logs, order, "line", ["key"]).select("key", "line", *order, "value")
