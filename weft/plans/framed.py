"""Registry-framed employee messages: decode, reject, dump, upgrade, audit, ingest.

``framed_messages`` holds ``(msg_id, payload, ts)``; each payload is byte 0,
a 4-byte big-endian schema id, then an Employee record in Avro binary under
that schema of ``schema_versions``. Messages are read under the current
Employee schema (id 102): fields match by name, an int bonus widens to
long, missing optional fields take null and extra fields are dropped. Rejects and
outputs go to fresh folders below the session's work folder unless a path is
given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions import avro_decode
from weft.functions.avro_encode import avro_json, encode_framed
from weft.operators.framing import decode_frames, frame_body, frame_schema_id, has_magic, registry
from weft.operators.keyed import upsert
from weft.plans.employees import EMPLOYEE_SCHEMA_ID, employee_schema
from weft.session import new_work_path, output_path, table
from weft.sinks import files

OLDEST_SCHEMA_ID = 101

SCHEMA_AUDIT_COUNTS_SQL = """
SELECT CASE WHEN v >= 2147483648 THEN v - 4294967296 ELSE v END AS schema_id,
       count(*)::BIGINT AS messages
FROM (SELECT ('0x' || substr(hex(payload), 3, 8))::BIGINT AS v
      FROM framed_messages
      WHERE payload IS NOT NULL AND octet_length(payload) >= 5 AND substr(hex(payload), 1, 2) = '00')
GROUP BY 1
"""

EMPLOYEE_FIELDS = ["emp_id", "emp_name", "emp_country", "bonus", "subordinates", "departments"]


def _decoded_once(spark: SparkSession, base_dir: str, rejects: str | None) -> DataFrame:
    """Decode the messages once, write the undecodable ones to ``rejects`` and return the others."""
    decoded = files.save(_decoded(spark, base_dir), new_work_path(spark, "framed-decoded"))
    bad = decoded.where(F.col("reason").isNotNull()).select("msg_id", "schema_id", "reason", "payload", "ts")
    files.write_parquet(bad, output_path(spark, rejects, "framed-rejects"))
    return decoded.where(F.col("reason").isNull())


def _decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    reader = employee_schema(spark, base_dir)
    return decode_frames(table(spark, base_dir, "framed_messages"),
                         table(spark, base_dir, "schema_versions"), reader)


def framed_decode(spark: SparkSession, base_dir: str, rejects: str | None = None) -> DataFrame:
    """One typed row per decodable message: ``msg_id``, ``schema_id`` and the six fields.

    The other messages are written apart with their reason, to ``rejects``.
    """
    return _decoded_once(spark, base_dir, rejects).select("msg_id", "schema_id", *EMPLOYEE_FIELDS)


def framed_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with the first failed check as ``reason``."""
    decoded = _decoded(spark, base_dir)
    return decoded.where(F.col("reason").isNotNull()).select("msg_id", "schema_id", "reason")


def framed_to_json(spark: SparkSession, base_dir: str, rejects: str | None = None) -> DataFrame:
    """Decodable messages as Avro JSON text under the current schema."""
    reader = employee_schema(spark, base_dir)
    return _decoded_once(spark, base_dir, rejects).select("msg_id", avro_json(reader).alias("json"))


def framed_upgrade(spark: SparkSession, base_dir: str, rejects: str | None = None) -> DataFrame:
    """Re-frame every decodable message under the current schema id, migrating older versions."""
    reader = employee_schema(spark, base_dir)
    return _decoded_once(spark, base_dir, rejects).select(
        "msg_id", encode_framed(reader, EMPLOYEE_SCHEMA_ID).alias("message"))


def schema_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per schema id found in the frames: message count and whether schema 102 reads it.

    Counting is a partial aggregate over the messages; the verdict is
    computed per registry row by a UDF and joined on the (few) ids, so an
    id missing from the registry gets a null verdict.
    """
    reader = employee_schema(spark, base_dir)
    messages = table(spark, base_dir, "framed_messages")
    p = F.col("payload")
    counts = (messages.where(p.isNotNull() & has_magic(p))
                      .groupBy(frame_schema_id(p).alias("schema_id"))
                      .agg(F.count(F.lit(1)).alias("messages")))
    verdict = avro_decode.compatibility_udf(reader_json=_schema_text(reader))
    schemas = table(spark, base_dir, "schema_versions").select(
        F.col("schema_id").cast("int").alias("schema_id"),
        verdict(F.col("schema_json")).alias("compatible"))
    return counts.join(schemas, "schema_id", "left").select("schema_id", "messages", "compatible")


def _schema_text(schema) -> str:
    import json
    return json.dumps(schema.root)


def avro_schema_migrate(spark: SparkSession, base_dir: str, rejects: str | None = None) -> DataFrame:
    """Messages framed under the oldest schema (101), read as current Employee records.

    Only payloads with a valid header carrying id 101 are considered;
    those whose body fails to decode are written to ``rejects``.
    """
    reader = employee_schema(spark, base_dir)
    schemas = table(spark, base_dir, "schema_versions")
    writer_json = registry(schemas.where(F.col("schema_id") == OLDEST_SCHEMA_ID))[OLDEST_SCHEMA_ID]
    messages = table(spark, base_dir, "framed_messages")
    p = F.col("payload")
    oldest = messages.where(p.isNotNull() & has_magic(p) & (frame_schema_id(p) == OLDEST_SCHEMA_ID))
    decoded = oldest.select("msg_id", "payload",
                            avro_decode.decode(frame_body(p), reader, writer_json).alias("_rec"))
    decoded = files.save(decoded, new_work_path(spark, "migrated"))
    err = F.col(f"_rec.{avro_decode.ERROR_FIELD}")
    files.write_parquet(decoded.where(err.isNotNull()).select("msg_id", "payload", err.alias("reason")),
                        output_path(spark, rejects, "migrated-rejects"))
    return decoded.where(err.isNull()).select(
        "msg_id", *[F.col(f"_rec.{f}").alias(f) for f in EMPLOYEE_FIELDS])


def framed_ingest_to_store(spark: SparkSession, base_dir: str, output: str | None = None,
                           rejects: str | None = None) -> DataFrame:
    """Upsert the names of decodable framed messages into the keyed employee store.

    The winning message per employee has the greatest ``ts``, then the
    greatest ``msg_id``. Existing keys keep their country; new keys get a
    null country. The new table is written to ``output`` and undecodable
    messages to ``rejects``.
    """
    updates = _decoded_once(spark, base_dir, rejects).select(
        F.col("emp_id").cast("bigint").alias("emp_id"), "emp_name", "ts", "msg_id")
    store = table(spark, base_dir, "employee_store").select("emp_id", "emp_name", "emp_country")
    result = upsert(store, updates, "emp_id", ["emp_name"], ["ts", "msg_id"])
    return files.save(result, output_path(spark, output, "employee-store"))


def framed_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(emp_id, message)``: every employee record framed under the current schema id."""
    reader = employee_schema(spark, base_dir)
    records = table(spark, base_dir, "employee_records")
    return records.select("emp_id", encode_framed(reader, EMPLOYEE_SCHEMA_ID).alias("message"))


def employee_master_merge(spark: SparkSession, base_dir: str, output: str | None = None,
                          rejects: str | None = None) -> DataFrame:
    """One row per employee of the records, the framed messages or the keyed store, from the latest entry.

    Name, country and time come together from the entry with the greatest
    time, then name, then country (null lowest). The master table is written
    as Parquet to ``output``, undecodable messages with their reason to
    ``rejects``.
    """
    columns = ["emp_name", "emp_country"]
    messages = _decoded_once(spark, base_dir, rejects).select(
        F.col("emp_id").cast("bigint").alias("emp_id"), *columns, F.col("ts").alias("updated_at"))
    entries = messages
    for name in ("employee_records", "employee_store"):
        entries = entries.unionByName(table(spark, base_dir, name).select("emp_id", *columns, "updated_at"))
    latest = entries.groupBy("emp_id").agg(F.max(F.struct("updated_at", *columns)).alias("last"))
    master = latest.select("emp_id", "last.emp_name", "last.emp_country", "last.updated_at")
    return files.save(master, output_path(spark, output, "employee-master"))
