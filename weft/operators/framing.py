"""Registry-framed messages: byte 0, a 4-byte big-endian schema id, an Avro body.

Framing is read with native expressions; only the Avro body goes to the
decoding UDF. The schema registry is a small ``(schema_id, schema_json)``
table; its rows are plan metadata and are fetched once to build the decoder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions import avro_decode
from weft.functions.avro_schema import Schema

HEADER_BYTES = 5


def registry(schemas: DataFrame) -> dict[int, str]:
    """``schema_id -> schema_json`` of a registry table."""
    rows = schemas.select("schema_id", "schema_json").collect()
    return {int(r["schema_id"]): r["schema_json"] for r in rows}


def has_magic(payload: Column) -> Column:
    """At least five bytes and a first byte of zero."""
    return (F.octet_length(payload) >= HEADER_BYTES) & (F.hex(F.substring(payload, 1, 1)) == "00")


def frame_schema_id(payload: Column) -> Column:
    """Bytes 2 to 5 as a signed 32-bit big-endian integer."""
    unsigned = F.conv(F.hex(F.substring(payload, 2, 4)), 16, 10).cast("bigint")
    return F.when(unsigned >= 1 << 31, unsigned - (1 << 32)).otherwise(unsigned).cast("int")


def frame_body(payload: Column) -> Column:
    """The bytes after the five-byte header."""
    return F.substr(payload, F.lit(HEADER_BYTES + 1))


def decode_frames(messages: DataFrame, schemas: DataFrame, reader: Schema,
                  payload: str = "payload") -> DataFrame:
    """Decode every message; returns the input columns plus ``schema_id``,
    ``reason`` and the reader's fields.

    ``reason`` is null for a decodable message, otherwise the first failed
    check: ``null`` payload, bad ``magic`` (shorter than five bytes or first
    byte not zero), ``unknown_schema``, ``incompatible`` (the reader cannot
    read the writer schema) or ``corrupt`` (the body does not decode
    exactly). ``schema_id`` is null when the header was not read.
    """
    writers = registry(schemas)
    p = F.col(payload)
    magic = has_magic(p)
    framed = messages.select(
        "*",
        F.when(magic, frame_schema_id(p)).alias("schema_id"),
        F.when(magic, frame_body(p)).alias("_body"),
        magic.alias("_magic"),
    )
    decoded = framed.withColumn(
        "_rec", avro_decode.decode_with_registry(F.col("schema_id"), F.col("_body"), reader, writers))
    reason = (F.when(p.isNull(), F.lit("null"))
               .when(~F.col("_magic"), F.lit("magic"))
               .otherwise(F.col(f"_rec.{avro_decode.ERROR_FIELD}")))
    fields = [F.col(f"_rec.{f['name']}").alias(f["name"]) for f in reader.fields]
    keep = [c for c in messages.columns]
    return decoded.select(*keep, "schema_id", reason.alias("reason"), *fields)
