"""Binary message payloads exported as hexadecimal text and imported back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.binary import from_hex, is_hex, to_hex
from weft.session import output_path, table
from weft.sinks.files import write_parquet

PAYLOAD_HEX_EXPORT_SQL = "SELECT msg_id, lower(hex(payload)) AS hex FROM framed_messages"


def payload_hex_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(msg_id, hex)``: each payload as lower-case hex; null stays null."""
    messages = table(spark, base_dir, "framed_messages")
    return messages.select("msg_id", to_hex("payload").alias("hex"))


def import_hex(texts: DataFrame, key: str = "msg_id", column: str = "hex",
               rejects: str | None = None) -> DataFrame:
    """``(key, payload)`` decoded from hex text, either case accepted.

    Malformed text (odd length or a non-hex character) gives a null
    payload; those rows are also written apart as Parquet to ``rejects``, by
    default a fresh folder below the session's work folder.
    """
    checked = texts.select(key, column, (F.col(column).isNotNull() & ~is_hex(column)).alias("_bad"))
    write_parquet(checked.where("_bad").select(key, column),
                  output_path(texts.sparkSession, rejects, "hex-rejects"))
    return checked.select(key, from_hex(column).alias("payload"))
