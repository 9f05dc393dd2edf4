"""Folders of JSON lines whose members are not known beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import new_work_path, output_path
from weft.sinks import files
from weft.sources.json_lines import json_members, member_types, typed_members
from weft.sources.text import read_lines


def load_json_folder(spark: SparkSession, folder: str, output: str | None = None,
                     rejects: str | None = None) -> DataFrame:
    """Load JSON lines into one typed Parquet table and report its columns: ``member``, ``type`` and ``filled``.

    The lines are parsed once and kept as written to the work folder. The types
    of all members are merged over all lines, then every object becomes a row of
    the table at ``output``. Lines that aren't a JSON object are
    written unchanged to ``rejects``; blank ones are skipped. Only the names and types reach the
    driver, which has to state them as the table's columns.
    """
    objects = files.save(json_members(read_lines(spark, folder), "value"), new_work_path(spark, "json-members"))
    columns = files.save(member_types(objects), new_work_path(spark, "json-columns"))
    types = [(row["member"], row["type"]) for row in columns.orderBy("member").collect()]
    if types:
        files.write_parquet(typed_members(objects.where(F.col("corrupt").isNull()), types), output_path(spark, output, "json-table"))
    files.write_lines(objects.where(F.col("corrupt").isNotNull()), "corrupt", output_path(spark, rejects, "json-rejects"))
    return columns
