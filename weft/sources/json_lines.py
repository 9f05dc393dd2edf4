"""JSON lines held in a string column (or text files) read into typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.text import is_blank
from weft.operators.records import evaluate_once

CORRUPT = "_corrupt_record"


def parse_json_lines(lines: DataFrame, column: str, fields: Sequence[str],
                     corrupt: str = "corrupt") -> DataFrame:
    """One row per non-blank line: its members as text, or the line in ``corrupt``.

    A line that is one JSON object yields its members named in ``fields``, null
    when absent or JSON null, with ``corrupt`` null. Any other line (also one
    with text after the object, single quotes or a repeated member) yields null
    members and the line itself in ``corrupt``. Strings stay unchanged, other
    values become their JSON text. Members not named in ``fields`` are ignored.
    """
    parsed, good = _objects(lines, column)
    members = [F.when(good, F.try_variant_get("_p.v", f"$[0]['{name}']", "string")).alias(name) for name in fields]
    return parsed.select(*members, F.when(~good, F.col("_line")).alias(corrupt))


def _objects(lines: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """Non-blank lines as ``_line`` and parsed in brackets as ``_p.v``, and whether a line is one JSON object."""
    # Inside brackets, anything but one JSON value fails to parse or gives more than one element.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(column), F.lit("]")))
    parsed = lines.where(~is_blank(column)).select(F.col(column).alias("_line"), evaluate_once(F.struct(wrapped.alias("v"))).alias("_p"))
    kind = F.schema_of_variant(F.try_variant_get("_p.v", "$[0]", "variant"))
    single = F.size(F.try_variant_get("_p.v", "$", "array<variant>")) == 1
    return parsed, F.coalesce(single & kind.startswith("OBJECT"), F.lit(False))


def json_members(lines: DataFrame, column: str, corrupt: str = "corrupt") -> DataFrame:
    """One row per non-blank line: the ``members`` of its JSON object, or the line itself in ``corrupt``.

    ``members`` maps names to values of any kind. What counts as an object is as for :func:`parse_json_lines`.
    """
    parsed, good = _objects(lines, column)
    members = F.when(good, F.try_variant_get("_p.v", "$[0]", "map<string,variant>"))
    return parsed.select(members.alias("members"), F.when(~good, F.col("_line")).alias(corrupt))


#: Column types for the kinds of values that :func:`member_types` tells apart.
MEMBER_TYPES = {"BOOLEAN": "boolean", "BIGINT": "bigint", "DOUBLE": "double", "STRING": "string", "ARRAY": "array<variant>", "OBJECT": "map<string,variant>"}


def member_types(objects: DataFrame) -> DataFrame:
    """``member``, ``type`` and ``filled`` of every name in the column ``members`` of any row.

    ``filled`` counts the values other than JSON null. ``type`` fits all of
    them: whole numbers of 64 bits and other numbers together are DOUBLE, any other
    mixture and a member without a value are STRING. Each task reduces its rows
    to one row per name before the shuffle.
    """
    values = objects.select(F.explode("members").alias("member", "value"))
    found = F.schema_of_variant("value")
    number = found.startswith("DECIMAL") | found.isin("DOUBLE", "FLOAT")
    kind = F.when(found != "VOID", F.when(number, "DOUBLE").otherwise(F.regexp_extract(found, "^[A-Z]+", 0)))
    kinds = values.select("member", kind.alias("kind")).groupBy("member").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"), F.count("kind").alias("filled"))
    numbers = F.array(F.lit("BIGINT"), F.lit("DOUBLE"))
    fitting = F.when((F.size("kinds") == 1) & F.get("kinds", 0).isin(*MEMBER_TYPES), F.get("kinds", 0)).when(F.col("kinds") == numbers, "DOUBLE")
    return kinds.select("member", F.coalesce(fitting, F.lit("STRING")).alias("type"), "filled")


def typed_members(objects: DataFrame, types: list[tuple[str, str]]) -> DataFrame:
    """The members named in ``types`` (pairs of name and type) as one column each.

    Names that differ only in case get a number at the end, as files can't hold both.
    """
    columns, taken = [], set()
    for name, kind in types:
        column, number = name, 2
        while column.lower() in taken:
            column, number = f"{name}_{number}", number + 1
        taken.add(column.lower())
        columns.append(F.try_variant_get(F.col("members")[name], "$", MEMBER_TYPES[kind]).alias(column))
    return objects.select(*columns)


def read_json_files(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON-lines files; a declared schema skips the inference pass.

    Malformed lines keep their text in ``_corrupt_record``. Spark refuses a
    query over raw JSON files that reads only that column; read it together
    with a data column (or use :func:`parse_json_lines` on a line table).
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
