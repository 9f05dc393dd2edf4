"""Row parsing and schema fitting: delimited lines, layouts, record schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.numbers import parse_int
from weft.functions.text import split_fields


def parse_pair_lines(df: DataFrame, column: str, first: str, second: str,
                     sep: str = ",", keep: Sequence[str] = ()) -> DataFrame:
    """Split lines into two named fields by position.

    Lines are cut at every ``sep``, trailing empty fields dropped, nothing
    trimmed, fields after the second ignored. A line with fewer than two
    fields gets ``malformed = true`` and null fields. ``keep`` names input
    columns carried along.
    """
    split = df.select(*keep, F.col(column).alias("_line"),
                      evaluate_once(split_fields(column, sep)).alias("_parts"))
    parts = F.col("_parts")
    ok = F.size(parts) >= 2
    return split.select(
        *keep,
        "_line",
        F.when(ok, F.get(parts, 0)).alias(first),
        F.when(ok, F.get(parts, 1)).alias(second),
        (~ok).alias("malformed"),
    )


NAME_ID = "name,id"
ID_NAME = "id,name"


def parse_layout(df: DataFrame, column: str, layout: Column | str) -> DataFrame:
    """Parse ``name,id`` or ``id,name`` lines into ``(name, id, malformed, line)``.

    ``layout`` is a literal layout (one input folder) or a column holding the
    layout of each row (several folders read together). The id must be a
    strict 32-bit integer; otherwise, or with fewer than two fields or an
    unknown layout, the row is malformed.
    """
    lay = F.lit(layout) if isinstance(layout, str) else layout
    split = df.select(F.col(column).alias("line"), lay.alias("_layout"),
                      evaluate_once(split_fields(column, sep=",")).alias("_parts"))
    parts, lay = F.col("_parts"), F.col("_layout")
    two = F.size(parts) >= 2
    f0, f1 = F.get(parts, 0), F.get(parts, 1)
    name = F.when(two & (lay == NAME_ID), f0).when(two & (lay == ID_NAME), f1)
    id_text = F.when(two & (lay == NAME_ID), f1).when(two & (lay == ID_NAME), f0)
    parsed = split.select("line", name.alias("name"), parse_int(id_text).alias("id"))
    return parsed.withColumn("malformed", F.col("name").isNull() | F.col("id").isNull())


def union_layouts(inputs: Sequence[tuple[DataFrame, str]], column: str = "value") -> DataFrame:
    """Parse each input with its own layout and stack them; no shuffle, repeats kept."""
    parsed = [parse_layout(df, column, layout) for df, layout in inputs]
    out = parsed[0]
    for p in parsed[1:]:
        out = out.unionByName(p)
    return out


def conform(df: DataFrame, schema: T.StructType, required: Sequence[str] = (),
            on_missing: str = "fail") -> DataFrame:
    """Fit rows to a record schema by column name.

    Columns of ``schema`` are cast to their declared types; columns the input
    lacks are null (the optional default); input columns the schema lacks are
    dropped. For ``required`` fields a null value fails the job
    (``on_missing='fail'``), drops the row (``'drop'``) or is kept (``'null'``).
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            c = F.lit(None).cast(field.dataType)
        elif present[field.name].simpleString() == field.dataType.simpleString():
            c = F.col(field.name)
        else:
            c = F.col(field.name).cast(field.dataType)
        if field.name in required and on_missing == "fail":
            c = F.when(c.isNull(), F.raise_error(
                F.lit(f"required field {field.name} is null"))).otherwise(c)
        cols.append(c.alias(field.name))
    out = df.select(*cols)
    if on_missing == "drop" and required:
        cond = F.lit(True)
        for name in required:
            cond = cond & F.col(name).isNotNull()
        out = out.where(cond)
    return out


def missing_required(required: Sequence[str]) -> Column:
    """Name of the first null required field of a row, or null when all are set."""
    return F.coalesce(*[F.when(F.col(n).isNull(), F.lit(n)) for n in required], F.lit(None))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Catalyst may copy an aliased expression into every projection that
    reads one of its fields (a parsed JSON struct would then be parsed once
    per field). A generator is never merged into the projections above it,
    so ``explode(array(expr))`` computes the value once and passes it on.
    Use it as the only generator of a ``select``.
    """
    return F.explode(F.array(expr))
