"""Integer lines: strict parsing, even/odd routing and student layouts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weft.functions.numbers import parity, parse_int
from weft.functions.text import join_fields
from weft.operators.records import parse_layout, union_layouts
from weft.session import output_path, table
from weft.sinks.files import write_lines, write_routed
from weft.sources.text import read_lines

log = logging.getLogger(__name__)

STRICT_INT_SQL_EXPR = ("CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') "
                       "THEN TRY_CAST(value AS INTEGER) END")

PARSED_INT_LINES_SQL = f"""
SELECT value, {STRICT_INT_SQL_EXPR} AS number, ({STRICT_INT_SQL_EXPR}) IS NOT NULL AS valid
FROM number_lines
"""

EVEN_ODD_ROUTES_SQL = f"""
SELECT number, CASE WHEN number % 2 = 0 THEN 'even' ELSE 'odd' END AS route
FROM (SELECT {STRICT_INT_SQL_EXPR} AS number FROM number_lines) WHERE number IS NOT NULL
"""

ROUTE_COUNTS_SQL = f"""
SELECT r.route, count(p.number)::BIGINT AS n
FROM (VALUES ('even'), ('odd')) r(route)
LEFT JOIN (SELECT number, CASE WHEN number % 2 = 0 THEN 'even' ELSE 'odd' END AS route
           FROM (SELECT {STRICT_INT_SQL_EXPR} AS number FROM number_lines)
           WHERE number IS NOT NULL) p ON p.route = r.route
GROUP BY r.route
"""

STUDENT_UNION_SQL = """
WITH parts AS (
  SELECT layout, CASE WHEN value = '' THEN [''] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM student_lines),
named AS (
  SELECT CASE WHEN layout = 'name,id' THEN f[1] ELSE f[2] END AS name,
         CASE WHEN layout = 'name,id' THEN f[2] ELSE f[1] END AS id_text
  FROM parts WHERE len(f) >= 2 AND f[1] IS NOT NULL AND layout IN ('name,id', 'id,name')),
parsed AS (
  SELECT name, CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS INTEGER) END AS id
  FROM named)
SELECT name, id, name || chr(9) || id AS line FROM parsed WHERE id IS NOT NULL
"""


def parse_int_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of ``number_lines`` with its strict 32-bit value and a validity flag."""
    lines = table(spark, base_dir, "number_lines")
    number = parse_int("value")
    return lines.select("value", number.alias("number"), number.isNotNull().alias("valid"))


def _routed(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = parse_int_lines(spark, base_dir)
    return parsed.where("valid").select("number", parity("number").alias("route"))


def even_odd_routing(spark: SparkSession, base_dir: str, output: str | None = None,
                     rejects: str | None = None) -> DataFrame:
    """Valid integers of ``number_lines`` with their route, ``even`` or ``odd``.

    One pass writes ``route=even/`` and ``route=odd/`` folders below
    ``output``, one decimal number per line, and the number of rows written per
    route is observed during that write (see :func:`write_even_odd_lines`).
    Malformed lines are written apart as text to ``rejects``. Either is a fresh
    folder below the session's work folder when not given.
    """
    routed = _routed(spark, base_dir)
    write_even_odd_lines(routed, output_path(spark, output, "even-odd"))
    parsed = parse_int_lines(spark, base_dir)
    write_lines(parsed.where(~F.col("valid")), "value", output_path(spark, rejects, "even-odd-rejects"))
    return routed


def write_even_odd_lines(routed: DataFrame, output: str) -> dict[str, int]:
    """Write routed numbers in one pass and return the rows written per route."""
    obs = Observation("routes")
    observed = routed.observe(
        obs,
        F.count_if(F.col("route") == "even").alias("even"),
        F.count_if(F.col("route") == "odd").alias("odd"),
    )
    write_routed(observed, "route", output, line=F.col("number").cast("string"))
    counts = {k: int(v) for k, v in obs.get.items()}
    log.info("rows written per route: %s", counts)
    return counts


def route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly two rows, ``even`` and ``odd``, with the number of valid lines on each.

    One global partial aggregate counts both routes; ``stack`` turns the
    single result row into the two route rows, so a route with no line still
    appears with 0.
    """
    routed = _routed(spark, base_dir)
    totals = routed.agg(
        F.count_if(F.col("route") == "even").alias("even"),
        F.count_if(F.col("route") == "odd").alias("odd"),
    )
    return totals.select(F.expr("stack(2, 'even', even, 'odd', odd) AS (route, n)"))


def student_union(spark: SparkSession, base_dir: str, output: str | None = None,
                  rejects: str | None = None,
                  folders: list[tuple[str, str]] | None = None) -> DataFrame:
    """Merge ``name,id`` and ``id,name`` student lines into one ``(name, id)`` list.

    Each row of ``student_lines`` carries the layout of the folder it came
    from, so both folders are parsed in one scan without a shuffle; with
    ``folders`` (``[(path, layout), ...]``) the text folders are read
    instead. ``name<TAB>id`` lines are written to ``output`` and malformed
    lines to ``rejects`` (fresh folders below the work folder by default).
    """
    if folders:
        parsed = read_student_folders(spark, folders)
    else:
        lines = table(spark, base_dir, "student_lines")
        parsed = parse_layout(lines, "value", F.col("layout"))
    good = parsed.where(~F.col("malformed")).select(
        "name", "id", join_fields("\t", "name", "id").alias("line"))
    write_lines(good, "line", output_path(spark, output, "students"))
    write_lines(parsed.where("malformed"), "line", output_path(spark, rejects, "students-rejects"))
    return good


def read_student_folders(spark: SparkSession, folders: list[tuple[str, str]]) -> DataFrame:
    """Read several text folders, each with its own layout, into ``(name, id, malformed, line)``."""
    inputs = [(read_lines(spark, path), layout) for path, layout in folders]
    return union_layouts(inputs, "value")
