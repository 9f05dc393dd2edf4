"""Employees joined to country languages read from JSON lines.

Languages come from ``country_langs``: every line that is a JSON object
gives one ``(country, lang)`` row; empty, blank and malformed lines give
none. Employees match on ``emp_country == country`` exactly (no trimming,
case kept, null matches nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.joins import broadcast_if_small, equi_join
from weft.session import output_path, table
from weft.sinks import files
from weft.sources.json_lines import parse_json_lines

EMPLOYEE_COLUMNS = ["emp_id", "emp_name", "emp_country", "bonus", "subordinates",
                    "departments", "updated_at"]

_LANGS_CTE = """
WITH parsed AS (SELECT CASE WHEN json_valid(value) THEN value END AS j FROM country_langs),
langs AS (
  SELECT json_extract_string(j, '$.country') AS country,
         json_extract_string(j, '$.lang') AS lang
  FROM parsed
  WHERE json_type(j) = 'OBJECT')
"""

EMPLOYEE_LANGUAGE_JOIN_SQL = _LANGS_CTE + """
SELECT e.emp_id, e.emp_name, e.emp_country, e.bonus, e.subordinates, e.departments, e.updated_at,
       l.country, l.lang
FROM employee_records e JOIN langs l ON e.emp_country = l.country
"""

EMPLOYEE_LANGUAGE_FULL_JOIN_SQL = _LANGS_CTE + """
SELECT e.emp_id, e.emp_name, e.emp_country, e.bonus, e.subordinates, e.departments, e.updated_at,
       l.country, l.lang
FROM employee_records e FULL OUTER JOIN langs l ON e.emp_country = l.country
"""

EMPLOYEES_WITH_LANGUAGE_SQL = _LANGS_CTE + """
SELECT e.* FROM employee_records e
WHERE EXISTS (SELECT 1 FROM langs l WHERE l.country = e.emp_country)
"""

COUNTRY_LANG_JSON_READ_SQL = """
SELECT json_extract_string(o, '$.country') AS country,
       json_extract_string(o, '$.lang') AS lang,
       json_extract_string(o, '$.script') AS script,
       CASE WHEN o IS NULL THEN value END AS corrupt
FROM (SELECT value, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
      FROM (SELECT value, CASE WHEN json_valid(value) THEN value END AS j
            FROM country_langs WHERE NOT regexp_full_match(value, '\\s*')))
"""


def read_country_langs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-blank line of ``country_langs`` as ``(country, lang, script, corrupt)``.

    Values are read as text, null where a line lacks the member;
    a line that is not a JSON object keeps its text in ``corrupt``.
    """
    return parse_json_lines(table(spark, base_dir, "country_langs"), "value", ("country", "lang", "script"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(country, lang)`` rows of the lines that are JSON objects."""
    return (read_country_langs(spark, base_dir)
            .where(F.col("corrupt").isNull())
            .select("country", "lang"))


def country_lang_json_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-language JSON lines as a table, malformed lines kept in ``corrupt``."""
    return read_country_langs(spark, base_dir)


def _join(spark: SparkSession, base_dir: str, how: str, broadcast: bool) -> DataFrame:
    employees = table(spark, base_dir, "employee_records")
    langs = languages(spark, base_dir)
    if broadcast:
        langs, _ = broadcast_if_small(langs)
    joined = equi_join(employees, langs, "emp_country", "country", how)
    return joined.select(*EMPLOYEE_COLUMNS, "country", "lang")


def employee_language_join(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Employee records joined to languages; each matching pair is one row.

    The rows are written as Parquet to ``output``, by default a fresh folder
    below the session's work folder; the write fails if the target exists.
    """
    result = _join(spark, base_dir, "inner", broadcast=False)
    return files.save(result, output_path(spark, output, "employee-languages"))


def employee_language_broadcast_join(spark: SparkSession, base_dir: str,
                                     output: str | None = None) -> DataFrame:
    """The same join with the language side copied to every task.

    The language table is measured first and broadcast only within the
    size bounds; a larger one falls back to a shuffle join with the same rows.
    """
    result = _join(spark, base_dir, "inner", broadcast=True)
    return files.save(result, output_path(spark, output, "employee-languages"))


def employee_language_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join: matched pairs, unmatched employees and unmatched languages."""
    return _join(spark, base_dir, "full_outer", broadcast=False)


def employees_with_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee records whose country has at least one language line, each kept once."""
    employees = table(spark, base_dir, "employee_records")
    langs = languages(spark, base_dir)
    return employees.join(langs, employees["emp_country"] == langs["country"], "left_semi")
