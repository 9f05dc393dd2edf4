"""Countries joined to airlines through cities, four ways.

Left lines ``country,city`` and right lines ``city,airline`` (several side
files) are split at every comma with trailing empty fields dropped and
nothing trimmed; lines with fewer than two fields are malformed and skipped.
The first two kinds write their lines to ``output`` and the malformed lines'
number to ``report``, by default fresh folders below the session's work folder.

* map-side join: each left line times the distinct airlines of its city;
* reduce-side join: per city, distinct countries times distinct airlines;
* full pairing: the reduce-side pairs plus cities found on one side only;
* airline sets: the distinct airlines of each city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import join_fields, render_pair
from weft.operators.joins import join_distinct_pairs, join_lookup_set, pair_by_key_full
from weft.operators.records import parse_pair_lines
from weft.session import output_path, table
from weft.sinks import files
from weft.sources.text import read_lines

_PAIRS_CTE = """
WITH lf AS (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f
            FROM country_city_lines WHERE value <> ''),
rf AS (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f
       FROM city_airline_lines WHERE value <> ''),
l AS (SELECT f[1] AS country, f[2] AS city FROM lf WHERE len(f) >= 2),
r AS (SELECT DISTINCT f[1] AS city, f[2] AS airline FROM rf WHERE len(f) >= 2)
"""

MAP_SIDE_JOIN_SQL = _PAIRS_CTE + """
SELECT l.country, r.airline, '(' || l.country || ',' || r.airline || ')' AS line
FROM l JOIN r ON l.city = r.city
"""

SIDE_FILE_JOIN_SQL = _PAIRS_CTE + """
SELECT l.country, r.airline, l.country || chr(9) || r.airline AS line
FROM l JOIN r ON l.city = r.city
"""

REDUCE_SIDE_JOIN_SQL = _PAIRS_CTE + """
SELECT l.country, r.airline, l.country || chr(9) || r.airline AS line
FROM (SELECT DISTINCT country, city FROM l) l JOIN r ON l.city = r.city
"""

FULL_PAIRING_SQL = _PAIRS_CTE + """
SELECT coalesce(l.city, r.city) AS city, l.country, r.airline
FROM (SELECT DISTINCT country, city FROM l) l FULL OUTER JOIN r ON l.city = r.city
"""

CITY_AIRLINE_SETS_SQL = _PAIRS_CTE + """
SELECT city, list(airline ORDER BY airline) AS airlines FROM r GROUP BY city
"""


def country_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed left lines ``(country, city, malformed)``."""
    return parse_pair_lines(table(spark, base_dir, "country_city_lines"), "value", "country", "city")


def city_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed right lines of all side files ``(source_file, city, airline, malformed)``."""
    return parse_pair_lines(table(spark, base_dir, "city_airline_lines"), "value", "city", "airline",
                            keep=["source_file"])


def read_side_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read several ``city,airline`` text side files into ``(source_file, city, airline, malformed)``."""
    lines = read_lines(spark, paths).withColumn("source_file", F.input_file_name())
    return parse_pair_lines(lines, "value", "city", "airline", keep=["source_file"])


def _parsed(spark: SparkSession, base_dir: str, side_files: list[str] | None = None):
    right = read_side_files(spark, side_files) if side_files else city_airline(spark, base_dir)
    return country_city(spark, base_dir), right


def _valid(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (left.where(~F.col("malformed")).select("country", "city"),
            right.where(~F.col("malformed")).select("city", "airline"))


def _write_with_report(result: DataFrame, left: DataFrame, right: DataFrame, output: str | None,
                       report: str | None) -> DataFrame:
    """Write the result lines, and the number of malformed lines per side as ``(side, malformed)``."""
    rows = files.save_with_lines(result, "line", output, "country-airlines")
    flags = left.select(F.lit("left").alias("side"), "malformed").unionByName(
        right.select(F.lit("right").alias("side"), "malformed"))
    files.write_parquet(flags.groupBy("side").agg(F.count_if("malformed").alias("malformed")),
                        output_path(result.sparkSession, report, "country-airlines-malformed"))
    return rows


def country_airline_map_side_join(spark: SparkSession, base_dir: str,
                                  output: str | None = None,
                                  side_files: list[str] | None = None,
                                  report: str | None = None) -> DataFrame:
    """Each valid left line times the distinct airlines of its city, as ``(country,airline)``.

    The right side is merged over all side files (the ``city_airline_lines``
    table, or the text files listed in ``side_files``), made distinct and
    broadcast when its measured size allows; left lines keep their repeats.
    """
    left, right = _parsed(spark, base_dir, side_files)
    joined = join_lookup_set(*_valid(left, right), "city", "airline")
    result = joined.select("country", "airline", render_pair("country", "airline").alias("line"))
    return _write_with_report(result, left, right, output, report)


def country_airline_side_file_join(spark: SparkSession, base_dir: str,
                                   output: str | None = None,
                                   side_files: list[str] | None = None,
                                  report: str | None = None) -> DataFrame:
    """The map-side join written as ``country<TAB>airline`` lines; ``side_files``
    lists text side files to read instead of the ``city_airline_lines`` table."""
    left, right = _parsed(spark, base_dir, side_files)
    joined = join_lookup_set(*_valid(left, right), "city", "airline")
    result = joined.select("country", "airline",
                           join_fields("\t", "country", "airline").alias("line"))
    return _write_with_report(result, left, right, output, report)


def country_airline_reduce_side_join(spark: SparkSession, base_dir: str,
                                     output: str | None = None, report: str | None = None) -> DataFrame:
    """Per city, its distinct countries paired with its distinct airlines (city not output)."""
    left, right = _parsed(spark, base_dir)
    joined = join_distinct_pairs(*_valid(left, right), "city")
    result = joined.select("country", "airline",
                           join_fields("\t", "country", "airline").alias("line"))
    return _write_with_report(result, left, right, output, report)


def country_airline_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city pairing that also keeps cities found on one side only."""
    left, right = _valid(*_parsed(spark, base_dir))
    return pair_by_key_full(left, right, "city").select("city", "country", "airline")


def city_airline_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct airlines of each city over all side files, sorted by bytes."""
    _, right = _valid(*_parsed(spark, base_dir))
    return right.groupBy("city").agg(F.sort_array(F.collect_set("airline")).alias("airlines"))
