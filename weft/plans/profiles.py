"""Cells of the sparse wide-column ``profile`` table, family ``general``.

``profile_rows`` holds one row per row key with the family as a
``MAP<STRING, STRING>`` of qualifier to cell value. A cell is kept when it
exists and is not blank (null, empty or white space only); kept values are
not trimmed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weft.operators.keyed import family_cells, fetch_cells
from weft.session import output_path, table
from weft.sinks import files
from weft.sources.text import read_lines_recursive

log = logging.getLogger(__name__)

FAMILY = "general"
FETCH_QUALIFIERS = ["col1", "col2", "col3"]

# Unicode white space without the no-break spaces, as a DuckDB regex class.
_BLANK = ("[\\t\\n\\x0B\\f\\r \\x{85}\\x{1680}\\x{2000}-\\x{2006}"
          "\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}]*")

_CELLS_CTE = f"""
WITH cells AS (
  SELECT row_key, e.key AS qualifier, e.value AS value
  FROM (SELECT row_key, unnest(map_entries(general)) AS e FROM profile_rows)
  WHERE e.value IS NOT NULL AND NOT regexp_full_match(e.value, '{_BLANK}'))
"""

PROFILE_CELLS_EXPORT_SQL = _CELLS_CTE + "SELECT row_key, qualifier, value FROM cells"

PROFILE_FETCH_SQL = _CELLS_CTE + """
SELECT c.row_key, c.qualifier, c.value
FROM number_lines k JOIN cells c ON c.row_key = k.value
WHERE k.value <> '' AND c.qualifier IN ('col1', 'col2', 'col3')
"""

PROFILE_BULK_LOAD_SQL = """
WITH r AS (
  SELECT emp_id::VARCHAR AS row_key, emp_name, emp_country, bonus FROM employee_records
  QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY updated_at DESC, emp_name DESC, emp_country DESC,
                             bonus DESC NULLS LAST) = 1),
puts AS (
  SELECT row_key, 'emp_name' AS qualifier, emp_name AS value FROM r
  UNION ALL SELECT row_key, 'emp_country', emp_country FROM r
  UNION ALL SELECT row_key, 'bonus', bonus::VARCHAR FROM r WHERE bonus IS NOT NULL),
old AS (
  SELECT row_key, e.key AS qualifier, e.value AS value
  FROM (SELECT row_key, unnest(map_entries(general)) AS e FROM profile_rows) WHERE e.value IS NOT NULL),
cells AS (SELECT * FROM puts UNION ALL SELECT old.* FROM old ANTI JOIN puts USING (row_key, qualifier))
SELECT *, row_number() OVER (ORDER BY row_key, qualifier) AS position FROM cells
"""

PROFILE_CELL_COUNTS_SQL = _CELLS_CTE + """
SELECT q.qualifier, count(c.row_key)::BIGINT AS n
FROM (VALUES ('col1'), ('col2'), ('col3')) q(qualifier)
LEFT JOIN (SELECT c.row_key, c.qualifier FROM number_lines k JOIN cells c ON c.row_key = k.value
           WHERE k.value <> '') c ON c.qualifier = q.qualifier
GROUP BY q.qualifier
"""


def _fetch(keys: DataFrame, rows: DataFrame) -> DataFrame:
    keys = keys.where(F.col("value") != "")
    return fetch_cells(keys, "value", rows, "row_key", FAMILY, FETCH_QUALIFIERS)


def profile_fetch(spark: SparkSession, base_dir: str, output: str | None = None,
                  key_paths: str | list[str] | None = None, skip_bad_files: bool = False) -> DataFrame:
    """Non-blank ``col1``..``col3`` cells for the key lines of ``number_lines``.

    Key lines are row keys as written (not trimmed or parsed); empty lines
    are skipped. ``key_paths`` reads the key lines from text folders instead
    (several roots, subfolders included; an unreadable file fails the job
    unless ``skip_bad_files``). The cells are written as Parquet to ``output``
    (by default a fresh folder below the session's work folder) while the
    cells per qualifier are counted in the same pass.
    """
    rows = table(spark, base_dir, "profile_rows")
    if key_paths:
        cells = fetch_from_key_folders(spark, key_paths, rows, skip_bad_files)
    else:
        cells = _fetch(table(spark, base_dir, "number_lines"), rows)
    return write_fetched(cells, output_path(spark, output, "profile-cells"))[0]


def write_fetched(cells: DataFrame, output: str) -> tuple[DataFrame, dict[str, int]]:
    """Write fetched cells; return them and the number written per requested qualifier."""
    obs = Observation("cells")
    counted = cells.observe(obs, *[F.count_if(F.col("qualifier") == q).alias(q)
                                   for q in FETCH_QUALIFIERS])
    written = files.save(counted, output)
    counts = {k: int(v) for k, v in obs.get.items()}
    log.info("cells written per qualifier: %s", counts)
    return written, counts


def fetch_from_key_folders(spark: SparkSession, key_paths: str | list[str], rows: DataFrame,
                           skip_bad_files: bool = False) -> DataFrame:
    """Fetch cells for key lines read from several folders, subfolders included."""
    keys = read_lines_recursive(spark, key_paths, skip_bad_files=skip_bad_files)
    return _fetch(keys, rows)


def profile_cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly three rows: cells fetched per requested qualifier, zero included."""
    cells = _fetch(table(spark, base_dir, "number_lines"), table(spark, base_dir, "profile_rows"))
    totals = cells.agg(*[F.count_if(F.col("qualifier") == q).alias(q) for q in FETCH_QUALIFIERS])
    pairs = ", ".join(f"'{q}', {q}" for q in FETCH_QUALIFIERS)
    return totals.select(F.expr(f"stack({len(FETCH_QUALIFIERS)}, {pairs}) AS (qualifier, n)"))


def profile_cells_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-blank cell of the family as ``(row_key, qualifier, value)``."""
    return family_cells(table(spark, base_dir, "profile_rows"), "row_key", FAMILY)


def profile_bulk_load(spark: SparkSession, base_dir: str, output: str | None = None,
                      num_files: int | None = None) -> DataFrame:
    """Put each employee's latest name, country and bonus into the profile table and write it in row-key order.

    ``output`` holds one row per row key, sorted over all files, so a range of
    keys is read from the row groups that hold it alone. Cells that the records
    don't set stay as they are; null cells are dropped. Returns all cells with
    their position in the order of row key and qualifier.
    """
    columns = ["emp_name", "emp_country", "bonus"]
    records = table(spark, base_dir, "employee_records").groupBy("emp_id").agg(
        F.max(F.struct("updated_at", *columns)).alias("last"))
    puts = F.map_from_arrays(F.array(*map(F.lit, columns)), F.array(*[F.col(f"last.{c}").cast("string") for c in columns]))
    puts = records.select(F.col("emp_id").cast("string").alias("put_key"), F.map_filter(puts, lambda _, v: v.isNotNull()).alias("puts"))
    rows = table(spark, base_dir, "profile_rows").select("row_key", FAMILY)
    none = F.create_map().cast("map<string,string>")
    kept = F.map_filter(F.coalesce(FAMILY, none), lambda k, v: v.isNotNull() & ~F.coalesce(F.map_contains_key("puts", k), F.lit(False)))
    merged = rows.join(puts, F.col("row_key") == F.col("put_key"), "full_outer").select(
        F.coalesce("row_key", "put_key").alias("row_key"), F.map_concat(kept, F.coalesce("puts", none)).alias(FAMILY))
    written = files.write_ordered(merged, ["row_key"], output_path(spark, output, "profile-table"), num_files)
    numbered = files.number_ordered(written, ["row_key"], "last", weight=F.size(FAMILY))
    cells = numbered.select("row_key", "last", F.size(FAMILY).alias("cells"), F.posexplode(F.array_sort(F.map_entries(FAMILY))).alias("place", "cell"))
    position = F.col("last") - F.col("cells") + F.col("place") + 1
    return cells.select("row_key", F.col("cell.key").alias("qualifier"), F.col("cell.value").alias("value"), position.alias("position"))
