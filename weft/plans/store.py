"""The keyed employee store: upserts of names and lookups of integer keys.

``employee_store`` is a keyed table, one row per ``emp_id`` with bins
``emp_name`` and ``emp_country``. Lookups return Employee-shaped rows whose
optional fields (bonus, subordinates, departments) are null. Outputs and
reports go to fresh folders below the session's work folder unless a path is
given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.numbers import parse_int
from weft.operators.bucketed import create_store, open_store
from weft.operators.joins import DEFAULT_BROADCAST_BYTES
from weft.operators.keyed import fetch_selected, lookup, upsert
from weft.session import output_path, table
from weft.sinks import files
from weft.sources.text import read_lines

STRICT_INT = ("CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') "
              "THEN TRY_CAST(value AS INTEGER) END")

EMPLOYEE_STORE_UPSERT_SQL = """
WITH ranked AS (
  SELECT emp_id, emp_name,
         row_number() OVER (PARTITION BY emp_id ORDER BY updated_at DESC, emp_name DESC) AS rn
  FROM employee_records),
u AS (SELECT emp_id, emp_name FROM ranked WHERE rn = 1)
SELECT coalesce(t.emp_id, u.emp_id) AS emp_id,
       CASE WHEN u.emp_id IS NOT NULL THEN u.emp_name ELSE t.emp_name END AS emp_name,
       t.emp_country
FROM employee_store t FULL OUTER JOIN u ON t.emp_id = u.emp_id
"""

EMPLOYEE_STORE_RECONCILE_SQL = """
WITH r AS (
  SELECT emp_id, emp_name FROM employee_records
  QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY updated_at DESC, emp_name DESC) = 1)
SELECT coalesce(s.emp_id, r.emp_id) AS emp_id,
       CASE WHEN s.emp_id IS NULL THEN 'missing' WHEN r.emp_id IS NULL THEN 'extra' ELSE 'name' END AS difference,
       s.emp_name AS store_name, r.emp_name AS record_name
FROM employee_store s FULL OUTER JOIN r ON s.emp_id = r.emp_id
WHERE s.emp_id IS NULL OR r.emp_id IS NULL OR s.emp_name IS DISTINCT FROM r.emp_name
"""

EMPLOYEE_STORE_DAILY_LOADS_SQL = """
WITH d AS (
  SELECT emp_id, (updated_at AT TIME ZONE 'UTC')::DATE AS day, emp_name FROM employee_records
  QUALIFY row_number() OVER (PARTITION BY emp_id, day ORDER BY updated_at DESC, emp_name DESC) = 1),
p AS (
  SELECT d.*, lag(d.emp_name) OVER w AS before, row_number() OVER w AS load, s.emp_id AS stored, s.emp_name AS store_name
  FROM d LEFT JOIN employee_store s USING (emp_id) WINDOW w AS (PARTITION BY d.emp_id ORDER BY day)),
c AS (SELECT day, load = 1 AND stored IS NULL AS inserted,
             emp_name IS DISTINCT FROM CASE WHEN load = 1 THEN store_name ELSE before END AS differs FROM p)
SELECT day, count(*) FILTER (inserted) AS inserted, count(*) FILTER (NOT inserted AND differs) AS updated,
       count(*) FILTER (NOT inserted AND NOT differs) AS unchanged
FROM c GROUP BY day
"""

_LOOKUP = """
SELECT k.key AS emp_id, s.emp_name, s.emp_country, NULL::BIGINT AS bonus,
       NULL::MAP(VARCHAR, VARCHAR) AS subordinates, NULL::VARCHAR[] AS departments
FROM (SELECT {strict} AS key FROM number_lines) k
{join} employee_store s ON s.emp_id = k.key
WHERE k.key IS NOT NULL
"""
EMPLOYEE_STORE_LOOKUP_SQL = _LOOKUP.format(strict=STRICT_INT, join="JOIN")
EMPLOYEE_STORE_LOOKUP_NULLS_SQL = _LOOKUP.format(strict=STRICT_INT, join="LEFT JOIN")


def _employee_shape(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("key").cast("int").alias("emp_id"), "emp_name", "emp_country",
        F.lit(None).cast("bigint").alias("bonus"),
        F.lit(None).cast("map<string,string>").alias("subordinates"),
        F.lit(None).cast("array<string>").alias("departments"))


def employee_store_upsert(spark: SparkSession, base_dir: str, output: str | None = None,
                          passthrough: str | None = None) -> DataFrame:
    """Upsert employee names from the records into the keyed store.

    The winning record of each employee has the greatest ``updated_at``,
    then the greatest name. Existing keys get the new name and keep their
    country; new keys get a null country. The new table is written to
    ``output``, a new location, and the update rows unchanged to
    ``passthrough``, both as Parquet.
    """
    store = table(spark, base_dir, "employee_store").select("emp_id", "emp_name", "emp_country")
    records = table(spark, base_dir, "employee_records")
    result = upsert(store, records, "emp_id", ["emp_name"], ["updated_at", "emp_name"])
    files.write_parquet(records, output_path(spark, passthrough, "store-updates"))
    return files.save(result, output_path(spark, output, "employee-store"))


def _keys(spark: SparkSession, base_dir: str, key_paths: str | list[str] | None = None) -> DataFrame:
    lines = read_lines(spark, key_paths) if key_paths else table(spark, base_dir, "number_lines")
    return lines.select("value", parse_int("value").alias("key"))


def _write_malformed(keys: DataFrame, rejects: str | None) -> None:
    path = output_path(keys.sparkSession, rejects, "malformed-keys")
    files.write_lines(keys.where(F.col("key").isNull()), "value", path)


def employee_store_lookup(spark: SparkSession, base_dir: str, rejects: str | None = None,
                          missing: str | None = None,
                          key_paths: str | list[str] | None = None) -> DataFrame:
    """Employee rows for the integer key lines found in the store.

    Key lines come from ``number_lines`` or, with ``key_paths``, from text
    files. Malformed lines and unknown keys give no row: the malformed lines
    are written as text to ``rejects``, the valid keys the store lacks to
    ``missing``.
    """
    keys = _keys(spark, base_dir, key_paths)
    valid = keys.where(F.col("key").isNotNull())
    store = table(spark, base_dir, "employee_store")
    found = lookup(valid, store, "key", "emp_id", ["emp_name", "emp_country"], on_missing="drop")
    _write_malformed(keys, rejects)
    absent = valid.join(store, valid["key"] == store["emp_id"], "left_anti")
    files.write_lines(absent, F.col("key").cast("string"), output_path(spark, missing, "missing-keys"))
    return _employee_shape(found)


def employee_store_selected(spark: SparkSession, base_dir: str, output: str | None = None,
                            least_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The rows of :func:`employee_store_lookup` for a store far larger than the key lines.

    Store rows that no key line can match are dropped by a Bloom filter before
    the join shuffles them. The found rows are written to ``output``.
    """
    lines = table(spark, base_dir, "number_lines").where(F.col("value").rlike("^[+-]?[0-9]+$"))
    keys = lines.select(parse_int("value").alias("key")).where(F.col("key").isNotNull())
    store = table(spark, base_dir, "employee_store")
    found = fetch_selected(keys, store, "key", "emp_id", ["emp_name", "emp_country"],
                           output_path(spark, output, "selected-employees"), least_bytes)
    return _employee_shape(found)


def employee_store_lookup_nulls(spark: SparkSession, base_dir: str,
                                rejects: str | None = None,
                                key_paths: str | list[str] | None = None) -> DataFrame:
    """One Employee row per valid key line; bins are null for keys the store lacks.

    Malformed lines are written as text to ``rejects``.
    """
    keys = _keys(spark, base_dir, key_paths)
    store = table(spark, base_dir, "employee_store")
    found = lookup(keys.where(F.col("key").isNotNull()), store, "key", "emp_id",
                   ["emp_name", "emp_country"], on_missing="null")
    _write_malformed(keys, rejects)
    return _employee_shape(found)


def employee_store_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees on which the keyed store and the employee records disagree.

    ``difference`` is ``missing`` (not in the store), ``extra`` (not in the
    records) or ``name``. An employee's record name is that of the newest
    record, the greatest name among ties. Both sides hold one row per employee
    when they meet, so no key is hot in the join.
    """
    newest = F.max(F.struct("updated_at", "emp_name"))["emp_name"]
    records = (table(spark, base_dir, "employee_records").groupBy("emp_id")
               .agg(newest.alias("record_name")).withColumn("recorded", F.lit(True)))
    stored = table(spark, base_dir, "employee_store").select(
        "emp_id", F.col("emp_name").alias("store_name"), F.lit(True).alias("stored"))
    difference = (F.when(F.col("stored").isNull(), "missing")
                   .when(F.col("recorded").isNull(), "extra")
                   .when(~F.col("store_name").eqNullSafe(F.col("record_name")), "name"))
    return (stored.join(records, "emp_id", "full_outer")
                  .select("emp_id", difference.alias("difference"), "store_name", "record_name")
                  .where(F.col("difference").isNotNull()))


def employee_store_daily_loads(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Load the records into the bucketed employee store day by day, and count what each day's load changed.

    A day's load puts, for each employee with a record of that UTC day, the
    name of the newest one (the greatest name among ties). All days not loaded
    yet are merged in one pass, with the same outcome as one after the other.
    The store at ``output`` is created from ``employee_store`` at first. Its
    merges are named by the last day that they hold: running a load again
    changes nothing and returns the same counts.
    """
    root = output_path(spark, output, "bucketed-store")
    store = open_store(spark, root)
    if store is None:
        rows = table(spark, base_dir, "employee_store").select("emp_id", "emp_name", "emp_country")
        store = create_store(rows, root, "emp_id")
    records = table(spark, base_dir, "employee_records").select("emp_id", "emp_name", "updated_at", _utc_day("updated_at").alias("day"))
    last = records.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "day DATE, inserted BIGINT, updated BIGINT, unchanged BIGINT")
    if store.name:
        records = records.where(F.col("day") > F.lit(store.name).cast("date"))
    daily = records.groupBy("emp_id", "day").agg(F.max(F.struct("updated_at", "emp_name"))["emp_name"].alias("name"))
    # One entry for each day with a record, so an employee's list is as short as the load is.
    loads = daily.groupBy("emp_id").agg(F.array_sort(F.collect_list(F.struct("day", "name"))).alias("loads"))
    updates = loads.withColumn("emp_name", F.element_at("loads", -1)["name"])

    outcome = F.expr("""transform(new.loads, (load, i) -> struct(load.day AS day, CASE
        WHEN i = 0 AND old.emp_id IS NULL THEN 'inserted'
        WHEN load.name <=> if(i = 0, old.emp_name, new.loads[i - 1].name) THEN 'unchanged'
        ELSE 'updated' END AS outcome))""")
    store = store.merge(last.isoformat(), updates, ["emp_name"], outcome)
    outcomes = store.changes().select(F.inline("changes"))
    counts = [F.count_if(F.col("outcome") == kind).alias(kind) for kind in ("inserted", "updated", "unchanged")]
    return outcomes.groupBy("day").agg(*counts)


def _utc_day(timestamp: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone is."""
    micros, day = F.unix_micros(timestamp), F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))
