"""Employee record jobs: per-key reductions, declared-schema reads and exports.

``employee_records`` holds many records per employee (a bonus history).
Reductions use declarative aggregates with a partial step, so an employee
with a large share of the rows is reduced inside each task before the
shuffle. Outputs and rejects go to fresh folders below the session's work
folder unless a path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions import avro_schema
from weft.operators.aggregates import latest_per_key, max_per_key, sum_by_key
from weft.operators.records import conform, missing_required
from weft.session import output_path, table
from weft.sinks import files
from weft.sources.parquet import read_parquet_declared

EMPLOYEE_SCHEMA_ID = 102
EMPLOYEE_WITH_GRADE_SCHEMA_ID = 103

BONUS_SUM_BY_COUNTRY_SQL = """
SELECT emp_country, sum(bonus)::BIGINT AS bonus_sum, count(*)::BIGINT AS rows
FROM employee_records GROUP BY emp_country
"""

DEPARTMENT_BONUS_REPORT_SQL = """
WITH latest AS (SELECT emp_id, max(updated_at) AS updated_at FROM employee_records GROUP BY emp_id),
now AS (SELECT r.* FROM employee_records r JOIN latest USING (emp_id, updated_at)),
pay AS (SELECT emp_id, max(bonus) AS bonus FROM now GROUP BY emp_id),
member AS (SELECT DISTINCT emp_id, unnest(departments) AS department FROM now)
SELECT department, count(*)::BIGINT AS employees, sum(bonus)::BIGINT AS bonus_sum
FROM member JOIN pay USING (emp_id) WHERE department IS NOT NULL GROUP BY department
"""

EMPLOYEE_PARQUET_REWRITE_SQL = """
SELECT emp_id::INTEGER AS emp_id, emp_name, emp_country, bonus, subordinates, departments
FROM employee_records
"""

EMPLOYEE_DECLARED_SCHEMA_READ_SQL = """
SELECT emp_id::INTEGER AS emp_id, emp_name, emp_country, bonus, subordinates, departments,
       NULL::VARCHAR AS grade
FROM employee_records
"""

EMPLOYEE_CSV_EXPORT_SQL = "SELECT emp_id, emp_name FROM employee_records"

EMPLOYEE_SCHEMA_VALIDATION_SQL = """
SELECT emp_id::INTEGER AS emp_id, emp_name, emp_country, NULL::BIGINT AS bonus,
       NULL::MAP(VARCHAR, VARCHAR) AS subordinates, NULL::VARCHAR[] AS departments
FROM employee_store WHERE emp_name IS NOT NULL AND emp_country IS NOT NULL
"""


def employee_schema(spark: SparkSession, base_dir: str,
                    schema_id: int = EMPLOYEE_SCHEMA_ID) -> avro_schema.Schema:
    """The Employee record schema registered under ``schema_id`` in ``schema_versions``."""
    text = avro_schema.registry_schema_json(table(spark, base_dir, "schema_versions"), schema_id)
    return avro_schema.parse(text)


def bonus_sum_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of non-null bonuses and row count per country code exactly as stored."""
    records = table(spark, base_dir, "employee_records")
    return sum_by_key(records, "emp_country", "bonus", sum_name="bonus_sum", rows_name="rows")


def employee_max_bonus(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """One record per employee carrying the employee's highest non-null bonus.

    The other columns come together from the record holding that bonus
    (latest ``updated_at`` among ties). The result is written as Parquet to
    ``output``.
    """
    records = table(spark, base_dir, "employee_records")
    result = max_per_key(records, "emp_id", "bonus", order=["updated_at", "emp_name", "emp_country"])
    return files.save(result, output_path(spark, output, "max-bonus"))


def latest_employee_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record of each employee with the greatest ``updated_at``."""
    records = table(spark, base_dir, "employee_records")
    return latest_per_key(records, "emp_id", ["updated_at", "emp_name", "emp_country", "bonus"])


def department_bonus_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current headcount and bonus total of each department.

    An employee's current rows are all those with the greatest ``updated_at``:
    they name the departments, each counted once, and their greatest bonus is
    the current one, which counts in full in every department. The rows are
    found by a join on employee and time together, so an employee with a long
    history is spread over many tasks.
    """
    records = table(spark, base_dir, "employee_records").select("emp_id", "updated_at", "bonus", "departments")
    latest = records.groupBy("emp_id").agg(F.max("updated_at").alias("updated_at"))
    current = records.join(latest, ["emp_id", "updated_at"])
    bonus = current.groupBy("emp_id").agg(F.max("bonus").alias("bonus"))
    members = (current.select("emp_id", F.explode("departments").alias("department"))
                      .where(F.col("department").isNotNull()).distinct())
    return (members.join(bonus, "emp_id").groupBy("department")
                   .agg(F.count(F.lit(1)).alias("employees"), F.sum("bonus").alias("bonus_sum")))


def _declared_read(spark: SparkSession, base_dir: str, schema_id: int) -> DataFrame:
    schema = employee_schema(spark, base_dir, schema_id)
    return read_parquet_declared(
        spark, f"{base_dir.rstrip('/')}/employee_records.parquet",
        avro_schema.struct_type(schema), required=avro_schema.required_fields(schema))


def employee_parquet_rewrite(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Read employee Parquet under the Employee record schema and write it back as Parquet.

    Columns the schema lacks are not read; ``emp_id`` is narrowed to INT
    (an out-of-range value fails the job) and a null required field fails
    the job. The write fails if the target exists.
    """
    result = _declared_read(spark, base_dir, EMPLOYEE_SCHEMA_ID)
    return files.save(result, output_path(spark, output, "employees"))


def employee_declared_schema_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read employee Parquet under the newer schema whose ``grade`` field the files lack."""
    return _declared_read(spark, base_dir, EMPLOYEE_WITH_GRADE_SCHEMA_ID)


def employee_csv_export(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """``emp_id`` and ``emp_name`` of every record, written to ``output`` as CSV with a header, untrimmed."""
    result = table(spark, base_dir, "employee_records").select("emp_id", "emp_name")
    files.write_csv(result, output_path(spark, output, "employees-csv"))
    return result


def employee_schema_validation(spark: SparkSession, base_dir: str,
                               rejects: str | None = None) -> DataFrame:
    """Fit keyed-store rows to the Employee schema, rejecting rows missing a required field.

    Valid rows carry ``emp_id`` (as INT), name and country, with the
    optional fields null. Rejected rows are written to ``rejects`` as
    Parquet with a ``missing`` column naming the first missing field.
    """
    schema = employee_schema(spark, base_dir)
    required = avro_schema.required_fields(schema)
    store = table(spark, base_dir, "employee_store")
    checked = store.withColumn("missing", missing_required(required))
    files.write_parquet(checked.where(F.col("missing").isNotNull()),
                        output_path(spark, rejects, "employees-rejects"))
    valid = checked.where(F.col("missing").isNull())
    return conform(valid, avro_schema.struct_type(schema), required=required, on_missing="fail")
