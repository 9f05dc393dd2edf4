"""Jobs built on user callbacks: a row callback, a per-task batched client and a
per-key combiner."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.callbacks import call_per_partition, combine_by_key, map_rows, register_row_function
from weft.session import new_work_path, output_path, ship_package, table
from weft.sinks.files import save

DEPARTMENT_ROWS_SQL = "SELECT emp_id, unnest(departments) AS department FROM employee_records"

BONUS_SUMMARY_SQL = """
SELECT emp_id, count(*)::BIGINT AS records, max(bonus) AS bonus_max
FROM employee_records GROUP BY emp_id
"""

# Strict 32-bit integer text: optional sign, ASCII digits only.
_STRICT_INT = re.compile(r"[+-]?[0-9]+\Z", re.ASCII)


def department_rows(row: dict):
    """Row callback: one ``(emp_id, department)`` row per listed department."""
    for dep in row.get("departments") or ():
        yield (row["emp_id"], dep)


def map_rows_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee records turned into zero or more ``(emp_id, department)`` rows by a callback."""
    ship_package(spark)
    records = table(spark, base_dir, "employee_records").select("emp_id", "departments")
    return map_rows(records, department_rows, "emp_id bigint, department string")


def lateral_department_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of :func:`map_rows_departments` through SQL: the callback as a table function in a lateral join."""
    register_row_function(spark, "department_rows", department_rows, "emp_id bigint, department string")
    return spark.sql("SELECT d.* FROM {records} r, LATERAL department_rows(struct(r.emp_id, r.departments)) d",
                     records=table(spark, base_dir, "employee_records"))


class NumberFileClient:
    """A client that stores batches of integer lines in one file per task.

    The files are named after the task's partition, so a retried task
    rewrites them instead of adding others. A batch holding a line that is
    not a strict 32-bit integer is refused as a whole (``send`` raises), as a
    remote store refuses a bad request; ``refuse`` keeps such a line, unchanged,
    in a file of its own folder (a null as an empty line).
    """

    def __init__(self, folder: str, rejects: str):
        self.numbers = self._open(folder)
        self.malformed = self._open(rejects)

    @staticmethod
    def _open(folder: str):
        from pyspark import TaskContext

        from weft.session import filesystem_for

        files, root = filesystem_for(folder)
        files.create_dir(root, recursive=True)
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        return files.open_output_stream(f"{root}/part-{part:05d}.txt")

    def send(self, rows: list[dict]) -> None:
        lines = []
        for r in rows:
            v = r["value"]
            if v is None or not _STRICT_INT.match(v) or not -(1 << 31) <= int(v) < (1 << 31):
                raise ValueError(f"not an integer line: {v!r}")
            lines.append(str(int(v)))
        self.numbers.write(("\n".join(lines) + "\n").encode("utf-8"))

    def refuse(self, row: dict) -> None:
        self.malformed.write(((row["value"] or "") + "\n").encode("utf-8"))

    def close(self) -> None:
        self.numbers.close()
        self.malformed.close()


def map_partitions_number_files(spark: SparkSession, base_dir: str, output: str | None = None,
                                batch_size: int = 10, rejects: str | None = None) -> DataFrame:
    """Send ``number_lines`` to a per-task file client in batches of ``batch_size``.

    Every valid line is stored under ``output``, every malformed one under
    ``rejects``. Returns one report per task (rows stored, batches, failed
    batches, refused rows, client opens and closes); a batch holding a
    malformed line counts as failed, and its valid lines are sent again.
    """
    ship_package(spark)
    folder = output_path(spark, output, "number-batches")
    malformed = output_path(spark, rejects, "number-rejects")
    lines = table(spark, base_dir, "number_lines")
    reports = call_per_partition(lines, lambda: NumberFileClient(folder, malformed), batch_size, on_error="isolate")
    return save(reports, new_work_path(spark, "number-reports"))


def _create(bonus):
    return (1, bonus)


def _merge_value(acc, bonus):
    n, best = acc
    if bonus is not None and (best is None or bonus > best):
        best = bonus
    return (n + 1, best)


def _merge_combiners(a, b):
    best = a[1] if b[1] is None or (a[1] is not None and a[1] >= b[1]) else b[1]
    return (a[0] + b[0], best)


def _finish(acc):
    return {"records": acc[0], "bonus_max": acc[1]}


def reduce_groups_bonus_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee, the number of records and the highest bonus, with user combiner functions."""
    ship_package(spark)
    records = table(spark, base_dir, "employee_records")
    combined = combine_by_key(records, "emp_id", "bonus", _create, _merge_value, _merge_combiners,
                              "struct<records: bigint, bonus_max: bigint>", finish=_finish)
    return combined.select("emp_id", F.col("result.records").alias("records"),
                           F.col("result.bonus_max").alias("bonus_max"))
