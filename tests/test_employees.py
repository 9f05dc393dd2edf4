import csv
import glob
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, canon, duck_rows
from weft.plans import employees
from weft.sources.parquet import read_compacted


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_oracles(spark, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    assert_same(employees.bonus_sum_by_country(spark, base), base, employees.BONUS_SUM_BY_COUNTRY_SQL)
    assert_same(employees.employee_parquet_rewrite(spark, base), base,
                employees.EMPLOYEE_PARQUET_REWRITE_SQL)
    assert_same(employees.employee_declared_schema_read(spark, base), base,
                employees.EMPLOYEE_DECLARED_SCHEMA_READ_SQL)
    assert_same(employees.employee_csv_export(spark, base), base, employees.EMPLOYEE_CSV_EXPORT_SQL)
    assert_same(employees.employee_schema_validation(spark, base), base,
                employees.EMPLOYEE_SCHEMA_VALIDATION_SQL)


def _input_rows(base):
    rows = duck_rows(base, "SELECT emp_id, emp_name, emp_country, bonus, subordinates, departments, "
                           "updated_at FROM employee_records")
    by_id = defaultdict(list)
    for r in rows:
        by_id[r[0]].append(r)
    return by_id


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_max_bonus_laws(spark, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    by_id = _input_rows(base)
    out = employees.employee_max_bonus(spark, base).collect()
    assert len(out) == len(by_id)
    for r in out:
        row = tuple(canon(x) for x in r)
        bonuses = [x[3] for x in by_id[row[0]] if x[3] is not None]
        assert row[3] == (max(bonuses) if bonuses else None)
        others = [(x[1], x[2], x[4], x[5], x[6]) for x in by_id[row[0]]]
        assert (row[1], row[2], row[4], row[5], row[6]) in others


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_latest_laws(spark, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    by_id = _input_rows(base)
    out = employees.latest_employee_records(spark, base).collect()
    assert len(out) == len(by_id)
    for r in out:
        row = tuple(canon(x) for x in r)
        assert row in by_id[row[0]]
        assert row[6] == max(x[6] for x in by_id[row[0]])


def test_max_bonus_edge(spark, tmp_path):
    base = tmp_path / "b"
    base.mkdir()
    spark.createDataFrame(
        [(1, "a", "DE", 90, None, None, None), (1, "b", "DE", 100, None, None, None),
         (1, "c", "DE", None, None, None, None), (2, "z", "FR", None, None, None, None)],
        "emp_id bigint, emp_name string, emp_country string, bonus bigint, "
        "subordinates map<string,string>, departments array<string>, updated_at timestamp",
    ).write.parquet(str(base / "employee_records.parquet"))
    got = sorted((r.emp_id, r.emp_name, r.bonus) for r in employees.employee_max_bonus(spark, str(base)).collect())
    assert got == [(1, "b", 100), (2, "z", None)]


def test_required_null_fails(spark, tmp_path, sf0001):
    base = tmp_path / "n"
    base.mkdir()
    spark.createDataFrame([(1, None, "DE")], "emp_id bigint, emp_name string, emp_country string") \
        .write.parquet(str(base / "employee_records.parquet"))
    spark.read.parquet(os.path.join(sf0001, "schema_versions.parquet")) \
        .write.parquet(str(base / "schema_versions.parquet"))
    with pytest.raises(Exception):
        employees.employee_parquet_rewrite(spark, str(base)).collect()


def test_writes(spark, sf0001, scratch):
    out = os.path.join(scratch, "csv")
    employees.employee_csv_export(spark, sf0001, output=out)
    rows = []
    for f in glob.glob(os.path.join(out, "part-*.csv")):
        with open(f, newline="", encoding="utf-8") as fh:
            lines = list(csv.reader(fh))
        assert lines[0] == ["emp_id", "emp_name"]
        rows += [tuple(x) for x in lines[1:]]
    want = [(str(r.emp_id), r.emp_name) for r in employees.employee_csv_export(spark, sf0001).collect()]
    assert sorted(rows) == sorted(want)
    assert any(n != n.strip() for _, n in want)

    out = os.path.join(scratch, "rewrite")
    employees.employee_parquet_rewrite(spark, sf0001, output=out)
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(sf0001, "employee_records.parquet")).count()
    with pytest.raises(Exception):
        employees.employee_parquet_rewrite(spark, sf0001, output=out)


def test_compaction(spark, sf001, scratch):
    folder = os.path.join(scratch, "small")
    spark.read.parquet(os.path.join(sf001, "employee_records.parquet")).repartition(120).write.parquet(folder)
    files = glob.glob(os.path.join(folder, "*.parquet"))
    assert len(files) >= 100
    total = sum(os.path.getsize(f) for f in files)
    for max_split in (1 << 20, 64 << 10, 16 << 10):
        df = read_compacted(spark, folder, max_split)
        assert df.rdd.getNumPartitions() <= max(1, -(-total // max_split))
        assert_same(df, sf001, "SELECT * FROM employee_records")


def test_compacted_tasks_keep_to_the_maximum(spark, scratch):
    folder = os.path.join(scratch, "small")
    rows = spark.range(0, 600_000, 1, 600).selectExpr("id", "sha2(CAST(id AS STRING), 256) AS digest")
    rows.write.option("compression", "none").parquet(folder)
    sizes = {os.path.basename(f): os.path.getsize(f) for f in glob.glob(os.path.join(folder, "*.parquet"))}
    total, maximum = sum(sizes.values()), 1 << 20
    assert len(sizes) == 600 and total > 40 << 20
    df = read_compacted(spark, folder, maximum)
    assert df.rdd.getNumPartitions() <= -(-total // maximum)
    read = df.select(F.spark_partition_id().alias("task"), F.input_file_name().alias("file")).distinct().collect()
    tasks = {}
    for r in read:
        tasks[r.task] = tasks.get(r.task, 0) + sizes[os.path.basename(r.file)]
    assert len(read) == len(sizes) and max(tasks.values()) <= maximum + max(sizes.values())
    assert df.count() == 600_000
