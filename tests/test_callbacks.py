import os

import pytest

from tests.oracle import assert_same
from weft.operators.callbacks import call_per_partition, combine_by_key, map_rows, reduce_groups
from weft.plans import callbacks
from weft.sources.text import read_lines


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_registered_callbacks(spark, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    assert_same(callbacks.map_rows_departments(spark, base), base, callbacks.DEPARTMENT_ROWS_SQL)
    assert_same(callbacks.reduce_groups_bonus_summary(spark, base), base, callbacks.BONUS_SUMMARY_SQL)


def test_map_partitions_counts(spark, sf001, scratch):
    out = os.path.join(scratch, "files")
    reports = callbacks.map_partitions_number_files(spark, sf001, output=out, batch_size=10).collect()
    total = spark.read.parquet(os.path.join(sf001, "number_lines.parquet")).count()
    assert sum(r.rows for r in reports) <= total
    assert all(r.opened == 1 and r.closed == 1 for r in reports)
    assert sum(r.failed_batches for r in reports) > 0
    stored = spark.read.text(out).count()
    assert stored == sum(r.rows for r in reports)


def test_no_valid_line_is_lost(spark, scratch):
    values = [str(i) for i in range(100)] + ["x", "", None, " 5", "2147483648", "7\r", "+3", "-4"]
    spark.createDataFrame([(v,) for v in values], "value string").repartition(3) \
        .write.parquet(os.path.join(scratch, "number_lines.parquet"))
    out, rejects = os.path.join(scratch, "files"), os.path.join(scratch, "rejects")
    reports = callbacks.map_partitions_number_files(spark, scratch, output=out, rejects=rejects).collect()
    stored = [int(r.value) for r in read_lines(spark, out).collect()]
    assert sorted(stored) == sorted([*range(100), 3, -4])
    assert sorted(r.value for r in read_lines(spark, rejects).collect()) == sorted(["x", "", "", " 5", "2147483648", "7\r"])
    assert sum(r.rows for r in reports) == 102 and sum(r.refused_rows for r in reports) == 6


class _Recorder:
    """A client that records what it receives, for checking batch boundaries."""

    def __init__(self, log):
        self.log = log
        log.append("open")

    def send(self, rows):
        if any(r["k"] == "bad" for r in rows):
            raise ValueError("refused")
        self.log.append(len(rows))

    def close(self):
        self.log.append("close")


def test_batches_of_three(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(5)], "k string").coalesce(1)
    rep = call_per_partition(df, lambda: _Recorder([]), 3).collect()
    assert [(r.rows, r.batches, r.failed_batches, r.opened, r.closed) for r in rep] == [(5, 2, 0, 1, 1)]
    bad = spark.createDataFrame([("a",), ("bad",), ("c",), ("d",)], "k string").coalesce(1)
    rep = call_per_partition(bad, lambda: _Recorder([]), 2, on_error="count").collect()
    assert [(r.rows, r.batches, r.failed_batches, r.closed) for r in rep] == [(2, 2, 1, 1)]
    with pytest.raises(Exception):
        call_per_partition(bad, lambda: _Recorder([]), 2, on_error="fail").collect()


def test_map_rows_zero_or_more(spark):
    df = spark.createDataFrame([("a b",), ("",), ("c",)], "v string")
    out = map_rows(df, lambda r: [(w,) for w in r["v"].split()], "w string")
    assert sorted(r.w for r in out.collect()) == ["a", "b", "c"]


def test_combine_matches_whole_group(spark):
    df = spark.createDataFrame([("x", 1)] * 50 + [("y", 2), ("y", 3)], "k string, v int").repartition(7)
    combined = combine_by_key(df, "k", "v", lambda v: v, lambda a, v: a + v, lambda a, b: a + b, "bigint")
    reduced = reduce_groups(df, "k", lambda k, rows: [(k, sum(r["v"] for r in rows))], "k string, s bigint")
    assert sorted(tuple(r) for r in combined.collect()) == sorted(tuple(r) for r in reduced.collect()) \
        == [("x", 50), ("y", 5)]


def test_more_keys_than_a_task_holds(spark):
    df = spark.range(20_000).selectExpr("IF(id % 3 = 0, -1, IF(id % 50 = 1, NULL, id % 7000)) AS k", "id AS v")
    combined = combine_by_key(df, "k", "v", lambda v: v, lambda a, v: a + v, lambda a, b: a + b, "bigint", held_keys=10)
    assert sorted(map(tuple, combined.collect()), key=repr) == \
        sorted(map(tuple, df.groupBy("k").sum("v").collect()), key=repr)
