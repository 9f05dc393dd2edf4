"""Files in one order over all files: logs of devices and the profile table."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from weft.plans import devices, profiles
from weft.sinks.files import number_ordered, write_ordered


def rows_by_file(spark, path):
    """The rows of each file, files in the order of their names."""
    return [spark.read.parquet(file).collect() for file in sorted(glob.glob(f"{path}/*.parquet"))]


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_jobs(spark, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    assert_same(devices.device_log_files(spark, base, num_files=5), base, devices.DEVICE_LOG_FILES_SQL)
    assert_same(profiles.profile_bulk_load(spark, base, num_files=5), base, profiles.PROFILE_BULK_LOAD_SQL)


def test_common_key_spreads_over_files_in_order(spark, scratch):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 < 7, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("key"), F.xxhash64("id").alias("at"))
    written = write_ordered(rows, ["key", "at"], f"{scratch}/logs", 8)
    files = rows_by_file(spark, f"{scratch}/logs")
    together = [tuple(r) for file in files for r in file]
    assert together == sorted(together) and len(together) == 20_000
    assert sum(any(r.key == "hot" for r in file) for file in files) >= 5
    numbered = number_ordered(written, ["at"], "line", ["key"]).orderBy("key", "line").collect()
    assert [(r.key, r.at) for r in numbered] == together
    ends = {r.key: r.line for r in numbered}
    assert ends["hot"] == 14_000 and sum(ends.values()) == 20_000


def test_narrow_range_reads_few_rows(spark, scratch, sf001):
    profiles.profile_bulk_load(spark, sf001, f"{scratch}/profile", num_files=6)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        some = spark.read.parquet(f"{scratch}/profile").where("row_key >= '500' and row_key < '501'")
        found = len(some.collect())
        scan = some._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned = scan.metrics().get("numOutputRows").get().value()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    total = spark.read.parquet(f"{scratch}/profile").count()
    assert 0 < found <= scanned < total / 2
