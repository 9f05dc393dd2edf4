"""Device, store and department reports against SQL over the same tables, and their laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from weft.plans import devices, employees, framed, store

JOBS = [
    (employees.department_bonus_report, employees.DEPARTMENT_BONUS_REPORT_SQL),
    (store.employee_store_reconcile, store.EMPLOYEE_STORE_RECONCILE_SQL),
    (devices.device_address_history, devices.DEVICE_ADDRESS_HISTORY_SQL),
    (devices.keyed_store_compaction, devices.KEYED_STORE_COMPACTION_SQL),
    (devices.stream_device_hourly_counts, devices.DEVICE_HOURLY_COUNTS_SQL),
    (devices.stream_resume_from_positions, devices.REMAINING_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_rows_match_sql(spark, sf001, odd_dir, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_folding_again_changes_nothing(spark, sf0001, scratch):
    snapshot = os.path.join(scratch, "ip_snapshot.parquet")
    first = devices.keyed_store_compaction(spark, sf0001, output=snapshot)
    os.symlink(os.path.join(sf0001, "ip_updates.parquet"), os.path.join(scratch, "ip_updates.parquet"))
    again = devices.keyed_store_compaction(spark, scratch)
    columns = ["device_id", "ip", "ts", "partition", "offset"]
    assert spark_rows(again.select(columns)) == spark_rows(first.select(columns))
    assert again.where("changed").count() == 0


def test_resumed_consumer_stores_its_positions(spark, sf0001, scratch):
    rows = devices.stream_resume_from_positions(spark, sf0001, output=scratch).collect()
    stored = {(p.topic, p.partition): p.next_offset
              for p in spark.read.parquet(os.path.join(scratch, "positions")).collect()}
    assert rows and all(r.offset < stored[r.topic, r.partition] for r in rows)
    again = devices.stream_resume_from_positions(spark, sf0001, output=scratch)
    assert again.count() == len(rows)


def test_master_takes_the_latest_entry(spark, sf0001, scratch):
    bad = os.path.join(scratch, "rejects")
    master = {r.emp_id: tuple(r)[1:] for r in framed.employee_master_merge(spark, sf0001, rejects=bad).collect()}
    read = lambda name: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
    columns = ["emp_id", "emp_name", "emp_country", "updated_at"]
    sent = framed.framed_decode(spark, sf0001).join(read("framed_messages"), "msg_id") \
        .withColumn("updated_at", F.col("ts"))
    best = {}
    for df in (read("employee_records"), read("employee_store"), sent):
        for emp_id, name, country, at in df.select(columns).collect():
            rank = (at, name is not None, (name or "").encode(), country is not None, (country or "").encode())
            if emp_id not in best or rank > best[emp_id][0]:
                best[emp_id] = (rank, (name, country, at))
    assert master == {k: v for k, (_, v) in best.items()}
    assert spark.read.parquet(bad).count() == framed.framed_reject_report(spark, sf0001).count()


def test_new_device_without_address_is_a_change(spark, scratch):
    """A device that the last snapshot lacks has changed even if its address is null."""
    schema = "device_id bigint, ip string, ts timestamp, partition int, offset bigint"
    when = dt.datetime(2026, 3, 1)
    spark.createDataFrame([(1, None, when, 0, 1)], schema).write.parquet(f"{scratch}/ip_snapshot.parquet")
    updates = spark.createDataFrame([(1, None, when, 0, 2), (2, None, when, 0, 3)], schema).withColumn("batch_id", F.lit(1))
    updates.write.parquet(f"{scratch}/ip_updates.parquet")
    found = devices.keyed_store_compaction(spark, scratch)
    assert {r.device_id: r.changed for r in found.collect()} == {1: False, 2: True}
