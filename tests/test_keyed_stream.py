"""Keyed tables kept in the state of a stream."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from weft.plans import devices
from weft.streaming import keyed
from weft.streaming.keyed import keep_latest, latest_rows


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_address_holders(spark, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    assert_same(devices.stream_address_holders(spark, base), base, devices.ADDRESS_HOLDERS_SQL)


def test_batches_hand_on_only_changed_keys(spark, scratch):
    """Late, repeated and unchanged rows leave the table alone, and a restart goes on where the stream stopped."""
    def arrive(*rows):
        spark.createDataFrame(rows, "device string, at int, ip string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema("device string, at int, ip string").parquet(f"{scratch}/in")
        query = keep_latest(stream, "device", ["at"], ["ip"], f"{scratch}/changes", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
        return {tuple(r) for r in latest_rows(spark, f"{scratch}/checkpoint").collect()}

    assert arrive(("a", 5, "x"), ("a", 4, "w"), ("b", 1, None)) == {("a", 5, "x"), ("b", 1, None)}
    assert arrive(("a", 3, "late"), ("a", 5, "x"), ("b", 2, None)) == {("a", 5, "x"), ("b", 2, None)}
    assert arrive(("b", 3, "y"), ("c", 1, "x")) == {("a", 5, "x"), ("b", 3, "y"), ("c", 1, "x")}
    changes = spark.read.parquet(f"{scratch}/changes").select("device", "ip")
    assert spark_rows(changes) == {("a", "x"): 1, ("b", None): 1, ("b", "y"): 1, ("c", "x"): 1}


@pytest.mark.parametrize("gathered_bytes, handed_on", [(1 << 24, 3), (1, 6)])
def test_tasks_hand_on_the_best_row_of_each_key(monkeypatch, gathered_bytes, handed_on):
    """Over all of a task's batches, or for each batch alone if the best rows would fill its memory; the first of equals stays."""
    monkeypatch.setattr(keyed, "GATHERED_BYTES", gathered_bytes)
    rows = [("a", 1, 7, "w"), ("a", 2, 1, "x"), ("a", 2, 1, "y"), (None, 3, 3, None), ("b", 1, 1, "x")]
    names = ["device", "at", "offset", "ip"]
    batch = pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])
    found = [tuple(row.values()) for part in keyed.reduce_batches(iter([batch, batch]), "device", ["at", "offset"]) for row in part.to_pylist()]
    assert len(found) == handed_on
    assert set(found) == {("a", 2, 1, "x"), (None, 3, 3, None), ("b", 1, 1, "x")}


def test_rows_without_an_order_are_all_handed_on():
    batch = pa.RecordBatch.from_pylist([{"device": "a", "at": at} for at in (1, None, 2)])
    assert sum(part.num_rows for part in keyed.reduce_batches(iter([batch]), "device", ["at"])) == 3


def test_null_keys_and_keys_of_several_fields(spark, scratch):
    rows = spark.createDataFrame([(None, 1, "x"), (None, 2, "y"), ("a", 1, "x"), ("a", 1, "x")], "device string, at int, ip string")
    rows.withColumn("place", F.struct("device", F.lit(1).alias("n"))).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("device string, at int, ip string, place struct<device: string, n: int>").parquet(f"{scratch}/in")
    for key in ("device", "place"):
        query = keep_latest(stream, key, ["at"], ["ip"], f"{scratch}/{key}/changes", f"{scratch}/{key}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
        found = latest_rows(spark, f"{scratch}/{key}/checkpoint").select("device" if key == "device" else "place.device", "at", "ip")
        assert {tuple(r) for r in found.collect()} == {(None, 2, "y"), ("a", 1, "x")}
