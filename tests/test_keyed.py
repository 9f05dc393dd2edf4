import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from weft.functions.binary import from_hex, to_hex
from weft.functions.text import is_blank
from weft.operators.keyed import fetch_cells, lookup, upsert
from weft.plans import payloads, profiles, store


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_store_oracles(spark, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    assert_same(store.employee_store_upsert(spark, base), base, store.EMPLOYEE_STORE_UPSERT_SQL)
    assert_same(store.employee_store_lookup(spark, base), base, store.EMPLOYEE_STORE_LOOKUP_SQL)
    assert_same(store.employee_store_lookup_nulls(spark, base), base, store.EMPLOYEE_STORE_LOOKUP_NULLS_SQL)


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_profile_oracles(spark, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    assert_same(profiles.profile_cells_export(spark, base), base, profiles.PROFILE_CELLS_EXPORT_SQL)
    assert_same(profiles.profile_fetch(spark, base), base, profiles.PROFILE_FETCH_SQL)
    assert_same(profiles.profile_cell_counts(spark, base), base, profiles.PROFILE_CELL_COUNTS_SQL)


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_hex(spark, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    assert_same(payloads.payload_hex_export(spark, base), base, payloads.PAYLOAD_HEX_EXPORT_SQL)
    back = payloads.import_hex(payloads.payload_hex_export(spark, base))
    assert_same(back, base, "SELECT msg_id, payload FROM framed_messages")


def test_hex_edges(spark, scratch):
    df = spark.createDataFrame([(1, "0aff"), (2, "abc"), (3, "zz"), (4, None), (5, ""), (6, "0AfF")],
                               "msg_id long, hex string")
    out = os.path.join(scratch, "bad")
    got = {r.msg_id: r.payload for r in payloads.import_hex(df, rejects=out).collect()}
    assert got == {1: b"\x0a\xff", 2: None, 3: None, 4: None, 5: b"", 6: b"\x0a\xff"}
    assert sorted(r.msg_id for r in spark.read.parquet(out).collect()) == [2, 3]
    b = spark.createDataFrame([(bytearray(b"\x00\x10"),), (None,)], "p binary")
    assert [r[0] for r in b.select(to_hex("p")).collect()] == ["0010", None]
    assert [r[0] for r in df.select(from_hex("hex")).collect()][0] == b"\x0a\xff"


def test_blank(spark):
    vals = [None, "", "\t ", " x ", " ", " ", "\u0085", "　a"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(is_blank("v")).collect()] == [True, True, True, False, False, True, True, False]


def test_upsert_semantics(spark):
    target = spark.createDataFrame([(1, "old", "DE"), (3, "keep", "FR")], "id long, name string, country string")
    updates = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "n", 1)], "id long, name string, t int")
    got = sorted(tuple(r) for r in upsert(target, updates, "id", ["name"], ["t"]).collect())
    assert got == [(1, "b", "DE"), (2, "n", None), (3, "keep", "FR")]


def test_lookup_policies(spark):
    table_df = spark.createDataFrame([(1, "Maverick1", "DE"), (2, "Maverick2", "IND")],
                                     "key int, emp_name string, emp_country string")
    keys = spark.createDataFrame([(1,), (2,), (5,), (1,)], "k int")
    assert lookup(keys, table_df, "k", "key", ["emp_name"], "drop").count() == 3
    assert lookup(keys, table_df, "k", "key", ["emp_name"], "null").where(F.col("emp_name").isNull()).count() == 1
    with pytest.raises(Exception):
        lookup(keys, table_df, "k", "key", ["emp_name"], "fail").select("emp_name").collect()


def test_wide_column_fixture(spark):
    rows = spark.createDataFrame([
        ("k1", {"col1": "k1v1", "col4": "k1v2"}),
        ("k2", {"col1": "k2v1", "col2": "k2v2"}),
        ("k3", {"col1": "k3v1", "col2": "k3v2", "col3": "k3v3", "col4": "k3v4"}),
        ("k4", {"unknown": "v2", "col1": "\t ", "col2": None, "col3": " x "}),
    ], "row_key string, general map<string,string>")
    keys = spark.createDataFrame([(f"k{i}",) for i in range(1, 6)], "value string")
    got = sorted(tuple(r) for r in fetch_cells(keys, "value", rows, "row_key", "general",
                                               ["col1", "col2", "col3"]).collect())
    assert got == [("k1", "col1", "k1v1"), ("k2", "col1", "k2v1"), ("k2", "col2", "k2v2"),
                   ("k3", "col1", "k3v1"), ("k3", "col2", "k3v2"), ("k3", "col3", "k3v3"),
                   ("k4", "col3", " x ")]
