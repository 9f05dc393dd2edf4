"""Bucketed stores: merges without a shuffle of the store, and daily loads."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from weft.operators.bucketed import create_store, open_store
from weft.operators.keyed import latest_values
from weft.plans import store
from weft.session import table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_daily_loads(spark, scratch, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    loaded = store.employee_store_daily_loads(spark, base, f"{scratch}/store")
    assert_same(loaded, base, store.EMPLOYEE_STORE_DAILY_LOADS_SQL)
    rows = open_store(spark, f"{scratch}/store").rows()
    assert_same(rows.select("emp_id", "emp_name", "emp_country"), base, store.EMPLOYEE_STORE_UPSERT_SQL)
    again = store.employee_store_daily_loads(spark, base, f"{scratch}/store")
    assert spark_rows(again) == spark_rows(loaded)
    assert open_store(spark, f"{scratch}/store").number == 1


def test_days_one_by_one_give_the_same_store(spark, scratch, sf0001):
    records = table(spark, sf0001, "employee_records")
    folder = f"{scratch}/in"
    table(spark, sf0001, "employee_store").write.parquet(f"{folder}/employee_store.parquet")
    counts = []
    for until in ("2026-03-03", "2026-03-05", "2027-01-01"):
        records.where(F.col("updated_at") < until).write.mode("overwrite").parquet(f"{folder}/employee_records.parquet")
        counts += store.employee_store_daily_loads(spark, folder, f"{scratch}/store").collect()
    whole = store.employee_store_daily_loads(spark, sf0001, f"{scratch}/other")
    assert sorted(counts) == sorted(whole.collect())
    assert spark_rows(open_store(spark, f"{scratch}/store").rows()) == spark_rows(open_store(spark, f"{scratch}/other").rows())


def test_merge_shuffles_only_the_updates(spark, scratch, sf0001):
    rows = table(spark, sf0001, "employee_store").select("emp_id", "emp_name", "emp_country")
    current = create_store(rows, f"{scratch}/store", "emp_id", buckets=4)
    updates = latest_values(table(spark, sf0001, "employee_records"), "emp_id", ["emp_name"], ["updated_at", "emp_name"])
    plan = plan_of(current.merged(updates, ["emp_name"]))
    store_side = plan.split("SortMergeJoin")[1].split("FileScan")[0]
    assert "Bucketed: true" in plan and "Exchange" not in store_side, plan


def test_merges_are_named_and_columns_kept(spark, scratch):
    rows = spark.createDataFrame([(1, "a", "DE"), (2, None, "FR")], "id long, name string, country string")
    first = create_store(rows, f"{scratch}/s", "id")
    put = spark.createDataFrame([(2, "b"), (3, None)], "id long, name string")
    second = first.merge("monday", put, ["name"], F.col("old.name"))
    wanted = {(1, "a", "DE"), (2, "b", "FR"), (3, None, None)}
    assert {tuple(r) for r in second.rows().collect()} == wanted
    other = spark.createDataFrame([(1, "z")], "id long, name string")
    assert second.merge("monday", other, ["name"]) == second == open_store(spark, f"{scratch}/s")
    third = second.merge("tuesday", other, ["name"])
    assert {tuple(r) for r in third.rows().collect()} == wanted - {(1, "a", "DE")} | {(1, "z", "DE")}
    with pytest.raises(ValueError):
        third.changes()
    with pytest.raises(ValueError):
        create_store(rows, f"{scratch}/s", "id")
