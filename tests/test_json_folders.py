"""JSON lines of unknown shape, row functions in SQL and filtered lookups."""

import os

from tests.oracle import assert_same, spark_rows
from weft.plans import callbacks, store
from weft.plans.json_folders import load_json_folder


def test_types_are_merged_over_all_lines(spark, tmp_path):
    # Made-up lines: mixed types, repeated and malformed ones, and names that differ in case.
    lines = ['{"a":1,"b":"x","c":null,"o":{"k":1},"l":[1,"y"]}', '{"a":2.5,"b":7,"A":true}', '{"a":1e3,"n":12345678901234567890,"it\'s $[0]":"q"}',
             '{"a":1} {"a":2}', "[1]", "", "  ", "oops", '{"A":false}', '{"A":false}']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x.json").write_text("\n".join(lines) + "\n")
    found = load_json_folder(spark, str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "bad"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "DOUBLE", 3), ("b", "STRING", 2), ("c", "STRING", 0), ("o", "OBJECT", 1), ("l", "ARRAY", 1),
        ("A", "BOOLEAN", 3), ("n", "DOUBLE", 1), ("it's $[0]", "STRING", 1)}
    rows = spark.read.parquet(str(tmp_path / "table"))
    assert rows.count() == 5
    assert spark_rows(rows.selectExpr("A", "a_2", "b")) == {(None, 1.0, "x"): 1, (True, 2.5, "7"): 1, (None, 1000.0, None): 1, (False, None, None): 2}
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "bad")).collect()) == ["[1]", "oops", '{"a":1} {"a":2}']


def test_empty_folder(spark, tmp_path):
    (tmp_path / "x.json").write_text("\n")
    assert load_json_folder(spark, str(tmp_path)).collect() == []


def test_row_function_in_sql(spark, sf0001, odd_dir):
    for base in (sf0001, odd_dir):
        assert spark_rows(callbacks.lateral_department_rows(spark, base)) == spark_rows(callbacks.map_rows_departments(spark, base))


def test_row_function_over_a_partitioned_table(spark):
    from weft.operators.callbacks import register_row_function

    register_row_function(spark, "repeat_name", lambda row: [(row["name"],)] * row["n"], "name string")
    rows = spark.createDataFrame([("a", 2), ("b", 0), ("c", 1)], "name string, n int")
    found = spark.sql("SELECT * FROM repeat_name(TABLE({rows}) PARTITION BY name ORDER BY n)", rows=rows)
    assert spark_rows(found) == {("a",): 2, ("c",): 1}


def test_selected_lookup_filters_the_store_first(spark, sf0001, odd_dir, monkeypatch):
    for base in (sf0001, odd_dir):
        assert_same(store.employee_store_selected(spark, base, least_bytes=0), base, store.EMPLOYEE_STORE_LOOKUP_SQL)
    plans = []
    monkeypatch.setattr("weft.sinks.files.save", lambda df, path: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    store.employee_store_selected(spark, sf0001, least_bytes=0)
    shuffled = plans[0].split("hashpartitioning(_tk")[1].splitlines()[1:4]
    assert any("might_contain" in line for line in shuffled), plans[0]
