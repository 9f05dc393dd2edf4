"""Small hand-built cases for each job family, including the awkward rows."""

import glob
import os

from pyspark.sql import functions as F

from weft.functions.text import render_list
from weft.operators.aggregates import collect_by_key, render_key_list
from weft.operators.keyed import upsert
from weft.operators.records import conform
from weft.plans import languages, numbers
from weft.sources.parquet import read_compacted
from weft.streaming import jobs
from weft.streaming.topics import read_topic_stream, run_until_caught_up
from weft.functions import avro_schema

EMP = ("emp_id bigint, emp_name string, emp_country string, bonus bigint, "
       "subordinates map<string,string>, departments array<string>, updated_at timestamp")


def test_lines_of_one_key(spark):
    df = spark.createDataFrame([("India,delhi",), ("India,Mumbai",), ("India,Bangalore",)], "value string")
    out = collect_by_key(df, F.substring_index("value", ",", 1), F.col("value"), "key", "lines")
    row = out.select(render_key_list("key", "lines").alias("r")).first()
    assert row.r == "(India,[India,Bangalore, India,Mumbai, India,delhi])"
    assert spark.range(1).select(render_list(F.array(F.lit("a"), F.lit("b")))).first()[0] == "[a, b]"


def test_employee_language_row(spark, tmp_path):
    base = str(tmp_path)
    spark.createDataFrame([(1, "Maverick", "DE", None, None, None, None)], EMP) \
        .write.parquet(f"{base}/employee_records.parquet")
    spark.createDataFrame([('{"country":"DE","lang":"german"}',), ("",), ('{"country":"FR"',)],
                          "value string").write.parquet(f"{base}/country_langs.parquet")
    rows = [tuple(r) for r in languages.employee_language_join(spark, base).collect()]
    assert rows == [(1, "Maverick", "DE", None, None, None, None, "DE", "german")]
    corrupt = [r.corrupt for r in languages.country_lang_json_read(spark, base).collect()]
    assert corrupt == [None, '{"country":"FR"']


def test_two_small_files_one_task(spark, tmp_path):
    folder = str(tmp_path / "small")
    row = (1, "Maverick", "DE", None, None, None, None)
    spark.createDataFrame([row] * 8, EMP).repartition(2).write.option("compression", "gzip").parquet(folder)
    assert len(glob.glob(os.path.join(folder, "*.parquet"))) == 2
    df = read_compacted(spark, folder, 1 << 20)
    assert df.rdd.getNumPartitions() == 1 and df.count() == 8


def test_routes_of_two_three_four(spark, tmp_path):
    base = str(tmp_path)
    spark.createDataFrame([("2",), ("3",), ("4",), ("-3",), ("0",), (" 5",)], "value string") \
        .write.parquet(f"{base}/number_lines.parquet")
    got = sorted(tuple(r) for r in numbers.even_odd_routing(spark, base).collect())
    assert got == [(-3, "odd"), (0, "even"), (2, "even"), (3, "odd"), (4, "even")]
    assert {r.route: r.n for r in numbers.route_counts(spark, base).collect()} == {"even": 3, "odd": 2}


def test_upsert_into_empty_store(spark):
    target = spark.createDataFrame([], "emp_id bigint, emp_name string, emp_country string")
    updates = spark.createDataFrame([(1, "Maverick1", "DE", 1), (2, "Maverick2", "DE", 1)],
                                    "emp_id bigint, emp_name string, emp_country string, t int")
    got = sorted(tuple(r) for r in upsert(target, updates, "emp_id", ["emp_name"], ["t"]).collect())
    assert got == [(1, "Maverick1", None), (2, "Maverick2", None)]


def test_ten_message_stream(spark, tmp_path):
    src = str(tmp_path / "topic")
    rows = [("ip-events", 0, n, f"192.168.2.{n}", f"{n},192.168.2.{n}", None) for n in range(10)]
    spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string, "
                                "ts timestamp").write.parquet(src)
    root = str(tmp_path / "out")
    run_until_caught_up(jobs.upsert_key_ip(read_topic_stream(spark, src, "ip-events"), root, root + "/_ck"))
    assert sorted(tuple(r) for r in jobs.current_key_ip(spark, root).collect()) == \
        sorted((str(n), f"192.168.2.{n}") for n in range(10))
    run_until_caught_up(jobs.archive_values(read_topic_stream(spark, src, "ip-events"), root + "/arch",
                                            root + "/_ck2", 2))
    assert sorted(r.value for r in jobs.read_archive(spark, root + "/arch").collect()) == \
        sorted(f"{n},192.168.2.{n}" for n in range(10))


def test_schema_evolution_and_null_policy(spark):
    reader = avro_schema.parse({"type": "record", "name": "E", "fields": [
        {"name": "emp_id", "type": "int"}, {"name": "bonus", "type": ["null", "long"], "default": None},
        {"name": "departments", "type": ["null", {"type": "array", "items": "string"}], "default": None}]})
    writer = avro_schema.parse({"type": "record", "name": "E", "fields": [
        {"name": "emp_id", "type": "int"}, {"name": "bonus", "type": ["null", "int"], "default": None}]})
    assert avro_schema.can_read(reader, writer)[0]
    conv = avro_schema.parse({"type": "record", "name": "C", "fields": [
        {"name": "int_field", "type": "int"}, {"name": "str_field", "type": "string"},
        {"name": "arr_str_field", "type": {"type": "array", "items": "string"}},
        {"name": "map_str_field", "type": {"type": "map", "values": "string"}}]})
    rows = spark.createDataFrame([(None,), (["test_val1", "test_val2"],)], "arr_str_field array<string>")
    out = conform(rows, avro_schema.struct_type(conv), required=avro_schema.required_fields(conv),
                  on_missing="null").collect()
    assert [tuple(r) for r in out] == [(None, None, None, None),
                                       (None, None, ["test_val1", "test_val2"], None)]
