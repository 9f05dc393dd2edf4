"""Inputs that are easy to lose rows on, or that could stop a whole job."""

import pytest
from pyspark.sql import functions as F
from weft.functions.avro_schema import parse
from weft.operators.joins import equi_join, measured_size
from weft.plans.avro_records import json_to_avro
from weft.sources.avro_files import AvroContainerReader, header_bytes
from weft.sources.json_lines import parse_json_lines
from weft.sources.text import read_lines
from weft.streaming.topics import MESSAGE_SCHEMA, read_topic_stream


def test_json_lines_are_read_strictly(spark):
    lines = ['{"country":"A","a.b":1,"corrupt":2,"Country":"B"}', "{'country':'A'}", '{"country":"A"} junk', '{"country":"A"},{}', "[1]", '{"country":5}', " "]
    rows = parse_json_lines(spark.createDataFrame([(x,) for x in lines], "value string"), "value", ("country",)).collect()
    assert [tuple(r) for r in rows] == [("A", None), *((None, x) for x in lines[1:5]), ("5", None)]


def test_carriage_return_stays_in_the_line(spark, scratch):
    with open(f"{scratch}/lines.txt", "wb") as out:
        out.write(b"7\r\n8\n")
    assert [r.value for r in read_lines(spark, scratch).collect()] == ["7\r", "8"]


def test_full_outer_join_without_a_full_outer_plan(spark):
    left = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), (None, 4)], "k string, v int")
    right = spark.createDataFrame([("A", 5), ("A", 6), ("C", 7), (None, 8)], "code string, w int")
    joined = equi_join(left, right, "k", "code", "full_outer")
    expected = left.join(right, left["k"] == right["code"], "full_outer")
    assert joined.columns == expected.columns
    assert sorted(map(str, joined.collect())) == sorted(map(str, expected.collect()))
    assert "FullOuter" not in joined._jdf.queryExecution().toString()


def test_nested_columns_count_with_their_size(spark):
    rows = spark.range(10).select(F.array_repeat(F.lit("x" * 100), 50).alias("a"))
    assert measured_size(rows)[0] == 10 and measured_size(rows)[1] > 50_000


def test_stream_reads_a_table_that_is_a_folder(spark, scratch):
    rows = spark.createDataFrame([("t", 0, k, "k", "v", None) for k in range(9)], MESSAGE_SCHEMA)
    rows.repartition(3).write.parquet(f"{scratch}/messages.parquet")
    query = read_topic_stream(spark, scratch, "t", "messages.parquet").writeStream.trigger(availableNow=True)
    query.option("checkpointLocation", f"{scratch}/c").format("parquet").start(f"{scratch}/out").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 9


def test_avro_blocks_are_read_once_whatever_the_split_size(scratch):
    schema = '{"type":"record","name":"R","fields":[{"name":"n","type":"int"}]}'
    sync = bytes(range(100, 116))
    with open(f"{scratch}/r.avro", "wb") as out:
        out.write(header_bytes(schema, sync))
        for n in range(60):
            out.write(bytes([2, 2, 2 * n]) + sync)
    for size in range(15, 330, 3):
        reader = AvroContainerReader({"path": scratch, "splitBytes": str(size)}, schema)
        found = [n for part in reader.partitions() for batch in reader.read(part) for n in batch.column("n").to_pylist()]
        assert found == list(range(60)), size


def test_items_of_avro_json_lists_and_maps_are_checked(spark):
    schema = parse('{"type":"record","name":"R","fields":[{"name":"l","type":["null",{"type":"array","items":"string"}],"default":null},'
                   '{"name":"m","type":["null",{"type":"map","values":"string"}],"default":null}]}')
    texts = ['{"l":{"array":["x"]},"m":null}', '{"l":{"array":["x",null]},"m":null}', '{"l":{"array":[1]},"m":null}',
             '{"l":null,"m":{"map":{"k":5}}}', '{"l":{"array":[]},"m":{"map":{"k":"v"}}}']
    rows = spark.createDataFrame(list(enumerate(texts)), "emp_id int, json string")
    assert sorted(r.emp_id for r in json_to_avro(rows, schema).collect()) == [0, 4]
