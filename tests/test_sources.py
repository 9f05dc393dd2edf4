import os

import pytest
from pyspark.sql import types as T

from weft.sinks.files import with_file_count
from weft.sources.json_lines import CORRUPT, read_json_files
from weft.sources.text import read_lines


def test_json_files(spark, tmp_path):
    path = str(tmp_path / "langs.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"country":"DE","lang":"german"}\n{"country":"FR"\n{"lang":"x","country":"IT"}\n')
    inferred = read_json_files(spark, path)
    rows = {(r.country, r.lang, r[CORRUPT]) for r in inferred.collect()}
    assert rows == {(None, None, '{"country":"FR"'), ("DE", "german", None), ("IT", "x", None)}
    declared = T.StructType([T.StructField("country", T.StringType()),
                             T.StructField(CORRUPT, T.StringType())])
    rows = read_json_files(spark, path, declared).collect()
    assert sorted(r.country for r in rows if r[CORRUPT] is None) == ["DE", "IT"]


def test_lines_and_file_counts(spark, tmp_path):
    path = str(tmp_path / "keys.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1\n2\n")
    df = read_lines(spark, path, column="emp_id")
    assert df.columns == ["emp_id"] and [r.emp_id for r in df.collect()] == ["1", "2"]
    assert with_file_count(df, None) is df
    assert with_file_count(df, 3).rdd.getNumPartitions() == 3
    with pytest.raises(ValueError):
        with_file_count(df, 0)
    assert os.path.exists(path)
