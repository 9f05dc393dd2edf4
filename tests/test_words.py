import glob
import os

import pytest

from tests.oracle import assert_same, spark_rows
from weft.functions.text import split_fields, tokenize
from weft.plans import words


def test_split_fields_edges(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("a\tb",), ("x",)], "v string")
    got = [r[0] for r in df.select(split_fields("v", " ")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb"], ["x"]]
    got = [r[0] for r in df.select(tokenize("v")).collect()]
    assert got == [["a", "b"], [], [], ["a", "b"], ["x"]]


def test_split_fields_comma_keeps_line_break_before_end(spark):
    df = spark.createDataFrame([("a,,\n",), (",,",), ("a,1,x",)], "v string")
    got = [r[0] for r in df.select(split_fields("v", ",")).collect()]
    assert got == [["a", "", "\n"], [], ["a", "1", "x"]]


def test_reference_sentence(spark, tmp_path):
    base = tmp_path / "t"
    base.mkdir()
    spark.createDataFrame([("My name is Maverick",)] * 2, "value string") \
        .write.parquet(str(base / "text_lines.parquet"))
    rows = {r.word: (r.n, r.line) for r in words.word_count_space_tuples(spark, str(base)).collect()}
    assert rows == {w: (2, f"({w},2)") for w in ["My", "name", "is", "Maverick"]}


def test_space_tuples_oracle(spark, sf001):
    assert_same(words.word_count_space_tuples(spark, sf001), sf001, words.SPACE_SPLIT_WORD_COUNT_SQL)


def test_combine_by_key_matches_plain(spark, sf001, computing_plans):
    plain = spark_rows(words.word_count_space_tuples(spark, sf001))
    for parts in (1, 3, 16):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 20) if parts != 1 else str(1 << 30))
        assert spark_rows(words.word_count_combine_by_key(spark, sf001)) == plain
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    plan = words.word_count_combine_by_key(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


def test_space_csv_oracle(spark, sf001):
    assert_same(words.word_count_space_csv(spark, sf001), sf001, words.SPACE_SPLIT_WORD_COUNT_CSV_SQL)


def test_whitespace_tsv_oracle(spark, sf001):
    assert_same(words.word_count_whitespace_tsv(spark, sf001), sf001, words.WHITESPACE_WORD_COUNT_TSV_SQL)


def test_document_word_count_oracle(spark, sf001):
    assert_same(words.document_word_count(spark, sf001), sf001, words.DOCUMENT_WORD_COUNT_SQL)


def test_collect_lines_oracle(spark, sf001):
    assert_same(words.collect_lines_by_key(spark, sf001), sf001, words.LINES_BY_FIRST_FIELD_SQL)


def test_odd_tables(spark, odd_dir):
    assert_same(words.word_count_space_tuples(spark, odd_dir), odd_dir, words.SPACE_SPLIT_WORD_COUNT_SQL)
    assert_same(words.collect_lines_by_key(spark, odd_dir), odd_dir, words.LINES_BY_FIRST_FIELD_SQL)


def test_written_files(spark, sf0001, scratch):
    out = os.path.join(scratch, "tuples")
    df = words.word_count_space_tuples(spark, sf0001, output=out, num_files=3)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 3
    lines = [ln for f in files for ln in open(f, encoding="utf-8", newline="").read().split("\n")[:-1]]
    assert sorted(lines) == sorted(r.line for r in df.collect())

    out = os.path.join(scratch, "tsv")
    df = words.word_count_whitespace_tsv(spark, sf0001, output=out, num_files=4)
    seen = {}
    for f in glob.glob(os.path.join(out, "part-*")):
        ws = [ln.split("\t")[0] for ln in open(f, encoding="utf-8", newline="").read().split("\n")[:-1]]
        assert [w.encode() for w in ws] == sorted(w.encode() for w in ws)
        for w in ws:
            assert w not in seen
            seen[w] = f
    assert len(seen) == df.count()
    with pytest.raises(Exception):
        words.word_count_whitespace_tsv(spark, sf0001, output=out)
