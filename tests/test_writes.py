"""The files jobs write next to the DataFrames they return."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import spark_rows
from weft.plans import employees, framed, numbers, profiles, store, words


def _lines(folder):
    out = []
    for f in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True):
        with open(f, encoding="utf-8", newline="") as fh:
            out += fh.read().split("\n")[:-1]
    return out


def test_line_and_reject_outputs(spark, sf0001, scratch):
    out, bad = os.path.join(scratch, "students"), os.path.join(scratch, "students_bad")
    good = numbers.student_union(spark, sf0001, output=out, rejects=bad)
    assert sorted(_lines(out)) == sorted(r.line for r in good.collect())
    raw = spark.read.parquet(os.path.join(sf0001, "student_lines.parquet")).count()
    assert len(_lines(out)) + len(_lines(bad)) == raw

    out, bad = os.path.join(scratch, "routes"), os.path.join(scratch, "routes_bad")
    routed = numbers.even_odd_routing(spark, sf0001, output=out, rejects=bad)
    assert len(_lines(out)) == routed.count()
    parsed = numbers.parse_int_lines(spark, sf0001)
    assert sorted(_lines(bad)) == sorted(r.value for r in parsed.where(~F.col("valid")).collect())

    out = os.path.join(scratch, "lines_by_key")
    grouped = words.collect_lines_by_key(spark, sf0001, output=out)
    assert sorted(_lines(out)) == sorted(r.rendered for r in grouped.collect())


def test_parquet_outputs(spark, sf0001, scratch):
    out, passed = os.path.join(scratch, "store"), os.path.join(scratch, "records")
    table = store.employee_store_upsert(spark, sf0001, output=out, passthrough=passed)
    assert spark_rows(spark.read.parquet(out)) == spark_rows(table)
    assert spark_rows(spark.read.parquet(passed)) == spark_rows(
        spark.read.parquet(os.path.join(sf0001, "employee_records.parquet")))

    out = os.path.join(scratch, "max_bonus")
    result = employees.employee_max_bonus(spark, sf0001, output=out)
    assert spark.read.parquet(out).count() == result.count()

    bad = os.path.join(scratch, "invalid")
    valid = employees.employee_schema_validation(spark, sf0001, rejects=bad)
    rejected = spark.read.parquet(bad).collect()
    assert valid.count() + len(rejected) == spark.read.parquet(
        os.path.join(sf0001, "employee_store.parquet")).count()
    assert {r.missing for r in rejected} <= {"emp_name", "emp_country"}
    assert all(getattr(r, r.missing) is None for r in rejected)

    out = os.path.join(scratch, "cells")
    cells = profiles.profile_fetch(spark, sf0001, output=out)
    assert spark_rows(spark.read.parquet(out)) == spark_rows(cells)
    _, counts = profiles.write_fetched(cells, os.path.join(scratch, "cells2"))
    assert counts == {r.qualifier: r.n for r in profiles.profile_cell_counts(spark, sf0001).collect()}

    out, bad = os.path.join(scratch, "ingested"), os.path.join(scratch, "quarantine")
    ingested = framed.framed_ingest_to_store(spark, sf0001, output=out, rejects=bad)
    assert spark_rows(spark.read.parquet(out)) == spark_rows(ingested)
    assert spark_rows(spark.read.parquet(bad).select("msg_id", "schema_id", "reason")) == \
        spark_rows(framed.framed_reject_report(spark, sf0001))
    with pytest.raises(Exception):
        framed.framed_ingest_to_store(spark, sf0001, output=out)


def test_lookup_reports(spark, sf0001, scratch):
    bad, missing = os.path.join(scratch, "bad_keys"), os.path.join(scratch, "missing_keys")
    found = store.employee_store_lookup(spark, sf0001, rejects=bad, missing=missing)
    parsed = numbers.parse_int_lines(spark, sf0001)
    valid = parsed.where("valid").count()
    assert found.count() + len(_lines(missing)) == valid
    assert len(_lines(bad)) == parsed.where(~F.col("valid")).count()
    known = {r.emp_id for r in spark.read.parquet(os.path.join(sf0001, "employee_store.parquet")).collect()}
    assert not {int(x) for x in _lines(missing)} & known


def test_csv_is_standard(spark, scratch):
    import csv
    from weft.sinks.files import write_csv
    # Made-up names with a comma, quotes, a line break and padding.
    names = ['a,b', 'say "hi"', "two\nlines", "  padded  ", "plain", ""]
    df = spark.createDataFrame(list(enumerate(names)), "emp_id long, emp_name string").coalesce(1)
    out = os.path.join(scratch, "csv")
    write_csv(df, out)
    (f,) = glob.glob(os.path.join(out, "part-*.csv"))
    with open(f, newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["emp_id", "emp_name"]
    assert [r[1] for r in rows[1:]] == names


def test_airline_lines_and_malformed_report(spark, sf0001, scratch):
    from weft.plans import airlines

    out, report = os.path.join(scratch, "pairs"), os.path.join(scratch, "malformed")
    pairs = airlines.country_airline_map_side_join(spark, sf0001, output=out, report=report)
    assert sorted(_lines(out)) == sorted(r.line for r in pairs.collect())
    assert {r.side: r.malformed for r in spark.read.parquet(report).collect()} == {
        "left": airlines.country_city(spark, sf0001).where("malformed").count(),
        "right": airlines.city_airline(spark, sf0001).where("malformed").count()}


def test_outputs_have_a_default_place(spark, sf0001, scratch, monkeypatch):
    from weft import session

    monkeypatch.setattr(session, "work_dir", lambda _: scratch)
    counts = words.word_count_space_tuples(spark, sf0001)
    (folder,) = [f for f in glob.glob(os.path.join(scratch, "word-count-*")) if "-rows-" not in f]
    assert sorted(_lines(folder)) == sorted(r.line for r in counts.collect())
