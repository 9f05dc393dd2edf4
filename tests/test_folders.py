"""Jobs that read several text folders rather than one table."""

import os

import pytest
from pyspark.sql import functions as F

from weft.plans.airlines import read_side_files
from weft.plans.numbers import read_student_folders
from weft.plans.profiles import fetch_from_key_folders


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_student_folders(spark, tmp_path):
    _write(str(tmp_path / "a" / "part-0.txt"), ["Maverick,1", "Ninja,2", "bad"])
    _write(str(tmp_path / "b" / "part-0.txt"), ["3,Zoom", "4,Dracula", "x5,Nope"])
    out = read_student_folders(spark, [(str(tmp_path / "a"), "name,id"), (str(tmp_path / "b"), "id,name")])
    good = sorted((r.name, r.id) for r in out.where(~F.col("malformed")).collect())
    assert good == [("Dracula", 4), ("Maverick", 1), ("Ninja", 2), ("Zoom", 3)]
    assert sorted(r.line for r in out.where("malformed").collect()) == ["bad", "x5,Nope"]


def test_side_files_as_list(spark, tmp_path):
    _write(str(tmp_path / "s1.txt"), ["Berlin,Tegel", "Berlin,ROYAL_AIR", "nocomma"])
    _write(str(tmp_path / "s2.txt"), ["Berlin,Tegel", "Delhi,IGI,extra"])
    out = read_side_files(spark, [str(tmp_path / "s1.txt"), str(tmp_path / "s2.txt")])
    good = sorted((r.city, r.airline) for r in out.where(~F.col("malformed")).collect())
    assert good == [("Berlin", "ROYAL_AIR"), ("Berlin", "Tegel"), ("Berlin", "Tegel"), ("Delhi", "IGI")]
    assert out.where("malformed").count() == 1


def test_carriage_returns_belong_to_the_line(spark, tmp_path):
    _write(str(tmp_path / "a" / "part-0.txt"), ["Ann,7\r", "Bob,8"])
    out = read_student_folders(spark, [(str(tmp_path / "a"), "name,id")])
    assert [(r.line, r.malformed) for r in out.orderBy("line").collect()] == [("Ann,7\r", True), ("Bob,8", False)]
    _write(str(tmp_path / "s.txt"), ["Berlin,Tegel\r"])
    assert [r.airline for r in read_side_files(spark, [str(tmp_path / "s.txt")]).collect()] == ["Tegel\r"]


def test_key_folders_with_subfolders(spark, tmp_path):
    _write(str(tmp_path / "k1" / "deep" / "keys.txt"), ["k1", "k2", "", "007"])
    _write(str(tmp_path / "k2" / "keys.txt"), ["k1"])
    rows = spark.createDataFrame([("k1", {"col1": "v1", "col4": "x"}), ("k2", {"col2": " "}),
                                  ("7", {"col1": "seven"})], "row_key string, general map<string,string>")
    paths = f"{tmp_path / 'k1'},{tmp_path / 'k2'}"
    got = sorted(tuple(r) for r in fetch_from_key_folders(spark, paths, rows).collect())
    assert got == [("k1", "col1", "v1"), ("k1", "col1", "v1")]
    with pytest.raises(Exception):
        fetch_from_key_folders(spark, [str(tmp_path / "missing")], rows).collect()


def test_jobs_read_folders(spark, tmp_path, sf0001):
    from weft.plans import airlines, numbers, profiles, store
    _write(str(tmp_path / "air" / "a.txt"), ["Berlin,Tegel", "x"])
    _write(str(tmp_path / "air" / "b.txt"), ["Berlin,Tegel"])
    joined = airlines.country_airline_map_side_join(
        spark, sf0001, side_files=[str(tmp_path / "air" / "a.txt"), str(tmp_path / "air" / "b.txt")])
    assert all(r.airline == "Tegel" for r in joined.collect())
    _write(str(tmp_path / "st" / "p.txt"), ["Ann,5"])
    assert [tuple(r) for r in numbers.student_union(spark, sf0001, folders=[(str(tmp_path / "st"), "name,id")])
            .collect()] == [("Ann", 5, "Ann\t5")]
    _write(str(tmp_path / "keys" / "sub" / "k.txt"), ["7", "007", "x"])
    store_rows = store.employee_store_lookup_nulls(spark, sf0001, key_paths=str(tmp_path / "keys" / "sub"))
    assert sorted(r.emp_id for r in store_rows.collect()) == [7, 7]
    cells = profiles.profile_fetch(spark, sf0001, key_paths=[str(tmp_path / "keys")])
    assert all(r.row_key == "7" for r in cells.collect())
