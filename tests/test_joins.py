import glob
import os

import pytest

from tests.oracle import assert_same
from weft.operators.joins import equi_join, join_distinct_pairs, join_lookup_set
from weft.plans import airlines, languages


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_language_oracles(spark, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    assert_same(languages.employee_language_join(spark, base), base, languages.EMPLOYEE_LANGUAGE_JOIN_SQL)
    assert_same(languages.employee_language_broadcast_join(spark, base), base,
                languages.EMPLOYEE_LANGUAGE_JOIN_SQL)
    assert_same(languages.employee_language_full_join(spark, base), base,
                languages.EMPLOYEE_LANGUAGE_FULL_JOIN_SQL)
    assert_same(languages.employees_with_language(spark, base), base, languages.EMPLOYEES_WITH_LANGUAGE_SQL)
    assert_same(languages.country_lang_json_read(spark, base), base, languages.COUNTRY_LANG_JSON_READ_SQL)


def test_broadcast_plan(spark, sf001, computing_plans):
    plan = languages.employee_language_broadcast_join(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_airline_oracles(spark, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    assert_same(airlines.country_airline_map_side_join(spark, base), base, airlines.MAP_SIDE_JOIN_SQL)
    assert_same(airlines.country_airline_side_file_join(spark, base), base, airlines.SIDE_FILE_JOIN_SQL)
    assert_same(airlines.country_airline_reduce_side_join(spark, base), base, airlines.REDUCE_SIDE_JOIN_SQL)
    assert_same(airlines.country_airline_full_join(spark, base), base, airlines.FULL_PAIRING_SQL)
    assert_same(airlines.city_airline_sets(spark, base), base, airlines.CITY_AIRLINE_SETS_SQL)


def test_duplicate_semantics(spark):
    left = spark.createDataFrame([("Germany", "Berlin"), ("Germany", "Berlin")], "country string, city string")
    right = spark.createDataFrame([("Berlin", "Tegel")] * 3, "city string, airline string")
    assert equi_join(left, right, "city", "city").count() == 6
    assert equi_join(left, right, "city", "city", broadcast_right=True).count() == 6
    assert join_lookup_set(left, right, "city", "airline").count() == 2
    assert join_distinct_pairs(left, right, "city").count() == 1


def test_pair_through_two_cities(spark):
    left = spark.createDataFrame([("DE", "Berlin"), ("DE", "Munich"), ("IN", "Delhi")],
                                 "country string, city string")
    right = spark.createDataFrame([("Berlin", "ROYAL_AIR"), ("Munich", "ROYAL_AIR"), ("Paris", "X")],
                                  "city string, airline string")
    rows = sorted(tuple(r) for r in join_distinct_pairs(left, right, "city").collect())
    assert rows == [("DE", "ROYAL_AIR"), ("DE", "ROYAL_AIR")]


def test_written_lines(spark, sf0001, scratch):
    out = os.path.join(scratch, "pairs")
    df = airlines.country_airline_map_side_join(spark, sf0001, output=out)
    lines = [ln for f in glob.glob(os.path.join(out, "part-*"))
             for ln in open(f, encoding="utf-8", newline="").read().split("\n")[:-1]]
    assert sorted(lines) == sorted(r.line for r in df.collect())
