"""Physical-plan properties: where shuffles, broadcasts and Python workers appear."""

import pytest

from weft.plans import (
    airlines,
    employees,
    framed,
    languages,
    messages,
    numbers,
    payloads,
    profiles,
    store,
    words,
)

pytestmark = pytest.mark.usefixtures("computing_plans")

NATIVE = [
    words.word_count_space_tuples, words.word_count_whitespace_tsv, words.word_count_space_csv,
    words.document_word_count, words.collect_lines_by_key, words.word_count_combine_by_key,
    numbers.parse_int_lines, numbers.even_odd_routing, numbers.route_counts, numbers.student_union,
    employees.bonus_sum_by_country, employees.employee_max_bonus, employees.latest_employee_records,
    employees.employee_parquet_rewrite, employees.employee_csv_export,
    employees.employee_schema_validation,
    languages.employee_language_join, languages.employee_language_full_join,
    languages.employees_with_language, languages.country_lang_json_read,
    airlines.country_airline_map_side_join, airlines.country_airline_reduce_side_join,
    airlines.country_airline_full_join, airlines.city_airline_sets,
    store.employee_store_upsert, store.employee_store_lookup, store.employee_store_lookup_nulls,
    profiles.profile_fetch, profiles.profile_cell_counts, profiles.profile_cells_export,
    payloads.payload_hex_export, messages.stream_ip_rejects, messages.stream_publish,
    framed.framed_encode,
]

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE, ids=lambda f: f.__name__)
def test_native_jobs_use_no_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_no_shuffle_for_union_and_routing(spark, sf0001):
    assert "Exchange" not in _plan(numbers.student_union(spark, sf0001))
    assert "Exchange" not in _plan(numbers.even_odd_routing(spark, sf0001))
    assert "Exchange" not in _plan(numbers.parse_int_lines(spark, sf0001))


def test_broadcasts(spark, sf0001):
    assert "BroadcastHashJoin" in _plan(airlines.country_airline_map_side_join(spark, sf0001))
    assert "BroadcastHashJoin" in _plan(languages.employee_language_broadcast_join(spark, sf0001))
    assert "BroadcastHashJoin" in _plan(store.employee_store_lookup(spark, sf0001))


def test_partial_aggregation_before_shuffle(spark, sf0001):
    for df in (words.document_word_count(spark, sf0001), employees.bonus_sum_by_country(spark, sf0001),
               employees.employee_max_bonus(spark, sf0001), numbers.route_counts(spark, sf0001)):
        plan = _plan(df)
        assert "partial_" in plan, plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(employees.employee_csv_export(spark, sf0001))
    assert "ReadSchema: struct<emp_id:bigint,emp_name:string>" in plan
    plan = _plan(store.employee_store_lookup(spark, sf0001))
    assert "PushedFilters: [IsNotNull(emp_id)]" in plan
