"""Generated inputs checked against small brute-force versions of each rule."""

import re

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weft.functions import avro_schema
from weft.functions.binary import from_hex, to_hex
from weft.functions.numbers import parse_int
from weft.functions.text import split_fields, tokenize

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

# Characters that make splitting and parsing interesting.
ALPHABET = st.sampled_from(list(" ,\t\n\r\f\x0b ab+-019") + ["é", "١", " "])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=30)


def java_split(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def whitespace_tokens(s: str) -> list[str]:
    return [w for w in re.split("[ \t\n\r\f]+", s) if w]


def strict_int(s: str):
    if not re.fullmatch(r"[+-]?[0-9]+", s, flags=re.ASCII):
        return None
    v = int(s)
    return v if -(1 << 31) <= v < (1 << 31) else None


@SETTINGS
@given(lines=LINES)
def test_splitting_and_parsing(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    rows = df.select("i", split_fields("v", " ").alias("a"), split_fields("v", ",").alias("b"),
                     tokenize("v").alias("c"), parse_int("v").alias("d")).collect()
    for r in rows:
        s = lines[r.i]
        assert r.a == java_split(s, " ")
        assert r.b == java_split(s, ",")
        assert r.c == whitespace_tokens(s)
        assert r.d == strict_int(s)


@SETTINGS
@given(blobs=st.lists(st.binary(max_size=20), min_size=1, max_size=20))
def test_hex_round_trip(spark, blobs):
    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "p binary")
    rows = df.select(to_hex("p").alias("h"), from_hex(to_hex("p")).alias("back")).collect()
    for b, r in zip(blobs, rows):
        assert r.h == b.hex() and bytes(r.back) == b


SCHEMA = avro_schema.parse({"type": "record", "name": "Employee", "fields": [
    {"name": "emp_id", "type": "int"},
    {"name": "emp_name", "type": "string"},
    {"name": "emp_country", "type": "string"},
    {"name": "bonus", "type": ["null", "long"], "default": None},
    {"name": "subordinates", "type": ["null", {"type": "map", "values": "string"}], "default": None},
    {"name": "departments", "type": ["null", {"type": "array", "items": "string"}], "default": None},
]})

TEXT = st.text(max_size=80)
RECORDS = st.lists(st.tuples(
    st.integers(-(1 << 31), (1 << 31) - 1), TEXT, TEXT,
    st.one_of(st.none(), st.integers(-(1 << 63), (1 << 63) - 1)),
    st.one_of(st.none(), st.dictionaries(TEXT, TEXT, max_size=4)),
    st.one_of(st.none(), st.lists(TEXT, max_size=4)),
), min_size=1, max_size=15)


PAIRS = st.lists(st.tuples(st.sampled_from(["x", "y", "Z", "é", ""]), st.sampled_from(["a", "b", "a "])),
                 min_size=0, max_size=25)


@SETTINGS
@given(left=PAIRS, right=PAIRS)
def test_joins_against_brute_force(spark, left, right):
    from collections import Counter

    from weft.operators.joins import join_distinct_pairs, join_lookup_set
    ldf = spark.createDataFrame(left, "country string, city string")
    rdf = spark.createDataFrame([(b, a) for a, b in right], "city string, airline string")
    distinct_right = set((c, a) for c, a in ((b, a) for a, b in right))
    want_lookup = Counter((co, a) for co, ci in left for c, a in distinct_right if c == ci)
    got_lookup = Counter(tuple(r) for r in join_lookup_set(ldf, rdf, "city", "airline")
                         .select("country", "airline").collect())
    assert got_lookup == want_lookup
    want_pairs = Counter((co, a) for co, ci in set(left) for c, a in distinct_right if c == ci)
    got_pairs = Counter(tuple(r) for r in join_distinct_pairs(ldf, rdf, "city")
                        .select("country", "airline").collect())
    assert got_pairs == want_pairs


@SETTINGS
@given(lines=st.lists(st.text(alphabet=st.sampled_from(list("ab,é ")), max_size=6), min_size=1, max_size=25))
def test_line_lists_against_brute_force(spark, lines):
    from weft.operators.aggregates import collect_by_key
    from weft.functions.text import first_field
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.key: r.items for r in collect_by_key(df, first_field("value"), F.col("value")).collect()}
    want = {}
    for v in lines:
        want.setdefault(v.split(",", 1)[0], []).append(v)
    assert got == {k: sorted(v, key=lambda s: s.encode("utf-8")) for k, v in want.items()}


@SETTINGS
@example(lines=["|||"])
@given(lines=st.lists(st.text(alphabet=st.sampled_from(list("ab|.x")), max_size=10), min_size=1, max_size=20))
def test_multi_character_separator(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    for sep in ("||", "a."):
        rows = df.select("i", split_fields("v", sep).alias("p")).collect()
        for r in rows:
            assert r.p == java_split(lines[r.i], sep)
