import glob
import os

from pyspark.sql import functions as F

from tests.oracle import assert_same
from weft.functions.numbers import parity, parse_int
from weft.plans import numbers


def test_parse_int_edges(spark):
    vals = ["+1", " 1", "1.0", "2147483648", "-2147483648", "-0", "007", "١", "12\r", "", "n/a", "1\n"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_int("v")).collect()]
    assert got == [1, None, None, None, -2147483648, 0, 7, None, None, None, None, None]


def test_parity(spark):
    df = spark.createDataFrame([(-3,), (0,), (-4,), (7,)], "n int")
    assert [r[0] for r in df.select(parity("n")).collect()] == ["odd", "even", "even", "odd"]


def test_oracles(spark, sf001, odd_dir):
    for base in (sf001, odd_dir):
        assert_same(numbers.parse_int_lines(spark, base), base, numbers.PARSED_INT_LINES_SQL)
        assert_same(numbers.even_odd_routing(spark, base), base, numbers.EVEN_ODD_ROUTES_SQL)
        assert_same(numbers.route_counts(spark, base), base, numbers.ROUTE_COUNTS_SQL)
        assert_same(numbers.student_union(spark, base), base, numbers.STUDENT_UNION_SQL)


def test_routed_write(spark, sf0001, scratch):
    out = os.path.join(scratch, "routes")
    routed = numbers._routed(spark, sf0001)
    counts = numbers.write_even_odd_lines(routed, out)
    for route in ("even", "odd"):
        lines = [ln for f in glob.glob(os.path.join(out, f"route={route}", "part-*"))
                 for ln in open(f).read().split("\n")[:-1]]
        assert len(lines) == counts[route]
        assert all((int(x) % 2 == 0) == (route == "even") for x in lines)
    want = {r.route: r.n for r in numbers.route_counts(spark, sf0001).collect()}
    assert counts == want


def test_student_layout_edges(spark):
    from weft.operators.records import union_layouts
    left = spark.createDataFrame([("Maverick,1",), ("Ninja,2",), ("a,1,x",), ("a,",)], "value string")
    right = spark.createDataFrame([("3,Zoom",), ("4,Dracula",), (" 5,x",)], "value string")
    out = union_layouts([(left, "name,id"), (right, "id,name")])
    good = sorted((r.name, r.id) for r in out.where(~F.col("malformed")).collect())
    assert good == [("Dracula", 4), ("Maverick", 1), ("Ninja", 2), ("Zoom", 3), ("a", 1)]
    assert out.where("malformed").count() == 2
