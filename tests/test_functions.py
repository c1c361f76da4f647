import hashlib

from pyspark.sql import functions as F
from sendero.functions.dates import parse_clock
from sendero.functions.geo import haversine_km
from sendero.functions.numbers import float_text, fmt_fixed, py_round


def one(spark, expr, schema="x double"):
    return spark.createDataFrame([(None,)], schema).select(expr.alias("v")).first()["v"]


def test_haversine_known_distances(spark):
    d = spark.createDataFrame([(40.78, -3.96, 40.74, -4.05), (0.0, 179.99, 0.0, -179.99),
                               (None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    got = [r[0] for r in d.select(haversine_km(*map(F.col, "abcd"))).collect()]
    assert abs(got[0] - 8.788782) < 1e-6
    assert abs(got[1] - 2.223899) < 1e-6
    assert got[2] is None


def test_python_rounding_of_doubles(spark):
    df = spark.createDataFrame([(x,) for x in (2.675, 0.5 * 198 / 60 + 0.3, 0.5 * 199 / 60 + 0.3, 0.5 * 126 / 60, 1.25, -0.04)],
                               "x double")
    got = [r[0] for r in df.select(py_round(F.col("x"), 1)).collect()]
    assert got == [round(x, 1) for x in (2.675, 0.5 * 198 / 60 + 0.3, 0.5 * 199 / 60 + 0.3, 0.5 * 126 / 60, 1.25, -0.04)]
    assert [r[0] for r in df.select(py_round(F.col("x"), 2)).collect()][0] == round(2.675, 2)


def test_fixed_format_is_half_even_on_the_double(spark):
    df = spark.createDataFrame([(30.5,), (31.5,), (2.5,), (-3.4,), (12345.6,)], "x double")
    assert [r[0] for r in df.select(fmt_fixed(F.col("x"), 0)).collect()] == [f"{x:.0f}" for x in (30.5, 31.5, 2.5, -3.4, 12345.6)]


def test_float_text_matches_python(spark):
    xs = (40.5, -3.0, 2.5, 1.0, 0.1, 179.99, -0.00067, 0.0001, 1e-05, -1.5e-07, 12345678.9, 1e7,
          1e16, 2.5e20, 0.0, -0.0, 123456.0)
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    assert [r[0] for r in df.select(float_text(F.col("x"))).collect()] == [str(x) for x in xs]


def test_clock_parsing(spark):
    df = spark.createDataFrame([("09:00",), ("23:59:59",), ("24:00",), ("9:00",), ("12:60",), ("",)], "t string")
    assert [r[0] for r in df.select(parse_clock(F.col("t"))).collect()] == [32400, 86399, None, None, None, None]
