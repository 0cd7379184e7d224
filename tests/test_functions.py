"""Column functions against Python's own parsing and formatting."""

import random

from pyspark.sql import functions as F

from logscope.functions import (coerce_number, extract_endpoint, fixed_decimals, html_escape, parse_timestamp,
                                plain_double, timestamp_text)


def _pyplain(v: float) -> str:
    from decimal import Decimal
    s = repr(v)
    if "e" in s:
        s = format(Decimal(s), "f")
        if "." not in s:
            s += ".0"
    return s


def test_fixed_and_plain_match_python(spark):
    rng = random.Random(7)
    values = [rng.uniform(-50, 50) for _ in range(3000)]
    values += [k / 1000 + 0.0005 for k in range(-500, 500)] + [k / 200 for k in range(-400, 400)]
    values += [2.675, 0.0005, 1.005, 0.125, -0.125, -0.001, 0.0, 1e-7, 1e-5, 12345678.9, 0.1 + 0.2, 1e22]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", fixed_decimals(F.col("x"), 2).alias("d2"), fixed_decimals(F.col("x"), 3).alias("d3"),
                     plain_double(F.col("x")).alias("p")).collect()
    for r in rows:
        assert r.d2 == f"{r.x:.2f}", r
        assert r.d3 == f"{r.x:.3f}", r
        assert r.p == _pyplain(r.x), r


def test_parse_timestamp_forms(spark):
    cases = {
        "2025-06-03T17:02:11+03:00": "2025-06-03 14:02:11",
        "2025-06-03T14:02:11.123+00:00": "2025-06-03 14:02:11.123000",
        "2025-06-03T14:02:11Z": "2025-06-03 14:02:11",
        " 03/Jun/2025:17:02:11 +0300 ": "2025-06-03 14:02:11",
        "2025-06-31T10:00:00Z": None,
        "-": None,
        "": None,
        "1717423331": None,
        "2025-06-03T14:02:11": None,
        "2025-06-03T14:02:11.1234567Z": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.txt for r in df.select("t", timestamp_text(parse_timestamp(F.col("t"))).alias("txt")).collect()}
    assert got == cases


def test_extract_endpoint_splits_like_python(spark):
    # Made-up request lines with odd white space and tokens.
    lines = ["GET /a HTTP/1.1", "\tGET\t/b?x=1 HTTP/1.1", "  POST   /c", "GET", "-", "",
             "GET /nbsp x", "GET\x1c/sep x", "GET /ä%20 HTTP", "GET /Admin?next=%2F HTTP/1.1"]
    df = spark.createDataFrame([(s,) for s in lines] + [(None,)], "r string")
    got = {r.r: r.e for r in df.select("r", extract_endpoint(F.col("r")).alias("e")).collect()}
    for s in lines:
        parts = s.split()
        assert got[s] == (parts[1] if len(parts) > 1 else "unknown")
    assert got[None] == "unknown"


def test_coerce_number(spark):
    cases = {"0.003": 0.003, " 200 ": 200.0, "200.0": 200.0, "1e3": 1000.0, "-": 0.0, "": 0.0, "NaN": 0.0,
             "inf": 0.0, "1d": 0.0, "1e999": 0.0, ".5": 0.5, "+3": 3.0, "0x10": 0.0, None: 0.0,
             "7.": 7.0, "12\n": 12.0, "12\u0085": 12.0, "1.5.2": 0.0, "9" * 300: float("9" * 300), "9" * 400: 0.0}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.n for r in df.select("t", coerce_number(F.col("t")).alias("n")).collect()}
    assert got == cases


def test_html_escape(spark):
    # Made-up user agent with markup and quotes.
    df = spark.createDataFrame([("<b a='1'>&\"x\"</b>",)], "t string")
    import html
    assert df.select(html_escape(F.col("t"))).first()[0] == html.escape("<b a='1'>&\"x\"</b>")
