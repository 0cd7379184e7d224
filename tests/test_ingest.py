"""Log-line parsing against Python's json module, line by line."""

import json
import re

import duckdb
from pyspark.sql import functions as F

from logscope.plans import logs
from logscope.sources.access_records import REQUEST_FIELDS
from logscope.sources.log_lines import is_eligible, member_kinds, parse_lines

from .conftest import tables


def _expected(value: str):
    i = value.find("{")
    if i < 0:
        return "no_brace", None
    payload = value[i:].strip()
    def keep(text):
        return text

    try:
        obj = json.loads(payload, parse_float=keep, parse_int=keep, parse_constant=keep)
    except json.JSONDecodeError:
        try:
            first, _ = json.JSONDecoder().raw_decode(payload)
            return ("trailing_data" if isinstance(first, dict) else "not_json"), None
        except json.JSONDecodeError:
            return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if not obj:
        return "empty_object", None

    def text(v):
        if v is True:
            return "true"
        if v is False:
            return "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        return v
    return None, tuple(text(obj.get(f)) for f in REQUEST_FIELDS)


def test_handmade_lines(spark):
    # Made-up log lines covering prefixes, dirt and JSON corner cases.
    lines = [
        'Jan 24 gw nginx: {"request":"GET /a HTTP/1.1"}',
        '{"request_time":0.25,"nginx_access":true}',
        '{"other":1}', '{"request":null}', '{"request":"GET /a","request":"GET /b"}',
        '{"request_time":NaN}', 'plain text', '{ }', '{}', '{"request":"GET /a"',
        "{'request':'GET /a'}", '{"request":"GET /a"} tail', '{"request":"GET /a"},{"request":"GET /b"}',
        '{"request":"GET /a"}]', 'pod{1}: {"request":"GET /a"}', '{ } tail',
        '{"geo": {"c": [1, 2]}, "request": "GET /\\u00e4 HTTP/1.1"}   ',
        '{"request_time":1.50,"body_bytes_sent":1e3,"response_status":0.12345678901234567890123}', '{"request_time": -0 }',
        '{"request":"\\"NaN\\"","http_referrer":"\\"x\\": 1.50, 7]"}', '{"response_status":01}', '{"response_status":1.}',
        '{"request_time":-Infinity,"request":"' + "\\u0001 7, " * 5000 + '"}', '{12:1.0}', '{"request":"a"} 5',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    got = {r.line_no: r for r in parse_lines(df).collect()}
    for i, v in enumerate(lines):
        reason, fields = _expected(v)
        assert got[i].reason == reason, v
        assert got[i].valid == (reason is None), v
        if fields is not None:
            assert tuple(got[i][f] for f in REQUEST_FIELDS) == fields, v


def test_eligible_paths(spark):
    paths = {"site a/gw/gateway2025-01-24.log": True, "site b/old/gateway.txt": True, "x.LOG": False,
             "a/x.log.1": False, "a/x.log.gz": False, "_x.log": False, "a/.x.log": False, "_dir/x.log": False,
             "a/.old/x.txt": False, "a/_staging/x.log": False}
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: r.ok for r in df.select("path", is_eligible(F.col("path")).alias("ok")).collect()}
    assert got == paths


def test_tree_matches_python(spark):
    d = tables("odd")
    rows = duckdb.connect().sql(f"SELECT path, line_no, value FROM '{d}/log_lines.parquet' ORDER BY line_id").fetchall()
    first = {}
    for path, line_no, value in rows:
        if re.search(r"\.(log|txt)$", path) and not re.search(r"(^|/)[_.]", path):
            first.setdefault((path, line_no), value)
    want_valid, want_reason = {}, {}
    for key, value in first.items():
        reason, fields = _expected(value)
        if reason is None:
            want_valid[key] = fields
        else:
            want_reason[key] = reason
    got_valid = {(r.path, r.line_no): tuple(r[f] for f in REQUEST_FIELDS)
                 for r in logs.ingest_access_logs(spark, d).collect()}
    got_reason = {(r.path, r.line_no): r.reason for r in logs.quarantine_bad_lines(spark, d).collect()}
    assert got_valid == want_valid
    assert got_reason == want_reason


def test_numbers_within_nested_values(spark):
    df = spark.createDataFrame([('{"request":{"a":[1.50,{"b":"2.50"}],"c":1e2},"http_version":1.10}',)], "value string")
    row = parse_lines(df).first()
    assert (row.request, row.http_version) == ('{"a":[1.50,{"b":"2.50"}],"c":1e2}', "1.10")


def test_member_names_and_kinds(spark):
    lines = ['{"a":{"x":1,"x":2},"b":1}', '{"b":"1","b":null,"c":[1],"d":true,"e":NaN,"\\u00e4 \\"q":"{"}', '{"B":-1.5,"f":"true"}']
    found = member_kinds(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert sorted(tuple(r) for r in found) == sorted([
        ("a", "object"), ("b", "number"), ("b", "null"), ("c", "array"), ("d", "boolean"), ("e", "number"),
        ('ä "q', "string"), ("B", "number"), ("f", "string")])


def test_each_line_is_parsed_once(spark):
    valid = parse_lines(spark.createDataFrame([("{}", 1)], "value string, line_no long")).where("valid").where(
        F.col("response_status") == "200").drop("reason")  # the reason looks again at lines that are not valid
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_only_text_that_may_hold_a_number_is_searched_for_numbers(spark):
    values = ['x {"request":"7, [8]","response_status" :\t200 } ', '{"request":"a","http_version":[ 1.10,-2.0]}', '{"request":"b: 1"}']
    df = parse_lines(spark.createDataFrame([(v,) for v in values], "value string"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"CASE WHEN RLIKE\(.{1,200}? THEN regexp_replace\(", plan, re.S), plan
    got = [(r.valid, r.request, r.response_status, r.http_version) for r in df.collect()]
    assert got == [(True, "7, [8]", "200", None), (True, "a", None, "[1.10,-2.0]"), (True, "b: 1", None, None)]
