"""Seven hand-worked requests: bucket edges, null addresses, status
boundaries, one-row and constant groups, and the rules they meet."""

from pyspark.sql import functions as F

from logscope.operators.detect import rule_table
from logscope.operators.enrich import enrich
from logscope.sources.access_records import REQUEST_FIELDS

ROWS = [  # log_id, time, remote_addr, request, response_status, request_time
    (1, "10:00:00", "10.0.0.1", "GET /a HTTP/1.1", "200", "1"),
    (2, "10:00:59", "10.0.0.2", "GET /a HTTP/1.1", "300", "2"),
    (3, "10:01:00", None, "GET /a HTTP/1.1", "400", "3"),
    (4, "10:04:59", "10.0.0.1", "GET /ADMIN HTTP/1.1", "399", "0.5"),
    (5, "10:05:00", "10.0.0.3", "GET /admin?x=1 HTTP/1.1", "500", "-"),
    (6, "10:09:59", "10.0.0.3", "-", "-", "4"),
    (7, "10:10:00", "10.0.0.1", None, "299", "4"),
]

EXPECTED = {  # endpoint, rpm, err, variance, redirect, ips, std_rt, zscore, rules
    1: ("/a", 2, 0.25, 2, 0.5, 4, 1.0, -1.0, ["R8"]),
    2: ("/a", 2, 0.25, 2, 0.5, 4, 1.0, 0.0, ["R7", "R8"]),
    3: ("/a", 0, 0.25, 2, 0.5, 4, 1.0, 1.0, ["R8"]),
    4: ("/ADMIN", 1, 0.25, 2, 0.5, 4, 0.0, 0.0, ["R6", "R7", "R8"]),
    5: ("/admin?x=1", 1, 0.5, 2, 0.0, 4, 0.0, 0.0, []),
    6: ("unknown", 1, 0.5, 2, 0.0, 4, 0.0, 0.0, []),
    7: ("unknown", 1, 0.0, 1, 0.0, 1, 0.0, 0.0, []),
}


def test_hand_worked_rows(spark):
    data = []
    for log_id, t, addr, req, status, rt in ROWS:
        rec = dict.fromkeys(REQUEST_FIELDS)
        rec.update(timestamp=f"2025-01-24T{t}Z", remote_addr=addr, request=req, response_status=status,
                   request_time=rt)
        data.append((log_id,) + tuple(rec[f] for f in REQUEST_FIELDS))
    schema = ", ".join(["log_id long"] + [f"{f} string" for f in REQUEST_FIELDS])
    en = enrich(spark.createDataFrame(data, schema))
    table = rule_table(en, ["log_id"]).collect()
    got = {r.log_id: (r.endpoint, r.requests_per_minute, r.error_rate_5min, r.endpoint_variance_5min,
                      r.redirect_rate_5min, r.unique_ips_10min, r.std_rt, r.endpoint_zscore, r.reason_codes)
           for r in table}
    assert got == EXPECTED
    th = table[0]
    assert (th.p98_request_time, th.p98_requests_per_minute, th.p98_error_rate_5min) == (4.0, 2.0, 0.5)
    assert all(r.is_rare_ua == 0 for r in table)
