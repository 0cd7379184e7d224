"""Hot keys: a made-up access_records table where one copied request, one
endpoint and one minute each hold about a third of all rows, checked against
the reference SQL."""

import os
import tempfile

import pandas as pd
import pytest

from logscope.plans import detection, features, traffic

from .conftest import duck, same_rows

FIELDS = ["timestamp", "remote_addr", "request", "request_method", "response_status", "request_time",
          "body_bytes_sent", "http_user_agent", "upstream_addr", "http_x_real_ip", "http_x_forwarded_for",
          "http_referrer", "http_version", "nginx_access"]


@pytest.fixture(scope="module")
def skewed_tables():
    rows = []
    # Made-up requests: copies of one request, a hot endpoint in one minute, and spread-out traffic.
    copy = dict.fromkeys(FIELDS)
    copy.update(timestamp="2025-06-02T10:00:00Z", remote_addr="10.0.0.1", request="GET /copy HTTP/1.1",
                response_status="200", request_time="0.5", http_user_agent="probe/1")
    rows += [(1, "north-gw", "2025-06-02", *[copy[f] for f in FIELDS])] * 1500
    for i in range(1500):
        rows.append((10 + i, "north-gw", "2025-06-02", "2025-06-02T10:01:%02dZ" % (i % 60), f"10.1.{i % 7}.1",
                     "GET /api/v2/ping HTTP/1.1", "GET", "500" if i % 5 == 0 else "200", "0.00%d" % (i % 9),
                     "2", "healthprobe/2.1", None, None, None, None, None, None))
    for i in range(1500):
        rows.append((5000 + i, "south-gw", "2025-06-03", "2025-06-03T%02d:%02d:00+02:00" % (i % 24, i % 60),
                     None if i % 11 == 0 else f"172.16.{i % 97}.{i % 13}", f"GET /p/{i % 40}?q={i % 3} HTTP/1.1",
                     "GET", str(200 + (i % 4) * 100), str(i % 17 / 10), str(i), f"agent/{i % 300}",
                     None, None, None, None, None, None))
    df = pd.DataFrame(rows, columns=["log_id", "site", "log_date", *FIELDS])
    df["log_date"] = pd.to_datetime(df["log_date"]).dt.date
    folder = tempfile.mkdtemp(prefix="logscope-skew-test-")
    df.to_parquet(os.path.join(folder, "access_records.parquet"), index=False)
    return folder


@pytest.mark.parametrize("mod,name", [(features, "enrich_requests"), (features, "user_agent_counts"),
                                      (features, "rare_user_agents"), (features, "unique_ips_10min"),
                                      (detection, "rule_hit_counts"), (traffic, "endpoint_traffic_summary"),
                                      (traffic, "hot_endpoint_share"), (traffic, "suspicious_clients")])
def test_hot_keys_match_reference(spark, skewed_tables, mod, name):
    got = [tuple(r) for r in getattr(mod, name)(spark, skewed_tables).collect()]
    want = duck(skewed_tables).sql(getattr(mod, name.upper() + "_SQL")).fetchall()
    assert same_rows(got, want, rel=1e-6)
