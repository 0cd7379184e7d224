"""Approximate queries stay within their stated error bounds against exact
counts and ranks."""

import numpy as np

from logscope.plans import approx, detection, features, traffic

from .conftest import tables

D = "sf0.01"


def _rank_ok(values, v, q, tol):
    """``v`` is a value of the column whose rank is within tol * n of
    q * (n - 1); when that is less than half a rank, the nearest rank is the
    best any value can do, so half a rank is allowed."""
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    target = q * (n - 1)
    lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right") - 1
    error = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
    return v in values and error <= max(tol * n, 0.5)


def test_p98_thresholds_rank_bound(spark):
    d = tables(D)
    got = approx.approx_p98_thresholds(spark, d).first()
    en = features.enrich_requests(spark, d).collect()
    for col in ("request_time", "requests_per_minute", "error_rate_5min"):
        vals = [r[col] for r in en if r[col] is not None]
        assert _rank_ok(vals, float(got[f"p98_{col}"]), 0.98, 0.001), col
    exact = detection.p98_thresholds(spark, d).first()
    assert exact["p98_requests_per_minute"] is not None


def test_latency_quantiles_rank_bound(spark):
    d = tables(D)
    lat = {}
    for r in features.coerce_numerics(spark, d).join(features.extract_endpoint(spark, d), "log_id").collect():
        lat.setdefault(r.endpoint, []).append(r.request_time)
    for r in approx.approx_endpoint_latency_quantiles(spark, d).collect():
        assert r.requests == len(lat[r.endpoint])
        for q, v in ((0.5, r.p50_rt), (0.95, r.p95_rt), (0.99, r.p99_rt)):
            assert _rank_ok(lat[r.endpoint], v, q, 0.01)


def test_distinct_estimates(spark):
    d = tables(D)
    exact = {(r.site, r.log_date): r.clients for r in traffic.site_day_volume(spark, d).collect()}
    for r in approx.approx_distinct_clients_daily(spark, d).collect():
        assert abs(r.clients - exact[(r.site, r.log_date)]) <= 0.05 * exact[(r.site, r.log_date)]
    exact10 = {r.bucket_start: r.unique_ips_10min for r in features.unique_ips_10min(spark, d).collect()}
    for r in approx.approx_unique_ips_10min(spark, d).collect():
        e = exact10[r.bucket_start]
        assert r.unique_ips_10min == e if e <= 10 else abs(r.unique_ips_10min - e) <= 0.05 * e


def test_heavy_hitters_and_rare_agents(spark):
    d = tables(D)
    counts = {r.endpoint: r.requests for r in traffic.endpoint_traffic_summary(spark, d).collect()}
    n = sum(counts.values())
    got = {r.endpoint: r.requests for r in approx.approx_top_endpoints(spark, d).collect()}
    assert {e for e, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[e] >= 0.005 * n and abs(c - counts[e]) <= 0.001 * n for e, c in got.items())
    agents = {r.http_user_agent: r.requests for r in features.user_agent_counts(spark, d).collect()}
    rare = {r.http_user_agent: r.requests for r in approx.approx_rare_user_agents(spark, d).collect()}
    assert {a for a, c in agents.items() if c <= 0.004 * n} <= set(rare)
    assert all(agents[a] < 0.006 * n and abs(c - agents[a]) <= 0.001 * n for a, c in rare.items())


def test_offset_rank_bound(spark):
    d = tables(D)
    got = approx.approx_calibrate_offset(spark, d).first()
    exact = detection.calibrate_offset(spark, d).first()
    assert got.rows == exact.rows
    from logscope.operators.detect import score_enriched
    from logscope.operators.enrich import FEATURE_COLUMNS, enrich
    from logscope.sources.access_records import read_requests
    from logscope.sources.detector import load_detector
    det = load_detector(spark, d)
    enriched = enrich(read_requests(spark, d)).requests.select("log_id", *FEATURE_COLUMNS)
    neg_s = [-r.s for r in score_enriched(enriched, det, raw_column="s").select("s").collect()]
    assert _rank_ok(neg_s, got.offset, 0.01, 0.0005)
