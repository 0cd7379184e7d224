"""Detection queries against a plain version: features by reference SQL, then rules,
messages and a walk of every tree in Python, one batch after another."""

import math
from collections import Counter
from types import SimpleNamespace

import duckdb
import numpy as np
import pandas as pd
import pytest

from logscope.operators.enrich import FEATURE_COLUMNS
from logscope.plans import detection, logs
from logscope.plans.detection import P98_THRESHOLDS_SQL
from logscope.plans.features import ENRICH_REQUESTS_SQL

from .conftest import parsed, tables

TABLES = tables("sf0.001")


class Trees:
    """A saved detector that is walked node by node."""

    def __init__(self, version):
        read = lambda name: duckdb.sql(f"SELECT * FROM '{TABLES}/{name}.parquet' WHERE version = {version}").df()
        self.meta = read("forest_meta").iloc[0]
        self.scaler = list(read("forest_scaler").sort_values("position")[["mean", "scale"]].itertuples(index=False))
        self.trees = {t: {n.node_id: n for n in nodes.itertuples()} for t, nodes in read("forest_nodes").groupby("tree_id")}

    @staticmethod
    def average(m):
        return 0 if m < 2 else 1 if m == 2 else 2 * (math.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m

    def leaf(self, tree, scaled):
        node = self.trees[tree][0]
        while not pd.isna(node.feature):
            left = scaled[int(node.feature)] <= node.threshold
            node = self.trees[tree][int(node.left_id if left else node.right_id)]
        return node

    def scaled(self, row):
        values = [0.0 if pd.isna(row[c]) else float(row[c]) for c in FEATURE_COLUMNS]
        return [(v - s.mean) / s.scale for v, s in zip(values, self.scaler)]

    def raw_score(self, row):
        leaves = [self.leaf(t, self.scaled(row)) for t in self.trees]
        mean = sum(n.depth + self.average(n.n_samples) for n in leaves) / len(leaves)
        return 2 ** (-mean / self.average(self.meta.sample_size))


def rules(r, p98):
    """(code, message) of the rules that a request meets."""
    above = lambda name: not pd.isna(r[name]) and r[name] > p98[f"p98_{name}"]
    found = []
    if above("request_time"):
        found.append(("R1", f"slow response (request_time={r.request_time:.3f} > p98={p98.p98_request_time:.3f})"))
    if above("requests_per_minute"):
        found.append(("R2", f"traffic spike (requests_per_minute={r.requests_per_minute:.2f} "
                            f"> p98={p98.p98_requests_per_minute:.2f})"))
    if r.response_status >= 400 and above("error_rate_5min"):
        found.append(("R3", f"error burst (error_rate_5min={r.error_rate_5min:.2f} > p98={p98.p98_error_rate_5min:.2f})"))
    if r.is_rare_ua == 1:
        found.append(("R4", "rare user agent"))
    if abs(r.endpoint_zscore) > 2:
        found.append(("R5", f"latency z-score (endpoint_zscore={r.endpoint_zscore:.2f})"))
    if r.is_suspicious_endpoint == 1:
        found.append(("R6", "suspicious endpoint"))
    if r.is_redirect == 1:
        found.append(("R7", "redirect"))
    if r.redirect_rate_5min > 0.3:
        found.append(("R8", f"redirect burst (redirect_rate_5min={r.redirect_rate_5min:.2f})"))
    if r.unique_ips_10min > 10:
        found.append(("R9", f"many client addresses (unique_ips_10min={r.unique_ips_10min:.0f})"))
    return found


def judge(records, trees):
    """Score, label and rules of every request of one batch."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.register("access_records", records)
    p98 = con.sql(P98_THRESHOLDS_SQL).df().iloc[0]
    found = {}
    features = con.sql(ENRICH_REQUESTS_SQL).df()
    features = features.astype({c: float for c in FEATURE_COLUMNS})  # a missing value then is above nothing
    for _, r in features.iterrows():
        score = -trees.raw_score(r) - trees.meta.offset
        met = rules(r, p98)
        found[int(r.log_id)] = SimpleNamespace(row=r, score=score, outlier=score < 0, rules=met,
                                               reported=score < 0 and bool(met))
    return found


@pytest.fixture(scope="module")
def records():
    return duckdb.sql(f"SELECT * FROM '{TABLES}/access_records.parquet'").df().drop_duplicates("log_id")


@pytest.fixture(scope="module")
def trees():
    return Trees(2)


@pytest.fixture(scope="module")
def whole(records, trees):
    return judge(records, trees)


@pytest.fixture(scope="module")
def daily(records, trees):
    """The same for every site and day on its own."""
    return {batch: judge(part, trees) for batch, part in records.groupby(["site", "log_date"])}


def rows(query, spark, key="log_id"):
    return {r[key]: r for r in query(spark, TABLES).collect()}


def test_scores_and_labels(spark, whole, trees):
    found = rows(detection.score_requests, spark)
    assert found.keys() == whole.keys()
    for i, want in whole.items():
        assert math.isclose(found[i].anomaly_score, want.score, abs_tol=1e-9)
        assert found[i].anomaly == (-1 if want.outlier else 1)
    scaled = rows(detection.scale_features, spark)
    assert all(np.allclose([scaled[i][c] for c in FEATURE_COLUMNS], trees.scaled(want.row)) for i, want in whole.items())


def test_rules_and_reasons(spark, whole):
    matches = Counter((r.log_id, r.rule, r.message) for r in detection.rule_matches(spark, TABLES).collect())
    assert matches == Counter((i, *m) for i, want in whole.items() for m in want.rules)
    explained = rows(detection.explain_anomalies, spark)
    assert {i: (r.reason_codes, r.anomaly_reason) for i, r in explained.items()} == {
        i: ([c for c, _ in w.rules], "; ".join(m for _, m in w.rules)) for i, w in whole.items() if w.reported}
    unexplained = rows(detection.unexplained_outliers, spark)
    assert {i: r.endpoint for i, r in unexplained.items()} == {
        i: w.row.endpoint for i, w in whole.items() if w.outlier and not w.rules}


def test_report_rows(spark, whole, records):
    found, by_id = rows(detection.anomaly_report, spark), records.set_index("log_id")
    assert found.keys() == {i for i, w in whole.items() if w.reported}
    for i, r in found.items():
        want, raw = whole[i].row, by_id.loc[i]
        assert (r.endpoint, r.anomaly, r.anomaly_reason) == (want.endpoint, -1, "; ".join(m for _, m in whole[i].rules))
        assert (None if pd.isna(want.ts) else want.ts.to_pydatetime().replace(tzinfo=None)) == r.timestamp
        for c in ("request", "request_method", "upstream_addr", "http_referrer", "http_user_agent", "nginx_access"):
            assert r[c] == (None if pd.isna(raw[c]) else raw[c])
        for c in ("response_status", "request_time", "body_bytes_sent", "std_rt", "endpoint_zscore", "is_redirect"):
            assert math.isclose(r[c], want[c], abs_tol=1e-9)


def test_summaries_of_the_scores(spark, whole, records, trees):
    by_id = records.set_index("log_id")
    bucket = lambda score: round(0.05 * math.floor(score / 0.05), 6)
    found = {(r.log_date, round(r.bucket_low, 6)): r.requests for r in detection.score_distribution(spark, TABLES).collect()}
    assert found == Counter((by_id.log_date[i].date(), bucket(w.score)) for i, w in whole.items())
    share = {(r.site, r.log_date): (r.requests, r.flagged) for r in detection.flagged_share_by_day(spark, TABLES).collect()}
    want = {}
    for i, w in whole.items():
        n, flagged = want.get(key := (by_id.site[i], by_id.log_date[i].date()), (0, 0))
        want[key] = n + 1, flagged + w.outlier
    assert share == want
    offset = detection.calibrate_offset(spark, TABLES).first()
    shifted = np.array([w.score + trees.meta.offset for w in whole.values()])
    assert offset.rows == len(whole) and math.isclose(offset.offset, np.quantile(shifted, 0.01), abs_tol=1e-9)
    assert offset.flagged == (shifted < offset.offset).sum()


def test_versions_compared(spark, whole):
    other = Trees(1)
    first = {i: -other.raw_score(w.row) - other.meta.offset for i, w in whole.items()}
    found = rows(detection.compare_detector_versions, spark)
    assert found.keys() == {i for i, w in whole.items() if (first[i] < 0) != w.outlier}


def test_leaves(spark, whole, trees):
    found = detection.leaf_assignments(spark, TABLES).where("tree_id < 5").collect()
    outliers = [i for i, w in whole.items() if w.outlier]
    assert len(found) == 5 * len(outliers)
    for r in found:
        leaf = trees.leaf(r.tree_id, trees.scaled(whole[r.log_id].row))
        assert (r.leaf_id, r.depth) == (leaf.node_id, leaf.depth)
        assert math.isclose(r.h, leaf.depth + trees.average(leaf.n_samples))


def test_daily_batches(spark, daily):
    found = detection.detect_daily_batches(spark, TABLES).collect()
    reported = {i: (site, day.date(), w) for (site, day), batch in daily.items() for i, w in batch.items() if w.reported}
    assert {r.log_id: (r.site, r.log_date, r.anomaly_reason) for r in found} == {
        i: (site, day, "; ".join(m for _, m in w.rules)) for i, (site, day, w) in reported.items()}
    counts = {(r.site, r.log_date): (r.requests, r.outliers, r.reported)
              for r in detection.daily_anomaly_counts(spark, TABLES).collect()}
    assert counts == {(site, day.date()): (len(b), sum(w.outlier for w in b.values()), sum(w.reported for w in b.values()))
                      for (site, day), b in daily.items()}
    endpoints = Counter(w.row.endpoint for _, _, w in reported.values())
    top = sorted(endpoints, key=lambda e: (-endpoints[e], e.encode()))[:20]
    assert [(r.rank, r.endpoint, r.reported) for r in sorted(detection.top_anomalous_endpoints(spark, TABLES).collect())] == [
        (rank, e, endpoints[e]) for rank, e in enumerate(top, 1)]


def test_detection_on_log_lines(spark, trees):
    lines = duckdb.sql(f"""SELECT DISTINCT path, line_no, value FROM '{TABLES}/log_lines.parquet'
        WHERE regexp_matches(path, '\\.(log|txt)$') AND NOT regexp_matches(path, '(^|/)[_.]')""").fetchall()
    records = parsed(lines)
    summary = logs.run_summary(spark, TABLES).first()
    assert (summary.files, summary.lines, summary.records) == (len({p for p, _, _ in lines}), len(lines), len(records))
    assert summary.rejected == len(lines) - len(records)
    assert summary.reported == sum(w.reported for w in judge(records, trees).values())
    busiest = logs.busiest_file(spark, TABLES)
    one = judge(records[records.site == busiest], trees)
    found = logs.detect_file_anomalies(spark, TABLES).collect()
    assert {(lines_no(lines, i, busiest), "; ".join(m for _, m in w.rules)) for i, w in one.items() if w.reported} == {
        (r.line_no, r.anomaly_reason) for r in found}


def lines_no(lines, number, path):
    assert lines[number][0] == path
    return lines[number][1]
