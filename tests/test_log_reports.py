"""File health, late lines, schema discovery and detector checks against
plain-Python versions."""

import json
import re
from collections import defaultdict
from datetime import datetime, timezone

import duckdb
import pandas as pd

from logscope.plans import detection, logs

from .conftest import tables


def _lines(d):
    rows = duckdb.connect().sql(
        f"SELECT line_id, path, line_no, received_at, value FROM '{d}/log_lines.parquet' ORDER BY line_id").fetchall()
    return [r for r in rows if re.search(r"\.(log|txt)$", r[1]) and not re.search(r"(^|/)[_.]", r[1])]


def _valid(value):
    i = value.find("{")
    if i < 0:
        return None
    try:
        pairs = json.loads(value[i:].strip(), object_pairs_hook=lambda p: p)
    except json.JSONDecodeError:
        return None
    return pairs if isinstance(pairs, list) and pairs else None


def test_file_validation_report(spark):
    d = tables("odd")
    per = defaultdict(lambda: {"lines": {}, "deliveries": 0, "recv": []})
    for _, path, line_no, received, value in _lines(d):
        f = per[path]
        f["lines"].setdefault(line_no, value)
        f["deliveries"] += 1
        f["recv"].append(received)
    want = {}
    for path, f in per.items():
        valid = sum(1 for v in f["lines"].values() if _valid(v) is not None)
        want[path] = (len(f["lines"]), valid, len(f["lines"]) - valid, f["deliveries"])
    got = {r.path: (r.lines, r.valid, r.rejected, r.deliveries)
           for r in logs.file_validation_report(spark, d).collect()}
    assert got == want


def test_infer_log_schema(spark):
    d = tables("odd")
    seen = {}
    for _, path, line_no, _, value in _lines(d):
        seen.setdefault((path, line_no), value)
    names = defaultdict(lambda: [0, set()])

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        if isinstance(v, str):
            return "string"
        return "array" if isinstance(v, list) and not (v and isinstance(v[0], tuple)) else "object"

    for value in seen.values():
        pairs = _valid(value)
        if pairs is None:
            continue
        last = dict(pairs)
        for name, v in last.items():
            names[name][0] += 1
            names[name][1].add(kind(v))
    want = {n: (c, sorted(k)) for n, (c, k) in names.items()}
    got = {r.name: (r.lines, list(r.kinds)) for r in logs.infer_log_schema(spark, d).collect()}
    assert got == want


def _instant(text):
    if not isinstance(text, str):
        return None
    t = text.strip()
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})", t):
            return datetime.fromisoformat(t.replace("Z", "+00:00"))
        if re.fullmatch(r"\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}", t):
            return datetime.strptime(t, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    return None


def test_late_lines(spark):
    d = tables("odd")
    first = {}
    for _, path, line_no, received, value in _lines(d):
        first.setdefault((path, line_no), (received, value))
    want = {}
    for key, (received, value) in first.items():
        pairs = _valid(value)
        if pairs is None:
            continue
        ts = _instant(dict(pairs).get("timestamp"))
        if ts is None:
            continue
        lag = (received.astimezone(timezone.utc) - ts).total_seconds()
        if lag > 600:
            want[key] = round(lag, 3)
    got = {(r.path, r.line_no): round(r.lag_seconds, 3) for r in logs.late_lines(spark, d).collect()}
    assert got == want


def test_saved_detector_check_flags_broken_forests(spark, tmp_path):
    d = tables("sf0.001")
    good = {r.version: r.valid for r in detection.saved_detector_check(spark, d).collect()}
    assert all(good.values())
    nodes = pd.read_parquet(f"{d}/forest_nodes.parquet")
    meta = pd.read_parquet(f"{d}/forest_meta.parquet")
    scaler = pd.read_parquet(f"{d}/forest_scaler.parquet")
    broken = nodes.copy()
    drop = broken[(broken.version == 1) & (broken.tree_id == 0) & broken.feature.isna()].index[:1]
    broken = broken.drop(drop)  # version 1 loses one leaf
    out = tmp_path / "tables"
    out.mkdir()
    broken.to_parquet(out / "forest_nodes.parquet")
    meta.to_parquet(out / "forest_meta.parquet")
    scaler.to_parquet(out / "forest_scaler.parquet")
    got = {r.version: r.valid for r in detection.saved_detector_check(spark, str(out)).collect()}
    assert got == {1: False, 2: True}
