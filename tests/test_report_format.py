"""Alert lines and HTML rows against a plain-Python rendering of the same
report rows."""

import html

from logscope.operators.report import REPORT_COLUMNS
from logscope.plans import detection

from .conftest import tables

TWO_DECIMALS = {"endpoint_zscore", "redirect_rate_5min"}
AS_INTEGER = {"response_status", "body_bytes_sent"}


def _plain(v: float) -> str:
    from decimal import Decimal
    s = repr(v)
    if "e" in s:
        s = format(Decimal(s), "f")
        if "." not in s:
            s += ".0"
    return s


def _text(name, v):
    if v is None:
        return "None"
    if name == "timestamp":
        return v.strftime("%Y-%m-%d %H:%M:%S") + (f".{v.microsecond:06d}" if v.microsecond else "")
    if name in TWO_DECIMALS:
        return f"{v:.2f}"
    if name in AS_INTEGER:
        return str(int(v))
    if isinstance(v, float):
        return _plain(v)
    return str(v)


def test_alert_lines_and_html_rows(spark):
    d = tables("odd")
    report = detection.anomaly_report(spark, d)
    rows = {r.log_id: r for r in report.collect()}
    lines = {r.log_id: r.line for r in detection.alert_lines(spark, d).collect()}
    cells = {r.log_id: r.html for r in detection.report_html_rows(spark, d).collect()}
    assert set(lines) == set(rows) == set(cells)
    for log_id, r in rows.items():
        assert lines[log_id] == " | ".join(f"{c}: {_text(c, r[c])}" for c in REPORT_COLUMNS)
        tds = []
        for c in REPORT_COLUMNS:
            t = html.escape(_text(c, r[c]))
            tds.append(f"<td><span class='highlight'>{t}</span></td>" if c in ("anomaly", "anomaly_reason")
                       else f"<td>{t}</td>")
        assert cells[log_id] == "<tr class=' anomaly-row'>" + "".join(tds) + "</tr>"
