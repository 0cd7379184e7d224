"""Report outputs of the explained outliers: the 28-column report table, one
pipe-separated alert line per anomaly and one escaped HTML table row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import fixed_decimals, html_escape, plain_double, timestamp_text

# The report columns, in report order.
REPORT_COLUMNS = [
    "timestamp", "endpoint", "response_status", "remote_addr", "body_bytes_sent",
    "request_time", "request", "request_method", "upstream_addr", "http_x_real_ip",
    "http_x_forwarded_for", "http_referrer", "http_user_agent", "http_version",
    "nginx_access", "requests_per_minute", "is_rare_ua", "endpoint_zscore",
    "is_suspicious_endpoint", "is_redirect", "redirect_rate_5min", "error_rate_5min",
    "endpoint_variance_5min", "std_rt", "unique_ips_10min", "anomaly", "anomaly_score",
    "anomaly_reason",
]

_TWO_DECIMALS = {"endpoint_zscore", "redirect_rate_5min"}
_AS_INTEGER = {"response_status", "body_bytes_sent"}
_HIGHLIGHTED = {"anomaly", "anomaly_reason"}


def report_table(explained: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys plus the 28 report columns; ``timestamp`` is the parsed instant and
    absent text fields are null."""
    cols = []
    for name in REPORT_COLUMNS:
        if name == "timestamp":
            cols.append(F.col("ts").alias("timestamp"))
        elif name in explained.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return explained.select(*keys, *cols)


def _value_text(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType.typeName()
    if name == "timestamp":
        text = timestamp_text(c)
    elif name in _TWO_DECIMALS:
        text = fixed_decimals(c.cast("double"), 2)
    elif name in _AS_INTEGER:
        text = c.cast("long").cast("string")
    elif dtype in ("double", "float"):
        text = plain_double(c.cast("double"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))


def alert_lines(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys and ``line``: the report columns as 'name: value' joined by ' | '."""
    parts = [F.concat(F.lit(f"{name}: "), _value_text(report, name)) for name in REPORT_COLUMNS]
    return report.select(*keys, F.concat_ws(" | ", *parts).alias("line"))


def html_rows(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys and ``html``: one table row with an escaped cell per report column;
    the anomaly label and reason are highlighted."""
    cells = []
    for name in REPORT_COLUMNS:
        text = html_escape(_value_text(report, name))
        if name in _HIGHLIGHTED:
            text = F.concat(F.lit("<span class='highlight'>"), text, F.lit("</span>"))
        cells.append(F.concat(F.lit("<td>"), text, F.lit("</td>")))
    row = F.concat(F.lit("<tr class=' anomaly-row'>"), *cells, F.lit("</tr>"))
    return report.select(*keys, row.alias("html"))
