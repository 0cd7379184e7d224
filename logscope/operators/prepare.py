"""Per-request derived columns that need no other row: instant, endpoint,
numeric fields and status flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import bucket_start, coerce_number, extract_endpoint, parse_timestamp, status_flags

# Endpoints on the watch list of admin and shell paths, compared lower-cased.
SUSPICIOUS_ENDPOINTS = ["/phpmyadmin", "/admin", "/shell", "/wp-login.php"]

NUMERIC_FIELDS = ["request_time", "body_bytes_sent", "response_status"]

# Tumbling bucket widths of the traffic features, in seconds.
MINUTE, FIVE_MINUTES, TEN_MINUTES = 60, 300, 600


def with_request_columns(df: DataFrame) -> DataFrame:
    """Add ``ts``, ``endpoint``, ``is_error``, ``is_redirect`` and
    ``is_suspicious_endpoint``, and replace the three numeric text fields by
    doubles (unreadable values become 0).

    Absent input columns are treated as all-null, so a batch whose records
    never carry a field still flows through.
    """
    for name in ["timestamp", "request", "remote_addr", "http_user_agent"] + NUMERIC_FIELDS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    numbers = {name: coerce_number(F.col(name)) for name in NUMERIC_FIELDS}
    df = df.withColumns({"ts": parse_timestamp(F.col("timestamp")),
                         "endpoint": extract_endpoint(F.col("request")), **numbers})
    is_error, is_redirect = status_flags(F.col("response_status"))
    suspicious = F.lower(F.col("endpoint")).isin(SUSPICIOUS_ENDPOINTS).cast("int")
    return df.withColumns({"is_error": is_error, "is_redirect": is_redirect,
                           "is_suspicious_endpoint": suspicious})


def with_buckets(df: DataFrame) -> DataFrame:
    """Add the 1-, 5- and 10-minute bucket starts of ``ts``."""
    return df.withColumns({
        "bucket_1m": bucket_start(F.col("ts"), MINUTE),
        "bucket_5m": bucket_start(F.col("ts"), FIVE_MINUTES),
        "bucket_10m": bucket_start(F.col("ts"), TEN_MINUTES),
    })
