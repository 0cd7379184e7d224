"""Access records: requests already parsed into columns by a loader.

Rows with equal ``log_id`` are copies of one request (a batch may have been
appended twice), so every reader de-duplicates on ``log_id``. Columns are
projected before the de-duplicating shuffle, so only what a job needs crosses
the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..tables import read_table

# The 14 request fields of an access-log record, in report order where shown.
REQUEST_FIELDS = [
    "timestamp", "remote_addr", "request", "request_method", "response_status",
    "request_time", "body_bytes_sent", "http_user_agent", "upstream_addr",
    "http_x_real_ip", "http_x_forwarded_for", "http_referrer", "http_version",
    "nginx_access",
]

# The fields that the detector's features and the explanation rules are worked out from.
FEATURE_FIELDS = [
    "timestamp", "remote_addr", "request", "response_status", "request_time", "body_bytes_sent", "http_user_agent",
]

ACCESS_RECORD_COLUMNS = ["log_id", "site", "log_date"] + REQUEST_FIELDS


def read_requests(spark: SparkSession, tables_dir: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``log_id`` of ``access_records``.

    ``columns`` limits the projection (``log_id`` is always kept).
    """
    wanted = list(ACCESS_RECORD_COLUMNS if columns is None else columns)
    if "log_id" not in wanted:
        wanted.insert(0, "log_id")
    records = read_table(spark, tables_dir, "access_records").select(*wanted)
    # Copies are equal in every column, and a distinct needs no sort.
    return records.distinct()
