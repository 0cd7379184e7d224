"""The nine explanation rules and the outlier explanation.

Each rule maps a request to an optional message; rules are independent and
are listed in code order R1..R9. An outlier is explained by the messages of
the rules it meets, joined with '; '; outliers that meet no rule are not
reported. A null value meets no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import fixed_decimals

RULE_CODES = ["R1", "R2", "R3", "R4", "R5", "R6", "R7", "R8", "R9"]

# Fixed limits of the rules that do not use a batch threshold.
ZSCORE_LIMIT = 2.0
REDIRECT_RATE_LIMIT = 0.3
CLIENT_LIMIT = 10


def _rules() -> list[tuple[str, Column, Column]]:
    c = F.col
    return [
        ("R1", c("request_time") > c("p98_request_time"),
         F.concat(F.lit("slow response (request_time="), fixed_decimals(c("request_time"), 3),
                  F.lit(" > p98="), fixed_decimals(c("p98_request_time"), 3), F.lit(")"))),
        ("R2", c("requests_per_minute") > c("p98_requests_per_minute"),
         F.concat(F.lit("traffic spike (requests_per_minute="),
                  fixed_decimals(c("requests_per_minute").cast("double"), 2),
                  F.lit(" > p98="), fixed_decimals(c("p98_requests_per_minute"), 2), F.lit(")"))),
        ("R3", (c("response_status") >= 400) & (c("error_rate_5min") > c("p98_error_rate_5min")),
         F.concat(F.lit("error burst (error_rate_5min="), fixed_decimals(c("error_rate_5min"), 2),
                  F.lit(" > p98="), fixed_decimals(c("p98_error_rate_5min"), 2), F.lit(")"))),
        ("R4", c("is_rare_ua") == 1, F.lit("rare user agent")),
        ("R5", F.abs(c("endpoint_zscore")) > ZSCORE_LIMIT,
         F.concat(F.lit("latency z-score (endpoint_zscore="), fixed_decimals(c("endpoint_zscore"), 2),
                  F.lit(")"))),
        ("R6", c("is_suspicious_endpoint") == 1, F.lit("suspicious endpoint")),
        ("R7", c("is_redirect") == 1, F.lit("redirect")),
        ("R8", c("redirect_rate_5min") > REDIRECT_RATE_LIMIT,
         F.concat(F.lit("redirect burst (redirect_rate_5min="), fixed_decimals(c("redirect_rate_5min"), 2),
                  F.lit(")"))),
        ("R9", c("unique_ips_10min") > CLIENT_LIMIT,
         F.concat(F.lit("many client addresses (unique_ips_10min="),
                  c("unique_ips_10min").cast("string"), F.lit(")"))),
    ]


def rule_matches_column() -> Column:
    """Array of ``struct(rule, message)`` for the rules a row meets, in order."""
    hits = [F.when(cond, F.struct(F.lit(code).alias("rule"), msg.alias("message")))
            for code, cond, msg in _rules()]
    return F.array_compact(F.array(*hits))


def with_explanations(df: DataFrame) -> DataFrame:
    """Add ``reason_codes`` and ``anomaly_reason`` (null when no rule is met).

    ``df`` carries the enriched columns and the batch thresholds.
    """
    # The codes don't depend on the messages, so a filter on them, or a job that needs only them, renders no text.
    codes = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond, _ in _rules()]))
    reason = F.concat_ws("; ", *[F.when(cond, msg) for _, cond, msg in _rules()])
    return df.withColumn("reason_codes", codes).withColumn("anomaly_reason", F.when(F.size("reason_codes") > 0, reason))


def explained_outliers(scored: DataFrame) -> DataFrame:
    """Outliers (``anomaly`` = -1) that meet at least one rule, with reasons."""
    return with_explanations(scored.where(F.col("anomaly") == -1)).where(F.size("reason_codes") > 0)


def unexplained(scored: DataFrame) -> DataFrame:
    """Outliers that meet no rule (the report drops these)."""
    return with_explanations(scored.where(F.col("anomaly") == -1)).where(F.size("reason_codes") == 0)
