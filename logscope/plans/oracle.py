"""Shared building blocks of the DuckDB reference queries that the tests run
against the same Parquet tables (registered as views under their names).

They restate the request columns in plain SQL, independently of the Spark
implementation, so tests can compare the two.
"""

# White space as used for stripping and splitting: the Unicode White_Space
# characters plus U+001C..U+001F.
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NWS = WS.replace("[", "[^", 1)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def number_sql(expr: str) -> str:
    t = strip_sql(expr)
    v = (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         f"THEN TRY_CAST({t} AS DOUBLE) END")
    return f"(CASE WHEN isfinite({v}) THEN {v} ELSE 0.0 END)"


def ts_sql(expr: str) -> str:
    t = strip_sql(expr)
    iso = (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
           f"(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})') "
           f"THEN try_strptime(replace({t}, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END")
    clf = (f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}') "
           f"THEN try_strptime({t}, '%d/%b/%Y:%H:%M:%S %z') END")
    return f"(coalesce({iso}, {clf}) AT TIME ZONE 'UTC')"


def endpoint_sql(expr: str) -> str:
    tok = f"regexp_extract({expr}, '^{WS}*{NWS}+{WS}+({NWS}+)', 1)"
    return f"coalesce(nullif({tok}, ''), 'unknown')"


def bucket_sql(ts: str, seconds: int) -> str:
    w = seconds * 1_000_000
    return f"make_timestamp(epoch_us({ts}) - (((epoch_us({ts}) % {w}) + {w}) % {w}))"


def requests_cte(source: str = "access_records", distinct: bool = True) -> str:
    """The request CTE chain over ``source`` (a table name or a parenthesised
    query); with ``distinct`` rows of equal log_id count once."""
    rows = (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_id) AS _rn FROM {source}) WHERE _rn = 1"
            if distinct else f"SELECT * FROM {source}")
    return _CTE_TEMPLATE.replace("__ROWS__", rows)


_CTE_TEMPLATE = f"""
WITH dedup AS (
  __ROWS__
), req AS (
  SELECT *, {bucket_sql('ts', 60)} AS b1, {bucket_sql('ts', 300)} AS b5, {bucket_sql('ts', 600)} AS b10
  FROM (
    SELECT log_id, site, log_date, remote_addr, http_user_agent, request,
           {ts_sql('"timestamp"')} AS ts,
           {endpoint_sql('request')} AS endpoint,
           {number_sql('request_time')} AS request_time,
           {number_sql('body_bytes_sent')} AS body_bytes_sent,
           {number_sql('response_status')} AS response_status
    FROM dedup)
), flags AS (
  SELECT *, CAST(response_status >= 400 AS INTEGER) AS is_error,
         CAST(response_status >= 300 AND response_status < 400 AS INTEGER) AS is_redirect,
         CAST(lower(endpoint) IN ('/phpmyadmin', '/admin', '/shell', '/wp-login.php') AS INTEGER) AS is_suspicious_endpoint
  FROM req
), m1 AS (
  SELECT b1, count(*) AS requests, count(remote_addr) AS requests_per_minute FROM flags WHERE ts IS NOT NULL GROUP BY b1
), m5 AS (
  SELECT b5, count(*) AS requests, avg(is_error) AS error_rate_5min, count(DISTINCT endpoint) AS endpoint_variance_5min,
         avg(is_redirect) AS redirect_rate_5min FROM flags WHERE ts IS NOT NULL GROUP BY b5
), m10 AS (
  SELECT b10, count(DISTINCT remote_addr) + max(CAST(remote_addr IS NULL AS BIGINT)) AS unique_ips_10min
  FROM flags WHERE ts IS NOT NULL GROUP BY b10
), eps AS (
  SELECT endpoint, count(*) AS requests, avg(request_time) AS mean_rt, coalesce(stddev_samp(request_time), 0) AS std_rt
  FROM flags GROUP BY endpoint
), agents AS (
  SELECT http_user_agent, count(*) AS requests FROM flags WHERE http_user_agent IS NOT NULL GROUP BY http_user_agent
), total AS (SELECT count(*) AS n FROM flags
), rare AS (SELECT a.* FROM agents a, total t WHERE a.requests * 200 < t.n
), enriched AS (
  SELECT f.*, m1.requests_per_minute, m5.error_rate_5min, m5.endpoint_variance_5min, m5.redirect_rate_5min,
         m10.unique_ips_10min, eps.mean_rt, eps.std_rt,
         CASE WHEN eps.std_rt = 0 THEN 0.0 ELSE (f.request_time - eps.mean_rt) / eps.std_rt END AS endpoint_zscore,
         CASE WHEN f.http_user_agent IS NOT NULL AND f.http_user_agent IN (SELECT http_user_agent FROM rare) THEN 1 ELSE 0 END AS is_rare_ua
  FROM flags f LEFT JOIN m1 ON f.b1 = m1.b1 LEFT JOIN m5 ON f.b5 = m5.b5 LEFT JOIN m10 ON f.b10 = m10.b10
  LEFT JOIN eps ON f.endpoint = eps.endpoint
), p98 AS (
  SELECT (SELECT quantile_cont(request_time, 0.98) FROM enriched) AS p98_request_time,
         (SELECT quantile_cont(requests_per_minute, 0.98) FROM enriched) AS p98_requests_per_minute,
         (SELECT quantile_cont(error_rate_5min, 0.98) FROM enriched) AS p98_error_rate_5min
)
"""

# Distinct requests of access_records with the derived request columns.
REQUESTS_CTE = requests_cte()

# Conditions of the nine explanation rules over the ``enriched`` and ``p98`` views.
RULE_CONDITIONS = {
    "R1": "request_time > p98_request_time",
    "R2": "requests_per_minute > p98_requests_per_minute",
    "R3": "response_status >= 400 AND error_rate_5min > p98_error_rate_5min",
    "R4": "is_rare_ua = 1",
    "R5": "abs(endpoint_zscore) > 2",
    "R6": "is_suspicious_endpoint = 1",
    "R7": "is_redirect = 1",
    "R8": "redirect_rate_5min > 0.3",
    "R9": "unique_ips_10min > 10",
}


def rule_hit_counts_sql(cte: str) -> str:
    hits = ", ".join(f"coalesce({cond}, false) AS {code}" for code, cond in RULE_CONDITIONS.items())
    per_rule = " UNION ALL ".join(f"SELECT '{code}' AS rule, count(*) FILTER (WHERE {code}) AS requests FROM hits"
                                  for code in RULE_CONDITIONS)
    none = " OR ".join(RULE_CONDITIONS)
    return (cte + f", hits AS (SELECT {hits} FROM enriched, p98) SELECT * FROM ({per_rule} "
            f"UNION ALL SELECT 'none', count(*) FILTER (WHERE NOT ({none})) FROM hits)")
