"""logscope: find and explain unusual requests in web-server access logs with Spark.

The package reads raw JSON-bearing access-log lines or already parsed request
records, widens every request with traffic, error, redirect, client and
per-endpoint latency features, scores requests with an isolation forest, attaches
rule-based reasons to the outliers and renders report rows, all as Spark jobs.

Layout:
    functions/  column expressions (parsing, coercion, formatting)
    sources/    table readers: access records, raw log lines, saved detectors
    operators/  DataFrame -> DataFrame building blocks (buckets, enrichment,
                rules, isolation forest, reports)
    plans/      end-to-end jobs taking (spark, tables_dir)
    streaming/  Structured Streaming jobs over arriving log lines
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Python functions that run inside Spark tasks (forest growth and
    scoring) are serialised by value, so executors need no installed copy of
    this package."""
    import sys
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_by_value()
