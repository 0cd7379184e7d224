"""Plan shape of the enrichment: no Python in the hot path, no global sort or
unpartitioned window, and the wide request side is never shuffled."""

import re

from logscope.operators.prepare import with_buckets, with_request_columns
from logscope.plans import features
from logscope.sources.log_lines import member_kinds
from logscope.tables import read_table

from .conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan(spark):
    df = features.enrich_requests(spark, tables("sf0.001"))
    plan = _plan(df)
    assert "EvalPython" not in plan and "MapInArrow" not in plan and "FlatMapGroupsInPandas" not in plan
    # Global counts end in a single-partition merge of one partial row per
    # task, which is fine; a window or a global sort would move every row.
    assert "Window" not in plan
    assert not re.search(r"Sort \[[^\]]*\], true", plan)
    assert "BroadcastHashJoin" in plan
    assert "RoundRobinPartitioning" not in plan


def test_scan_prunes_columns(spark):
    df = features.requests_per_minute(spark, tables("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<log_id:bigint,timestamp:string,remote_addr:string>" in plan


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _find(node, name):
    if name in node.nodeName():
        return node
    for child in _children(node):
        hit = _find(child, name)
        if hit is not None:
            return hit
    return None


def test_scoring_streams_the_wide_side_without_shuffle(spark):
    from logscope.plans import detection
    df = detection.detect_daily_batches(spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan()
    if "AdaptiveSparkPlan" in plan.nodeName():
        plan = plan.inputPlan()
    node = _find(plan, "ArrowEvalPython")
    assert node is not None
    path = []
    while _children(node):
        node = _children(node)[0]   # the streamed (left) side of each join
        path.append(node.nodeName())
    assert path[-1].startswith("Scan parquet")
    assert not any("Exchange" in name for name in path), path


def test_scoring_reads_and_sends_only_what_it_needs(spark):
    from logscope.plans import detection
    plan = _plan(detection.score_requests(spark, tables("sf0.001")))
    assert "upstream_addr" not in plan and "log_date" not in plan
    sent = re.findall(r"ArrowEvalPython \[raw_score\((.*?)\)#\d+\]", plan)
    assert "MapInArrow" not in plan and sent
    assert all(re.findall(r"\bf(\d+),", call) == [str(i) for i in range(12)] for call in sent)


def test_a_filter_on_the_label_does_not_score_again(spark):
    from logscope.plans import detection, site_detection
    from logscope.operators.report import alert_lines
    sf = tables("sf0.001")
    requests = site_detection.read_requests(spark, sf, [*site_detection.SITE_DAY, *site_detection.FEATURE_FIELDS])
    for df in (alert_lines(detection.anomaly_report(spark, sf), ["log_id"]), detection.leaf_assignments(spark, sf),
               site_detection.detect_sites(requests, sf).explained()):
        assert len(re.findall(r"ArrowEvalPython \[", _plan(df))) == 1


def test_reason_codes_render_no_messages(spark):
    from logscope.plans import detection
    judged = detection._detection(spark, tables("sf0.001")).judged().select("log_id", "reason_codes", "reported")
    assert "slow response" not in judged._jdf.queryExecution().optimizedPlan().toString()


def test_members_of_a_line_are_parsed_once(spark):
    lines = spark.createDataFrame([('{"a": 1, "b": "x", "a": null}',)], "value string")
    kinds = member_kinds(lines)
    assert kinds._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert {tuple(r) for r in kinds.collect()} == {("a", "null"), ("b", "string")}


def test_request_columns_compile(spark, capsys):
    """The JVM runs methods of more than 8,000 bytes without compiling them, several times slower."""
    with_buckets(with_request_columns(read_table(spark, tables("sf0.001"), "access_records"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
