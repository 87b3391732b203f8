"""Plan shape: JVM-side expressions, shared shuffles, pruned scans."""

from __future__ import annotations

import re

from quire.plans import passenger_jobs, text_jobs


def _executed(df) -> str:
    """The final adaptive plan after running the query."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_text_jobs_stay_in_the_jvm(spark, sf001):
    for job in (text_jobs.frequency_report, text_jobs.stripes, text_jobs.token_counts, text_jobs.forward_pairs):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_report_tokenises_once(spark, sf001):
    plan = _executed(text_jobs.frequency_report(spark, sf001))
    assert "ReusedExchange" in plan
    assert plan.count("Generate") <= 2  # one distance explode and one pair explode, in one branch


def test_top_k_uses_group_limit(spark, sf001):
    plan = text_jobs.frequency_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = text_jobs.corpus_line_totals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema" in scan
    schema = scan.split("ReadSchema: ")[1]
    assert "path" in schema and not re.search(r"\b(line|doc_id|shard|loaded_at):", schema)


def test_median_is_a_builtin_aggregate(spark, sf001):
    plan = passenger_jobs.median_age(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "AggregateInPandas" not in plan


def test_pagerank_steps_reuse_the_edge_exchange(spark):
    from quire.operators.graph import _walk_step, _walk_tables

    nodes = spark.createDataFrame([(t,) for t in "abcde"], "node string")
    edges = spark.createDataFrame([("a", "b", 2), ("b", "a", 2), ("b", "c", 1), ("c", "b", 1), ("d", "a", 3)],
                                  "src string, dst string, w long")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links, base, x = _walk_tables(nodes, edges, 0.85)
        steps = x
        for _ in range(4):
            steps = _walk_step(links, base, steps)
        plan = _executed(steps)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    lines = plan.split("\n")
    flow = [line for line in lines if "Exchange hashpartitioning(node" in line and "Reused" not in line]
    start = [line for line in lines if "Exchange hashpartitioning(src" in line and "ENSURE_REQUIREMENTS" in line]
    edge_reads = [line for line in lines if "REPARTITION_BY_NUM" in line and "Reused" not in line]
    assert len(flow) == 4       # one shuffle of partially aggregated flow per step
    assert len(start) == 1      # only the checkpointed start scores are moved to the edge layout
    assert len(edge_reads) <= 2  # the edge table is partitioned at most twice for all four steps


def test_latest_copy_picks_use_group_limits(spark, sf001):
    from quire.operators.merge import latest_by_key
    from quire.plans.tables import corpus, load

    passengers = load(spark, sf001, "passengers")
    for df in (corpus(spark, sf001), latest_by_key(passengers, ["passenger_id"], ["recorded_at"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan  # copies are cut to one per task before the shuffle


def test_growth_reports_clean_the_corpus_before_the_last_step_only(spark, sf001):
    from quire.plans import growth_jobs

    for job in (growth_jobs.growth_summary, growth_jobs.report_stability, growth_jobs.corpus_growth_report):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "loaded_at" not in plan, job.__name__


def test_terms_are_counted_by_one_key(spark):
    from quire.operators.counts import term_counts

    lines = spark.createDataFrame([("x", "-1234 census --abcd -abcdef"), ("y", "census 2011. census"), ("y", None)], "shard string, line string")
    counts = term_counts(lines, window=1, by=["shard"])
    assert {tuple(r) for r in counts.collect()} == {
        ("x", "W", "census", 1), ("x", "W", "--abcd", 1), ("x", "W", "-abcdef", 1), ("x", "PNW", "-1234:census", 1),
        ("x", "PWW", "census:--abcd", 1), ("x", "PWW", "--abcd:-abcdef", 1),
        ("y", "W", "census", 2), ("y", "PNW", "2011.:census", 1)}
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", counts._jdf.queryExecution().executedPlan().toString())
    assert keys and all("first_token" not in k and "second_token" not in k for k in keys)
