"""Physical plans: pruning, pushdown, no Python in hot paths, skew-safe scans."""

import os

from heatwave.plans import feed, text


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = plan_text(feed.replayed_deliveries(spark, root))
    assert "ReadSchema: struct<line_id:bigint>" in plan


def test_hot_paths_have_no_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for df in (feed.wire_line_parse(spark, root), feed.city_temperature_summary(spark, root),
               feed.accepted_readings(spark, root), text.word_count(spark, root)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_city_aggregates_combine_before_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = plan_text(feed.city_temperature_summary(spark, root))
    # The per-city counts are combined in every task before the shuffle by city.
    assert "partial_count(1)" in plan and "partial_min(temperature" in plan


def test_newer_wins_needs_no_dedupe_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = plan_text(feed.newer_wins_upsert(spark, root))
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_max" in plan


def test_arrival_scan_partitions_by_city_and_block(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    df = feed.accepted_readings(spark, root, block_rows=1000)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # One shuffle of the records on (city, block); the block maxima reuse it.
    assert "hashpartitioning(city" in plan and "ReusedExchange" in plan


def test_summaries_shuffle_no_delivered_text(spark, data_dir):
    plan = feed.city_temperature_summary(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(line_id" in line]
    assert len(exchanges) == 1 and plan.count("FileScan") == 1
    below = plan[plan.index(exchanges[0]):].splitlines()[1]
    assert "Project [line_id" in below and "value" not in below and "received_at" not in below
