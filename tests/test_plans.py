"""Plan shape of the flagship: pruned scans, no Python in the hot path, bounded broadcasts."""

from clickmill.plans import steps
from clickmill.plans.incremental import final_table_changes
from clickmill.plans.tables import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_final_rows_plan_stays_in_the_jvm(spark, sf001):
    final = Inputs(spark, sf001).final(with_load_time=True)
    plan = _plan(final)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Scan ExistingRDD" not in plan
    # landing columns are never read
    assert "source_file" not in plan


def test_building_the_plan_runs_no_job(spark, sf001):
    inputs = Inputs(spark, sf001)
    _ = inputs.raw_clicks, inputs.raw_items  # reading checks emptiness once
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    inputs.clicks.kept
    inputs.clicks.duplicates
    inputs.items.kept
    after = len(tracker.getJobIdsForGroup(None))
    assert before == after


def test_winners_use_partial_aggregation_not_a_window(spark, sf001):
    kept = Inputs(spark, sf001).clicks.kept
    plan = _plan(kept)
    assert "Window" not in plan
    assert "partial_max" in plan


def test_winners_are_sorted_after_the_shuffle_by_key_only(spark, sf001):
    plan = _plan(Inputs(spark, sf001).clicks.kept)
    assert plan.count("Exchange") == 1
    before = plan.split("Exchange")[1]
    assert "Sort" not in before and "Aggregate" not in before


def test_no_task_runs_several_of_the_joins_by_type(spark, sf0001):
    assert "Join" not in _plan(steps.join_by_type(spark, sf0001))


def test_key_filters_reach_the_scan(spark, sf001):
    kept = Inputs(spark, sf001).clicks.kept
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(session_id), IsNotNull(item_id)]" in plan


def test_hot_items_use_a_bounded_broadcast(spark, sf001):
    from clickmill.operators.enrich import hot_keys, left_join_skew_safe

    inputs = Inputs(spark, sf001)
    clicks, items = inputs.clicks.kept, inputs.items.kept
    hot = hot_keys(clicks, "item_id", 0.01)
    assert 0 < len(hot) <= 100
    joined = left_join_skew_safe(clicks, items, "item_id", hot)
    plan = _plan(joined)
    assert "BroadcastHashJoin" in plan and "Union" in plan


def test_superseded_clicks_take_one_shuffle(spark, sf001):
    assert _plan(Inputs(spark, sf001).clicks.duplicates).count("Exchange ") == 1


def test_change_feed_joins_the_catalogue_to_changed_clicks_only(spark, sf001):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large catalogue
    try:
        plan = _plan(final_table_changes(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    # Clicks of both loads, their changes, and the catalogue.
    assert plan.count("Exchange ") == 4
