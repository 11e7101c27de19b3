"""Approximations and models, checked against exact answers and held-out rows."""

import math

from pyspark.sql import functions as F

from clickmill.plans import dashboards
from clickmill.plans.tables import Inputs


def test_approx_daily_visitors_within_bounds(spark, sf001):
    est = {r.event_d: (r.visitors_est, r.events) for r in dashboards.approx_daily_visitors(spark, sf001).collect()}
    final = Inputs(spark, sf001).final()
    exact = {r.event_d: (r.v, r.e) for r in final.groupBy("event_d").agg(
        F.countDistinct("visitor_id").alias("v"), F.count(F.lit(1)).alias("e")).collect()}
    assert est.keys() == exact.keys()
    for day, (v, e) in exact.items():
        got, events = est[day]
        assert events == e
        assert abs(got - v) <= (2 if v < 100 else 0.03 * v)


def test_approx_price_quantiles_rank_error(spark, sf001):
    items = Inputs(spark, sf001).items.kept.filter("item_price >= 0")
    prices = {}
    for r in items.select("department_name", "item_price").collect():
        prices.setdefault(r.department_name, []).append(r.item_price)
    for r in dashboards.approx_price_quantiles(spark, sf001).collect():
        values = prices[r.department_name]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * len(values)


def test_heavy_items_bounds(spark, sf001):
    final = Inputs(spark, sf001).final()
    counts = {r.item_id: r.n for r in final.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    got = {r.item_id: r.views_est for r in dashboards.approx_heavy_items(spark, sf001).collect()}
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.001 * n
    assert "A00000000" in got


def test_stratified_sample_is_repeatable_and_balanced(spark, sf001):
    a = dashboards.stratified_final_sample(spark, sf001, seed=11)
    b = dashboards.stratified_final_sample(spark, sf001, seed=11)
    assert sorted(a.collect()) == sorted(b.repartition(5).collect())
    final = Inputs(spark, sf001).final()
    sizes = {r.department_name: r.n for r in final.groupBy("department_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = {r.department_name: r.k for r in a.groupBy("department_name").agg(F.count(F.lit(1)).alias("k")).collect()}
    for dept, n in sizes.items():
        k = drawn.get(dept, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
