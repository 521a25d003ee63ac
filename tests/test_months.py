"""Months of day-customer baskets."""

import os

from basketry.plans import common


def test_months_are_found_for_baskets_not_for_lines(spark, data_root):
    baskets = common.monthly_baskets(spark, os.path.join(data_root, "sf0.001"))
    plan = baskets._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "from_csv" not in plan
    assert {r["month"][:3] for r in baskets.select("month").distinct().collect()} == {"202"}
