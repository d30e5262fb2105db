"""Physical plans have the shape the jobs are designed for."""

from changelake.operators.changes import current_images
from changelake.plans import gold, silver
from changelake.sources.lake import read_changes
from changelake.specs import ITEMS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(silver.latest_items(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2
    assert "Partial" in plan and "Final" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = current_images(read_changes(spark, sf001, ITEMS), ITEMS).select("item_id", "price")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "after_item_name" not in plan and "before_price" not in plan


def test_gold_has_no_cartesian_product_or_python(spark, sf001):
    plan = plan_of(gold.gold_project_all(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert bad not in plan


def test_order_joins_share_one_salted_partitioning(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        physical = plan_of(gold.gold_project_all(spark, sf001))
        joins = [line for line in physical.split("\n") if "SortMergeJoin" in line and "order_id" in line]
        assert len(joins) == 3 and all("__changelake_salt" in line for line in joins)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
