"""Dashboard reports: executive, product, customer geography, rankings,
trends, payment mix, reconciliation and a revenue forecast.

Reports over the warehouse table first reduce its fan-out to one row per
order version (two grouped aggregations), so sums count each order once.
Reports over current state aggregate children per order before joining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions.text import normalized
from ..operators.changes import current_images, earliness, event_key, latest_events, latest_per_key
from ..operators.joins import hot_keys, salted_join
from ..operators.ranking import dense_ranks
from ..sources.lake import read_changes, read_table
from ..specs import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, SHIPPINGS
from .gold import hot_customer_ids, hot_order_ids


def _current(spark: SparkSession, root: str, s, deletes: str) -> DataFrame:
    return current_images(read_changes(spark, root, s), s, deletes=deletes)


def order_versions(wide: DataFrame) -> DataFrame:
    """One row per order: its newest loaded version's amount and date.

    Per (order, version) maxima first, then the newest version per order;
    both steps combine map-side, so a heavily fanned-out order is cheap.
    """
    per_version = wide.groupBy("order_id", "updated_at").agg(
        F.max("order_total_amount").alias("order_total_amount"), F.max("order_date").alias("order_date")
    )
    return latest_per_key(per_version, "order_id", [F.col("updated_at").desc_nulls_last()])


def report_executive(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and average order value per order month."""
    o = order_versions(read_table(spark, root, "wide_orders"))
    g = o.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total_amount").alias("revenue"),
        F.count("order_total_amount").alias("priced"),
    )
    avg = F.when(F.col("priced") > 0, F.col("revenue").cast("double") / F.col("priced"))
    return g.select("month", "orders", "revenue", avg.alias("avg_order_value"))


def report_product(spark: SparkSession, root: str) -> DataFrame:
    """Lines, revenue and in-category revenue rank per category and item name."""
    orders = _current(spark, root, ORDERS, "ignore").select("order_id")
    items = _current(spark, root, ITEMS, "ignore")
    live = salted_join(items, orders, "order_id", "left_semi", hot_order_ids(spark, root))
    g = live.groupBy("category", "item_name").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    return dense_ranks(g.checkpoint(), "category", "revenue")


def report_customer_geo(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders and revenue by country, state and city with subtotals."""
    o = _current(spark, root, ORDERS, "ignore").select("order_id", "customer_id", "total_amount")
    c = _current(spark, root, CUSTOMERS, "ignore").select(
        "customer_id", "country", "state", "city", F.col("customer_id").alias("matched_customer")
    )
    j = salted_join(o, c, "customer_id", "left", hot_customer_ids(spark, root))
    g = j.rollup("country", "state", "city").agg(
        F.grouping_id().alias("gid"),
        F.countDistinct("matched_customer").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("revenue"),
    )
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return g.select(level.cast("int").alias("level"), "country", "state", "city", "customers", "orders", "revenue")


def customer_revenue_ranking(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The ``top`` customers by revenue of their current orders."""
    o = _current(spark, root, ORDERS, "apply").filter(F.col("customer_id").isNotNull())
    per = o.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    c = _current(spark, root, CUSTOMERS, "apply").select("customer_id", "customer_name")
    best = per.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()).limit(top)
    ranked = best.join(c, "customer_id", "left")
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "customer_id", "customer_name", "orders", "revenue")


def category_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per normalised category and order month, against the month before."""
    o = _current(spark, root, ORDERS, "apply").select("order_id", F.trunc("order_date", "month").alias("month")).filter(F.col("month").isNotNull())
    i = _current(spark, root, ITEMS, "apply").select("order_id", normalized("category").alias("category"), "price")
    j = salted_join(i, o, "order_id", "inner", hot_order_ids(spark, root))
    g = j.groupBy("category", "month").agg(F.sum("price").alias("revenue"))
    prev = g.select(F.col("category").alias("p_category"), F.add_months("month", 1).alias("p_month"), F.col("revenue").alias("prev_revenue"))
    t = g.join(prev, g.category.eqNullSafe(prev.p_category) & (g.month == prev.p_month), "left")
    return t.select("category", "month", "revenue", "prev_revenue", (F.col("revenue") - F.col("prev_revenue")).alias("change"))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of current payments and amounts by normalised method."""
    p = _current(spark, root, PAYMENTS, "apply").select(normalized("payment_method").alias("method"), "payment_amount")
    g = p.groupBy("method").agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_amount").alias("amount"))
    total = F.sum("payments").over(Window.partitionBy())
    return g.select("method", "payments", "amount", (F.col("payments") / total).cast("double").alias("share"))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each current order's total against its payments and its line prices."""
    o = _current(spark, root, ORDERS, "apply").select("order_id", "total_amount")
    paid = _current(spark, root, PAYMENTS, "apply").groupBy("order_id").agg(F.sum("payment_amount").alias("paid"), F.count(F.lit(1)).alias("payments"))
    lines = _current(spark, root, ITEMS, "apply").groupBy("order_id").agg(F.sum("price").alias("lines"))
    zero = F.lit(0).cast("decimal(22,2)")
    j = o.join(paid, "order_id", "left").join(lines, "order_id", "left").select(
        "order_id",
        "total_amount",
        F.coalesce("paid", zero).alias("paid"),
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
    )
    status = (
        F.when(F.col("total_amount").isNull(), "mismatch")
        .when((F.col("total_amount") == F.col("paid")) & (F.col("total_amount") == F.col("lines")), "ok")
        .when(F.col("payments") == 0, "unpaid")
        .otherwise("mismatch")
    )
    return j.withColumn("status", status)


def order_totals_without_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per load date: summed fan-out rows against each order version once."""
    wide = read_table(spark, root, "wide_orders")
    per_version = wide.groupBy("order_id", "updated_at").agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_total_amount").alias("fanned"), F.max("order_total_amount").alias("once")
    )
    g = per_version.groupBy(F.to_date("updated_at").alias("load_date")).agg(
        F.sum("n").alias("rows"), F.sum("fanned").cast("decimal(22,2)").alias("fanned_sum"), F.sum("once").cast("decimal(22,2)").alias("once_sum")
    )
    over = F.when(F.col("once_sum") != 0, F.col("fanned_sum").cast("double") / F.col("once_sum").cast("double"))
    return g.select("load_date", "rows", "fanned_sum", "once_sum", over.alias("overcount"))


def daily_revenue_forecast(spark: SparkSession, root: str, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Next ``horizon`` days of order revenue after the last order date.

    A seasonal average: each future day gets the mean revenue of the same
    weekday over the last ``weeks`` weeks of history (days without orders
    count as zero), with the number of weeks it rests on.
    """
    o = _current(spark, root, ORDERS, "apply").filter(F.col("order_date").isNotNull())
    daily = o.groupBy("order_date").agg(F.sum("total_amount").alias("revenue"))
    last = daily.agg(F.max("order_date").alias("last")).collect()[0]["last"]
    if last is None:
        return spark.createDataFrame([], "day date, weekday int, forecast decimal(22,2), basis_weeks int")
    targets = [(last + dt.timedelta(days=d),) for d in range(1, horizon + 1)]
    future = spark.createDataFrame(targets, "day date")
    window_start = last - dt.timedelta(days=7 * weeks - 1)
    hist_days = spark.createDataFrame([(window_start + dt.timedelta(days=d),) for d in range(7 * weeks)], "hist_day date")
    hist = hist_days.join(daily, hist_days.hist_day == daily.order_date, "left").select(
        "hist_day", F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue")
    )
    j = future.join(hist, F.dayofweek("day") == F.dayofweek("hist_day"))
    g = j.groupBy("day").agg(F.avg("revenue").alias("avg"), F.count(F.lit(1)).alias("basis_weeks"))
    return g.select("day", F.dayofweek("day").alias("weekday"), F.col("avg").cast("decimal(22,2)").alias("forecast"), F.col("basis_weeks").cast("int"))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-order month order again in later months, and what they spend."""
    orders = current_images(read_changes(spark, root, ORDERS), ORDERS).filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    # One row per customer and month first, so a customer with very many orders is a handful of rows.
    monthly = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    out = monthly.select("*", cohort).groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )
    # Every customer of a cohort orders in its first month, so that month has the most customers.
    return out.withColumn("retention", F.col("customers") / F.max("customers").over(Window.partitionBy("cohort_month")))


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(22,2)")


def revenue_restatement(spark: SparkSession, root: str, first_report: str = "2025-02-04 01:00:00") -> DataFrame:
    """Each day's revenue as first reported and as known now, with what came in, left or changed since.

    A day is first reported at 01:00 UTC of the next day, but not before ``first_report``,
    from the changes delivered by then.
    """
    changes = read_changes(spark, root, ORDERS)
    version = F.struct("event_ts_ms", "source_lsn", earliness().alias("earliness"), "op", F.col("after_order_date").alias("day"), F.col("after_total_amount").alias("amount"))
    events = changes.select(event_key(ORDERS).alias("order_id"), "kafka_ts", version.alias("v")).filter(F.col("order_id").isNotNull())
    # An order can only be in the reports of days that one of its images names.
    days = events.filter(F.col("v.day").isNotNull()).select("order_id", F.col("v.day").alias("order_date")).distinct()
    reported_at = F.greatest(F.date_add("order_date", 1).cast("timestamp") + F.expr("INTERVAL 1 HOUR"), F.lit(first_report).cast("timestamp"))
    seen = salted_join(events, days, "order_id", "inner", hot_keys(events.select("order_id"), "order_id"))
    states = seen.groupBy("order_id", "order_date").agg(
        F.max(F.when(F.col("kafka_ts") < reported_at, F.col("v"))).alias("then"), F.max("v").alias("now")
    )
    holds = lambda state: F.coalesce((F.col(f"{state}.op") != "d") & (F.col(f"{state}.day") == F.col("order_date")), F.lit(False))
    amount = lambda state: F.coalesce(f"{state}.amount", F.lit(0))
    both = states.select("order_date", holds("then").alias("was"), holds("now").alias("is"), amount("then").alias("old"), amount("now").alias("new"))
    total = lambda condition, value: _money(F.sum(F.when(F.expr(condition), F.expr(value))))
    return both.filter("was OR is").groupBy("order_date").agg(
        total("was", "old").alias("reported"),
        total("is AND NOT was", "new").alias("added"),
        total("was AND NOT is", "-old").alias("removed"),
        total("was AND is", "new - old").alias("changed"),
        total("is", "new").alias("revenue_now"),
    )


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per current customer: what they ordered and paid, and what they choose most often.

    Lines, payments and shipments are counted per order and value before they are joined,
    so an order with very many of them is a handful of rows.
    """
    history = read_changes(spark, root, CUSTOMERS).unionByName(read_table(spark, root, "customer_changes_v2"), allowMissingColumns=True)
    customers = latest_events(history, CUSTOMERS).filter((F.col("op") != "d") & F.col("customer_id").isNotNull()).select("customer_id")
    orders = _current(spark, root, ORDERS, "apply").filter(F.col("customer_id").isNotNull())
    bought = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"), F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")
    )

    def counted(s, value: str, amount: Column) -> DataFrame:
        rows = _current(spark, root, s, "apply").select("order_id", F.lit(s.name).alias("kind"), normalized(value).alias("value"), amount.alias("amount"))
        return rows.groupBy("order_id", "kind", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))

    nothing = F.lit(None).cast("decimal(12,2)")
    parts = counted(ITEMS, "category", nothing).unionByName(counted(PAYMENTS, "payment_method", F.col("payment_amount"))).unionByName(
        counted(SHIPPINGS, "shipping_method", nothing)
    )
    per_value = parts.join(orders.select("order_id", "customer_id"), "order_id").groupBy("customer_id", "kind", "value").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount")
    )
    of = lambda s, column: F.when(F.col("kind") == s.name, column)
    # The least of (-count, value) is the most frequent value, on ties the first by code points.
    top = lambda s: F.min(of(s, F.when(F.col("value").isNotNull(), F.struct(-F.col("n"), "value"))))["value"]
    chosen = per_value.groupBy("customer_id").agg(
        F.sum(of(ITEMS, F.col("n"))).alias("items"),
        F.sum("amount").alias("paid"),
        top(ITEMS).alias("top_category"),
        top(PAYMENTS).alias("top_payment_method"),
        top(SHIPPINGS).alias("top_shipping_method"),
    )
    return customers.join(bought, "customer_id", "left").join(chosen, "customer_id", "left").select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        _money(F.col("revenue")).alias("revenue"),
        _money(F.col("paid")).alias("paid"),
        "first_order",
        "last_order",
        "top_category",
        "top_payment_method",
        "top_shipping_method",
    )
