"""Gold aggregates over cleaned events, and the trend views built beside them.

Each is one ``groupBy().agg()``: Spark computes a partial aggregate on every
input partition and shuffles only one row per group and partition, so a hot
group costs no more than a cold one.  Money is rounded once, after summing.
Group keys are compared as exact text; a null key is its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.schemas import ORDER_CREATED, PAYMENT_AUTHORIZED


def money_total(col: str, places: int = 2) -> Column:
    """Sum rounded once, half away from zero; null if all null, NaN if any NaN."""
    return F.round(F.sum(col), places)


def of_type(events: DataFrame, event_type: str, column: str = "event_type") -> DataFrame:
    """Events of one type, by exact, case-sensitive match."""
    return events.where(F.col(column) == F.lit(event_type))


def orders_by_region(events: DataFrame) -> DataFrame:
    """Created orders and revenue per region."""
    return (
        of_type(events, ORDER_CREATED)
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("order_count"), money_total("total_amount").alias("total_revenue"))
    )


def orders_by_channel(events: DataFrame) -> DataFrame:
    """Created orders and revenue per sales channel and currency; amounts are not converted."""
    created = events.where(F.col("event_type") == F.lit(ORDER_CREATED))
    return created.groupBy("channel", "currency").agg(
        F.count(F.lit(1)).alias("order_count"), money_total("total_amount").alias("revenue")
    )


def payments_by_method(events: DataFrame) -> DataFrame:
    """Authorized payments and their total per payment method."""
    return (
        of_type(events, PAYMENT_AUTHORIZED)
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("payment_count"), money_total("payment_amount").alias("total_amount"))
    )


def event_counts_by_type(events: DataFrame) -> DataFrame:
    """Cleaned events per event type, unknown types included."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def event_totals(events: DataFrame) -> DataFrame:
    """Unrounded counts and sums of events per type and group, from which the three aggregates above follow.

    The group is the region of a created order and the method of a payment;
    other types have one group each.  ``merged_totals`` adds up the totals of
    separate sets of events.
    """
    created, paid = F.col("event_type") == F.lit(ORDER_CREATED), F.col("event_type") == F.lit(PAYMENT_AUTHORIZED)
    group = F.when(created, F.col("region")).when(paid, F.col("payment_method")).alias("group_value")
    amount = F.when(created, F.col("total_amount")).when(paid, F.col("payment_amount"))
    return events.groupBy("event_type", group).agg(F.count(F.lit(1)).alias("events"), F.sum(amount).alias("total"))


def merged_totals(one: DataFrame, other: DataFrame) -> DataFrame:
    """The totals of two separate sets of events together."""
    both = one.unionByName(other).groupBy("event_type", "group_value")
    return both.agg(F.sum("events").alias("events"), F.sum("total").alias("total"))


def group_totals(totals: DataFrame, event_type: str, group: str, count: str, total: str) -> DataFrame:
    """One type's totals as an aggregate with columns ``group``, ``count`` and ``total``, rounded once."""
    return of_type(totals, event_type).select(
        F.col("group_value").alias(group), F.col("events").alias(count), F.round("total", 2).alias(total)
    )


def utc_date(col: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(col), F.current_timezone()))


def utc_hour(col: str) -> Column:
    """Timestamp truncated to its UTC hour (hours are the same in every whole-hour zone)."""
    return F.date_trunc("hour", F.col(col))


def daily_revenue_by_region(events: DataFrame) -> DataFrame:
    """Created orders and revenue per UTC day and region."""
    return (
        of_type(events, ORDER_CREATED)
        .groupBy(utc_date("event_time").alias("order_date"), "region")
        .agg(F.count(F.lit(1)).alias("order_count"), money_total("total_amount").alias("revenue"))
    )


def revenue_rollup(events: DataFrame) -> DataFrame:
    """Daily region revenue with region subtotals and a grand total.

    One ``rollup`` evaluates all three grouping levels in a single shuffle;
    ``grouping()`` tells a subtotal from a real null value.
    """
    created = of_type(events, ORDER_CREATED).select("region", utc_date("event_time").alias("order_date"), "total_amount")
    out = created.rollup("region", "order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_total("total_amount").alias("revenue"),
        F.grouping("region").alias("_g_region"),
        F.grouping("order_date").alias("_g_date"),
    )
    return out.select(
        "region",
        "order_date",
        ((F.col("_g_date") == 1) & (F.col("_g_region") == 0)).alias("is_region_total"),
        (F.col("_g_region") == 1).alias("is_grand_total"),
        "order_count",
        "revenue",
    )


def distinct_customers_by_region(events: DataFrame) -> DataFrame:
    """Exact distinct customers and created orders per region."""
    return (
        of_type(events, ORDER_CREATED)
        .groupBy("region")
        .agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders"))
    )


def approx_distinct_customers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per UTC day and region (HyperLogLog++).

    The sketch is a fixed-size partial aggregate, so memory does not grow
    with the number of customers.
    """
    return (
        of_type(events, ORDER_CREATED)
        .groupBy(utc_date("event_time").alias("order_date"), "region")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_order_value_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of order totals per region."""
    created = of_type(events, ORDER_CREATED).where(
        F.col("total_amount").isNotNull() & ~F.isnan("total_amount")
    )
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = created.groupBy("region").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select(
        "region",
        "orders",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def hourly_event_volume(events: DataFrame) -> DataFrame:
    """Events and distinct orders per topic, event type and UTC hour."""
    return events.groupBy("topic", "event_type", utc_hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("order_id").alias("orders")
    )


def product_item_revenue(events: DataFrame) -> DataFrame:
    """Item lines, orders and listed-price sum per product of created orders."""
    lines = of_type(events, ORDER_CREATED).select("order_id", F.explode("items").alias("item"))
    return lines.groupBy(F.col("item.product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_distinct("order_id").alias("orders"),
        money_total("item.price").alias("price_sum"),
        F.min("item.price").alias("min_price"),
        F.max("item.price").alias("max_price"),
    )


def top_products(events: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products in the most distinct created orders, with catalog names.

    Counting runs as a distributed aggregate; only the ranking of the
    per-product counts, whose size is the number of products, is ordered, and
    ``limit`` keeps a top-k in each partition before the final merge.
    """
    lines = of_type(events, ORDER_CREATED).select("order_id", F.explode("items.product_id").alias("product_id"))
    counts = (
        lines.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    top = counts.orderBy(F.col("orders").desc(), F.col("product_id").asc()).limit(n)
    names = catalog.select("product_id", F.col("product_name"))
    ranked = top.join(names, "product_id", "left")
    from pyspark.sql import Window

    w = Window.orderBy(F.col("orders").desc(), F.col("product_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "product_name", "orders"
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance (``lift``).

    ``lines`` has each (order_id, product_id) once; it is read several times,
    so it should be a stored table.  The join pairs up products within an
    order, so its size follows the orders' lengths, not the number of orders
    that hold a product.
    """
    other = lines.select("order_id", F.col("product_id").alias("product_b"))
    pairs = lines.withColumnRenamed("product_id", "product_a").join(other, "order_id").where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = float(lines.select("order_id").distinct().count())
    for side in "ab":
        together = together.join(orders.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    lift = F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def payment_method_mix_by_region(events: DataFrame, order_regions: DataFrame) -> DataFrame:
    """Payments per method within each order region, with the region share.

    ``order_regions`` holds one row per order id (its latest creation
    event's region); the join is on order id and may use a shuffle.
    """
    payments = of_type(events, PAYMENT_AUTHORIZED).select("order_id", "payment_method", "payment_amount")
    joined = payments.join(order_regions, "order_id", "left")
    mix = joined.groupBy("region", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"), money_total("payment_amount").alias("amount")
    )
    from pyspark.sql import Window

    per_region = Window.partitionBy("region")
    return mix.select(
        "region",
        "payment_method",
        "payments",
        "amount",
        (F.col("payments") / F.sum("payments").over(per_region)).alias("share"),
    )
