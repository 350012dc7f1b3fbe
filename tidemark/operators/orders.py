"""Order-level views that combine creation, status and payment events.

Everything per order is one ``groupBy(order_id)`` with conditional
aggregates rather than a chain of joins: partial aggregation folds a hot
order's many events on the map side, and the only joins left are one row per
order against one row per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import sequence
from tidemark.functions.schemas import ORDER_CREATED, ORDER_UPDATED, PAYMENT_AUTHORIZED
from tidemark.operators.aggregates import money_total, of_type
from tidemark.operators.status import seconds_between


def is_type(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def latest_created(events: DataFrame, fields=("customer_id", "region", "total_amount", "event_time")) -> DataFrame:
    """Per order id, the fields of its creation event with the highest (event_time, offset)."""
    created = of_type(events, ORDER_CREATED).where(F.col("order_id").isNotNull())
    pick = F.max_by(F.struct(*fields), sequence()).alias("_c")
    return created.groupBy("order_id").agg(pick).select("order_id", *[F.col(f"_c.{f}").alias(f) for f in fields])


def earliest_created(events: DataFrame, fields=("region", "event_time")) -> DataFrame:
    """Per order id, the fields of its creation event with the lowest (event_time, offset)."""
    created = of_type(events, ORDER_CREATED).where(F.col("order_id").isNotNull())
    pick = F.min_by(F.struct(*fields), sequence()).alias("_c")
    return created.groupBy("order_id").agg(pick).select("order_id", *[F.col(f"_c.{f}").alias(f) for f in fields])


def order_facts(events: DataFrame) -> DataFrame:
    """One wide row per order id seen in any cleaned event; its current status is its update latest in sequence."""
    update = F.struct("event_time", "offset", "partition", "topic", "new_status")
    ordered = F.col("event_time").isNotNull() & F.col("offset").isNotNull()
    created_pick = F.max_by(
        F.struct("customer_id", "region", "total_amount", "event_time"),
        F.when(is_type(ORDER_CREATED), sequence()),
    )
    per_order = events.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        created_pick.alias("_c"),
        F.count_if(is_type(ORDER_CREATED)).alias("_created"),
        F.count_if(is_type(ORDER_UPDATED)).alias("updates"),
        F.count_if(is_type(PAYMENT_AUTHORIZED)).alias("payments"),
        F.sum(F.when(is_type(PAYMENT_AUTHORIZED), F.col("payment_amount"))).alias("paid_amount"),
        F.max("event_time").alias("last_event_time"),
        F.max(F.when(is_type(ORDER_UPDATED) & ordered, update)).alias("_u"),
    )
    created = F.col("_created") > 0
    return per_order.select(
        "order_id",
        F.when(created, F.col("_c.customer_id")).alias("customer_id"),
        F.when(created, F.col("_c.region")).alias("region"),
        F.when(created, F.col("_c.total_amount")).alias("total_amount"),
        F.when(created, F.col("_c.event_time")).alias("created_at"),
        F.col("_u.new_status").alias("current_status"),
        F.col("_u.event_time").alias("status_time"),
        "updates",
        "payments",
        "paid_amount",
        "last_event_time",
    )


def classify_payment(order_total: Column, payments: Column, paid: Column, has_order: Column | None = None) -> Column:
    """paid / unpaid / underpaid / overpaid / unknown (and orphan_payment)."""
    bad = order_total.isNull() | paid.isNull() | F.isnan(order_total) | F.isnan(paid)
    out = F.when(payments == 0, F.lit("unpaid")).when(bad, F.lit("unknown")).when(
        F.abs(paid - order_total) <= F.lit(0.005), F.lit("paid")
    ).when(paid > order_total, F.lit("overpaid")).otherwise(F.lit("underpaid"))
    if has_order is not None:
        out = F.when(~has_order, F.lit("orphan_payment")).otherwise(out)
    return out


def order_payment_reconciliation(events: DataFrame) -> DataFrame:
    """Each order's total against its authorized payments, with an outcome."""
    rows = events.where(
        F.col("order_id").isNotNull() & (is_type(ORDER_CREATED) | is_type(PAYMENT_AUTHORIZED))
    )
    per_order = rows.groupBy("order_id").agg(
        F.max_by(F.col("total_amount"), F.when(is_type(ORDER_CREATED), sequence())).alias("_total"),
        F.count_if(is_type(ORDER_CREATED)).alias("_created"),
        F.count_if(is_type(PAYMENT_AUTHORIZED)).alias("payments"),
        F.sum(F.when(is_type(PAYMENT_AUTHORIZED), F.col("payment_amount"))).alias("paid_amount"),
    )
    has_order = F.col("_created") > 0
    total = F.when(has_order, F.col("_total"))
    return per_order.select(
        "order_id",
        total.alias("order_total"),
        "payments",
        "paid_amount",
        classify_payment(total, F.col("payments"), F.col("paid_amount"), has_order).alias("outcome"),
    )


def duplicate_payments(events: DataFrame) -> DataFrame:
    """Orders with two or more payment authorizations."""
    pays = of_type(events, PAYMENT_AUTHORIZED).where(F.col("order_id").isNotNull())
    per_order = pays.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("payment_id").alias("distinct_payment_ids"),
        F.sum("payment_amount").alias("total_paid"),
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
    )
    return per_order.where(F.col("payments") >= 2)


def orphan_events(events: DataFrame) -> DataFrame:
    """Orders with updates or payments but no creation event."""
    per_order = events.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count_if(is_type(ORDER_CREATED)).alias("_created"),
        F.count_if(is_type(ORDER_UPDATED)).alias("updates"),
        F.count_if(is_type(PAYMENT_AUTHORIZED)).alias("payments"),
        F.count_if(~is_type(ORDER_CREATED) & ~is_type(ORDER_UPDATED) & ~is_type(PAYMENT_AUTHORIZED)).alias("other_events"),
        F.min("event_time").alias("first_event_time"),
        F.count(F.lit(1)).alias("_all"),
    )
    return per_order.where((F.col("_created") == 0) & (F.col("_all") > 0)).select(
        "order_id", "updates", "payments", "other_events", "first_event_time"
    )


def orders_never_updated(events: DataFrame) -> DataFrame:
    """Created orders without any status update."""
    per_order = events.where(
        F.col("order_id").isNotNull() & (is_type(ORDER_CREATED) | is_type(ORDER_UPDATED))
    ).groupBy("order_id").agg(
        F.count_if(is_type(ORDER_UPDATED)).alias("_updates"),
        F.count_if(is_type(ORDER_CREATED)).alias("_created"),
        F.min(F.when(is_type(ORDER_CREATED), F.col("event_time"))).alias("created_at"),
        F.min_by(F.col("region"), F.when(is_type(ORDER_CREATED), sequence())).alias("region"),
    )
    return per_order.where((F.col("_created") > 0) & (F.col("_updates") == 0)).select("order_id", "created_at", "region")


def order_cycle_time(events: DataFrame, history: DataFrame, delivered: str = "delivered") -> DataFrame:
    """Hours from an order's first creation event to its first delivered version."""
    created = earliest_created(events, ("event_time",)).select("order_id", F.col("event_time").alias("created_at"))
    first_delivery = (
        history.where(F.col("new_status") == F.lit(delivered))
        .groupBy("order_id")
        .agg(F.min("__START_AT").alias("_s"))
        .select("order_id", F.col("_s.event_time").alias("delivered_at"))
    )
    joined = created.join(first_delivery, "order_id", "inner")
    return joined.select(
        "order_id", "created_at", "delivered_at", (seconds_between("delivered_at", "created_at") / 3600.0).alias("cycle_hours")
    )


def payment_latency(events: DataFrame) -> DataFrame:
    """Seconds from an order's creation to its first payment authorization."""
    rows = events.where(F.col("order_id").isNotNull() & (is_type(ORDER_CREATED) | is_type(PAYMENT_AUTHORIZED)))
    per_order = rows.groupBy("order_id").agg(
        F.min(F.when(is_type(ORDER_CREATED), F.col("event_time"))).alias("created_at"),
        F.min(F.when(is_type(PAYMENT_AUTHORIZED), F.col("event_time"))).alias("first_payment_at"),
        F.count_if(is_type(ORDER_CREATED)).alias("_created"),
        F.count_if(is_type(PAYMENT_AUTHORIZED)).alias("payments"),
    )
    paid = per_order.where((F.col("_created") > 0) & (F.col("payments") > 0))
    return paid.select(
        "order_id",
        "created_at",
        "first_payment_at",
        "payments",
        seconds_between("first_payment_at", "created_at").alias("latency_seconds"),
    )


def customer_order_summary(events: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, first and last order, regions, shopper record."""
    created = of_type(events, ORDER_CREATED).where(F.col("customer_id").isNotNull())
    per_customer = created.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        money_total("total_amount").alias("revenue"),
        F.min("event_time").alias("first_order_at"),
        F.max("event_time").alias("last_order_at"),
        F.count_distinct("region").alias("regions"),
    )
    people = shoppers.select("customer_id", "display_name", "home_region")
    return per_customer.join(people, "customer_id", "left")


def week_start(col: str) -> Column:
    """Monday of the UTC week of a timestamp."""
    from tidemark.operators.aggregates import utc_date

    return F.date_trunc("week", utc_date(col)).cast("date")


def cohort_revenue(events: DataFrame) -> DataFrame:
    """Weekly cohorts by first order, with activity in each later week."""
    created = of_type(events, ORDER_CREATED).where(F.col("customer_id").isNotNull())
    cohorts = created.groupBy("customer_id").agg(F.min("event_time").alias("_first")).select(
        "customer_id", week_start("_first").alias("cohort_week")
    )
    weekly = created.select("customer_id", "order_id", "total_amount", week_start("event_time").alias("order_week"))
    joined = weekly.join(cohorts, "customer_id", "inner")
    return joined.groupBy("cohort_week", "order_week").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        money_total("total_amount").alias("revenue"),
    )


def created_order_anomalies(events: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Creation events with missing or bad totals, no items, or missing region/customer."""
    created = of_type(events, ORDER_CREATED)
    price_sum = F.aggregate(
        F.coalesce(F.col("items"), F.array().cast("array<struct<product_id:string,name:string,price:double>>")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + F.coalesce(x["price"], F.lit(0.0)),
    )
    total = F.col("total_amount")
    usable_total = total.isNotNull() & ~F.isnan(total)
    flags = created.select(
        "topic",
        "partition",
        "offset",
        "order_id",
        total.isNull().alias("null_total"),
        (total.isNotNull() & (F.isnan(total) | (total < 0))).alias("bad_total"),
        (F.col("items").isNull() | (F.size("items") == 0)).alias("no_items"),
        F.when(usable_total, price_sum > total + F.lit(tolerance)).otherwise(F.lit(False)).alias("items_over_total"),
        F.col("region").isNull().alias("null_region"),
        F.col("customer_id").isNull().alias("null_customer"),
    )
    any_flag = (
        F.col("null_total") | F.col("bad_total") | F.col("no_items") | F.col("items_over_total")
        | F.col("null_region") | F.col("null_customer")
    )
    return flags.where(any_flag)


def current_status_by_region(current_status: DataFrame, events: DataFrame) -> DataFrame:
    """Orders per (region of latest creation event, current status, has creation)."""
    regions = latest_created(events, ("region",)).withColumn("_has", F.lit(True))
    joined = current_status.select("order_id", "new_status").join(regions, "order_id", "left")
    return joined.groupBy("region", "new_status", F.coalesce("_has", F.lit(False)).alias("has_created")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def payment_regions(events: DataFrame) -> DataFrame:
    """Region of each order's latest creation event, for joining payments."""
    return latest_created(events, ("region",))
