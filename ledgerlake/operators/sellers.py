"""How sellers contribute and serve, from sales lines and their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.timestamps import whole_days
from ledgerlake.session import materialize


def running_total(rows: DataFrame, by: str, amount: str) -> DataFrame:
    """``rows``, unique in ``by``, with ``before`` and ``total``: the sums of ``amount``
    and ``count`` over all rows of higher ``by``, and those of the row itself added.

    Rows are dealt out by ranges of ``by``. Each range sums up its own rows and adds the
    totals of the ranges ahead, so no task sees all rows.
    """
    # Ranges are drawn from a sample; stored, they stay as they are.
    ranged = materialize(rows.repartitionByRange(F.desc(by)).withColumn("range", F.spark_partition_id()))
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum(amount).alias("a"), F.sum("count").alias("n"))
    # One row per range.
    totals = totals.select("range", F.sum("a").over(ahead).alias("a"), F.sum("n").over(ahead).alias("n"))
    within = Window.partitionBy("range").orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(totals, "range").select(
        *rows.columns,
        (F.coalesce("n", F.lit(0)) + F.sum("count").over(within) - F.col("count")).alias("count_before"),
        (F.coalesce("a", F.lit(0)) + F.sum(amount).over(within)).alias("total"),
    )


def seller_concentration(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each seller's share of items and revenue, revenue rank and cumulative share.

    Equal revenues share a rank, and their cumulative share includes them all. NULL is
    one seller. Revenue shares are NULL if there is no revenue.
    """
    lines = items.select("order_id", "seller_id", "price").join(orders.select("order_id"), "order_id")
    sellers = materialize(
        lines.groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("items"), F.sum(F.coalesce("price", F.lit(0))).cast("decimal(38,2)").alias("revenue")
        )
    )
    all_items, all_revenue = sellers.agg(F.sum("items"), F.sum("revenue")).first()
    levels = sellers.groupBy("revenue").agg(F.count(F.lit(1)).alias("count"), F.sum("revenue").cast("decimal(38,2)").alias("amount"))
    ranked = running_total(levels, "revenue", "amount").select("revenue", "count_before", "total")
    share = lambda part: F.col(part).cast("double") / F.lit(float(all_revenue)) if all_revenue else F.lit(None).cast("double")
    return sellers.join(ranked, "revenue").select(
        "seller_id",
        "items",
        "revenue",
        (F.col("items") / F.lit(all_items)).alias("item_share"),
        share("revenue").alias("revenue_share"),
        (F.col("count_before") + 1).alias("revenue_rank"),
        share("total").alias("cumulative_revenue_share"),
    )


def seller_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each seller's late dispatches, late deliveries, delivery days and freight.

    A dispatch is late if the carrier got the order after the item's shipping limit.
    Delivery figures cover lines of delivered orders; unknown times are never late.
    """
    lines = items.select("order_id", "seller_id", "shipping_limit_at", "freight_value").join(
        orders.select("order_id", "order_status", "purchase_at", "delivered_carrier_at", "delivered_customer_at", "estimated_delivery_at"),
        "order_id",
    )
    delivered = F.col("order_status") == "delivered"
    late = F.coalesce(F.col("delivered_customer_at") > F.col("estimated_delivery_at"), F.lit(False))
    days = whole_days(F.col("delivered_customer_at"), "purchase_at")
    return lines.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("delivered_carrier_at") > F.col("shipping_limit_at")).alias("late_dispatch_items"),
        F.count_if(delivered).alias("delivered_items"),
        F.avg(F.when(delivered, late.cast("double"))).alias("delayed_share"),
        F.avg(F.when(delivered, days)).alias("mean_days_to_deliver"),
        F.try_divide(F.sum("freight_value").cast("double"), F.count("freight_value")).alias("mean_freight"),
    )
