"""Reporting queries behind the sales and delivery dashboards."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.money import exact_rounded_ratio

TOP_CATEGORIES = 10


def sales_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each staged item joined with each staged order row of its order id, any
    status and without payments, so no line is repeated per payment."""
    return items.select("order_id", "product_id", "price", "freight_value").join(
        orders.select("order_id", "customer_id", "order_status", "purchase_at"), "order_id", "inner"
    ).withColumn("line_value", F.col("price") + F.col("freight_value"))


def _ticket(gmv: str, orders: str):
    return exact_rounded_ratio(gmv, orders, 2)


def sales_kpis(lines: DataFrame) -> DataFrame:
    """GMV, distinct orders and average ticket (GMV / orders, NULL without orders)."""
    return lines.agg(
        F.sum("line_value").cast("decimal(38,2)").alias("gmv"),
        F.count_distinct("order_id").alias("orders"),
    ).select("gmv", "orders", _ticket("gmv", "orders").alias("avg_ticket"))


def monthly_gmv_ticket(lines: DataFrame) -> DataFrame:
    """GMV, distinct orders and average ticket per purchase month."""
    return (
        lines.groupBy(F.trunc(F.to_date("purchase_at"), "month").alias("month"))
        .agg(F.sum("line_value").cast("decimal(38,2)").alias("gmv"), F.count_distinct("order_id").alias("orders"))
        .select("month", "gmv", "orders", _ticket("gmv", "orders").alias("avg_ticket"))
    )


def order_status_share(orders: DataFrame) -> DataFrame:
    """Distinct orders per status and their share of all distinct orders.
    The overall distinct count is one scalar, computed first."""
    total = orders.agg(F.count_distinct("order_id")).first()[0]
    per_status = orders.groupBy("order_status").agg(F.count_distinct("order_id").alias("orders"))
    return per_status.select(
        "order_status",
        "orders",
        F.try_divide(F.col("orders").cast("double"), F.lit(float(total)) if total else F.lit(None).cast("double")).alias(
            "share"
        ),
    )


def top_categories(lines: DataFrame, products: DataFrame, category_names: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` categories with the most item revenue (sum of price).

    Lines are first totalled per product (partial aggregation, so a product
    sold everywhere costs one row per task), then joined to products and
    totalled per category; the top ``k`` is taken as a bounded sort, and only
    those ``k`` rows are joined to the English names.
    """
    per_product = lines.groupBy("product_id").agg(F.sum("price").alias("_revenue"), F.count(F.lit(1)).alias("_items"))
    per_category = (
        per_product.join(products.select("product_id", "product_category_name"), "product_id", "inner")
        .groupBy(F.col("product_category_name").alias("category"))
        .agg(F.sum("_revenue").cast("decimal(38,2)").alias("revenue"), F.sum("_items").cast("long").alias("items"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()]
    top = per_category.orderBy(*order).limit(k)
    english = category_names.select(
        F.col("product_category_name").alias("category"), "product_category_name_english"
    )
    return (
        top.join(english, "category", "left")
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "category",
            F.col("product_category_name_english").alias("category_english"),
            "revenue",
            "items",
        )
    )


def sales_by_state(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons, orders and GMV per customer state; every joined pair counts.

    Lines are totalled per (order, customer) before the join, so the join
    carries one row per order instead of one per item.
    """
    per_order = lines.groupBy("order_id", "customer_id").agg(F.sum("line_value").alias("_gmv"))
    return (
        per_order.join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "inner")
        .groupBy("customer_state")
        .agg(
            F.count_distinct("customer_unique_id").alias("persons"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("_gmv").cast("decimal(38,2)").alias("gmv"),
        )
    )


def lead_time_by_state(delivery_view: DataFrame) -> DataFrame:
    """Deliveries, mean delivery days and delayed share per customer state."""
    return delivery_view.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("days_to_deliver").alias("mean_days"),
        (F.count_if("is_delayed") / F.count(F.lit(1))).alias("delayed_share"),
    )


def approx_persons_by_state_month(customers: DataFrame, orders: DataFrame, lg_entries: int = 12) -> DataFrame:
    """Distinct buying persons per (state, purchase month), estimated.

    One theta sketch per group, merged from partial sketches, so no person ids are
    shuffled. A sketch is exact up to 2^``lg_entries`` persons; beyond that its
    relative error is about 1.6 % for the default size.
    """
    persons = F.theta_sketch_estimate(F.theta_sketch_agg("customer_unique_id", lg_entries))
    return (
        customers.select("customer_id", "customer_unique_id", "customer_state")
        .join(orders.select("customer_id", "purchase_at"), "customer_id")
        .groupBy("customer_state", F.trunc(F.to_date("purchase_at"), "month").alias("month"))
        .agg(persons.cast("long").alias("persons_estimate"))
    )


def delivery_days_quantiles(delivery: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate p50 / p90 / p99 of delivery days per month.

    ``percentile_approx`` keeps a bounded summary per group and returns actual
    values whose rank is within n / ``accuracy`` of the exact rank.
    """
    q = F.percentile_approx("days_to_deliver", [0.5, 0.9, 0.99], accuracy)
    return (
        delivery.filter(F.col("days_to_deliver").isNotNull())
        .groupBy(F.trunc(F.to_date("purchase_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
        .select(
            "month",
            "deliveries",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """How many persons of each first-purchase month buy again, by months since.

    Canceled orders and those without a status don't count, nor do purchases without a
    person or a time. Several purchases in a month count once.
    """
    bought = orders.filter((F.col("order_status") != "canceled") & F.col("purchase_at").isNotNull())
    months = (
        customers.filter(F.col("customer_unique_id").isNotNull())
        .select("customer_id", F.col("customer_unique_id").alias("person"))
        .join(bought.select("customer_id", F.trunc(F.to_date("purchase_at"), "month").alias("month")), "customer_id")
        .select("person", "month")
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("person"))
    since = (F.months_between("month", "cohort_month")).cast("int")
    persons = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("persons"))
    )
    # All persons of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("persons"))).over(Window.partitionBy("cohort_month"))
    return persons.withColumn("cohort_size", size).withColumn("retention", F.col("persons") / F.col("cohort_size"))


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order's items cost against what was paid, with the kind of difference.

    The three tables are stacked and summed per order, so an order that is missing from
    any of them still shows. Unknown amounts count as 0.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    side = lambda df, table, cost, paid: df.select("order_id", F.lit(table).alias("table"), cost.alias("cost"), paid.alias("paid"))
    cost = F.coalesce("price", zero) + F.coalesce("freight_value", zero)
    rows = (
        side(orders, "order", zero, zero)
        .union(side(items, "item", cost, zero))
        .union(side(payments, "payment", zero, F.coalesce("payment_value", zero)))
    )
    missing = lambda table: F.count_if(F.col("table") == table) == 0
    totals = rows.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("cost").cast("decimal(38,2)").alias("items_total"),
        F.sum("paid").cast("decimal(38,2)").alias("paid_total"),
        F.when(missing("order"), "no_order").when(missing("item"), "no_items").when(missing("payment"), "no_payment").alias("lacks"),
    )
    difference = (F.col("paid_total") - F.col("items_total")).cast("decimal(38,2)")
    kind = F.when(difference == 0, "balanced").when(difference > 0, "overpaid").otherwise("underpaid")
    return totals.select("order_id", "items_total", "paid_total", difference.alias("difference"), F.coalesce("lacks", kind).alias("status"))


CUBE_DIMENSIONS = ["month", "order_status", "customer_state", "category"]


def sales_cube(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """GMV, orders and average ticket for every combination of the cube's dimensions, with subtotals.

    Lines are totalled per order first. Each order then counts once per cell, so the
    distinct orders of all 16 groupings need no second shuffle of the lines.
    """
    state = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    category = products.select("product_id", F.col("product_category_name").alias("category"))
    per_order = (
        lines.join(category, "product_id", "left")
        .groupBy("order_id", "customer_id", F.trunc(F.to_date("purchase_at"), "month").alias("month"), "order_status", "category")
        .agg(F.sum("line_value").alias("gmv"))
        .join(state, "customer_id", "left")
    )
    subsets = [[d for k, d in enumerate(CUBE_DIMENSIONS) if n >> k & 1] for n in range(1 << len(CUBE_DIMENSIONS))]
    cells = F.array(
        *[
            F.struct(
                F.lit("+".join(subset)).alias("grouped_by"),
                *[(F.col(d) if d in subset else F.lit(None).cast(per_order.schema[d].dataType)).alias(d) for d in CUBE_DIMENSIONS],
            )
            for subset in subsets
        ]
    )
    cell = ["grouped_by", *CUBE_DIMENSIONS]
    return (
        per_order.select("order_id", "gmv", F.explode(cells).alias("cell"))
        .select("order_id", "gmv", "cell.*")
        .groupBy("order_id", *cell)
        .agg(F.sum("gmv").alias("gmv"))
        .groupBy(*cell)
        .agg(F.sum("gmv").cast("decimal(38,2)").alias("gmv"), F.count(F.lit(1)).alias("orders"))
        .select(*cell, "gmv", "orders", _ticket("gmv", "orders").alias("avg_ticket"))
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with lift: how much more often than by chance.

    The join makes one row per pair and order, as many as there are joint purchases to count.
    """
    baskets = lines.select("order_id", "product_id").dropna().distinct()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    side = lambda rows, name: rows.withColumnsRenamed({"product_id": f"product_{name}", "orders": f"orders_{name}"})
    pairs = (
        side(baskets, "a").join(side(baskets, "b"), "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    lift = F.col("orders_together").cast("double") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(side(sold, "a"), "product_a").join(side(sold, "b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


@F.pandas_udf(StringType())
def _without_accents(texts: pd.Series) -> pd.Series:
    parts = texts.str.normalize("NFD")
    return parts.map(lambda text: "".join(c for c in text if unicodedata.category(c) != "Mn"), na_action="ignore")


def city_directory(customers: DataFrame) -> DataFrame:
    """One agreed city name and state for every spelling in use.

    Spellings that differ in case, white space or accents are one place, which gets the spelling
    that most customers have. Only distinct spellings are compared, never single customers.
    """
    clean = lambda column: F.regexp_replace(F.regexp_replace(column, r"\p{IsWhite_Space}+", " "), "^ | $", "")
    spellings = customers.groupBy("customer_state", "customer_city").agg(F.count(F.lit(1)).alias("customers")).select(
        "*", F.nullif(F.upper(clean("customer_state")), F.lit("")).alias("state"), clean("customer_city").alias("spelling")
    ).where("spelling <> ''").withColumn("place", _without_accents(F.lower("spelling")))
    by_name = spellings.groupBy("state", "place", "spelling").agg(F.sum("customers").alias("n"))
    # The smallest of (-n, spelling) has the most customers, then the first name.
    agreed = by_name.groupBy(F.col("state").alias("_state"), F.col("place").alias("_place")).agg(
        F.min(F.struct((-F.col("n")).alias("n"), "spelling"))["spelling"].alias("city")
    )
    return spellings.join(agreed, F.col("state").eqNullSafe(F.col("_state")) & (F.col("place") == F.col("_place"))).select(
        "customer_state", "customer_city", "state", "city", "customers"
    )
