"""The late-delivery model: its error, and that later events play no part."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerlake.operators.delivery_risk import late_probability
from ledgerlake.plans.reporting import RISK_SINCE
from ledgerlake.plans.warehouse import staged


def tables(spark, folder):
    return [staged(spark, folder, t) for t in ("orders", "customers", "order_items", "order_payments")]


def test_error_and_rows(spark, medium):
    orders, *others = tables(spark, medium)
    scored = late_probability(orders, *others, RISK_SINCE).cache()
    later = orders.filter(F.col("purchase_at") >= F.lit(str(RISK_SINCE)).cast("timestamp_ntz"))
    assert scored.count() == later.count()
    assert scored.filter("late_probability is null or late_probability not between 0 and 1").count() == 0
    late = lambda df: df.filter("order_status = 'delivered' and delivered_customer_at is not null and estimated_delivery_at is not null").withColumn(
        "late", (F.col("delivered_customer_at") > F.col("estimated_delivery_at")).cast("double")
    )
    share = late(orders.filter("delivered_customer_at < timestamp_ntz '2023-07-01'")).agg(F.avg("late")).first()[0]
    error, constant = (
        late(later).join(scored, "order_id").agg(F.avg((F.col("late_probability") - F.col("late")) ** 2), F.avg((F.lit(share) - F.col("late")) ** 2)).first()
    )
    assert error <= 0.85 * constant, (error, constant)


def test_later_events_change_nothing(spark, small):
    orders, *others = tables(spark, small)
    since = F.lit(str(RISK_SINCE)).cast("timestamp_ntz")
    known = F.col("purchase_at") < since
    changed = orders.withColumns(
        {
            "order_status": F.when(known, F.col("order_status")).otherwise("delivered"),
            "approved_at": F.when(known, F.col("approved_at")),
            "delivered_carrier_at": F.when(known, F.col("delivered_carrier_at")),
            "delivered_customer_at": F.when(known, F.col("delivered_customer_at")).otherwise(F.col("purchase_at")),
        }
    )
    chances = lambda df: {(r.order_id, round(r.late_probability, 9)) for r in late_probability(df, *others, RISK_SINCE).collect()}
    assert chances(orders) == chances(changed)


def test_without_past_orders(spark, small):
    orders, *others = tables(spark, small)
    rows = late_probability(orders.filter("purchase_at >= timestamp_ntz '2023-07-01'"), *others, RISK_SINCE)
    assert [r[0] for r in rows.select("late_probability").distinct().collect()] == [0.5]


def test_scores_after_an_observed_query(spark, small):
    rows = Observation()
    spark.range(3).observe(rows, F.count("*").alias("n")).collect()
    assert rows.get["n"] == 3
    scored = late_probability(*tables(spark, small), RISK_SINCE).collect()
    assert scored and all(0 <= r.late_probability <= 1 for r in scored)
