"""Predict at purchase time whether an order will arrive after its estimated date."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.timestamps import ntz_literal
from ledgerlake.operators.marts import fct_delivery_performance
from ledgerlake.session import materialize, new_work_dir

_CATEGORIES = ["state", "payment", "weekday", "month", "lead_known"]
_AMOUNTS = ["lead", "lead_squared", "lead_root", "price", "freight", "items", "installments"]


def purchase_features(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """``orders`` with what is known of each at purchase. Unknown amounts are 0.

    The other tables are summed up per key first, so every order keeps its one row.
    """
    states = customers.groupBy("customer_id").agg(F.min(F.upper(F.trim("customer_state"))).alias("state"))
    baskets = items.groupBy("order_id").agg(
        F.sum("price").alias("_price"), F.sum("freight_value").alias("_freight"), F.count(F.lit(1)).alias("_items")
    )
    paid = payments.groupBy("order_id").agg(
        F.min(F.lower("payment_type")).alias("payment"), F.max("payment_installments").alias("_installments")
    )
    seconds = F.unix_timestamp(F.col("estimated_delivery_at").cast("timestamp")) - F.unix_timestamp(F.col("purchase_at").cast("timestamp"))
    # Promises beyond these bounds are errors; they count as the nearest bound.
    lead = F.greatest(F.least(F.coalesce(seconds / 86400.0, F.lit(0.0)), F.lit(120.0)), F.lit(0.0))
    amount = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    known = orders.join(states, "customer_id", "left").join(baskets, "order_id", "left").join(paid, "order_id", "left")
    return known.withColumns(
        {
            "state": F.coalesce("state", F.lit("?")),
            "payment": F.coalesce("payment", F.lit("?")),
            "weekday": F.dayofweek("purchase_at").cast("string"),
            "month": F.month("purchase_at").cast("string"),
            "lead_known": F.col("estimated_delivery_at").isNotNull().cast("string"),
            "lead": lead,
            "lead_squared": lead * lead,
            "lead_root": F.sqrt(lead),
            "price": F.log1p(F.greatest(amount("_price"), F.lit(0.0))),
            "freight": F.log1p(F.greatest(amount("_freight"), F.lit(0.0))),
            "items": amount("_items"),
            "installments": amount("_installments"),
        }
    )


def late_probability(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, since: dt.datetime
) -> DataFrame:
    """The chance of each order bought from ``since`` on to arrive late.

    A logistic regression learns from orders bought and delivered before ``since``, so
    nothing that happens to a scored order after its purchase plays a part. With too few
    past orders to tell late from timely ones, every order gets their share of late ones,
    or one half if there are none.
    """
    start = ntz_literal(since)
    bought = orders.select("order_id", "customer_id", "purchase_at", "estimated_delivery_at", "delivered_customer_at", "order_status")
    past = fct_delivery_performance(bought.filter((F.col("purchase_at") < start) & (F.col("delivered_customer_at") < start)))
    past = past.filter(F.col("estimated_delivery_at").isNotNull())
    past = past.select("order_id", "customer_id", "purchase_at", "estimated_delivery_at", F.col("is_delayed").cast("double").alias("late"))
    learn = materialize(purchase_features(past, customers, items, payments).select("late", *_CATEGORIES, *_AMOUNTS))
    scored = bought.filter(F.col("purchase_at") >= start).drop("delivered_customer_at", "order_status")
    share, kinds = learn.agg(F.avg("late"), F.count_distinct("late")).first()
    if kinds < 2:
        return scored.select("order_id", F.lit(0.5 if share is None else share).alias("late_probability"))
    model = Pipeline(
        stages=[
            FeatureHasher(inputCols=_CATEGORIES + _AMOUNTS, outputCol="hashed", numFeatures=512),
            StandardScaler(inputCol="hashed", outputCol="features", withMean=False),
            LogisticRegression(labelCol="late", regParam=0.001, maxIter=50),
        ]
    ).fit(learn)
    # A fitted model holds its training summary and with it the session, which cannot be
    # sent to tasks once it has observed a query. A stored model holds neither.
    path = new_work_dir(learn.sparkSession, "delivery-risk") + "/model"
    model.save(path)
    model = PipelineModel.load(path)
    known = purchase_features(scored, customers, items, payments)
    return model.transform(known).select("order_id", vector_to_array("probability")[1].alias("late_probability"))
