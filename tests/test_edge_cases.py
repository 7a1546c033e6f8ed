"""Hand-made rows with answers worked out by hand (all ids and values are invented)."""

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import marts
from ledgerlake.operators import staging as stg

T0 = dt.datetime(2023, 3, 10, 12, 0, 0)
L1 = dt.datetime(2023, 4, 1, 2, 0, 0)
L2 = dt.datetime(2023, 5, 1, 2, 0, 0)

ORDERS = (
    "order_id string, customer_id string, order_status string, purchase_at timestamp_ntz, "
    "approved_at timestamp_ntz, delivered_carrier_at timestamp_ntz, delivered_customer_at timestamp_ntz, "
    "estimated_delivery_at timestamp_ntz, _metadata_ingested_at timestamp_ntz, _metadata_source_file string"
)
ITEMS = (
    "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_at timestamp_ntz, "
    "price decimal(18,2), freight_value decimal(18,2), _metadata_ingested_at timestamp_ntz, _metadata_source_file string"
)
PAYMENTS = (
    "order_id string, payment_sequential int, payment_type string, payment_installments int, "
    "payment_value decimal(18,2), _metadata_ingested_at timestamp_ntz, _metadata_source_file string"
)
CUSTOMERS = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, "
    "customer_state string, _metadata_ingested_at timestamp_ntz, _metadata_source_file string"
)


def order(oid, status="delivered", delivered=None, estimate=None, customer="c1", purchase=T0):
    return (oid, customer, status, purchase, None, None, delivered, estimate, L1, "orders.csv")


def item(oid, n, price="10.00", freight="1.00"):
    return (oid, n, "p", "s", None, Decimal(price), Decimal(freight), L1, "order_items.csv")


def payment(oid, n, value):
    return (oid, n, "boleto", 1, None if value is None else Decimal(value), L1, "order_payments.csv")


def test_sales_fact_repeats_items_per_payment(spark):
    orders = spark.createDataFrame([order("a"), order("b")], ORDERS)
    items = spark.createDataFrame([item("a", 1), item("a", 2), item("b", 1), item("b", 2)], ITEMS)
    payments = spark.createDataFrame([payment("a", 1, "5.00"), payment("a", 2, "5.00"), payment("a", 3, "1.00")], PAYMENTS)
    rows = marts.fct_sales(items, orders, payments).collect()
    assert sum(r.order_id == "a" for r in rows) == 6
    unpaid = [r for r in rows if r.order_id == "b"]
    assert len(unpaid) == 2 and all(r.payment_type is None for r in unpaid)
    assert all(r.gross_revenue_amount == Decimal("11.00") for r in rows)


def test_whole_days_cut_toward_zero(spark):
    est = dt.datetime(2023, 4, 1, 0, 0)
    orders = spark.createDataFrame(
        [
            order("late", delivered=est + dt.timedelta(hours=5), estimate=est),
            order("early", delivered=est - dt.timedelta(hours=36), estimate=est),
            order("exact", delivered=est, estimate=est),
            order("undated", delivered=None, estimate=est),
            order("other", status="Delivered", delivered=est, estimate=est),
        ],
        ORDERS,
    )
    got = {r.order_id: r for r in marts.fct_delivery_performance(orders).collect()}
    assert set(got) == {"late", "early", "exact", "undated"}
    assert (got["late"].delay_days, got["late"].is_delayed) == (0, True)
    assert (got["early"].delay_days, got["early"].is_delayed) == (-1, False)
    assert (got["exact"].delay_days, got["exact"].is_delayed) == (0, False)
    u = got["undated"]
    assert (u.days_to_deliver, u.delay_days, u.is_delayed, u.is_data_error) == (None, None, False, True)


def test_whole_days_ignore_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        orders = spark.createDataFrame(
            [order("x", purchase=dt.datetime(2017, 10, 15, 0, 30), delivered=dt.datetime(2017, 10, 16, 0, 45), estimate=T0)],
            ORDERS,
        )
        [row] = marts.fct_delivery_performance(orders).collect()
        assert row.days_to_deliver == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _ltv_for(spark, values):
    customers = spark.createDataFrame(
        [(f"c{i}", f"u{i}", None, None, None, L1, "customers.csv") for i in range(len(values))], CUSTOMERS
    )
    orders = spark.createDataFrame([order(f"o{i}", customer=f"c{i}") for i in range(len(values))], ORDERS)
    payments = spark.createDataFrame(
        [payment(f"o{i}", 1, v) for i, v in enumerate(values) if v is not None], PAYMENTS
    )
    return {r.customer_unique_id: r for r in marts.dim_customer_ltv(customers, orders, payments).collect()}


def test_segment_bounds(spark):
    got = _ltv_for(spark, ["100.00", "100.01", "500.00", "500.01", None])
    assert [got[f"u{i}"].customer_segment for i in range(5)] == [
        "Low Value", "Medium Value", "Medium Value", "High Value", "Low Value"
    ]
    assert got["u4"].lifetime_value is None and got["u4"].total_orders == 1


def test_three_average_tickets(spark):
    customers = spark.createDataFrame([("c1", "u1", None, None, None, L1, "c.csv")], CUSTOMERS)
    orders = spark.createDataFrame([order("o1"), order("o2")], ORDERS)
    payments = spark.createDataFrame([payment("o1", 1, "10.00"), payment("o2", 1, "30.00")], PAYMENTS)
    ltv = marts.dim_customer_ltv(customers, orders, payments)
    [person] = ltv.collect()
    assert person.avg_order_value == 20.0
    [kpi] = marts.mart_kpis(ltv, marts.fct_delivery_performance(orders)).collect()
    assert kpi.average_ticket == Decimal("40.00")


def test_kpis_without_deliveries(spark):
    customers = spark.createDataFrame([("c1", "u1", None, None, None, L1, "c.csv")], CUSTOMERS)
    orders = spark.createDataFrame([order("o1", status="shipped")], ORDERS)
    payments = spark.createDataFrame([payment("o1", 1, "10.00")], PAYMENTS)
    ltv = marts.dim_customer_ltv(customers, orders, payments)
    rows = marts.mart_kpis(ltv, marts.fct_delivery_performance(orders)).collect()
    assert len(rows) == 1 and rows[0].delay_rate_percentage is None and rows[0].total_delivered_orders == 0


def test_watermark_is_strict_and_null_loads_all(spark):
    raw = spark.createDataFrame([(1, L1), (2, L2)], "id int, _metadata_ingested_at timestamp_ntz")
    assert stg.high_watermark(raw, None).count() == 2
    assert [r.id for r in stg.high_watermark(raw, L1).collect()] == [2]


def test_duplicate_key_in_one_load_kept_then_latest_per_key(spark):
    raw = spark.createDataFrame(
        [
            ("k1", "c1", "shipped", None, None, None, None, None, L1, "orders.csv", "h1"),
            ("k1", "c1", "delivered", None, None, None, None, None, L2, "orders.csv", "h2"),
            ("k1", "c1", "delivered", None, None, None, None, None, L2, "orders.csv", "h2"),
            ("k1", "c9", "delivered", None, None, None, None, None, L2, "orders.csv", "h2"),
            (None, "c1", "created", None, None, None, None, None, L1, "orders.csv", "h1"),
            (None, "c1", "created", None, None, None, None, None, L1, "orders.csv", "h1"),
            (None, "c2", "created", None, None, None, None, None, L2, "orders.csv", "h2"),
        ],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string, _metadata_ingested_at timestamp_ntz, _metadata_source_file string, "
        "_metadata_file_hash string",
    )
    staged = stg.stage(raw, stg.STAGING_SPECS["orders"])
    rows = staged.collect()
    assert sorted((r.order_id or "", r.customer_id) for r in rows) == [("", "c1"), ("", "c2"), ("k1", "c1"), ("k1", "c9")]
    one = stg.latest_per_key(staged, ("order_id",)).collect()
    assert len(one) == 1 and one[0]._metadata_ingested_at == L2


def test_upsert_keeps_null_keys_and_replaces_matches(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 2), (None, 2)], "k string, v int")
    got = sorted((r.k or "", r.v) for r in stg.keyed_upsert(target, batch, ("k",)).collect())
    assert got == [("", 1), ("", 2), ("a", 2), ("b", 1)]


def test_new_column_widens_target(spark):
    target = spark.createDataFrame([("o1", 1.0)], "order_id string, payment_value double")
    batch = spark.createDataFrame([("o2", "2.5", "app"), ("o3", "x", None)], "order_id string, payment_value string, payment_channel string")
    got = sorted(stg.append_new_columns(target, batch).collect())
    assert got == [("o1", 1.0, None), ("o2", 2.5, "app"), ("o3", None, None)]


def test_registry_casts_and_flags(spark):
    raw = spark.createDataFrame(
        [("o1", "1.0", "p", "s", "2023-01-02 03:04:05", "9.5", None),
         ("o2", "2.5", "p", "s", "02/01/2023", "x", "1")],
        "order_id string, order_item_id string, product_id string, seller_id string, "
        "shipping_limit_date string, price string, freight_value string",
    )
    rows = {r.order_id: r for r in stg.conform_to_registry(raw, stg.REGISTRY["order_items"]).collect()}
    assert rows["o1"].conforms and rows["o1"].order_item_id == 1 and rows["o1"].price == 9.5
    assert rows["o1"].freight_value is None
    assert not rows["o2"].conforms and rows["o2"].shipping_limit_date is None and rows["o2"].price is None


def test_exact_rounded_ratio_halves_away_from_zero(spark):
    from ledgerlake.functions.money import exact_rounded_ratio

    cases = [("12.35", 2, "6.18"), ("-0.05", 2, "-0.03"), ("1", 3, "0.33"), ("2", 3, "0.67"),
             ("0.01", 2, "0.01"), ("5", 0, None), ("123456789012.34", 7, "17636684144.62")]
    df = spark.createDataFrame([(Decimal(n), d) for n, d, _ in cases], "n decimal(38,2), d bigint")
    got = [r.r for r in df.select(exact_rounded_ratio("n", "d", 2).alias("r")).collect()]
    assert got == [None if e is None else Decimal(e) for _, _, e in cases]


def test_dashboard_labels(spark):
    from ledgerlake.operators import consumption

    customers = spark.createDataFrame([("c1", "u1", None, None, None, L1, "c.csv")], CUSTOMERS)
    orders = spark.createDataFrame([order("o1")], ORDERS)
    payments = spark.createDataFrame([payment("o1", 1, "10.00")], PAYMENTS)
    ltv = marts.dim_customer_ltv(customers, orders, payments)
    segments = consumption.with_labels(consumption.view_customer_segments(ltv), consumption.CUSTOMER_SEGMENTS_LABELS)
    assert segments.columns == ["ID nico Cliente", "Total de Pedidos", "Valor Total Gasto (LTV)", "Ticket Mdio", "Segmento de Valor"]
    kpis = marts.kpi_dashboard_labels(marts.mart_kpis(ltv, marts.fct_delivery_performance(orders)))
    assert kpis.columns[0] == "Receita Total" and kpis.columns[4] == "Taxa de Atraso (%)"


def test_marks_do_not_depend_on_the_session_zone(spark):
    raw = spark.createDataFrame(
        [(1, dt.datetime(2023, 6, 1, 2, 10)), (2, dt.datetime(2023, 6, 1, 2, 11))], "id int, _metadata_ingested_at timestamp_ntz"
    )
    mark = dt.datetime(2023, 6, 1, 2, 10)
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert [r.id for r in stg.high_watermark(raw, mark).collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_money_is_rounded_once(spark):
    from ledgerlake.functions.money import to_cents

    rows = spark.createDataFrame([(1.0049999999,), (1.005,), (-1.005,), (48.37,), (1e40,)], "v double")
    got = [r[0] for r in rows.select(to_cents("v")).collect()]
    assert [None if v is None else str(v) for v in got] == ["1.00", "1.01", "-1.01", "48.37", None]
