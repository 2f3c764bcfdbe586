"""Marts as named tables, and their column profile."""

import pytest

from clickcart.plans import catalog
from clickcart.plans.models import MART_MODELS, ShopModels
from tests.compare import duck_connection
from tests.tables import item, order, raw_tables, refund, session

SCHEMA = "marts_of_tests"


def shop(spark, price=20):
    return ShopModels(raw_tables(
        spark, website_sessions=[session(1), session(2, source=None, campaign=None)], products=[(1, session(1)[1], "Bear")],
        shop_orders=[order(10, 1, price, cogs=5), order(11, 2, 8, cogs=3), order(12, 99, 4, cogs=1)],
        order_items=[item(100, 10, 1, price), item(101, 11, 1, 8)],
        # The second refund names another order than its item's.
        order_item_refunds=[refund(1, 100, 10, 6), refund(2, 100, 11, 1), refund(3, 55, 10, 9)]))


def test_marts_answer_sql_and_are_replaced_one_at_a_time(spark, tmp_path):
    root, statement = str(tmp_path), catalog.channel_net_margin_statement(f"{SCHEMA}.")
    catalog.publish_marts(shop(spark), root, SCHEMA)
    assert {t.name for t in spark.catalog.listTables(SCHEMA)} >= set(MART_MODELS)

    def margins():
        return {(r.utm_source, r.orders): tuple(map(float, r[3:])) for r in spark.sql(statement).collect()}

    assert margins() == {("ads", 1): (20, 15, 7, 8), (None, 2): (12, 8, 0, 8)}
    catalog.publish_mart(shop(spark, price=30).fct_orders, root, "fct_orders", SCHEMA)
    assert margins()["ads", 1] == (30, 25, 7, 18)
    assert float(spark.table(f"{SCHEMA}.fct_order_items").agg({"price_usd": "max"}).first()[0]) == 20
    # Other columns than before, and a session whose catalog has lost the table.
    catalog.publish_mart(shop(spark).fct_orders.select("order_id"), root, "fct_orders", SCHEMA)
    assert spark.table(f"{SCHEMA}.fct_orders").columns == ["order_id"]
    spark.sql(f"DROP TABLE {SCHEMA}.fct_orders")
    assert catalog.attach_mart(spark, root, "fct_orders", SCHEMA).count() == 3
    with pytest.raises(FileNotFoundError):
        catalog.attach_mart(spark, root, "never_published", SCHEMA)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_column_profile_is_near_exact_counts(spark, data_root, dataset):
    from clickcart.operators.marts import with_marts
    from clickcart.plans import jobs

    folder = f"{data_root}/{dataset}"
    rows = jobs.mart_column_profile(spark, folder).collect()
    assert len(rows) == 45
    con = duck_connection(folder)
    for mart in MART_MODELS:
        own = [row for row in rows if row.mart == mart]
        counts = ", ".join(f"count(*) - count({r.column_name}), count(DISTINCT {r.column_name})" for r in own)
        exact = con.execute(with_marts(f"SELECT count(*), {counts} FROM {mart}")).fetchone()
        for i, row in enumerate(own):
            nulls, distinct = exact[1 + 2 * i], exact[2 + 2 * i]
            assert (row.row_count, row.null_count) == (exact[0], nulls)
            assert abs(row.approx_distinct - distinct) <= max(1, distinct / 10) and (row.approx_distinct == 0) == (distinct == 0)


def test_column_profile_of_empty_marts(spark):
    empty = {"dim_products": ShopModels(raw_tables(spark)).dim_products}
    assert [tuple(row) for row in catalog.mart_column_profile(empty).collect()] == [
        ("dim_products", name, kind, 0, 0, 0) for name, kind in empty["dim_products"].dtypes]
