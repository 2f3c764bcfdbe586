"""Loading under constraints, on a few broken rows."""

import pytest

from clickcart.operators.quality import check_source_constraints
from clickcart.schemas import SOURCE_SCHEMAS
from clickcart.sources import constraints, storage
from tests.tables import item, order, pageview, raw_tables, refund, session

PRODUCT = (1, session(1)[1], "Bear")


@pytest.fixture(scope="module")
def broken(spark):
    return raw_tables(
        spark,
        website_sessions=[session(1), session(2), session(2, minutes=5), (None, *session(3)[1:])],
        website_pageviews=[pageview(1, 1, "/home"), pageview(1, 1, "/home"), pageview(2, None, "/cart"), pageview(3, 77, "/")],
        products=[PRODUCT],
        shop_orders=[order(10, 1, 5), order(11, 77, 5), order(12, 2, 5, product=9)],
        order_items=[item(100, 10, 1, 5), item(101, 11, 1, 5), item(102, 12, 1, 5), item(103, 10, 1, 5)],
        order_item_refunds=[refund(1, 100, 10, 5), refund(2, 101, 11, 5), refund(3, 103, 11, 5)])


def test_rejected_rows_take_their_dependents_along(spark, broken, tmp_path):
    report = constraints.constraint_enforced_load(spark, broken, str(tmp_path))
    assert {row[0]: tuple(row[1:]) for row in report.collect()} == {
        "website_sessions": (4, 2, 1, 0, 1),
        "website_pageviews": (4, 1, 1, 1, 1),
        "products": (1, 1, 0, 0, 0),
        "shop_orders": (3, 1, 0, 2, 0),
        "order_items": (4, 2, 0, 2, 0),
        "order_item_refunds": (3, 1, 0, 2, 0),
    }
    rejected = storage.read_published(spark, str(tmp_path), "rejected/order_items")
    assert {(r.order_item_id, r.reason) for r in rejected.collect()} == {(101, "foreign_key"), (102, "foreign_key")}


def test_accepted_rows_break_nothing_and_load_again(spark, broken, tmp_path):
    run = constraints.enforce_constraints(spark, broken, str(tmp_path / "first"))
    accepted = {table: spark.read.parquet(f"{run}/{table}") for table in SOURCE_SCHEMAS}
    assert check_source_constraints(accepted).where("violations > 0").count() == 0
    again = constraints.constraint_enforced_load(spark, accepted, str(tmp_path / "second"))
    assert all(row.rows_read == row.accepted for row in again.collect())
    for table, rows in accepted.items():
        assert rows.exceptAll(broken[table]).count() == 0
