"""Merged facts equal those built at once, however often the state is compacted."""

from clickcart.plans.models import ShopModels
from clickcart.streaming import incremental
from tests.tables import T0, order, pageview, raw_tables, session

PRODUCTS = [(1, T0, "Bear")]
# Sessions whose pageviews and orders come earlier or later, an order that
# moves to another session, and a session that is delivered again.
BATCHES = [
    dict(website_sessions=[session(1)], website_pageviews=[pageview(1, 1, "/home"), pageview(2, 3, "/early", 9)]),
    dict(website_pageviews=[pageview(3, 1, "/cart", 5)], shop_orders=[order(1, 1, 10), order(2, 3, 20)]),
    dict(website_sessions=[session(2), session(3)], website_pageviews=[pageview(4, 3, "/earlier", 2)]),
    dict(shop_orders=[order(3, 2, 30), order(4, 2, 40)]),
    dict(website_sessions=[session(1, source="later")], shop_orders=[order(1, 2, 15)]),
    dict(website_pageviews=[pageview(5, 1, "/thank-you", 7)], website_sessions=[session(4)]),
]
FINAL = {name: [row for batch in BATCHES for row in batch.get(name, [])]
         for name in ("website_sessions", "website_pageviews", "shop_orders")}
FINAL["website_sessions"] = list({row[0]: row for row in FINAL["website_sessions"]}.values())
FINAL["shop_orders"] = list({row[0]: row for row in FINAL["shop_orders"]}.values())


def rows(frame, columns):
    return sorted(map(repr, frame.select(*columns).collect()))


def test_compacted_merges_end_with_the_facts_built_at_once(spark, tmp_path):
    whole = ShopModels(raw_tables(spark, products=PRODUCTS, **FINAL))
    for name in ("fct_sessions", "fct_orders"):
        root = str(tmp_path / name)
        state, read = incremental.VersionedState(spark, root), []
        for number, batch in enumerate(BATCHES):
            raw = raw_tables(spark, products=PRODUCTS, **batch)
            sessions, orders = raw["website_sessions"], raw["shop_orders"]

            def merge():
                if name == "fct_sessions":
                    return incremental.apply_session_batch(
                        spark, root, number, sessions, raw["website_pageviews"], orders, compact_after=2)
                return incremental.apply_order_batch(spark, root, number, orders, sessions, raw["products"], compact_after=2)

            assert merge() and not merge()
            read.append(len(state.committed()))
        assert read == [1, 2, 1, 2, 1, 2]
        want = whole.model(name)
        assert rows(state.table(name), want.columns) == rows(want, want.columns)
