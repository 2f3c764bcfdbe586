"""Small raw tables built by tests; every row is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clickcart.schemas import ALL_SCHEMAS

T0 = dt.datetime(2022, 1, 1, 10, 0, 0)


def at(minutes: float = 0, days: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, days=days)


def money(v) -> Decimal:
    return Decimal(str(v)).quantize(Decimal("0.01"))


def raw_tables(spark, **rows) -> dict:
    """Raw DataFrames by table name; tables not given are empty."""
    from pyspark.sql import types as T

    out = {}
    for name, schema in ALL_SCHEMAS.items():
        nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
        out[name] = spark.createDataFrame(rows.get(name, []), nullable)
    return out


def session(sid, minutes=0, user=1, repeat=0, source="ads", campaign="c", device="desktop"):
    return (sid, at(minutes), user, repeat, source, campaign, "x", device, None)


def pageview(pid, sid, url, minutes=0):
    return (pid, at(minutes), sid, url)


def order(oid, sid, price, minutes=0, user=1, product=1, items=1, cogs=0):
    return (oid, at(minutes), sid, user, product, items, money(price), money(cogs))


def item(iid, oid, product, price, primary=1, minutes=0, cogs=0):
    return (iid, at(minutes), oid, product, primary, money(price), money(cogs))


def refund(rid, iid, oid, amount, days=7):
    return (rid, at(days=days), iid, oid, money(amount))


FUNNEL_STEPS = [
    (1, "home_or_lander", "/"), (2, "product_page", "/products"), (2, "product_page", "/the-"),
    (3, "cart", "/cart"), (4, "shipping", "/shipping"), (5, "billing", "/billing"),
    (6, "thank_you", "/thank-you"),
]
