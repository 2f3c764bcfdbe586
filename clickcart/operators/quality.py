"""Data checks: each returns the violating rows, and no rows means pass.

Generic checks (unique, not null, relationship) take the model and column
to check; business-rule checks take the marts they compare.  The report
turns every check into one row with its failure count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.operators.prefilter import likely_among
from clickcart.schemas import SOURCE_FOREIGN_KEYS, SOURCE_SCHEMAS, primary_key, required_columns

DEFAULT_TOLERANCE = Decimal("0.01")

# The models checked, with the column each relationship test covers and the
# parent model and key it must point to.
CHECKED_MODELS = [
    "stage_sessions", "stage_pageviews", "stage_products", "stage_orders",
    "stage_order_items", "stage_refunds", "dim_products", "fct_sessions",
    "fct_orders", "fct_order_items", "fct_refunds",
]
EXTRA_NOT_NULL = [
    ("stage_pageviews", "website_session_id"),
    ("stage_orders", "website_session_id"),
    ("stage_orders", "primary_product_id"),
    ("stage_order_items", "order_id"),
    ("stage_order_items", "product_id"),
    ("stage_refunds", "order_item_id"),
]
RELATIONSHIPS = [
    ("stage_pageviews", "website_session_id", "stage_sessions", "website_session_id"),
    ("stage_orders", "website_session_id", "stage_sessions", "website_session_id"),
    ("stage_orders", "primary_product_id", "stage_products", "product_id"),
    ("stage_order_items", "order_id", "stage_orders", "order_id"),
    ("stage_order_items", "product_id", "stage_products", "product_id"),
    ("stage_refunds", "order_item_id", "stage_order_items", "order_item_id"),
    ("fct_orders", "website_session_id", "fct_sessions", "website_session_id"),
    ("fct_order_items", "order_id", "fct_orders", "order_id"),
    ("fct_refunds", "order_item_id", "fct_order_items", "order_item_id"),
]
BUSINESS_CHECKS = [
    "check_one_primary_item", "check_primary_product_matches", "check_order_totals",
    "check_refund_within_price", "check_session_has_landing_page",
]
# The model whose build runs each business-rule check.
BUSINESS_CHECK_OWNERS = {
    "check_one_primary_item": "fct_order_items",
    "check_primary_product_matches": "fct_order_items",
    "check_order_totals": "fct_order_items",
    "check_refund_within_price": "fct_refunds",
    "check_session_has_landing_page": "fct_sessions",
}


# generic checks
def duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in two or more rows, with counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows with ``column`` NULL, identified by the model's first column."""
    return df.where(F.col(column).isNull()).select(F.col(df.columns[0]).alias("row_key"))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent_key``."""
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    return (
        child.where(F.col(column).isNotNull())
        .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
        .select(F.col(child.columns[0]).alias("row_key"), F.col(column).alias("missing_value"))
    )


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row, ``violations``: child rows whose non-NULL ``column`` matches no
    parent key.  Child keys are counted first, combined map-side, so a key
    shared by a large share of rows reaches the anti join as one row per task."""
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    per_value = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_value.join(keys, F.col("_value") == F.col("_parent_key"), "left_anti")
        .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("violations"))
    )


# business rules
def check_one_primary_item(fct_order_items: DataFrame) -> DataFrame:
    """Orders whose count of primary items is not one.  Only primary items are
    counted, so an order with none is not seen (intended)."""
    return (
        fct_order_items.where(F.col("is_primary_item"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("primary_item_count"))
        .where(F.col("primary_item_count") != 1)
    )


def check_primary_product_matches(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Orders whose primary product differs from a primary item's product."""
    primaries = fct_order_items.where(F.col("is_primary_item")).select(
        "order_id", F.col("product_id").alias("item_primary_product_id")
    )
    orders = fct_orders.select("order_id", F.col("primary_product_id").alias("order_primary_product_id"))
    return (
        orders.join(primaries, "order_id")
        .where(F.col("order_primary_product_id") != F.col("item_primary_product_id"))
        .select("order_id", "order_primary_product_id", "item_primary_product_id")
    )


def check_order_totals(fct_orders: DataFrame, fct_order_items: DataFrame,
                       tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Orders whose price differs from the sum of their items by more than
    ``tolerance`` (exact decimals; orders without items are not checked)."""
    totals = fct_order_items.groupBy("order_id").agg(F.sum("price_usd").alias("items_total"))
    orders = fct_orders.select("order_id", F.col("price_usd").alias("order_total"))
    diff = F.abs(F.col("order_total") - F.col("items_total"))
    return (
        orders.join(totals, "order_id")
        .select("order_id", "order_total", "items_total", diff.alias("diff"))
        .where(F.col("diff") > F.lit(Decimal(tolerance)))
    )


def check_refund_within_price(fct_refunds: DataFrame, fct_order_items: DataFrame,
                              tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Refund rows above the item's price by more than ``tolerance``; each
    refund is judged on its own."""
    items = fct_order_items.select("order_item_id", F.col("price_usd").alias("original_price_usd"))
    return (
        fct_refunds.join(items, "order_item_id")
        .where(F.col("refund_amount_usd") > F.col("original_price_usd") + F.lit(Decimal(tolerance)))
        .select("order_item_refund_id", "order_item_id", "refund_amount_usd", "original_price_usd")
    )


def check_session_has_landing_page(fct_sessions: DataFrame) -> DataFrame:
    """Session rows without a landing page, i.e. without pageviews."""
    return fct_sessions.where(F.col("landing_page").isNull()).select(
        "website_session_id", "session_started_at"
    )


# model-wide listings
def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _first_column(models, name: str) -> str:
    return models.model(name).columns[0]


def check_unique(models, only: set[str] | None = None) -> DataFrame:
    """Duplicate first-column values of every checked model.

    The keys of all models are united and grouped once by (model, key), so
    the whole check is one shuffle rather than one per model.  Nearly every
    key is a group of its own, so groups hold the model's place in the list
    and get its names only where a key repeats.
    """
    checked = [m for m in CHECKED_MODELS if only is None or m in only]
    keys = _union([
        models.model(m).select(
            F.lit(place).alias("place"), F.col(_first_column(models, m)).cast("long").alias("key_value"))
        for place, m in enumerate(checked)
    ])
    names = F.array(*(F.struct(F.lit(m).alias("model"), F.lit(_first_column(models, m)).alias("column_name"))
                      for m in checked))
    return (
        keys.where(F.col("key_value").isNotNull())
        .groupBy("place", "key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(names[F.col("place")].alias("named"), "key_value", "occurrences")
        .select("named.model", "named.column_name", "key_value", "occurrences")
    )


def not_null_checks(models=None) -> list[tuple[str, str | None]]:
    firsts = [(m, None) for m in CHECKED_MODELS]
    return firsts + EXTRA_NOT_NULL


def check_not_null(models, only: set[str] | None = None) -> DataFrame:
    """Rows with a NULL in a column that must always be filled (no shuffle)."""
    frames = []
    for name, column in not_null_checks():
        if only is not None and name not in only:
            continue
        df = models.model(name)
        column = column or df.columns[0]
        frames.append(null_rows(df, column).select(
            F.lit(name).alias("model"), F.lit(column).alias("column_name"),
            F.col("row_key").cast("long").alias("row_key")))
    return _union(frames)


def _values_without_parent(models, relationships) -> DataFrame:
    """Foreign key values that no parent has, with the number of their rows:
    model, column_name, missing_value and rows.

    Child keys of every relationship are counted per value first (combined
    map-side), so a value that very many rows hold reaches the anti join as
    one row.
    """
    values = _union([
        models.model(child).where(F.col(column).isNotNull()).select(
            F.lit(child).alias("model"), F.lit(column).alias("column_name"),
            F.col(column).cast("long").alias("missing_value"))
        for child, column, _, _ in relationships
    ]).groupBy("model", "column_name", "missing_value").agg(F.count(F.lit(1)).alias("rows"))
    parents = _union([
        models.model(parent).select(
            F.lit(child).alias("_child"), F.lit(column).alias("_column"),
            F.col(key).cast("long").alias("_key"))
        for child, column, parent, key in relationships
    ])
    matched = (
        (values["model"] == parents["_child"]) & (values["column_name"] == parents["_column"])
        & (values["missing_value"] == parents["_key"])
    )
    return values.join(parents, matched, "left_anti")


def check_relationship(models, only: set[str] | None = None) -> DataFrame:
    """Child rows whose foreign key matches no parent key.

    The values without a parent are found first, for all nine relationships
    together; then only rows that may hold one of them are shuffled.
    """
    relationships = [r for r in RELATIONSHIPS if only is None or r[0] in only]
    if not relationships:
        return None
    children = _union([
        models.model(child).where(F.col(column).isNotNull()).select(
            F.lit(child).alias("model"), F.lit(column).alias("column_name"),
            F.col(models.model(child).columns[0]).cast("long").alias("row_key"),
            F.col(column).cast("long").alias("missing_value"))
        for child, column, _, _ in relationships
    ])
    key = ["model", "column_name", "missing_value"]
    missing = _values_without_parent(models, relationships).select(*key)
    return likely_among(children, missing, dict(zip(key, key))).join(missing, key, "left_semi").select(
        "model", "column_name", "row_key", "missing_value")


def relationship_failures(models, only: set[str] | None = None) -> DataFrame | None:
    """(check_name, failures) for the relationship checks."""
    relationships = [r for r in RELATIONSHIPS if only is None or r[0] in only]
    if not relationships:
        return None
    name = F.concat(F.lit("relationships_"), F.col("model"), F.lit("_"), F.col("column_name"))
    return _values_without_parent(models, relationships).groupBy(name.alias("check_name")).agg(
        F.sum("rows").cast("long").alias("failures"))


_MODEL_KEYS = {
    "stage_sessions": "website_session_id", "stage_pageviews": "website_pageview_id",
    "stage_products": "product_id", "stage_orders": "order_id",
    "stage_order_items": "order_item_id", "stage_refunds": "order_item_refund_id",
    "dim_products": "product_id", "fct_sessions": "website_session_id",
    "fct_orders": "order_id", "fct_order_items": "order_item_id",
    "fct_refunds": "order_item_refund_id",
}


def business_check(models, name: str) -> DataFrame:
    if name == "check_one_primary_item":
        return check_one_primary_item(models.fct_order_items)
    if name == "check_primary_product_matches":
        return check_primary_product_matches(models.fct_orders, models.fct_order_items)
    if name == "check_order_totals":
        return check_order_totals(models.fct_orders, models.fct_order_items)
    if name == "check_refund_within_price":
        return check_refund_within_price(models.fct_refunds, models.fct_order_items)
    if name == "check_session_has_landing_page":
        return check_session_has_landing_page(models.fct_sessions)
    raise KeyError(name)


def quality_report(models, only_models: set[str] | None = None) -> DataFrame:
    """One row per check: check_name, failures (violating rows) and passed.

    Unique checks of all models share one aggregation, NULL checks one pass,
    relationships one anti join and each business rule one query; the counts
    meet the fixed list of check names, so a check with no failures still
    has its row.
    """
    def counted(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("failures")).select(
            F.concat(F.lit(prefix), F.col("model"), F.lit("_"), F.col("column_name"))
            .alias("check_name"), "failures")

    parts = [
        counted(check_unique(models, only_models), "unique_"),
        counted(check_not_null(models, only_models), "not_null_"),
    ]
    relationships = relationship_failures(models, only_models)
    if relationships is not None:
        parts.append(relationships)
    for name in BUSINESS_CHECKS:
        if only_models is None or BUSINESS_CHECK_OWNERS[name] in only_models:
            parts.append(business_check(models, name).agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(name).alias("check_name"), "failures"))
    counts = _union(parts)
    names = [n for n, owner in _check_owners() if only_models is None or owner in only_models]
    catalog = counts.sparkSession.createDataFrame([(n,) for n in names], "check_name string")
    return (
        catalog.join(F.broadcast(counts.groupBy("check_name").agg(F.sum("failures").alias("failures"))),
                     "check_name", "left")
        .select("check_name", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))
        .select("check_name", "failures", (F.col("failures") == 0).alias("passed"))
    )


def _check_owners() -> list[tuple[str, str]]:
    """Every check name with the model whose build it belongs to."""
    out = []
    for m in CHECKED_MODELS:
        key = _MODEL_KEYS[m]
        out += [(f"unique_{m}_{key}", m), (f"not_null_{m}_{key}", m)]
    out += [(f"not_null_{m}_{c}", m) for m, c in EXTRA_NOT_NULL]
    out += [(f"relationships_{child}_{column}", child) for child, column, _, _ in RELATIONSHIPS]
    out += [(name, BUSINESS_CHECK_OWNERS[name]) for name in BUSINESS_CHECKS]
    return out


# constraints declared by the source, checked on the raw tables
def check_source_constraints(raw: dict[str, DataFrame]) -> DataFrame:
    """Violations of the source's declared primary keys, NOT NULL columns and
    foreign keys, one row per constraint.

    All NULL counts of a table come from one aggregate over it; a primary
    key's duplicates come from one grouping by the key.
    """
    frames = []
    for table in SOURCE_SCHEMAS:
        df = raw[table]
        key = primary_key(table)
        dup_rows = (
            df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_dups"))
        )
        columns = required_columns(table)
        nulls = df.agg(
            F.count_if(F.col(key).isNull()).alias("_key_nulls"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
        )
        constraint_rows = [
            F.struct(F.lit("primary_key").alias("constraint_type"), F.lit(key).alias("column_name"),
                     (F.col("_key_nulls") + dup_rows.scalar()).cast("long").alias("violations"))
        ] + [
            F.struct(F.lit("not_null").alias("constraint_type"), F.lit(c).alias("column_name"),
                     F.col(c).cast("long").alias("violations"))
            for c in columns
        ]
        frames.append(
            nulls.select(F.explode(F.array(*constraint_rows)).alias("_c")).select(
                F.lit(table).alias("table_name"), "_c.constraint_type", "_c.column_name",
                "_c.violations")
        )
    for child, column, parent in SOURCE_FOREIGN_KEYS:
        frames.append(orphan_count(raw[child], column, raw[parent], primary_key(parent)).select(
            F.lit(child).alias("table_name"), F.lit("foreign_key").alias("constraint_type"),
            F.lit(column).alias("column_name"), "violations"))
    return _union(frames)


# Reference SQL (DuckDB) for the checks, over the models.
def _quality_sql() -> dict[str, str]:
    from clickcart.operators.marts import with_marts

    firsts = {
        "stage_sessions": "website_session_id", "stage_pageviews": "website_pageview_id",
        "stage_products": "product_id", "stage_orders": "order_id",
        "stage_order_items": "order_item_id", "stage_refunds": "order_item_refund_id",
        "dim_products": "product_id", "fct_sessions": "website_session_id",
        "fct_orders": "order_id", "fct_order_items": "order_item_id",
        "fct_refunds": "order_item_refund_id",
    }
    unique_rows = " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{k}' AS column_name, {k} AS key_value, count(*) AS occurrences "
        f"FROM {m} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
        for m, k in firsts.items())
    not_null_pairs = [(m, k) for m, k in firsts.items()] + EXTRA_NOT_NULL
    null_rows_sql = " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, {firsts[m]} AS row_key FROM {m} WHERE {c} IS NULL"
        for m, c in not_null_pairs)
    orphan_sql = " UNION ALL ".join(
        f"SELECT '{ch}' AS model, '{c}' AS column_name, {firsts[ch]} AS row_key, {c} AS missing_value "
        f"FROM {ch} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {pa} WHERE {k} IS NOT NULL)"
        for ch, c, pa, k in RELATIONSHIPS)
    checks = f"""
check_unique AS ({unique_rows}),
check_not_null AS ({null_rows_sql}),
check_relationship AS ({orphan_sql}),
check_one_primary_item AS (
  SELECT order_id, count(*) AS primary_item_count FROM fct_order_items WHERE is_primary_item
  GROUP BY order_id HAVING count(*) <> 1),
check_primary_product_matches AS (
  SELECT o.order_id, o.primary_product_id AS order_primary_product_id,
         i.product_id AS item_primary_product_id
  FROM fct_orders o JOIN fct_order_items i ON i.order_id = o.order_id AND i.is_primary_item
  WHERE o.primary_product_id <> i.product_id),
check_order_totals AS (
  SELECT o.order_id, o.price_usd AS order_total, t.items_total,
         abs(o.price_usd - t.items_total) AS diff
  FROM fct_orders o
  JOIN (SELECT order_id, sum(price_usd) AS items_total FROM fct_order_items GROUP BY 1) t
    ON t.order_id = o.order_id
  WHERE abs(o.price_usd - t.items_total) > 0.01),
check_refund_within_price AS (
  SELECT r.order_item_refund_id, r.order_item_id, r.refund_amount_usd,
         i.price_usd AS original_price_usd
  FROM fct_refunds r JOIN fct_order_items i ON i.order_item_id = r.order_item_id
  WHERE r.refund_amount_usd > i.price_usd + 0.01),
check_session_has_landing_page AS (
  SELECT website_session_id, session_started_at FROM fct_sessions WHERE landing_page IS NULL)"""
    report_parts = []
    for m, k in firsts.items():
        report_parts.append(
            f"SELECT 'unique_{m}_{k}' AS check_name, (SELECT count(*) FROM check_unique "
            f"WHERE model = '{m}') AS failures")
    for m, c in not_null_pairs:
        report_parts.append(
            f"SELECT 'not_null_{m}_{c}', (SELECT count(*) FROM check_not_null "
            f"WHERE model = '{m}' AND column_name = '{c}')")
    for ch, c, _, _ in RELATIONSHIPS:
        report_parts.append(
            f"SELECT 'relationships_{ch}_{c}', (SELECT count(*) FROM check_relationship "
            f"WHERE model = '{ch}' AND column_name = '{c}')")
    for name in BUSINESS_CHECKS:
        report_parts.append(f"SELECT '{name}', (SELECT count(*) FROM {name})")
    report = " UNION ALL ".join(report_parts)
    checks += f""",
quality_counts AS ({report}),
quality_report AS (SELECT check_name, failures, failures = 0 AS passed FROM quality_counts)"""
    names = ["check_unique", "check_not_null", "check_relationship", *BUSINESS_CHECKS,
             "quality_report"]
    return {n: with_marts(f", {checks} SELECT * FROM {n}") for n in names}


def _source_constraints_sql() -> str:
    parts = []
    for table, schema in SOURCE_SCHEMAS.items():
        key = primary_key(table)
        parts.append(
            f"SELECT '{table}' AS table_name, 'primary_key' AS constraint_type, '{key}' AS column_name, "
            f"(SELECT count(*) FROM {table} WHERE {key} IS NULL) + coalesce((SELECT sum(n) FROM "
            f"(SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} "
            f"HAVING count(*) > 1)), 0) AS violations")
        for c in required_columns(table):
            parts.append(f"SELECT '{table}', 'not_null', '{c}', "
                         f"(SELECT count(*) FROM {table} WHERE {c} IS NULL)")
    for child, column, parent in SOURCE_FOREIGN_KEYS:
        key = primary_key(parent)
        parts.append(
            f"SELECT '{child}', 'foreign_key', '{column}', (SELECT count(*) FROM {child} c "
            f"WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{column}))")
    return " UNION ALL ".join(parts)


_CHECKS_SQL = _quality_sql()
CHECK_UNIQUE_SQL = _CHECKS_SQL["check_unique"]
CHECK_NOT_NULL_SQL = _CHECKS_SQL["check_not_null"]
CHECK_RELATIONSHIP_SQL = _CHECKS_SQL["check_relationship"]
CHECK_ONE_PRIMARY_ITEM_SQL = _CHECKS_SQL["check_one_primary_item"]
CHECK_PRIMARY_PRODUCT_MATCHES_SQL = _CHECKS_SQL["check_primary_product_matches"]
CHECK_ORDER_TOTALS_SQL = _CHECKS_SQL["check_order_totals"]
CHECK_REFUND_WITHIN_PRICE_SQL = _CHECKS_SQL["check_refund_within_price"]
CHECK_SESSION_HAS_LANDING_PAGE_SQL = _CHECKS_SQL["check_session_has_landing_page"]
QUALITY_REPORT_SQL = _CHECKS_SQL["quality_report"]
CHECK_SOURCE_CONSTRAINTS_SQL = _source_constraints_sql()
