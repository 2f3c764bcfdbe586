"""Loading, snapshotting and publishing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickcart.schemas import WEBSITE_SESSIONS
from clickcart.sources import storage
from clickcart.sources.files import load_csv
from clickcart.sources.tables import read_source


def test_csv_keeps_types_and_fails_on_bad_values(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    good = os.path.join(folder, "good.csv")
    bad = os.path.join(folder, "bad.csv")
    header = "website_session_id,created_at,user_id,is_repeat_session,utm_source,utm_campaign,utm_content,device_type,http_referer\n"
    # Rows made up for the test.
    with open(good, "w") as f:
        f.write(header + '1,2022-01-01 10:00:00,5,0," Ads ","say ""hi""",,mobile,\n')
    with open(bad, "w") as f:
        f.write(header + "x,2022-01-01 10:00:00,5,0,a,b,c,d,e\n")
    row = load_csv(spark, good, WEBSITE_SESSIONS).collect()[0]
    assert row.website_session_id == 1 and row.utm_source == " Ads " and row.utm_campaign == 'say "hi"'
    with pytest.raises(Exception):
        load_csv(spark, bad, WEBSITE_SESSIONS).collect()


def test_load_audit_counts_every_row(spark, data_root):
    from clickcart.plans import jobs

    folder = f"{data_root}/odd"
    counts = dict(map(tuple, jobs.load_audit(spark, folder).collect()))
    assert len(counts) == 7
    assert counts["website_pageviews"] == spark.read.parquet(f"{folder}/website_pageviews.parquet").count()


def test_warehouse_rerun_publishes_identical_marts(spark, small):
    from clickcart.plans import warehouse
    from clickcart.sources.tables import read_sources

    root = tempfile.mkdtemp(prefix="warehouse-test-")
    raw = read_sources(spark, small)
    first_log = sorted(map(tuple, warehouse.build_warehouse(spark, raw, root).collect()))
    first_run = storage.latest_run(spark, root)
    second_log = sorted(map(tuple, warehouse.build_warehouse(spark, raw, root).collect()))
    assert first_log == second_log and len(first_log) == 13
    assert storage.latest_run(spark, root) != first_run
    for mart in ["dim_products", "fct_sessions", "fct_orders", "fct_order_items", "fct_refunds"]:
        old = spark.read.parquet(f"{first_run}/{mart}")
        new = warehouse.published_mart(spark, root, mart)
        assert old.exceptAll(new).count() == 0 and new.exceptAll(old).count() == 0
    from clickcart.plans import jobs

    stored = sorted(map(tuple, warehouse.published_checks(spark, root).collect()))
    assert len(stored) == 42
    assert stored == sorted(map(tuple, jobs.quality_report(spark, small).collect()))


def test_quarantine_writes_deduplicated_and_surplus_tables(spark, data_root):
    from clickcart.operators import dedup

    raw = read_source(spark, f"{data_root}/odd", "website_pageviews")
    folder = tempfile.mkdtemp(prefix="quarantine-test-")
    report = dedup.quarantine_pageview_duplicates(raw, f"{folder}/kept", f"{folder}/surplus")
    kept = spark.read.parquet(f"{folder}/kept")
    surplus = spark.read.parquet(f"{folder}/surplus")
    both = kept.unionByName(surplus)
    assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0
    assert kept.count() == kept.distinct().count()
    assert report.agg(F.sum(F.col("copies") - 1)).collect()[0][0] == surplus.count() > 0
