"""Tables that jobs publish, and loads that must fail."""

import pytest

from clickcart.plans import jobs, warehouse
from clickcart.session import new_run_id
from clickcart.sources.files import load_parquet


def test_published_mart_is_read_by_name(spark, small):
    rows = jobs.dim_products(spark, small)
    warehouse.register_published(spark, {"dim_products": jobs.published_root(spark, "dim_products")})
    published = spark.sql("SELECT * FROM dim_products")
    assert rows.count() > 0
    assert sorted(map(str, published.collect())) == sorted(map(str, rows.collect()))


def test_later_runs_sort_after_earlier_ones():
    ids = [new_run_id() for _ in range(50)]
    assert ids == sorted(ids) and len(set(ids)) == 50


def test_misfitting_files_fail_the_load(spark, tmp_path):
    wanted = spark.createDataFrame([], "a int, b string").schema
    spark.createDataFrame([(65537, "x")], "a long, b string").write.parquet(str(tmp_path / "wide"))
    spark.createDataFrame([(1, "x")], "a int, c string").write.parquet(str(tmp_path / "renamed"))
    spark.createDataFrame([(1, "x")], "a short, b string").write.parquet(str(tmp_path / "narrow"))
    with pytest.raises(ValueError, match="may not fit"):
        load_parquet(spark, str(tmp_path / "wide"), wanted)
    with pytest.raises(ValueError, match="no column b"):
        load_parquet(spark, str(tmp_path / "renamed"), wanted)
    assert load_parquet(spark, str(tmp_path / "narrow"), wanted).first().a == 1
