"""Reruns replace what they stored, and nothing depends on fixed bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from monthwise.operators.adjust import clip_to_bands, monthly_bands
from monthwise.plans.common import store
from monthwise.streaming.node_monthly import NODE_SALES_SCHEMA, read_node_stream


def _months(first, n):
    return [dt.date(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1) for k in range(n)]


def test_an_empty_rerun_replaces_its_own_label_only(spark):
    rows = spark.createDataFrame([("a", 1)], "key string, n int")
    store(spark, rows, "rerun_probe", "one")
    store(spark, rows, "rerun_probe", "two")
    assert store(spark, rows.where("n > 1"), "rerun_probe", "one").collect() == []
    again = store(spark, rows.where("n > 1"), "rerun_probe", "one")
    assert again.schema == rows.schema
    from monthwise.plans.common import table_path
    from monthwise.sources import read_run
    assert [tuple(r) for r in read_run(spark, table_path(spark, "rerun_probe"), "two", schema=rows.schema).collect()] == [("a", 1)]


def test_bands_look_at_the_last_actuals_across_a_gap(spark):
    values = [10.0, 20.0, 30.0, 20.0, 40.0, 12.0, None, None, None]
    dates = _months(dt.date(2024, 1, 1), 10)
    grid = spark.createDataFrame([("k", d, v) for d, v in zip(dates, [*values, None])], "key string, date date, actual_value double")
    got = {r.date: r for r in monthly_bands(grid, dates[8]).collect()}
    # full windows end at the fifth month; the first month has no band
    assert got[dates[1]].upper_band == pytest.approx((30 + 30 + 30) / 3)
    assert got[dates[1]].lower_band == pytest.approx((10 + 10 + 20) / 3)
    # the last three actuals are 20, 40 and 12
    assert got[dates[9]].upper_band >= 40 and got[dates[9]].lower_band >= 12
    summary = spark.createDataFrame([("k", dates[9], "forecasting", 1e6), ("k", dates[1], "testing", 1e6)],
                                    "key string, date date, period string, f double")
    clipped = {r.date: r.f for r in clip_to_bands(summary, monthly_bands(grid, dates[8]), ("f",)).collect()}
    assert clipped == {dates[9]: got[dates[9]].upper_band, dates[1]: 1e6}


@pytest.mark.parametrize("parts", [1, 3])
def test_a_stream_reads_a_table_stored_as_a_folder(spark, tmp_path, parts):
    rows = spark.range(6).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in NODE_SALES_SCHEMA])
    rows.repartition(parts).write.parquet(f"{tmp_path}/node_sales.parquet")
    q = (read_node_stream(spark, f"{tmp_path}/{{node_sales.parquet}}").writeStream.format("memory")
         .queryName(f"seen{parts}").trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table(f"seen{parts}").count() == 6
