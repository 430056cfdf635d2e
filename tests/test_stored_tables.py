"""Tables that are replaced by key, uploads with their own column names, and totals over a hierarchy with missing parts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.plans.depot import hierarchy_totals
from monthwise.plans.node import refresh_forecasts
from monthwise.plans.uploads import Roles, upload_panel
from monthwise.sources import KeyedTable, read_sales_csv, write_csv
from monthwise.streaming.node_monthly import NODE_SALES_SCHEMA


def rows(spark, *held):
    return spark.createDataFrame(list(held), "key string, part int, v int")


def found(table):
    return sorted(tuple(r) for r in table.read().select("key", "part", "v").collect())


def test_a_key_has_the_rows_of_its_newest_version(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["key"])
    assert table.read() is None and table.next_version() == 0
    table.put(0, rows(spark, ("a", 1, 1), ("a", 2, 1), ("b", 1, 1)))
    table.put(1, rows(spark, ("a", 1, 2)))
    table.put(1, rows(spark, ("a", 1, 3)))  # a replayed version replaces itself
    assert found(table) == [("a", 1, 3), ("b", 1, 1)]
    table.compact()
    assert table.tail() == [] and found(table) == [("a", 1, 3), ("b", 1, 1)]
    table.put(2, rows(spark, ("b", 5, 5), ("c", 1, 1)))
    assert found(table) == [("a", 1, 3), ("b", 5, 5), ("c", 1, 1)] and table.next_version() == 3
    table.put(3, rows(spark))
    table.compact()
    assert found(table) == [("a", 1, 3), ("b", 5, 5), ("c", 1, 1)]
    assert {f.split("/t/")[1] for f in table.obsolete()} == {"snapshots/version=1", *(f"changes/version={v}" for v in range(4))}


def test_a_compaction_that_stops_halfway_changes_nothing(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["key"])
    table.put(0, rows(spark, ("a", 1, 1)))
    table.compact()
    table.put(1, rows(spark, ("a", 1, 2)))
    # some files are there, but not the mark that Spark sets last
    rows(spark, ("a", 9, 9)).write.parquet(f"{tmp_path}/t/snapshots/version=1")
    (tmp_path / "t/snapshots/version=1/_SUCCESS").unlink()
    assert found(table) == [("a", 1, 2)]
    table.compact()
    assert found(table) == [("a", 1, 2)] and table.tail() == []


def test_only_restated_nodes_are_computed_again(spark, tmp_path):
    base = [(f"{2023 + k // 12}-{k % 12 + 1:02d}-01", node, float(k), dt.datetime(2025, 1, 1)) for node in "ab" for k in range(20)]
    late = [("2024-08-01", "b", 50.0, dt.datetime(2025, 3, 1)), ("no day", "a", 9.0, dt.datetime(2025, 3, 1))]
    sales = spark.createDataFrame(base + late, "date string, Node string, sales_actual double, loaded_at timestamp_ntz")
    sales = sales.select(*[F.col(f.name) if f.name in sales.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in NODE_SALES_SCHEMA])
    table = KeyedTable(spark, f"{tmp_path}/t", ["key"])
    assert [r.key for r in refresh_forecasts(sales, "2025-02-15 00:00:00", table).collect()] == ["b"]
    assert {r.key for r in table.changes(0).select("key").distinct().collect()} == {"b"}


def test_uploads_keep_odd_text_and_must_have_the_named_columns(spark, tmp_path):
    # made-up shop names with everything that CSV has to quote
    names = ['plain', 'a, b', 'say "hi"', 'two\nlines', ' blank ', 'été\t北', 'back\\slash', '"', 'a\\"b', 'carriage\r\nreturn']
    held = [("01/02/2024", n, "7", f"{k}.5") for k, n in enumerate(names)] + [("2024-02-09", None, "", "1e1"), ("soon", "x", "1", "3"), ("1/2/2024", "plain", "7", "n/a")]
    write_csv(spark.createDataFrame(held, "`Posting Day` string, `Shop.Name` string, Pack string, `Net Value` string").repartition(3), f"{tmp_path}/up")
    upload = read_sales_csv(spark, f"{tmp_path}/up")
    assert {r[1] for r in upload.collect()} == {*names, None, "x"}
    panel = {r.key: (r.date, r.y, r.seasonal) for r in upload_panel(upload, Roles("posting day", "NET VALUE", "shop.name x Pack")).collect()}
    assert panel == {**{f"{n}_7": (dt.date(2024, 2, 1), k + 0.5, "N") for k, n in enumerate(names)}, "nan_nan": (dt.date(2024, 2, 1), 10.0, "N")}
    with pytest.raises(ValueError, match="Region"):
        upload_panel(upload, Roles("posting day", "net value", "Region, Pack"))


def test_levels_add_up_and_missing_parts_are_groups_of_their_own(spark):
    day = dt.date(2024, 1, 1)
    summary = spark.createDataFrame([("a", day, 1.0, 2.0), ("b", day, None, 3.0), ("c", day, 4.0, None)], "key string, date date, actual_value double, f double")
    summary = summary.select("key", "date", "actual_value", *[F.col("f").alias(f"fcst_best_{c}") for c in ("raw_model_unadjusted", "raw_model_adjusted", "adj_model_adjusted")])
    places = spark.createDataFrame([("a", None, "x"), ("b", None, None), ("c", "u", None)], "key string, p string, q string")
    got = {(r.level, r.p, r.q): (r.actual_value, r.fcst_best_adj_model_adjusted, r.n_keys) for r in hierarchy_totals(summary, places, ["p", "q"]).collect()}
    assert got == {(0, None, None): (5.0, 5.0, 3), (1, None, None): (1.0, 5.0, 2), (1, "u", None): (4.0, None, 1),
                   (2, None, "x"): (1.0, 2.0, 1), (2, None, None): (None, 3.0, 1), (2, "u", None): (4.0, None, 1)}
