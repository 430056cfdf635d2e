"""Ranges, detected seasons, repaired keys, shared-out forecasts and the depot report."""

import collections
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.config import DEFAULT_WINDOW as W
from monthwise.operators.repair_keys import repaired_keys
from monthwise.operators.season_test import detected_seasons
from monthwise.plans import depot, full, node, supplied
from tests.conftest import data_dir


def test_four_of_five_months_lie_in_their_range(spark):
    panel = supplied.supplied_panel(spark, data_dir("sf0.01")).cache()
    found = supplied.sales_range_forecast(spark, data_dir("sf0.01")).cache()
    assert found.where("lower IS NULL OR upper IS NULL OR isnan(lower) OR isnan(upper) OR lower > upper").count() == 0
    last = panel.crossJoin(F.broadcast(found.select("period", "origin").distinct())).where("date <= origin").groupBy("key", "period").agg(
        F.expr("slice(array_sort(collect_list(struct(date, y)), (a, b) -> CASE WHEN a.date > b.date THEN -1 ELSE 1 END), 1, 6)").alias("six"))
    assert found.count() == 3 * last.count()
    seen = found.join(panel, ["key", "date"]).where("period <> 'forecasting'").join(last, ["key", "period"])
    seen = seen.selectExpr("y", "lower", "upper", "array_min(transform(six, x -> x.y)) AS low", "array_max(transform(six, x -> x.y)) AS high")
    cost = lambda a, b: f"avg({b} - {a} + 10 * greatest({a} - y, y - {b}, 0))"
    n, inside, own, plain = seen.selectExpr("count(*)", "avg(CAST(y BETWEEN lower AND upper AS INT))", cost("lower", "upper"), cost("low", "high")).first()
    assert n >= 1_000 and 0.75 <= inside <= 0.85 and own < plain


def test_detected_seasons_match_least_squares(spark):
    rng = np.random.default_rng(2)
    rows, expected = [], {}
    for k in range(60):
        t = np.sort(rng.choice(48, rng.integers(20, 41), replace=False))
        y = 1e4 * (k % 3) + rng.normal(0, 1, len(t)) + k / 20 * np.cos(2 * np.pi * (t - 3) / 12) + 0.05 * t
        y = np.full(len(t), 7.1) if k == 0 else 3.0 + 2 * t if k == 1 else y
        rows += [(str(k), dt.date(2020 + m // 12, m % 12 + 1, 1), float(v)) for m, v in zip(t, y)]
        line = np.column_stack([np.ones(len(t)), t])
        wave = np.column_stack([line, np.cos(2 * np.pi * t / 12), np.sin(2 * np.pi * t / 12)])
        r0, r1 = (((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum() for x in (line, wave))
        share = None if len(t) < 24 or k < 2 else 1 - r1 / r0
        expected[str(k)] = (len(t), share, "Y" if share is not None and share > 1 - len(t) ** (-2 / len(t)) else "N")
    later = [("0", dt.date(2024, 7, 1), 9e9)]
    got = {r.key: (r.n_months, r.wave_share, r.seasonal) for r in detected_seasons(spark.createDataFrame(rows + later, "key string, date date, y double"), W.validation_cutoff).collect()}
    assert {k: (v[0], v[2]) for k, v in got.items()} == {k: (v[0], v[2]) for k, v in expected.items()}
    assert all(v[1] == pytest.approx(expected[k][1], abs=1e-6) for k, v in got.items())
    assert {"Y", "N"} == {v[2] for v in got.values()}


def test_a_single_month_has_no_season(spark):
    panel = spark.createDataFrame([("one", dt.date(2024, 1, 1), 5.0), ("two", dt.date(2024, 1, 1), 5.0), ("two", dt.date(2024, 2, 1), 7.0)], "key string, date date, y double")
    got = {tuple(r) for r in detected_seasons(panel, W.validation_cutoff).collect()}
    assert got == {("one", 1, None, "N"), ("two", 2, None, "N")}


def test_every_node_with_sales_is_tested_for_a_season(spark):
    root = data_dir("sf0.01")
    months = node.prepare_node_panel(spark, root).where(F.col("date") <= F.lit(W.validation_cutoff)).groupBy("key").count()
    got = node.detected_node_seasonality(spark, root).toPandas()
    assert dict(zip(got.key, got.n_months)) == {r["key"]: r["count"] for r in months.collect()}
    assert got.wave_share[got.n_months < 24].isna().all() and set(got.seasonal[got.n_months < 24]) <= {"N"}


def test_keys_are_repaired_as_by_hand(spark):
    # made-up key parts with every kind of damage
    sets = [("Modern", "Big", "N1", 5), ("modern ", "Big", "N1", 2), ("MODERN", "big", "N2", 5), (None, "Big", "N2", 1), ("Modern", "Big", None, 1),
            ("Trad", "Small", "N3", 1), ("trad", "Small", "N3", 1), (None, "small", "N3", 4), (None, None, "N3", 4), ("", "Small", "N4", 1), (None, "Small", "N4", 1)]
    df = spark.createDataFrame([(i, *s) for i, s in enumerate(sets)], "id int, a string, b string, c string, lines int")
    got = {r.id: (r.a, r.b, r.c) for r in repaired_keys(df, ["a", "b", "c"]).collect()}
    # 'small' stands on most lines of its spelling and 'Trad' comes before 'trad'; two depots fit the fifth set
    small = max([("Small", 1 + 1 + 1 + 1), ("small", 4)], key=lambda x: (x[1], x[0] == "Small"))[0]
    assert got == {0: ("Modern", "Big", "N1"), 1: ("Modern", "Big", "N1"), 2: ("Modern", "Big", "N2"), 3: ("Modern", "Big", "N2"), 4: ("Modern", "Big", None),
                   5: ("Trad", small, "N3"), 6: ("Trad", small, "N3"), 7: ("Trad", small, "N3"), 8: (None, None, "N3"), 9: ("", small, "N4"), 10: ("", small, "N4")}


def test_a_repaired_panel_keeps_all_units(spark):
    root = data_dir("sf0.001")
    total = lambda df: {r.date: round(r.u, 6) for r in df.groupBy("date").agg(F.sum("unitssold").alias("u")).collect()}
    repaired, plain = depot.repaired_depot_panel(spark, root), depot.prepare_depot_panel(spark, root)
    assert total(repaired) == total(plain)
    per_key = repaired.groupBy("key").agg(F.max("raw_keys").alias("n"))
    assert per_key.agg(F.sum("n")).first()[0] >= plain.select("key").distinct().count() > per_key.count()


def test_parts_add_up_to_the_group(spark):
    day = dt.date(2025, 1, 1)
    own = spark.createDataFrame([("a", "g", day, 3.0), ("b", "g", day, 1.0), ("c", "g", day, -9.0), ("d", "h", day, None), ("e", "h", day, 0.0), ("f", "i", day, 1.0)],
                                "key string, grouping string, date date, own_forecast double")
    groups = spark.createDataFrame([("g", day, 100.0), ("h", day, 10.0), ("i", day, None)], "grouping string, date date, group_forecast double")
    assert {r.key: r.forecast for r in depot.share_out(own, groups).collect()} == {"a": 75.0, "b": 25.0, "c": 0.0, "d": 5.0, "e": 5.0, "f": None}
    got = depot.depot_top_down_forecast(spark, data_dir("sf0.001")).join(depot.hierarchy_map(spark, data_dir("sf0.001")), "key").collect()
    sums, planned = collections.Counter(), {}
    for r in got:
        if r.group_forecast is not None:
            group = (r.Channel, r.Chain, r.SubCat, r.date)
            sums[group] += r.forecast
            planned[group] = r.group_forecast
    assert planned and all(sums[g] == pytest.approx(f) for g, f in planned.items())


def test_the_depot_report_extends_the_summary(spark):
    root = data_dir("sf0.001")
    report, summary = (job(spark, root).toPandas().sort_values(["key", "date"]).reset_index(drop=True) for job in (full.depot_detail_report, depot.depot_simple_forecast))
    assert report[summary.columns].equals(summary)
    first = report.groupby("key").head(1)
    assert first.lag1.isna().all() and report.trend.notna().all()
    some = report[report.key == report.key.value_counts().idxmax()]
    values = some.actual_value.fillna(0)
    assert np.allclose(some.lag2, values.shift(2), equal_nan=True) and np.allclose(some.rolling_std_3m, values.shift(1).rolling(3).std(), equal_nan=True)
