"""Models learned from all series, and the routed run that compares them with the others."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from monthwise.config import DEFAULT_WINDOW as W
from monthwise.operators import pooled
from monthwise.operators import trend_season as ts
from monthwise.plans import full, supplied
from monthwise.sources import read_table


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_one_model_beats_the_last_value(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    panel = supplied.supplied_panel(spark, root).cache()
    found = full.pooled_signal_forecast(spark, root).cache()
    assert found.where("pred IS NULL OR isnan(pred) OR pred < 0").count() == 0
    last = panel.crossJoin(F.broadcast(found.select("period", "origin").distinct())).where("date <= origin") \
        .groupBy("key", "period").agg(F.max_by("y", "date").alias("last"))
    # every series with a month up to the origin is forecast for each of the three months
    assert found.count() == 3 * last.count()
    own, naive = found.join(panel, ["key", "date"]).join(last, ["key", "period"]).where("period <> 'forecasting'").agg(
        F.sum(F.abs(F.col("y") - F.col("pred"))), F.sum(F.abs(F.col("y") - F.col("last")))).first()
    assert own < naive


def test_boosting_little_data_takes_few_tasks(spark):
    rows = spark.range(1_000).repartition(40, "id").sortWithinPartitions("id").cache()
    packed, at_once = pooled.in_long_tasks(rows)
    assert packed.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism and at_once > 1
    assert sorted(packed.collect()) == sorted(rows.collect())


def test_what_comes_after_an_origin_changes_nothing(spark, root):
    panel, exog = supplied.supplied_panel(spark, root), read_table(spark, root, "exog_monthly")
    later = F.col("date") > F.lit(W.validation_cutoff)
    changed = panel.withColumn("y", F.when(later, 9 * F.col("y") + 5).otherwise(F.col("y"))).where(~later | (F.month("date") != 8))
    signals = exog.withColumn("price_index", F.when(F.col("obs_date") >= "2024-07-01", 1e6).otherwise(F.col("price_index")))
    rows = []
    for p, e in ((panel, exog), (panel, exog), (changed, signals)):
        found, _ = pooled.forecasts(p, W, ["forest", "absolute_boost"], e)
        rows.append(sorted(tuple(r) for r in found.where("period = 'validation'").collect()))
    assert rows[0] == rows[1] == rows[2]


def test_importances_add_up(spark, root):
    _, weights = pooled.forecasts(supplied.supplied_panel(spark, root), W, ["squared_boost", "linear"])
    assert {round(r.total, 6) for r in weights.groupBy("family", "period").agg(F.sum("importance").alias("total")).collect()} == {1.0}


def test_a_panel_without_history_is_forecast_by_its_last_value(spark):
    panel = spark.createDataFrame([("k", dt.date(2024, 12, 1), 7.0), ("late", dt.date(2025, 1, 1), 7.0)], "key string, date date, y double")
    found, _ = pooled.forecasts(panel, W, ["forest"])
    assert [(r.key, r.period, r.pred) for r in found.collect()] == [("k", "forecasting", 7.0)] * 3


def test_errors_champions_and_statuses_of_a_run_belong_together(spark, root):
    errors, champions, status = (job(spark, root).toPandas() for job in (full.full_model_errors, full.full_champions, full.fit_status))
    routing = supplied.model_routing(spark, root).toPandas()
    simple = {(r.key, r.model): r for r in supplied.simple_model_errors(spark, root).collect()}
    fallback = set(champions[champions.fallback].key)
    assert {*zip(errors.key, errors.model, errors.priority)} == {(k, m, p) for k, m, p in zip(routing.key, routing.model, routing.priority) if k not in fallback}
    assert set(champions.key) == set(routing.key)
    assert (errors[["val_error", "test_error", "adj_test_error"]] >= 0).all().all()
    for r in errors[errors.model.isin(["L3M", "L6M", "Naive"])].itertuples():
        s = simple[r.key, r.model]
        assert r.complete and (r.total_error_raw, r.total_error_adj, r.bias_factor) == pytest.approx((s.total_error_raw, s.total_error_adj, s.bias_factor))
    ok = {(k, m) for (k, m), own in status.groupby(["key", "model"]) if len(own) == 3 and (own.status == "ok").all()}
    fitted = errors[~errors.model.isin(["L3M", "L6M", "Naive"])]
    assert {(r.key, r.model) for r in fitted.itertuples() if r.complete} == ok and 3 * len(fitted) == len(status)
    assert status[status.status != "failed"].message.isna().all() and status[status.status == "failed"].message.notna().all()
    for c in champions.itertuples():
        own = errors[(errors.key == c.key) & errors.complete]
        for error, model, factor in (("total_error_raw", c.best_model_raw, c.raw_factor), ("total_error_adj", c.best_model_bias_adj, c.adj_factor)):
            if len(own):
                best = min(own.itertuples(), key=lambda r: (round(getattr(r, error), 6), r.priority))
                assert (model, factor) == (best.model, pytest.approx(best.bias_factor))
            elif c.fallback:
                assert (model, factor) == ("Naive", 1.0)
    assert full.panel_full_forecast(spark, root).count() == supplied.simple_model_forecast(spark, root).count()


def test_unknown_and_short_models_are_reported(spark):
    months = [dt.date(2023 + k // 12, k % 12 + 1, 1) for k in range(24)]
    panel = spark.createDataFrame([("k", "N", "13–24", d, float(5 + k % 3)) for k, d in enumerate(months)]
                                  + [("short", "N", "13–24", d, 3.0) for d in months[12:]], "key string, seasonal string, hist_range string, date date, y double")
    rules = spark.createDataFrame([("N", "13–24", m, k) for k, m in enumerate(["Oracle", "SARIMA", "TBF"])], "seasonal string, bucket string, model string, priority int")
    run = full.RoutedRun(panel, rules)
    got = {(r.key, r.model, r.period): (r.n_months, r.status, r.message) for r in run.fit_status().collect()}
    assert got["k", "Oracle", "testing"] == (21, "failed", "unknown model")
    assert got["short", "SARIMA", "forecasting"] == (12, "too_short", None) and got["k", "SARIMA", "validation"] == (18, "ok", None)
    assert {r.model: r.complete for r in run.model_errors().where("key = 'short'").collect()} == {"Oracle": False, "SARIMA": False, "TBF": True}
    # Naive stands in where no candidate is complete
    alone = full.RoutedRun(panel, rules.where("model = 'Oracle'"))
    assert {r.best_model_raw for r in alone.champions().collect()} == {"Naive"} and alone.model_errors().count() == 2
    assert alone.summary().where("period = 'forecasting' AND fcst_best_adj_model_adjusted IS NULL").count() == 0


@pytest.mark.parametrize("outlier, tolerance", [(0, 1.5), (500, 15)])
def test_seasonal_component_of_a_planted_season(spark, outlier, tolerance):
    season = [10 * math.sin(math.pi * m / 6) for m in range(12)]
    rows = [("k", dt.date(2021 + k // 12, k % 12 + 1, 1), 100.0 + k + season[k % 12] + outlier * (k == 20)) for k in range(48) if k != 30]
    panel = spark.createDataFrame(rows + [("short", *r[1:]) for r in rows[:20]], "key string, date date, y double")
    found = ts.seasonal_component(panel).collect()
    assert {r.key for r in found} == {"k"} and len(found) == 47
    assert max(abs(r.seasonal - season[r.date.month - 1]) for r in found) < tolerance
    index = {(r.key, r.month): r.season_index for r in ts.recency_weighted_index(panel).collect()}
    assert len(index) == 24 and index["k", 4] > 5 and index["k", 11] < 2 and index["short", 4] == 0
