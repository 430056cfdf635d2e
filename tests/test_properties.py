"""Properties of the operators on small tables built here, with odd rows:
no leakage past an origin, independence from partitioning and arrival
order, and the edge cases of parsing, flags, ranges and fallbacks."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from monthwise.config import RunWindow
from monthwise.functions import hist_range_label, normalise_flag, parse_day, parse_decimal, split_key_spec
from monthwise.operators import backtest as bt
from monthwise.operators import panel as pn
from monthwise.operators.prepare import depot_row_quarantine, prepare_supplied_panel
from monthwise.plans.supplied import SimpleRun

W = RunWindow(dt.date(2024, 6, 1), dt.date(2024, 9, 1), dt.date(2024, 12, 1), 3)


def _months(start: dt.date, n: int):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out


def _panel(spark, series: dict, flag="N"):
    rows = [(k, flag, d, float(v), None) for k, pts in series.items() for d, v in pts]
    return prepare_supplied_panel(spark.createDataFrame(rows, "key string, seasonal string, date date, y double, hist_range string"))


def test_text_parsing_edge_cases(spark):
    rows = [("05/03/2023",), ("5/3/2023",), ("05-03-2023",), ("2023-03-05",), (" 05/03/2023 ",),
            ("31/02/2023",), ("00/00/0000",), ("2023-13-01",), ("TBD",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_day("t")).collect()]
    assert got[:5] == [dt.date(2023, 3, 5)] * 5
    assert got[5:] == [None] * 6
    nums = [("12",), ("12.0",), ("12.5",), (" 7 ",), ("-3",), ("1e3",), ("",), ("abc",), ("n/a",), ("-",),
            ("twelve",), ("NaN",), ("nan",), (None,), ("1e999",)]
    got = [r[0] for r in spark.createDataFrame(nums, "t string").select(parse_decimal("t")).collect()]
    assert got == [12.0, 12.0, 12.5, 7.0, -3.0, 1000.0] + [None] * 9


def test_flags_labels_and_key_lists(spark):
    flags = [("yes",), (" y ",), ("NA",), (None,), ("Ｙ",), ("seasonal",), ("YES",)]
    got = [r[0] for r in spark.createDataFrame(flags, "f string").select(normalise_flag("f")).collect()]
    assert got == ["Y", "Y", "N", "N", "N", "N", "Y"]
    ns = [(n,) for n in (6, 7, 12, 13, 24, 25, 35, 36)]
    got = [r[0] for r in spark.createDataFrame(ns, "n int").select(hist_range_label("n")).collect()]
    assert got == ["<6", "7–12", "7–12", "13–24", "13–24", "25–36", "25–36", "36+"]
    specs = [("Channel x Chain x Depot",), ("Depot x Tax",), ("a, b + c | d ; e",), ("  ",), ("Tax",)]
    got = [r[0] for r in spark.createDataFrame(specs, "s string").select(split_key_spec("s")).collect()]
    assert got == [["Channel", "Chain", "Depot"], ["Depot", "Tax"], ["a", "b", "c", "d", "e"], [], ["Tax"]]


def test_panel_sums_repeats_and_ignores_missing(spark):
    # made-up uploaded rows: a repeated row, a NaN, a mid-month day and a NULL key
    rows = [("k", "yes", dt.date(2024, 1, 1), 5.0, None), ("k", "yes", dt.date(2024, 1, 1), 5.0, None),
            ("k", "no", dt.date(2024, 1, 15), float("nan"), None), ("k", "Y", dt.date(2024, 2, 1), None, "x"),
            (None, "Y", dt.date(2024, 2, 1), 1.0, None)]
    df = spark.createDataFrame(rows, "key string, seasonal string, date date, y double, hist_range string")
    got = {(r.date, r.y, r.seasonal, r.hist_range) for r in prepare_supplied_panel(df).collect()}
    assert got == {(dt.date(2024, 1, 1), 10.0, "N", "<6"), (dt.date(2024, 2, 1), 0.0, "N", "<6")}


def test_simple_models_on_the_documented_example(spark):
    # months 10, 20, 30 ending at the origin, horizon 4
    p = _panel(spark, {"k": list(zip(_months(dt.date(2024, 10, 1), 3), [10, 20, 30]))})
    window = RunWindow(dt.date(1990, 1, 1), dt.date(1990, 2, 1), dt.date(2024, 12, 1), 4)
    state = bt.series_state(bt.with_run(p, window))
    preds = bt.simple_predictions(state, periods=["forecasting"], honour_fallback=False)
    got = {(r.model, r.h): r.pred for r in preds.collect()}
    assert [got[("L3M", h)] for h in (1, 2, 3, 4)] == [20.0, 25.0, 30.0, 30.0]
    assert {got[("Naive", h)] for h in (1, 2, 3, 4)} == {30.0}


def test_bias_factor_examples(spark):
    base = _months(dt.date(2023, 1, 1), 18)
    for val_f, expected in (([80, 80, 80], 1.125), ([80, 110, 80], 1.0)):
        # actuals 100 in validation; a Naive forecast fixed at 80 by the last training month
        pts = [(d, 80.0) for d in base] + [(dt.date(2024, 7, 1), 100.0), (dt.date(2024, 8, 1), 100.0)]
        p = _panel(spark, {"k": pts})
        run = SimpleRun(p, W)
        preds = run.preds.where("model = 'Naive'")
        if val_f[1] != 80:
            preds = preds.withColumn("pred", F.when(F.col("date") == dt.date(2024, 8, 1), 110.0).otherwise(F.col("pred")))
        e = bt.model_errors(preds, run.state).collect()[0]
        assert e.bias_factor == pytest.approx(expected)


def test_short_history_falls_back_to_naive(spark):
    p = _panel(spark, {"short": [(dt.date(2024, 5, 1), 4.0), (dt.date(2024, 6, 1), 6.0), (dt.date(2024, 7, 1), 9.0)]})
    s = SimpleRun(p, W).summary()
    fut = s.where("period = 'forecasting'").collect()
    assert {r.fcst_best_raw_model_unadjusted for r in fut} == {9.0}
    assert {r.best_model_raw for r in s.collect()} == {"Naive"}
    assert s.where("period in ('validation', 'testing')").where("fcst_best_raw_model_unadjusted is not null").count() == 0


def test_constant_series_ties_go_to_the_first_candidate(spark):
    p = _panel(spark, {"c": [(d, 7.0) for d in _months(dt.date(2023, 1, 1), 24)]})
    c = bt.champions(SimpleRun(p, W).errors).collect()[0]
    assert (c.best_model_raw, c.best_model_bias_adj) == ("L3M", "L3M")


def test_results_do_not_depend_on_partitioning_or_order(spark):
    series = {f"k{i}": [(d, float((i * 7 + j * 13) % 23)) for j, d in enumerate(_months(dt.date(2022, 1, 1), 30))
                        if (i + j) % 5] for i in range(12)}
    p = _panel(spark, series)
    a = sorted(SimpleRun(p, W).summary().collect())
    b = sorted(SimpleRun(p.repartition(5).orderBy(F.rand(3)), W).summary().collect())
    assert a == b


def test_latest_flags_merge_in_any_order(spark):
    def t(h):
        return dt.datetime(2024, 1, 1, h)

    notes = [("a", "Y", t(1), "u"), ("a", "no", t(2), "u"), ("a", " y ", t(2), "v"), ("b", "yes", t(1), "u"),
             ("b", "yes", t(1), "u")]
    df = spark.createDataFrame(notes, "series_key string, flag string, noted_at timestamp, noted_by string")
    once = sorted(pn.merge_flag_notes(None, df).collect())
    first = pn.merge_flag_notes(None, df.where("noted_at < '2024-01-01 02:00:00'"))
    twice = sorted(pn.merge_flag_notes(first, df).collect())
    assert once == twice
    assert {r.series_key: r.seasonal for r in once} == {"a": "N", "b": "Y"}


def test_quarantine_reasons(spark):
    # made-up depot lines with unreadable fields
    rows = [("TBD", "C", "Ch", "D", "S", "K", "5"), ("01/01/2024", "C", "Ch", "D", "S", "K", "abc"),
            ("01/01/2024", "C", "Ch", None, "S", "K", "abc"), ("2024-01-02", "C", "Ch", "D", "S", "K", "1e3"),
            ("31/02/2024", "C", "Ch", "D", "S", "K", None)]
    df = spark.createDataFrame(rows, "Date string, Channel string, Chain string, Depot string, SubCat string, "
                                     "SKU string, UnitsSold string")
    got = sorted((r.Date, r.reason) for r in depot_row_quarantine(df).collect())
    assert got == [("01/01/2024", "bad_units"), ("31/02/2024", "bad_date"), ("TBD", "bad_date")]


def test_stream_totals_do_not_depend_on_batches_or_restarts(spark):
    import glob
    import shutil

    from pyspark.sql import Window

    from monthwise.streaming.node_monthly import (
        current_node_monthly, monthly_node_totals, read_node_stream, start_node_monthly)

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = spark.read.parquet(f"{root}/node_sales.parquet")
    staged = tempfile.mkdtemp(prefix="staged-")
    sliced = rows.withColumn("_slice", F.ntile(4).over(Window.orderBy("loaded_at")))
    for i in (1, 2, 3, 4):
        sliced.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{staged}/s{i}")
    land = tempfile.mkdtemp(prefix="landing-")
    scratch = tempfile.mkdtemp(prefix="stream-")
    ck, out = f"{scratch}/ck", f"{scratch}/changes"
    # two slices arrive and the stream stops; the other two arrive later and it restarts from its checkpoint
    for arrived in ((1, 2), (3, 4)):
        for i in arrived:
            part = glob.glob(f"{staged}/s{i}/part-*.parquet")[0]
            shutil.copy(part, f"{land}/slice{i}.parquet")
        q = start_node_monthly(read_node_stream(spark, land, files_per_trigger=1), out, ck)
        q.awaitTermination()
    batch = sorted(monthly_node_totals(rows).collect())
    streamed = sorted(current_node_monthly(spark, out).collect())
    assert len(batch) == len(streamed)
    for a, b in zip(batch, streamed):
        assert a.key == b.key and a.date == b.date and a.n_rows == b.n_rows
        assert a.last_loaded_at == b.last_loaded_at
        assert a.sales_actual == pytest.approx(b.sales_actual)
