"""Backtest, bias correction, champion choice and result tables.

Design: one aggregation per (scope, key) turns a prepared panel into a
*series state* row: split sizes, the series as a month -> value map (a
series is at most a few hundred months, so the map is bounded), and for
each origin the Naive value and month-by-month sums of the six months up to
the origin. Every simple prediction, every error and every summary row is
then a narrow expression of that state: the panel is shuffled once by key
and nothing is joined back against it.

``scope`` columns (for example a request id) let one plan run many
independent backtests side by side; run parameters are the columns
``_vc``, ``_tc``, ``_fc`` (cutoffs) and ``_h`` (horizon), literal for a
single run and per row for many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.config import RunWindow, SIMPLE_MODELS
from monthwise.functions import month_index, month_seq

RUN_COLUMNS = ["_vc", "_tc", "_fc", "_h"]
PERIODS = [("validation", "_vc"), ("testing", "_tc"), ("forecasting", "_fc")]
#: Candidates from this priority on only win when no other one is complete.
RESERVE_PRIORITY = 1_000_000
#: Longest look-back of the simple window models (L6M).
LOOKBACK = 6


def with_run(panel: DataFrame, window: RunWindow) -> DataFrame:
    """Attach one run's cutoffs and horizon as literal columns."""
    return panel.select(
        "*",
        F.lit(window.validation_cutoff).alias("_vc"), F.lit(window.test_cutoff).alias("_tc"),
        F.lit(window.forecast_cutoff).alias("_fc"), F.lit(int(window.horizon)).alias("_h"),
    )


def _steps(period: str) -> Column:
    """Number of target months predicted from a period's origin."""
    if period == "validation":
        return (month_index("_tc") - month_index("_vc")).cast("int")
    if period == "testing":
        return (month_index("_fc") - month_index("_tc")).cast("int")
    return F.col("_h").cast("int")


def series_state(panel: DataFrame, value: str = "y", scope: list[str] | None = None) -> DataFrame:
    """One row per (scope, key) with split sizes, the series map and the
    per-origin Naive value and look-back sums. ``panel`` carries the run
    columns (see ``with_run``)."""
    scope = list(scope or [])
    d, y = F.col("date"), F.col(value)
    vc, tc, fc = F.col("_vc"), F.col("_tc"), F.col("_fc")
    aggs = [
        F.min("date").alias("first_month"),
        F.min("seasonal").alias("seasonal"),
        F.min("hist_range").alias("hist_range"),
        F.count_if(d <= vc).alias("n_train"),
        F.count_if((d > vc) & (d <= tc)).alias("n_val"),
        F.count_if((d > tc) & (d <= fc)).alias("n_test"),
        F.count_if(d <= fc).alias("n_hist"),
        F.map_from_entries(F.collect_list(F.struct(d, y))).alias("series"),
    ]
    if "candidates" in panel.columns:
        aggs.append(F.first("candidates").alias("candidates"))
    for period, oc in PERIODS:
        o = F.col(oc)
        back = month_index(o) - month_index(d)
        aggs.append(F.max_by(y, F.when(d <= o, d)).alias(f"{period}_naive"))
        aggs.append(F.array(*[F.coalesce(F.sum(F.when(back == k, y)), F.lit(0.0))
                              for k in range(LOOKBACK)]).alias(f"{period}_sums"))
        aggs.append(F.array(*[F.count(F.when(back == k, F.lit(1)))
                              for k in range(LOOKBACK)]).alias(f"{period}_cnts"))
    # run columns are constant per scope: carry them instead of grouping by
    # them, so the state is hash-partitioned by (scope, key) alone and every
    # later per-key step reuses that partitioning
    aggs += [F.first(c).alias(c) for c in RUN_COLUMNS]
    state = panel.groupBy(*scope, "key").agg(*aggs)
    fallback = (F.col("n_train") < 3) | (F.col("n_val") == 0)
    return state.withColumn("fallback", fallback)


def _window_mean(sums: Column, cnts: Column, width: int, h: Column, naive: Column) -> Column:
    """Mean of the months in [target - width, target) that are on or before
    the origin (target = origin + h): look-back buckets 0 .. width - h.
    An empty window gives the Naive value."""
    n = F.greatest(F.lit(width) - h + 1, F.lit(0))
    s = F.aggregate(F.slice(sums, 1, n), F.lit(0.0), lambda a, x: a + x)
    c = F.aggregate(F.slice(cnts, 1, n), F.lit(0).cast("bigint"), lambda a, x: a + x)
    return F.when((h <= width) & (c > 0), s / c).otherwise(naive)


def simple_predictions(state: DataFrame, scope: list[str] | None = None,
                       models: list[str] | None = None, periods: list[str] | None = None,
                       honour_fallback: bool = True) -> DataFrame:
    """Long predictions of L3M, L6M and Naive for every origin and step:
    (scope, key, model, priority, period, origin, h, date, pred). Fallback
    keys get only Naive's forecasting rows unless ``honour_fallback`` is
    false. ``periods`` restricts the origins (default all three)."""
    scope = list(scope or [])
    models = list(models or SIMPLE_MODELS)
    periods = list(periods or [p for p, _ in PERIODS])
    per_origin = F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(oc).alias("origin"), _steps(p).alias("steps"),
                 F.col(f"{p}_naive").alias("naive"), F.col(f"{p}_sums").alias("sums"),
                 F.col(f"{p}_cnts").alias("cnts"))
        for p, oc in PERIODS
    ])
    fallback = F.col("fallback") if honour_fallback else F.lit(False)
    o = state.select(*scope, "key", fallback.alias("fallback"), F.explode(per_origin).alias("o"), "series",
                     *(["candidates"] if "candidates" in state.columns else []))
    o = o.where(F.col("o.period").isin(*periods))
    o = o.where(~F.col("fallback") | (F.col("o.period") == "forecasting"))
    extra = ["candidates"] if "candidates" in state.columns else []
    steps = o.select(*scope, "key", "fallback", "o", "series", *extra,
                     F.explode(F.sequence(F.lit(1), F.col("o.steps"))).alias("h"))
    h = F.col("h")
    naive = F.col("o.naive")
    formulas = {
        "L3M": _window_mean(F.col("o.sums"), F.col("o.cnts"), 3, h, naive),
        "L6M": _window_mean(F.col("o.sums"), F.col("o.cnts"), 6, h, naive),
        "Naive": naive,
    }
    cands = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(i + 1).alias("priority"),
                               formulas[m].cast("double").alias("pred"))
                      for i, m in enumerate(models)])
    target = F.add_months(F.col("o.origin"), h)
    rows = steps.select(
        *scope, "key", "fallback", *extra, F.col("o.period").alias("period"), F.col("o.origin").alias("origin"), "h",
        target.alias("date"), F.try_element_at("series", target).alias("actual"), F.explode(cands).alias("c"),
    )
    rows = rows.where(~F.col("fallback") | (F.col("c.model") == "Naive"))
    priority = F.col("c.priority")
    if "candidates" in state.columns:
        # routed run: keep the key's candidates (and the fallback's Naive),
        # with the priority its rule gives them
        routed = F.try_element_at(F.map_from_entries(F.col("candidates")), F.col("c.model"))
        rows = rows.withColumn("_prio", routed).where(F.col("_prio").isNotNull() | F.col("fallback"))
        priority = F.coalesce(F.col("_prio"), F.col("c.priority"))
    return rows.select(*scope, "key", F.col("c.model").alias("model"), priority.cast("int").alias("priority"),
                       "period", "origin", "h", "date", F.col("c.pred").alias("pred"), "actual")


def candidate_forecasts(state: DataFrame, outputs: DataFrame, minimum_months: dict[str, int]) -> DataFrame:
    """A row for each forecast that the candidates other than the simple
    models owe: (key, model, priority, period, origin, h, date, pred,
    n_months, status, message). ``outputs`` has (key, model, period, h, pred,
    message) and may lack some. ``status`` is 'too_short' for a model with
    fewer than its minimum months up to the origin, which then counts as
    having no forecast, 'ok' with a forecast, else 'failed'.
    """
    n_months = {"validation": F.col("n_train"), "testing": F.col("n_train") + F.col("n_val"), "forecasting": F.col("n_hist")}
    origins = F.array(*[F.struct(F.lit(p).alias("period"), F.col(oc).alias("origin"), _steps(p).alias("steps"), n_months[p].alias("n_months"))
                        for p, oc in PERIODS])
    owed = (state.where(~F.col("fallback"))
            .select("key", F.explode(F.filter("candidates", lambda c: ~c["model"].isin(*SIMPLE_MODELS))).alias("c"), origins.alias("o"))
            .select("key", "c", F.explode("o").alias("o")).select("key", "c", "o", F.explode(F.sequence(F.lit(1), F.col("o.steps"))).alias("h"))
            .select("key", "c.model", F.col("c.priority").cast("int").alias("priority"), "o.period", "o.origin", "h",
                    F.add_months("o.origin", F.col("h")).alias("date"), F.col("o.n_months").alias("n_months")))
    least = F.coalesce(*[F.when(F.col("model") == m, n) for m, n in minimum_months.items()])
    found = owed.join(outputs.select("key", "model", "period", "h", F.nanvl("pred", F.lit(None).cast("double")).alias("found"), "message"),
                      ["key", "model", "period", "h"], "left")
    short = F.coalesce(F.col("n_months") < least, F.lit(False))
    return found.select(
        "key", "model", "priority", "period", "origin", "h", "date", F.when(~short, F.col("found")).alias("pred"), "n_months",
        F.when(short, "too_short").when(F.col("found").isNotNull(), "ok").otherwise("failed").alias("status"),
        F.when(short | F.col("found").isNotNull(), F.lit(None)).when(least.isNull(), "unknown model")
        .otherwise(F.coalesce("message", F.lit("no forecast"))).alias("message"))


def model_errors(preds: DataFrame, state: DataFrame, scope: list[str] | None = None, with_future: bool = False) -> DataFrame:
    """Per non-fallback (scope, key, model): validation and test MAE (a
    missing actual or prediction counts 0), the validation bias factor, the
    bias-adjusted test MAE and both totals. ``complete`` is false when the
    model left a validation or testing month without a prediction, or a
    future one if ``with_future``.

    The bias factor uses validation months that have an actual: bias is
    (a - f) / a (0 when a = 0); if the non-zero biases share one sign it is
    1 + (sum a / sum f - 1) / 2, else 1; also 1 for a zero sum or a missing
    prediction.

    One aggregation per (scope, key, model): the testing months' (a, f)
    pairs (a handful per series) are kept as an array so the adjusted error
    can use the factor computed in the same pass. Predictions that carry
    their ``actual`` need no lookup; others read it from the state.
    """
    scope = list(scope or [])
    # fallback series have no validation or testing predictions at all
    p = preds if with_future else preds.where(F.col("period").isin("validation", "testing"))
    if "actual" not in p.columns:
        st = state.where(~F.col("fallback")).select(*scope, "key", "series")
        p = p.join(st, [*scope, "key"]).withColumn("actual", F.try_element_at("series", F.col("date")))
    a, f = F.col("actual"), F.col("pred")
    is_val = F.col("period") == "validation"
    is_test = F.col("period") == "testing"
    seen = is_val & a.isNotNull()
    bias = F.when(a == 0, F.lit(0.0)).otherwise((a - f) / a)
    a0, f0 = F.coalesce(a, F.lit(0.0)), F.coalesce(f, F.lit(0.0))
    e = p.groupBy(*scope, "key", "model", "priority").agg(
        F.avg(F.when(is_val, F.abs(a0 - f0))).alias("val_error"),
        F.avg(F.when(is_test, F.abs(a0 - f0))).alias("test_error"),
        F.collect_list(F.when(is_test, F.struct(a0.alias("a"), f.alias("f")))).alias("_test"),
        F.sum(F.when(seen, a)).alias("_sa"), F.sum(F.when(seen, f)).alias("_sf"),
        F.count(F.when(seen & (bias > 0), F.lit(1))).alias("_npos"),
        F.count(F.when(seen & (bias < 0), F.lit(1))).alias("_nneg"),
        F.count(F.when(seen & f.isNull(), F.lit(1))).alias("_nnull"),
        (F.count_if(f.isNull()) == 0).alias("complete"),
    )
    sa, sf = F.col("_sa"), F.col("_sf")
    factor = (
        F.when((F.col("_nnull") > 0) | sa.isNull() | (sa == 0) | (sf == 0)
               | ((F.col("_npos") > 0) & (F.col("_nneg") > 0)), F.lit(1.0))
        .otherwise(F.lit(1.0) + (sa / sf - F.lit(1.0)) / F.lit(2.0))
    )
    e = e.withColumn("bias_factor", factor)
    n_test = F.size("_test")
    adj_sum = F.aggregate("_test", F.lit(0.0),
                          lambda acc, x: acc + F.abs(x["a"] - F.coalesce(x["f"] * F.col("bias_factor"), F.lit(0.0))))
    e = e.withColumn("adj_test_error", F.when(n_test > 0, adj_sum / n_test))
    return e.select(
        *scope, "key", "model", "priority", "val_error", "test_error", "adj_test_error",
        (F.col("val_error") + F.col("test_error")).alias("total_error_raw"),
        (F.col("val_error") + F.col("adj_test_error")).alias("total_error_adj"),
        "bias_factor", "complete",
    )


def champions(errors: DataFrame, scope: list[str] | None = None, fallback_model: str = "Naive") -> DataFrame:
    """Per key, the model with the smallest total error (rounded to 6
    decimals; ties to the lower priority), raw and bias-adjusted, with their
    bias factors. Models with complete predictions win over incomplete
    ones; a key without any scored model gets ``fallback_model``."""
    scope = list(scope or [])
    ok = errors.where(F.col("total_error_raw").isNotNull() & F.col("total_error_adj").isNotNull())

    def pick(err: Column) -> Column:
        # complete candidates first; a model that left months unpredicted
        # can only win when no candidate is complete
        return F.min_by(F.struct("model", "bias_factor"),
                        F.struct(~F.col("complete"), F.col("priority") >= RESERVE_PRIORITY, F.round(err, 6), F.col("priority")))

    c = ok.groupBy(*scope, "key").agg(
        pick(F.col("total_error_raw")).alias("_raw"), pick(F.col("total_error_adj")).alias("_adj"))
    return c.select(
        *scope, "key",
        F.col("_raw.model").alias("best_model_raw"), F.col("_adj.model").alias("best_model_bias_adj"),
        F.col("_raw.bias_factor").alias("raw_factor"), F.col("_adj.bias_factor").alias("adj_factor"),
    )


def series_results(state: DataFrame, preds: DataFrame, errors: DataFrame,
                   scope: list[str] | None = None) -> DataFrame:
    """Per key everything the result tables need: the state, the champions
    and factors (Naive and 1 for keys without a backtest), and all
    predictions and bias factors as bounded per-key maps."""
    scope = list(scope or [])
    keycols = [*scope, "key"]
    champs = champions(errors, scope)
    factors = errors.groupBy(*keycols).agg(
        F.map_from_entries(F.collect_list(F.struct("model", "bias_factor"))).alias("factors"))
    pmap = preds.groupBy(*keycols).agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("model", "date"), F.col("pred")))).alias("preds"))
    r = state.join(champs, keycols, "left").join(factors, keycols, "left").join(pmap, keycols, "left")
    return r.select(
        "*",
    ).withColumn("best_model_raw", F.coalesce("best_model_raw", F.lit("Naive"))) \
     .withColumn("best_model_bias_adj", F.coalesce("best_model_bias_adj", F.lit("Naive"))) \
     .withColumn("raw_factor", F.coalesce("raw_factor", F.lit(1.0))) \
     .withColumn("adj_factor", F.coalesce("adj_factor", F.lit(1.0)))


def _period_of(d: Column) -> Column:
    return (
        F.when(d <= F.col("_vc"), F.lit("train"))
        .when(d <= F.col("_tc"), F.lit("validation"))
        .when(d <= F.col("_fc"), F.lit("testing"))
        .otherwise(F.lit("forecasting"))
    )


def result_grid(results: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """One row per key and month from its first month to the last forecast
    month, with period and actual value, keeping the per-key maps."""
    scope = list(scope or [])
    last = F.add_months(F.col("_fc"), F.col("_h"))
    g = results.select("*", F.explode(month_seq(F.col("first_month"), last)).alias("_d"))
    return g.withColumn("period", _period_of(F.col("_d"))) \
            .withColumn("actual_value", F.try_element_at("series", F.col("_d")))


def _pred_of(model: Column, d: Column) -> Column:
    return F.try_element_at("preds", F.struct(model.alias("model"), d.alias("date")))


SUMMARY_COLUMNS = [
    "date", "key", "seasonal", "hist_range", "actual_value",
    "fcst_best_raw_model_unadjusted", "fcst_best_raw_model_adjusted", "fcst_best_adj_model_adjusted",
    "best_model_raw", "best_model_bias_adj", "period",
]


def summary_rows(results: DataFrame, scope: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Summary rows: the raw champion's prediction, unadjusted and scaled by
    its bias factor, and the adjusted champion's scaled prediction. In
    validation the predictions are unscaled; in train they are NULL."""
    scope = list(scope or [])
    g = result_grid(results, scope)
    d = F.col("_d")
    period = F.col("period")
    raw = _pred_of(F.col("best_model_raw"), d)
    adj = _pred_of(F.col("best_model_bias_adj"), d)
    scaled = period.isin("testing", "forecasting")
    in_train = period == "train"
    return g.select(
        *scope, d.alias("date"), "key", "seasonal", "hist_range", "actual_value",
        F.when(~in_train, raw).alias("fcst_best_raw_model_unadjusted"),
        F.when(scaled, raw * F.col("raw_factor")).when(~in_train, raw).alias("fcst_best_raw_model_adjusted"),
        F.when(scaled, adj * F.col("adj_factor")).when(~in_train, adj).alias("fcst_best_adj_model_adjusted"),
        "best_model_raw", "best_model_bias_adj", "period", *(extra or []),
    )


def detail_rows(results: DataFrame, models: list[str], scope: list[str] | None = None,
                extra: list[str] | None = None) -> DataFrame:
    """Wide rows: each model's raw prediction and, in testing and
    forecasting months of backtested keys, its prediction times its bias
    factor; NULL where the model did not run."""
    scope = list(scope or [])
    g = result_grid(results, scope)
    d = F.col("_d")
    scaled = F.col("period").isin("testing", "forecasting") & ~F.col("fallback")
    cols = [F.col(c) for c in (extra or [])]
    for m in models:
        cols.append(_pred_of(F.lit(m), d).alias(f"{m}_pred"))
    for m in models:
        fac = F.try_element_at("factors", F.lit(m))
        cols.append(F.when(scaled, _pred_of(F.lit(m), d) * fac).alias(f"{m}_adj_pred"))
    return g.select(*scope, "key", d.alias("date"), "period", "actual_value", *cols)


def monthly_totals(summary: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Per month: actuals and the three champion forecasts summed over keys
    (NULL when every value is NULL) and the number of keys."""
    scope = list(scope or [])
    return summary.groupBy(*scope, "date").agg(
        F.sum("actual_value").alias("actual_value"),
        F.sum("fcst_best_raw_model_unadjusted").alias("fcst_best_raw_model_unadjusted"),
        F.sum("fcst_best_raw_model_adjusted").alias("fcst_best_raw_model_adjusted"),
        F.sum("fcst_best_adj_model_adjusted").alias("fcst_best_adj_model_adjusted"),
        F.count(F.lit(1)).alias("n_keys"),
    )


def run_status(state: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """How a run treats each key: 'no_history' (nothing up to the forecast
    cutoff), 'fallback' (fewer than 3 training months or no validation
    month) or 'backtested', with its split sizes."""
    scope = list(scope or [])
    status = (
        F.when(F.col("n_hist") == 0, F.lit("no_history"))
        .when(F.col("fallback"), F.lit("fallback"))
        .otherwise(F.lit("backtested"))
    )
    return state.select(*scope, "key", status.alias("status"), F.col("n_train").alias("n_train_months"),
                        F.col("n_val").alias("n_validation_months"), F.col("n_test").alias("n_test_months"))


def short_history_fallback(state: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Keys too short to backtest with the Naive value for each future month
    (NULL when the key has no month up to the forecast cutoff)."""
    scope = list(scope or [])
    fb = state.where(F.col("fallback"))
    return fb.select(
        *scope, "key", F.explode(F.sequence(F.lit(1), F.col("_h"))).alias("h"),
        "forecasting_naive", "n_train", "_fc",
    ).select(*scope, "key", F.add_months("_fc", F.col("h")).alias("date"),
             F.col("forecasting_naive").alias("pred"), F.col("n_train").alias("n_train_months"))


def champion_error_summary(summary: DataFrame, state: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Pooled MAE and WAPE of the raw and the adjusted champion per period,
    over backtested keys; a missing actual counts 0."""
    scope = list(scope or [])
    keys = state.where(~F.col("fallback")).select(*scope, "key")
    s = summary.where(F.col("period").isin("validation", "testing")).join(keys, [*scope, "key"], "left_semi")
    champ = F.explode(F.array(
        F.struct(F.lit("raw").alias("champion"), F.col("fcst_best_raw_model_unadjusted").alias("f")),
        F.struct(F.lit("adjusted").alias("champion"), F.col("fcst_best_adj_model_adjusted").alias("f")),
    ))
    x = s.select(*scope, "period", F.coalesce("actual_value", F.lit(0.0)).alias("a"), champ.alias("c"))
    err = F.abs(F.col("a") - F.coalesce(F.col("c.f"), F.lit(0.0)))
    agg = x.groupBy(*scope, "period", F.col("c.champion").alias("champion")).agg(
        F.count(F.lit(1)).alias("n_points"), F.avg(err).alias("mae"),
        F.sum(err).alias("_abs"), F.sum("a").alias("_act"))
    return agg.select(*scope, "period", "champion", "n_points", "mae",
                      F.when(F.col("_act") != 0, F.col("_abs") / F.col("_act")).alias("wape"))
