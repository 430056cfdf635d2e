"""Numerical kernels run inside the tasks that fit single series.

Each function is written from the published method, not from any library:
LOWESS (Cleveland 1979), Holt's linear method (Holt 1957) fitted by one-step
squared error, the trend-by-share and last-year-trend models, and the
recent-range clamp. The searches work on many series of the same length at
once, which NumPy does far faster than one after the other; no series has an
influence on another's result.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

import numpy as np

EPS = 1e-12
#: Numbers that one step of a search works on; more leave the processor's cache.
AT_ONCE = 1 << 14


def by_length(series: list[np.ndarray]) -> dict[int, list[int]]:
    """Positions of the series of each length."""
    found: dict[int, list[int]] = {}
    for k, y in enumerate(series):
        found.setdefault(len(y), []).append(k)
    return found


def portions(places: list[int], size: int):
    """The places in runs of at most ``size``, at least one each."""
    size = max(1, int(size))
    return (places[k:k + size] for k in range(0, len(places), size))


# ------------------------------------------------------------------ calendar

def month_number(d) -> int:
    d = _as_date(d)
    return d.year * 12 + d.month - 1


def month_from_number(m: int) -> dt.date:
    return dt.date(m // 12, m % 12 + 1, 1)


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    if isinstance(d, np.datetime64):
        return d.astype("datetime64[D]").astype(dt.date)
    return d.to_pydatetime().date() if hasattr(d, "to_pydatetime") else dt.date.fromisoformat(str(d)[:10])


def day_number(d) -> int:
    """Proleptic Gregorian ordinal (1 January of year 1 is 1)."""
    return _as_date(d).toordinal()


# -------------------------------------------------------------------- LOWESS

def _tricube(u):
    u = np.clip(np.abs(u), 0.0, 1.0)
    return (1.0 - u ** 3) ** 3


def lowess(x: np.ndarray, y: np.ndarray, frac: float, iterations: int = 3) -> np.ndarray:
    """Robust locally linear smoothing of y against sorted x, for one series
    or for rows of equally long ones.

    Each point is fitted from its k = floor(frac * n) nearest neighbours (a
    contiguous window in x order) with tricube distance weights times the
    robustness weights; after the first fit, ``iterations`` passes re-weight
    points by the bisquare of their residual over six median absolute
    residuals (only exactly fitted points keep weight when that median is 0).
    """
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    if y.ndim == 1:
        return lowess(x[None], y[None], frac, iterations)[0]
    n = y.shape[1]
    k = min(max(int(np.floor(frac * n + 1e-10)), 2), n)
    # a window moves on while the point it drops is farther than the one it takes
    left = (x[:, None, :n - k] + x[:, None, k:] < 2 * x[:, :, None]).sum(2)
    near = left[:, :, None] + np.arange(k)
    series = np.arange(len(y))[:, None, None]
    xs, ys = x[series, near], y[series, near]
    off = np.abs(xs - x[:, :, None])
    radius = np.maximum(off[:, :, 0], off[:, :, -1])
    nearness = np.where(radius[:, :, None] > 0, _tricube(off / np.where(radius > 0, radius, 1.0)[:, :, None]), 1.0)
    least = EPS * np.maximum(1.0, radius * radius)
    robust = np.ones_like(y)
    for it in range(iterations + 1):
        w = nearness * robust[series, near]
        sw = w.sum(2)
        some = np.where(sw > EPS, sw, 1.0)
        xm, ym = (w * xs).sum(2) / some, (w * ys).sum(2) / some
        dx = xs - xm[:, :, None]
        sxx = (w * dx ** 2).sum(2)
        slope = (w * dx * (ys - ym[:, :, None])).sum(2) / np.where(sxx > least, sxx, 1.0)
        fit = np.where(sw > EPS, np.where(sxx > least, ym + slope * (x - xm), ym), y)
        if it == iterations:
            break
        resid = np.abs(y - fit)
        s = np.median(resid, axis=1, keepdims=True)
        u = resid / np.where(s > 0, 6.0 * s, 1.0)
        robust = np.where(s > 0, np.where(u < 1.0, (1.0 - u ** 2) ** 2, 0.0), resid <= 0)
    return fit


def lowess_or_means(xs: list[np.ndarray], ys: list[np.ndarray], frac: float) -> list[np.ndarray]:
    """``lowess_or_mean`` of many series."""
    found: list = [None] * len(ys)
    for n, places in by_length(ys).items():
        for own in portions(places, 4 * AT_ONCE / max(n * n, 1)):
            fits = ([lowess_or_mean(xs[k], ys[k], frac) for k in own] if n < LOWESS_ROWS
                    else lowess(np.stack([xs[k] for k in own]), np.stack([ys[k] for k in own]), frac))
            for k, fit in zip(own, fits):
                found[k] = fit
    return found


#: Rows that a series needs for a LOWESS trend.
LOWESS_ROWS = 12


def lowess_or_mean(x: np.ndarray, y: np.ndarray, frac: float, min_rows: int = LOWESS_ROWS) -> np.ndarray:
    """LOWESS trend, or the trailing mean of up to 3 rows for short series."""
    y = np.asarray(y, dtype=float)
    if len(y) < min_rows:
        c = np.cumsum(np.insert(y, 0, 0.0))
        idx = np.arange(1, len(y) + 1)
        lo = np.maximum(idx - 3, 0)
        return (c[idx] - c[lo]) / (idx - lo)
    return lowess(x, y, frac)


# ---------------------------------------------------------------------- Holt

def _grid(step: float, lo_a=0.0, hi_a=1.0, lo_b_frac=0.0):
    alphas = np.round(np.arange(lo_a, hi_a + step / 2, step), 10)
    pairs = []
    for a in alphas:
        for b in np.round(np.arange(0.0, a + step / 2, step), 10):
            pairs.append((a, b))
    return np.array(pairs)


def _line(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level before the first value and slope of the least-squares line through each row of ``y``."""
    n = y.shape[1]
    at = np.arange(n) - (n - 1) / 2
    slope = y @ at / max(at @ at, 1.0)
    return y.mean(1) - slope * (n + 1) / 2, slope


def _least_squares_state(uu, uv, vv, cu, cv):
    """Initial level and trend with the smallest squared errors, from the sums
    of products of the errors without them (c) and of their effects (u, v)."""
    det = uu * vv - uv * uv
    ok = np.abs(det) > EPS * np.maximum(1.0, uu * vv)
    l0 = np.where(ok, (cu * vv - cv * uv) / np.where(ok, det, 1.0), np.where(uu > EPS, cu / np.maximum(uu, EPS), 0.0))
    return l0, np.where(ok, (uu * cv - uv * cu) / np.where(ok, det, 1.0), 0.0)


def _holt_sse(y: np.ndarray, params: np.ndarray) -> np.ndarray:
    """One-step SSE with the least-squares initial state for each (alpha, beta)
    of ``params`` (rows) and each series (rows of ``y``, here columns).

    The errors are linear in the values and in the initial state, in the same
    way for all series. So each pair's effects are computed once, the errors of
    all series are one matrix product, and a 2x2 solve finds the state. The
    values are taken from the series' straight line, which the method fits
    without error: the sums to subtract are then no larger than they need be."""
    a, ab = params[:, 0], params[:, 0] * params[:, 1]
    n = y.shape[1]
    # how much each later error falls with a unit of the initial level (first row) or trend
    fall = np.empty((n, 2, len(params)))
    level, trend = np.zeros((2, 2, len(params)))
    level[0] = trend[1] = 1.0
    for t in range(n):
        level = np.add(level, trend, out=fall[t])
        level, trend = level - a * level, trend - ab * level
    u, v = np.ascontiguousarray(fall.transpose(1, 2, 0))
    # an error moves the state that follows it
    moved = np.hstack([np.ones((len(params), 1)), -(a[:, None] * u + ab[:, None] * v)[:, :-1]])
    start, slope = _line(y)
    rest = np.hstack([np.zeros((len(y), n - 1)), y - start[:, None] - slope[:, None] * np.arange(1, n + 1)])
    earlier = np.lib.stride_tricks.sliding_window_view(rest, n, axis=1)[:, :, ::-1]
    e = (moved @ earlier.reshape(-1, n).T).reshape(len(params), *y.shape)
    cc, cu, cv = np.einsum("gst,gst->gs", e, e), np.einsum("gst,gt->gs", e, u), np.einsum("gst,gt->gs", e, v)
    uu, uv, vv = (np.einsum("gt,gt->g", p, q)[:, None] for p, q in ((u, u), (u, v), (v, v)))
    l0, b0 = _least_squares_state(uu, uv, vv, cu, cv)
    return np.maximum(cc - l0 * cu - b0 * cv, 0.0)


def _initial_states(y: np.ndarray, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares initial level and trend of each series with its own (alpha, beta)."""
    # in two equal columns, so that sums run over the months in order for a single series too
    a, ab = (np.repeat(p[:, None], 2, axis=1) for p in (params[:, 0], params[:, 0] * params[:, 1]))

    def errors(values: np.ndarray, l0: float, b0: float) -> np.ndarray:
        level, trend, out = np.full(a.shape, l0), np.full(a.shape, b0), np.empty((y.shape[1], *a.shape))
        for t in range(y.shape[1]):
            level += trend
            e = np.subtract(values[:, t, None], level, out=out[t])
            level += a * e
            trend += ab * e
        return out

    c, u, v = errors(y, 0.0, 0.0), -errors(np.zeros(y.shape), 1.0, 0.0), -errors(np.zeros(y.shape), 0.0, 1.0)
    l0, b0 = _least_squares_state(*[np.einsum("tsg,tsg->sg", p, q) for p, q in ((u, u), (u, v), (v, v), (c, u), (c, v))])
    return l0[:, 0], b0[:, 0]


@lru_cache(maxsize=1)
def _holt_grids() -> tuple[np.ndarray, np.ndarray]:
    """The coarse grid of (alpha, beta), and for each of its points the fine one around it."""
    params = _grid(0.05)
    around = []
    for a0, b0 in params:
        fine = []
        for a in np.arange(max(0.0, a0 - 0.05), min(1.0, a0 + 0.05) + 1e-9, 0.005):
            b = np.arange(max(0.0, b0 - 0.05), min(a, b0 + 0.05) + 1e-9, 0.005)
            fine.append(np.column_stack([np.full(len(b), a), np.minimum(b, a)]))
        around.append(np.vstack([np.round(np.vstack(fine), 6), [(a0, b0)]]))
    size = max(map(len, around))
    # filled up with the middle, which changes no search
    return params, np.stack([np.vstack([fine, np.repeat(fine[-1:], size - len(fine), axis=0)]) for fine in around])


def holt_fits(y: np.ndarray) -> np.ndarray:
    """Holt's linear method fitted to each row of ``y`` by one-step squared
    error over 0 <= beta <= alpha <= 1 (grid search refined around the best
    point) with least-squares initial state. Rows (alpha, beta, l0, b0)."""
    y = np.asarray(y, dtype=float)
    coarse, around = _holt_grids()
    middle, best = np.empty(len(y), dtype=int), np.empty((len(y), 2))
    at_once = 32 * AT_ONCE / max(y.shape[1], 1)
    for own in portions(range(len(y)), at_once / len(coarse)):
        middle[own.start:own.stop] = np.argmin(np.round(_holt_sse(y[own.start:own.stop], coarse), 9), axis=0)
    # series with the same middle share its fine grid
    for m in np.unique(middle):
        for own in portions(np.flatnonzero(middle == m), at_once / around.shape[1]):
            best[own] = around[m, np.argmin(np.round(_holt_sse(y[own], around[m]), 9), axis=0)]
    return np.column_stack([best, *_initial_states(y, best)])


def holt_fit(y: np.ndarray):
    """``holt_fits`` of one series: (alpha, beta, l0, b0)."""
    return tuple(float(v) for v in holt_fits(np.asarray(y, dtype=float)[None])[0])


def holt_states(y: np.ndarray, alpha, beta, l0, b0):
    """One-step fitted values and the final level and trend, of one series or
    of rows of equally long ones with their parameters."""
    y = np.asarray(y, dtype=float)
    lev, tr = l0, b0
    fitted = np.zeros(y.shape)
    for t in range(y.shape[-1]):
        fitted[..., t] = lev + tr
        new_lev = alpha * y[..., t] + (1 - alpha) * (lev + tr)
        tr = beta * (new_lev - lev) + (1 - beta) * tr
        lev = new_lev
    return fitted, lev, tr


def holt_forecasts(ys: list[np.ndarray], steps: list[np.ndarray]) -> list:
    """Forecasts ``steps`` months after the last value of many series; None
    for those with less than 2 values."""
    found: list = [None] * len(ys)
    for n, places in by_length(ys).items():
        if n < 2:
            continue
        y = np.stack([ys[k] for k in places]).astype(float)
        _, lev, tr = holt_states(y, *holt_fits(y).T)
        for k, l, b in zip(places, lev, tr):
            found[k] = l + np.asarray(steps[k], dtype=float) * b
    return found


def holt_forecast(y: np.ndarray, steps: np.ndarray):
    """``holt_forecasts`` of one series."""
    return holt_forecasts([np.asarray(y, dtype=float)], [steps])[0]


# ----------------------------------------------------------- share models

def dense(months: np.ndarray, y: np.ndarray):
    """Series on a dense month grid from its first to its last month, NaN
    where a month is missing."""
    m0, m1 = int(months.min()), int(months.max())
    out = np.full(m1 - m0 + 1, np.nan)
    out[months - m0] = y
    return np.arange(m0, m1 + 1), out


def without_gaps(months: np.ndarray, y: np.ndarray):
    """The series on every month from its first to its last. A missing month
    takes the value a year before or after, else one between its neighbours."""
    grid, full = dense(months, y)
    for shift in (12, -12):
        near = np.arange(len(full)) - shift
        inside = (near >= 0) & (near < len(full))
        fill = np.isnan(full) & inside
        full[fill] = full[near[fill]]
    return grid, np.where(np.isnan(full), np.interp(grid, months, y), full)


def moving_average(values: np.ndarray, window: int) -> np.ndarray:
    """Trailing mean over ``window`` positions, NaNs skipped, NaN when none."""
    known = ~np.isnan(values)
    near = np.arange(len(values))[:, None] + np.arange(window)
    within = lambda v: np.concatenate([np.zeros(window - 1), v])[near].sum(1)
    n = within(known.astype(float))
    return np.where(n > 0, within(np.where(known, values, 0.0)) / np.maximum(n, 1.0), np.nan)


def smoothed_levels(months: list[np.ndarray], ys: list[np.ndarray], ma_order: int = 9) -> np.ndarray:
    """Level of the share-based model for each series: the last one-step
    fitted value of Holt's method on the trailing ``ma_order``-month moving
    average (plain mean below ``ma_order`` rows)."""
    levels = np.array([y.mean() if len(y) < ma_order else np.nan for y in ys])
    long = [k for k, y in enumerate(ys) if len(y) >= ma_order]
    trends = [moving_average(dense(months[k], ys[k])[1], ma_order) for k in long]
    trends = [t[~np.isnan(t)] for t in trends]
    for places in by_length(trends).values():
        y = np.stack([trends[k] for k in places])
        fitted, _, _ = holt_states(y, *holt_fits(y).T)
        levels[[long[k] for k in places]] = fitted[:, -1]
    return levels


def smoothed_level(months: np.ndarray, y: np.ndarray, ma_order: int = 9) -> float:
    """``smoothed_levels`` of one series."""
    return float(smoothed_levels([months], [np.asarray(y, dtype=float)], ma_order)[0])


def positive_month_shares(months: np.ndarray, y: np.ndarray) -> np.ndarray:
    """12 shares: mean positive value per month of the year over the sum of
    those means; 1/12 where a month (or the whole series) has none."""
    shares = np.full(12, 1.0 / 12)
    pos = y > 0
    if not pos.any():
        return shares
    moy = months[pos] % 12
    n = np.bincount(moy, minlength=12)
    means = np.bincount(moy, weights=y[pos], minlength=12) / np.maximum(n, 1)
    return np.where(n > 0, means / means.sum(), shares)


def recent_clamp(values: np.ndarray, history: np.ndarray, rows: int = 6) -> np.ndarray:
    """Clamp into [max(min, 0), max] of the last ``rows`` history values,
    upper bound first; no clamp with fewer values."""
    if len(history) < rows:
        return values
    recent = history[-rows:]
    hi, lo = recent.max(), max(recent.min(), 0.0)
    return np.where(values > hi, hi, np.where(values < lo, lo, values))


def tbf_forecasts(months: list[np.ndarray], ys: list[np.ndarray], targets: list[np.ndarray]) -> list:
    """Trend-by-share forecasts for target month numbers: 12 x smoothed
    level x the target month's positive-sales share, floored at 0, then
    clamped to the recent range. None for series of less than 3 values."""
    found: list = [None] * len(ys)
    fit = [k for k, y in enumerate(ys) if len(y) >= 3]
    for k, level in zip(fit, smoothed_levels([months[k] for k in fit], [ys[k] for k in fit])):
        share = positive_month_shares(months[k], ys[k])[targets[k] % 12]
        found[k] = recent_clamp(np.maximum(12.0 * level * share, 0.0), ys[k])
    return found


def tbf_forecast(months: np.ndarray, y: np.ndarray, targets: np.ndarray) -> np.ndarray | None:
    """``tbf_forecasts`` of one series."""
    return tbf_forecasts([months], [y], [targets])[0]


def repair_negative(values: np.ndarray, start: int, before: np.ndarray) -> np.ndarray:
    """From index ``start`` on, negatives take the smallest positive value
    of that span, else the last value before it (kept if there is none)."""
    out = values.copy()
    span = values[start:]
    if start == 0 or len(span) == 0:
        return out
    pos = span[span > 0]
    repl = pos.min() if len(pos) else (before[-1] if len(before) else np.nan)
    if np.isnan(repl):
        return out
    neg = np.where(span < 0)[0] + start
    out[neg] = repl
    return out


def day_numbers(months: np.ndarray) -> np.ndarray:
    """``day_number`` of the first day of each month."""
    first = (np.asarray(months) - 1970 * 12).astype("datetime64[M]").astype("datetime64[D]")
    return first.astype(np.int64).astype(float) + dt.date(1970, 1, 1).toordinal()


def ly_trend_forecasts(months: list[np.ndarray], ys: list[np.ndarray], targets: list[np.ndarray],
                       frac: float = 0.6, extend: int = 12) -> list:
    """Last-year trend forecasts (None for series of less than 13 rows).

    LOWESS trend against day numbers, continued ``extend`` months past the
    last row along its final per-day slope and repaired where negative;
    each month's forecast is its calendar year's summed trend times last
    year's share of that month (the value 12 rows earlier over the previous
    calendar year's total), shares carried forward where undefined.
    """
    found: list = [None] * len(ys)
    fit = [k for k, y in enumerate(ys) if len(y) >= 13]
    trends = lowess_or_means([day_numbers(months[k]) for k in fit], [ys[k] for k in fit], frac)
    for k, trend in zip(fit, trends):
        found[k] = _extended_by_last_year(months[k], ys[k], trend, targets[k], extend)
    return found


def ly_trend_forecast(months: np.ndarray, y: np.ndarray, targets: np.ndarray,
                      frac: float = 0.6, extend: int = 12) -> np.ndarray | None:
    """``ly_trend_forecasts`` of one series."""
    return ly_trend_forecasts([months], [y], [targets], frac, extend)[0]


def _extended_by_last_year(months, y, trend, targets, extend: int) -> np.ndarray:
    n = len(y)
    all_m = np.concatenate([months, months[-1] + np.arange(1, extend + 1)])
    x = day_numbers(all_m)
    slope = (trend[-1] - trend[-2]) / (x[n - 1] - x[n - 2])
    all_t = np.concatenate([trend, trend[-1] + slope * (x[n:] - x[n - 1])])
    all_t = repair_negative(all_t, n - 1, y[: n - 1])
    years = all_m // 12 - months[0] // 12
    total = np.bincount(years, weights=np.concatenate([np.nan_to_num(y), np.zeros(extend)]))
    # a year without months has no total
    total = np.where(np.bincount(years) > 0, total, np.nan)
    previous = np.where(years > 0, total[years - 1], np.nan)
    last_year = np.concatenate([np.full(12, np.nan), y, np.full(extend, np.nan)])[:n + extend]
    share = _ffill(np.where(previous != 0, last_year / np.where(previous != 0, previous, 1.0), np.nan))
    out = np.bincount(years, weights=all_t)[years] * share
    at = np.minimum(np.searchsorted(all_m, targets), len(all_m) - 1)
    return np.where(all_m[at] == targets, out[at], np.nan)


def _ffill(a: np.ndarray) -> np.ndarray:
    last = np.maximum.accumulate(np.where(np.isnan(a), 0, np.arange(len(a))))
    return a[last]


# ------------------------------------------------------------- Holt-Winters

#: Grid of (alpha, beta, gamma) that Holt-Winters fits are searched on.
SEASONAL_GRID = np.array([(a, b, g) for a in np.arange(0.05, 1.0, 0.15) for b in np.arange(0.0, a + 1e-9, 0.1)
                          for g in np.arange(0.0, 1.0 - a + 1e-9, 0.15)])


def _additive_pass(y, a, b, g, lev, tr, seas, renewed: bool = False):
    """Errors and last state of additive Holt-Winters from an initial state.
    Months come first in ``y`` and ``seas``. ``renewed`` measures the season
    against the trend after its update."""
    seas, errors = list(seas), []
    for t, yt in enumerate(y):
        s = seas[t % len(seas)]
        ahead = lev + tr
        errors.append(yt - ahead - s)
        new_lev = a * (yt - s) + (1 - a) * ahead
        new_tr = b * (new_lev - lev) + (1 - b) * tr
        seas[t % len(seas)] = g * (yt - lev - (new_tr if renewed else tr)) + (1 - g) * s
        lev, tr = new_lev, new_tr
    return np.stack(errors), lev, tr, seas


@lru_cache(maxsize=64)
def _additive_design(n: int, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Errors are affine in the initial level, trend and m seasonal states:
    for each point of the grid, the matrix that takes these states to the
    fitted values of ``n`` months, and its pseudo-inverse."""
    a, b, g = SEASONAL_GRID.T[:, :, None]
    unit = np.eye(2 + m)[:, None, :] + np.zeros_like(a)
    errors, *_ = _additive_pass(np.zeros((n, 1, 1)), a, b, g, unit[0], unit[1], unit[2:])
    design = -errors.transpose(1, 0, 2)
    return design, np.linalg.pinv(design, rcond=np.finfo(float).eps * max(n, 2 + m))


def _additive_states(y: np.ndarray, m: int):
    """Last level, trend and season of each series (columns of ``y``) with its best parameters and initial state."""
    a, b, g = SEASONAL_GRID.T[:, :, None]
    design, inverse = _additive_design(len(y), m)
    none = np.zeros((len(SEASONAL_GRID), y.shape[1]))
    errors, *_ = _additive_pass(y[:, None, :], a, b, g, none, none, [none] * m)
    errors = errors.transpose(1, 0, 2)
    start = inverse @ errors
    rest = errors - design @ start
    best = np.argmin(np.einsum("gts,gts->gs", rest, rest), axis=0)
    start = start[best, :, np.arange(y.shape[1])].T
    return _additive_pass(y, *SEASONAL_GRID[best].T, start[0], start[1], start[2:], renewed=True)[1:]


def _multiplicative_states(y: np.ndarray, m: int):
    """Last level, trend and season of each series (columns of ``y``) with its best parameters."""
    a, b, g = SEASONAL_GRID.T[:, :, None]
    first, second = y[:m].mean(0), y[m:2 * m].mean(0)
    lev, tr, sse = first, (second - first) / m, 0.0
    seas = list(y[:m] / first)
    for t, yt in enumerate(y):
        s = seas[t % m]
        ahead = lev + tr
        sse = sse + (yt - ahead * s) ** 2
        new_lev = a * yt / s + (1 - a) * ahead
        tr = b * (new_lev - lev) + (1 - b) * tr
        seas[t % m] = g * yt / (lev + tr) + (1 - g) * s
        lev = new_lev
    best = np.argmin(np.where(np.isnan(sse), np.inf, sse), axis=0), np.arange(y.shape[1])
    return lev[best], tr[best], [s[best] for s in seas]


def holt_winters_forecasts(ys: list[np.ndarray], steps: list[np.ndarray], m: int = 12, seasonal: str = "add") -> list:
    """Holt-Winters with additive or multiplicative season of period ``m``
    for many series, parameters by grid search on one-step squared error.
    None for series of less than two full seasons, an error for those that a
    multiplicative season can't describe."""
    found: list = [None] * len(ys)
    states = _additive_states if seasonal == "add" else _multiplicative_states
    for n, places in by_length(ys).items():
        if n < 2 * m:
            continue
        if seasonal != "add":
            for k in places:
                if (ys[k] <= 0).any():
                    found[k] = ValueError("multiplicative season needs positive values")
            places = [k for k in places if found[k] is None]
        for own in portions(places, AT_ONCE / len(SEASONAL_GRID)):
            with np.errstate(all="ignore"):
                lev, tr, seas = states(np.stack([ys[k] for k in own], axis=1), m)
            for j, k in enumerate(own):
                h = np.asarray(steps[k], dtype=int)
                season = np.array([s[j] for s in seas])[(n + h - 1) % m]
                found[k] = lev[j] + h * tr[j] + season if seasonal == "add" else (lev[j] + h * tr[j]) * season
    return found


def holt_winters_forecast(y: np.ndarray, steps: np.ndarray, m: int = 12, seasonal: str = "add"):
    """``holt_winters_forecasts`` of one series."""
    found = holt_winters_forecasts([np.asarray(y, dtype=float)], [steps], m, seasonal)[0]
    if isinstance(found, Exception):
        raise found
    return found
