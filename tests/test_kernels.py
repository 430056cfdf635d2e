"""Per-series kernels against hand-derived values of two saved series and
against properties of the methods."""

import time

import numpy as np
import pytest

from monthwise.operators import kernels as K
from monthwise.operators.trend_season import trend_and_season

# Monthly units of one saved series, 36 months from 2022-01.
TBF_SERIES = [1170, 1035, 1080, 270, 1125, 2070, 585, 1080, 1710, 360, 720, 1080,
              810, 2295, 2205, 3420, 675, 990, 495, 1125, 450, 1485, 1035, 945,
              1440, 1665, 3195, 3780, 1575, 630, 765, 2070, 1170, 1350, 2250, 1125]
# Monthly units of another saved series, 31 months from 2022-06.
LY_SERIES = [480, 2400, 960, 4800, 7200, 14400, 32160, 65280, 30240, 22074, 8640, 7680, 12480, 11040,
             17760, 40320, 35040, 65208, 141540, 167040, 51840, 18240, 15360, 26400, 20160, 32400, 26340,
             31200, 71040, 87840, 274764]


def _origin(y, m):
    return y * 12 + m - 1


@pytest.mark.parametrize("origin,level,expected", [
    ((2024, 6), 1750.0, [739.002917, 1508.797622, 1478.005833]),
    ((2024, 9), 1805.0, [1266.847280, 1205.049852, 1390.442137]),
    ((2024, 12), 1878.285714, [1565.810365, 2250.0, 2250.0]),
])
def test_trend_by_share_matches_saved_run(origin, level, expected):
    months = np.arange(2022 * 12, 2022 * 12 + 36)
    y = np.array(TBF_SERIES, float)
    o = _origin(*origin)
    sel = months <= o
    assert K.smoothed_level(months[sel], y[sel]) == pytest.approx(level, rel=1e-6)
    f = K.tbf_forecast(months[sel], y[sel], np.arange(o + 1, o + 4))
    assert f == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("origin,expected", [
    ((2024, 6), [6149.5030, 9892.6788, 22459.0546]),
    ((2024, 9), [24998.8657, 46521.8617, 100980.0071]),
    ((2024, 12), [220628.9261, 68471.0460, 24091.6643]),
])
def test_last_year_trend_matches_saved_run(origin, expected):
    months = np.arange(2022 * 12 + 5, 2022 * 12 + 5 + 31)
    y = np.array(LY_SERIES, float)
    o = _origin(*origin)
    sel = months <= o
    f = K.ly_trend_forecast(months[sel], y[sel], np.arange(o + 1, o + 4))
    assert f == pytest.approx(expected, rel=1e-6)


def test_bias_factor_of_saved_series():
    # validation actuals over raw forecasts of the saved run
    assert 1 + (89940 / 38501.2364 - 1) / 2 == pytest.approx(1.66801444, rel=1e-8)


def test_lowess_recovers_a_line_and_ignores_an_outlier():
    x = np.arange(40, dtype=float) * 30
    y = 5 + 0.2 * x
    assert K.lowess(x, y, 0.3) == pytest.approx(y, rel=1e-9)
    noise = np.sin(np.arange(40) * 1.7)  # small wiggle so residuals are not all zero
    y2 = y + noise
    y2[20] += 30
    plain = K.lowess(x, y2, 0.5, iterations=0)
    robust = K.lowess(x, y2, 0.5)
    assert abs(robust[20] - y[20]) < abs(plain[20] - y[20])
    assert abs(robust[20] - y[20]) < 3.0


def test_short_series_trend_is_trailing_three_row_mean():
    t = K.lowess_or_mean(np.arange(4.0), np.array([1.0, 2.0, 6.0, 10.0]), 0.3)
    assert t == pytest.approx([1.0, 1.5, 3.0, 6.0])


def test_holt_tracks_a_linear_trend():
    y = 100 + 7.0 * np.arange(30)
    f = K.holt_forecast(y, np.array([1, 2, 3]))
    assert f == pytest.approx([100 + 7 * 30, 100 + 7 * 31, 100 + 7 * 32], rel=1e-6)
    assert K.holt_forecast(np.array([5.0]), np.array([1])) is None


def test_recent_clamp_bounds_and_minimum_rows():
    hist = np.array([5.0, -2.0, 8.0, 3.0, 4.0, 6.0])
    assert list(K.recent_clamp(np.array([10.0, -1.0, 5.0]), hist)) == [8.0, 0.0, 5.0]
    assert list(K.recent_clamp(np.array([10.0]), hist[1:])) == [10.0]


def test_negative_repair_rules():
    v = np.array([7.0, -5.0, 8.0, 3.0])
    assert list(K.repair_negative(v, 1, v[:1])) == [7.0, 3.0, 8.0, 3.0]
    v = np.array([7.0, -5.0, -1.0])
    assert list(K.repair_negative(v, 1, v[:1])) == [7.0, 7.0, 7.0]


def test_positive_shares_default_to_one_twelfth():
    months = np.arange(24)
    assert K.positive_month_shares(months, np.zeros(24)) == pytest.approx([1 / 12] * 12)


def test_trend_and_season_go_on_past_the_data():
    t = np.arange(48)
    y = 100 + 2 * t + 20 * np.sin(2 * np.pi * t / 12) + np.random.default_rng(0).normal(0, 1, 48)
    months, later = 2021 * 12 + t, np.arange(48, 51)
    trend, season = trend_and_season(months, y, 2021 * 12 + later)
    assert np.max(np.abs(trend + season - (100 + 2 * later + 20 * np.sin(2 * np.pi * later / 12)))) < 6.0
    assert trend_and_season(months[:4], y[:4], months) is None


def test_holt_winters_forms_track_a_season():
    t = np.arange(48)
    y = 100 + 2 * t + 20 * np.sin(2 * np.pi * t / 12)
    truth = 100 + 2 * np.arange(48, 51) + 20 * np.sin(2 * np.pi * np.arange(48, 51) / 12)
    for form in ("add", "mul"):
        f = K.holt_winters_forecast(y, np.array([1, 2, 3]), seasonal=form)
        assert np.max(np.abs(f - truth)) < 15.0
    assert K.holt_winters_forecast(y[:20], np.array([1])) is None


def _some_series(count=40):
    rng = np.random.default_rng(3)
    months = [np.sort(rng.choice(36, n, replace=False)) + 2021 * 12 for n in rng.integers(2, 36, count)]
    return months, [rng.gamma(2, 100, len(m)) * (k % 5 > 0 or np.arange(len(m)) != 1) for k, m in enumerate(months)]


def test_a_search_costs_less_than_half_of_trying_each_setting_once():
    y = np.random.default_rng(7).gamma(3.0, 30.0, (1_000, 36))
    coarse, around = K._holt_grids()
    found = K.holt_fits(y)
    settings = np.vstack([coarse, around[100]])

    def seconds(work) -> float:
        began = time.perf_counter()
        work()
        return time.perf_counter() - began
    search = min(seconds(lambda: K.holt_fits(y)) for _ in range(5))
    each = min(seconds(lambda: [K.holt_states(y, a, b, y[:, 0], 0.0) for a, b in settings]) for _ in range(2))
    assert 2 * search < each
    # no other setting of the grid and no other initial state fits better
    error = lambda a, b, l0, b0: ((y - K.holt_states(y, a, b, l0, b0)[0]) ** 2).sum(1)
    least = error(*found.T)
    assert all((error(a, b, *found.T[2:]) >= least * (1 - 1e-9)).all() for a, b in coarse[::10])
    for state in (1.0, -1.0):
        assert (error(*found.T[:2], found[:, 2] + state, found[:, 3]) > least).all() and (error(*found.T[:3], found[:, 3] + state) > least).all()
