"""Run parameters shared by the operators."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class RunWindow:
    """Three inclusive month-start cutoffs and a horizon.

    Months up to ``validation_cutoff`` train; the months after each cutoff up
    to the next are predicted from that cutoff (the *origin*): validation from
    the validation cutoff, testing from the test cutoff and ``horizon`` future
    months from the forecast cutoff.
    """

    validation_cutoff: dt.date
    test_cutoff: dt.date
    forecast_cutoff: dt.date
    horizon: int = 3

    def __post_init__(self):
        for name in ("validation_cutoff", "test_cutoff", "forecast_cutoff"):
            object.__setattr__(self, name, _as_date(getattr(self, name)))
        if not (self.validation_cutoff < self.test_cutoff < self.forecast_cutoff):
            raise ValueError("cutoffs must satisfy validation < test < forecast")
        for name in ("validation_cutoff", "test_cutoff", "forecast_cutoff"):
            if getattr(self, name).day != 1:
                raise ValueError(f"{name} must be the first day of a month")
        if self.horizon is None or self.horizon < 1:
            raise ValueError("horizon must be at least 1")

    @property
    def origins(self) -> list[tuple[str, dt.date]]:
        """(period, origin) pairs in time order."""
        return [
            ("validation", self.validation_cutoff),
            ("testing", self.test_cutoff),
            ("forecasting", self.forecast_cutoff),
        ]

    @property
    def last_month(self) -> dt.date:
        m = self.forecast_cutoff.month - 1 + self.horizon
        return dt.date(self.forecast_cutoff.year + m // 12, m % 12 + 1, 1)


#: The cutoffs of the standard monthly batch run.
DEFAULT_WINDOW = RunWindow(dt.date(2024, 6, 1), dt.date(2024, 9, 1), dt.date(2024, 12, 1), 3)

#: Model names in the column order of the wide detail output.
ALL_MODEL_NAMES = [
    "SARIMA", "HoltWinters", "Prophet", "L3M", "L6M", "RF", "XGB", "LY_trend",
    "TBF", "Naive", "LGBM", "RF_default", "XGB_default", "LGBM_default",
]

#: The twelve features the tree models use, in output order.
FEATURE_COLUMNS = [
    "trend", "seasonality", "lag1", "lag2", "lag3",
    "rolling_mean_3m", "rolling_mean_6m", "rolling_std_3m",
    "year", "month", "quarter", "monthly_ratio",
]

#: The simple candidates in tie-break order.
SIMPLE_MODELS = ["L3M", "L6M", "Naive"]
