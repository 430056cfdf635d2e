"""monthwise: monthly demand forecasting for many series at once, on Spark.

Raw sales rows become a monthly panel (one row per series and month); the
panel is labelled, featurised, routed to candidate models, backtested at three
origins, bias-corrected, and each series gets its champion forecast. Every
step is a DataFrame -> DataFrame operator, so one plan covers all series and
Spark distributes the work by series key.
"""

from monthwise.config import RunWindow, DEFAULT_WINDOW

__all__ = ["RunWindow", "DEFAULT_WINDOW"]
