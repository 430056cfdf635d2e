"""Raw sales rows are summed by hash: sorting them first takes memory that grows with the table."""

import datetime as dt

import pytest

from monthwise.operators import prepare as pr

DEPOT = ", ".join(f"{c} string" for c in ["Date", "Channel", "Chain", "Depot", "SubCat", "SKU", "UnitsSold"])


@pytest.mark.parametrize("job", [pr.prepare_depot_panel, pr.depot_hierarchy_map])
def test_depot_lines_are_not_sorted(spark, job):
    lines = spark.createDataFrame([("2024-01-05", "a", "b", "c", "d", None, "2"), ("2024-01-09", "a", "b", "c", "d", "nan", "3")] * 2, DEPOT)
    got = job(lines)
    plan = got._jdf.queryExecution().executedPlan().toString()
    first_sum = plan[plan.rindex("HashAggregate(") if "HashAggregate(" in plan else 0:]
    assert "Sort" not in first_sum
    row = got.first()
    assert got.count() == 1 and (row["key"], row[2]) == ("a_b_c_d_nan", 10.0 if job is pr.prepare_depot_panel else "b")


def test_panels_with_flags_are_not_sorted_either(spark):
    rows = spark.createDataFrame([("k", "Y", dt.date(2024, 1, 1), 1.0)], "key string, seasonal string, date date, y double")
    assert "SortAggregate" not in pr.prepare_supplied_panel(rows)._jdf.queryExecution().executedPlan().toString()


def test_one_flag_that_is_not_yes_decides(spark):
    rows = spark.createDataFrame([("k", "Y", dt.date(2024, 1, 1), 1.0), ("k", "n", dt.date(2024, 1, 1), 2.0), ("l", "Y", dt.date(2024, 1, 1), 1.0)], "key string, seasonal string, date date, y double")
    assert {r.key: (r.y, r.seasonal) for r in pr.prepare_supplied_panel(rows).collect()} == {"k": (3.0, "N"), "l": (1.0, "Y")}
