"""Latest values, inflation tables and map points on hand-built rows, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from granary import config
from granary.operators import serving

d = dt.date


def tuples(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def macro(spark):
    rows = [("AAA", 2021, 4.99, None, None), ("AAA", 2022, 5.0, 4.99, 0.2), ("AAA", 2023, 10.0, 5.0, None), ("AAA", 2024, None, 10.0, None), ("BBB", 2022, 9.994, None, None)]
    rows = [(config.CPI_CODE, c, d(y, 1, 1), *rest) for c, y, *rest in rows] + [("OTHER", "AAA", d(2025, 1, 1), 1.0, 1.0, 1.0)]
    return spark.createDataFrame(rows, "indicator_code string, country_code string, period date, indicator_value double, prev_year_value double, yoy_change_pct double")


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame([(c, c.title(), 1.0, 2.0) for c in ("AAA", "BBB", "CCC", "DDD")], "country_code string, name string, lat double, lon double")


def test_latest_value_and_latest_change_may_differ_in_year(macro):
    assert sorted(tuples(serving.latest_indicator(macro))) == [("AAA", d(2023, 1, 1), 10.0, d(2022, 1, 1), 0.2), ("BBB", d(2022, 1, 1), 9.994, None, None)]


def test_inflation_history_has_bands(macro):
    found = tuples(serving.inflation_history(macro).select("country_code", "year", "band"))
    assert found == [("AAA", 2021, "low"), ("AAA", 2022, "medium"), ("AAA", 2023, "high"), ("AAA", 2024, None), ("BBB", 2022, "medium")]
    assert serving.inflation_history(macro, drop_nulls=True).count() == 4


def test_inflation_side_by_side_fills_each_year(macro, countries):
    found = tuples(serving.inflation_side_by_side(macro, countries.where("country_code < 'CCC'"), 2020, 2022))
    assert found == [(2022, "AAA", D("5.00"), 0.2), (2022, "BBB", D("9.99"), None), (2021, "AAA", D("4.99"), None), (2021, "BBB", None, None)]
