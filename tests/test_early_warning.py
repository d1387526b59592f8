"""Back-test, alert outbox, history of overwritten values and dollar prices on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from granary.operators import marts
from granary.operators.early_warning import early_warning_backtest
from granary.operators.exchange import direct_prices_usd
from granary.plans.warehouse import RAW_INDICATORS_SCHEMA, RAW_PRICES_SCHEMA


def day(month: int, year: int = 2025) -> dt.date:
    return dt.date(year, month, 1)


def price(month: int, usd: float | None, run: int, market: str = "m", country: str = "AAA", local: float | None = None):
    return (day(month), country, market, "Millet", "KG", "XOF", None if local is None else Decimal(str(local)), None if usd is None else Decimal(str(usd)), dt.datetime(2025, run, 9))


def inflation(value: float, run: int):
    return (day(1), "AAA", "FP.CPI.TOTL.ZG", "CPI", Decimal(str(value)), dt.datetime(2025, run, 9))


@pytest.fixture(scope="module")
def raw(spark):
    # January and February are known from the start. March appears in run 3 with a rise of 20%;
    # a cheap price that arrives in run 5 makes that a fall. Inflation of 10% is known from run 4.
    prices = [price(1, 100, 2), price(2, 100, 2), price(3, 120, 3), price(3, 40, 5, "late"), price(4, 110, 5), price(4, None, 4, "gap")]
    return spark.createDataFrame(prices, RAW_PRICES_SCHEMA), spark.createDataFrame([inflation(10, 4)], RAW_INDICATORS_SCHEMA)


def test_late_data_changes_a_score_but_not_what_the_run_knew(raw):
    prices, indicators = raw
    risk = marts.risk_score_monthly(marts.core_prices(prices), marts.indicator_yoy(marts.core_indicators(indicators)))
    found = {r.period.month: (r.first_run.month, r.first_score, r.final_score, r.score_change, r.first_level, r.final_level) for r in early_warning_backtest(prices, indicators, risk).collect()}
    # February: no rise. March: 0.6 * 100 at first, 0.4 * 50 in the end. April: 110 against
    # a mean of 100, 100 and 80 is a rise of over 17%, so 0.6 * 89.29 + 0.4 * 50.
    assert found == {
        2: (2, Decimal("0.00"), Decimal("20.00"), Decimal("20.00"), "low", "low"),
        3: (3, Decimal("60.00"), Decimal("20.00"), Decimal("-40.00"), "high", "low"),
        4: (5, Decimal("73.57"), Decimal("73.57"), Decimal("0.00"), "high", "high"),
    }


def test_dollar_prices_use_no_later_rate(spark):
    # Two countries share a currency. Its rates are 600 (the middle of 500, 600, 900) in
    # February and 550 (between 500 and 600) in April.
    rows = [price(2, 1, 3, "a", "AAA", 500), price(2, 1, 3, "b", "BBB", 600), price(2, 1, 3, "c", "AAA", 900), price(4, 1, 5, "a", "AAA", 500), price(4, 1, 5, "b", "BBB", 600), price(3, 0, 4, "a", "AAA", 5), price(3, None, 4, "b", "AAA", 5)]
    countries = spark.createDataFrame([("AAA", "XOF"), ("BBB", "XOF"), ("CCC", "NGN")], "country_code string, currency string")
    monthly = spark.createDataFrame([(day(m), c, "Rice", "KG", "??", Decimal(1200)) for m, c in ((1, "AAA"), (2, "AAA"), (3, "BBB"), (5, "BBB"), (5, "CCC"), (5, "DDD"))], "period date, country_code string, commodity string, unit string, currency string, avg_price_local decimal(12,4)")
    found = {(r.period.month, r.country_code): (r.rate_month and r.rate_month.month, r.usd_rate, r.avg_price_usd) for r in direct_prices_usd(monthly, spark.createDataFrame(rows, RAW_PRICES_SCHEMA), countries).collect()}
    nothing = (None, None, None)
    assert found == {(1, "AAA"): nothing, (2, "AAA"): (2, 600.0, 2.0), (3, "BBB"): (2, 600.0, 2.0), (5, "BBB"): (4, 550.0, 1200 / 550), (5, "CCC"): nothing, (5, "DDD"): nothing}
