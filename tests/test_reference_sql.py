"""The core chain against reference SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import pytest

from granary import sql
from granary.plans import queries as q
from tests.helpers import assert_same, duck

RAW_PRICE_COLS = ["time", "country_code", "market_name", "commodity", "unit", "currency",
                  "price_local", "price_usd", "ingested_at"]
RAW_IND_COLS = ["time", "country_code", "indicator_code", "indicator_name", "value", "ingested_at"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_prices(spark, folder, sf001):
    d = sf001.replace("sf0.01", folder)
    assert_same(q.price_api_ingest(spark, d), duck(d, sql.load("raw_prices")), RAW_PRICE_COLS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_indicators(spark, folder, sf001):
    d = sf001.replace("sf0.01", folder)
    assert_same(q.indicator_api_ingest(spark, d), duck(d, sql.load("raw_indicators")), RAW_IND_COLS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_csv_ingest(spark, folder, sf001):
    d = sf001.replace("sf0.01", folder)
    cols = ["row_no", "period", "country_code", "commodity", "market", "unit", "currency", "price_local"]
    assert_same(q.price_csv_ingest(spark, d), duck(d, sql.load("price_csv_ingest")), cols)
