"""Serving, insight and monitoring operators on hand-built rows, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from granary.operators import direct, ingest, quality, serving
from granary.plans import queries

d = dt.date
LATER = dt.datetime(2024, 6, 1)


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame([("AAA", "Aland"), ("BBB", "Beland"), ("CCC", "Celand")], "country_code string, name string")


@pytest.fixture(scope="module")
def risk(spark):
    rows = [("AAA", 1, 10, 20, "14.00"), ("AAA", 2, 90, 80, "86.00"), ("BBB", 1, 60, 0, "36.00"), ("BBB", 2, 100, 10, "64.00"), ("CCC", 1, 5, 5, "5.00")]
    return spark.createDataFrame(
        [(d(2024, m, 1), c, 1.0, 1.0, float(t), float(i) / 5, float(i), D(r)) for c, m, t, i, r in rows],
        "period date, country_code string, avg_price_usd double, baseline_3m double, price_trend_score double, inflation_rate double, inflation_score double, risk_score decimal(6,2)",
    )


@pytest.fixture(scope="module")
def price_mart(spark):
    rows = [("AAA", 1, "Maize", "10", 2), ("AAA", 2, "Maize", "12", 3), ("AAA", 2, "Rice", "30", 4), ("AAA", 2, "Salt", None, 1), ("BBB", 1, "Rice", "7", 1)]
    return spark.createDataFrame(
        [(d(2024, m, 1), c, k, "KG", "XOF", p and D(p), None, n, int(p is None), LATER) for c, m, k, p, n in rows],
        "period date, country_code string, commodity string, unit string, currency string, avg_price_local decimal(12,4), avg_price_usd decimal(12,4), market_count long, null_price_count long, last_ingested_at timestamp",
    )


def test_commodity_series_takes_first_names_without_null_series(price_mart):
    rows = serving.commodity_series(price_mart, n_default=2).collect()
    assert [(r.country_code, r.commodity, r.period.month) for r in rows] == [("AAA", "Maize", 1), ("AAA", "Maize", 2), ("AAA", "Rice", 2), ("BBB", "Rice", 1)]
    assert serving.commodity_series(price_mart, commodities=["Salt"]).count() == 0


def test_risk_is_served_newest_first_for_known_countries(risk, countries):
    assert [(r.period.month, r.risk_level) for r in serving.risk_scores(risk, countries, country="AAA").collect()] == [(2, "critical"), (1, "low")]
    with pytest.raises(ValueError):
        serving.risk_scores(risk, countries, country="XXX")
    for start, end in ((d(2200, 1, 1), None), (None, d(1999, 1, 1))):
        with pytest.raises(ValueError):
            serving.risk_scores(risk, countries, start, end)


def test_risk_series_with_open_bounds(risk, countries):
    rows = serving.risk_series(risk, countries).collect()
    assert [(r.period.month, r.country_code, r.risk_score and float(r.risk_score)) for r in rows] == [
        (1, "AAA", 14), (1, "BBB", 36), (1, "CCC", 5), (2, "AAA", 86), (2, "BBB", 64), (2, "CCC", None),
    ]
    assert serving.risk_series(risk.limit(0), countries).count() == 0


def test_history_and_latest_comparison(risk):
    assert {(r.country_code, r.rank, r.period.month) for r in serving.risk_history(risk, 1).collect()} == {("AAA", 1, 2), ("BBB", 1, 2), ("CCC", 1, 1)}
    assert {(r.country_code, r.risk_level) for r in serving.compare_latest(risk, d(2024, 2, 1)).collect()} == {("AAA", "critical"), ("BBB", "high")}


def test_number_outside_its_column_stops_the_load(spark):
    cell = "row_no long, source_url string, date string, mp_year string, mp_month string, cm_name string, cmName string, mkt_name string, mktName string, um_name string, umName string, cur_name string, currName string, mp_price string, price string"
    files = spark.createDataFrame([("f", "AAA", "u")], "dataset_id string, country_code string, url string")

    def loaded(date, price):
        rows = spark.createDataFrame([(1, "u", date, None, None, "Rice", None, "M", None, "KG", None, "XOF", None, price, None)], cell)
        return direct.price_csv_ingest(rows, files).collect()

    assert loaded("2021-3", "5")[0].period == d(2021, 3, 1)
    assert loaded("2021-13", "5") == loaded("2021-03-01", "NaN") == []
    with pytest.raises(Exception, match="does not fit"):
        loaded("2021-03-01", "100000000")


def test_market_coverage_compares_plain_names(spark, countries):
    markets = spark.createDataFrame([("AAA", "Café "), ("AAA", "café"), ("AAA", "North"), ("BBB", "South")], "country_code string, market_name string")
    raw = spark.createDataFrame([(d(2024, 1, 1), "AAA", "CAFÉ"), (d(2024, 2, 1), "AAA", "Elsewhere")], "time date, country_code string, market_name string")
    found = {(r.country_code, r.period.month): tuple(r)[2:] for r in quality.market_coverage(raw, countries, markets).collect()}
    assert found == {("AAA", 1): (2, 1, 0, 0.5), ("AAA", 2): (2, 0, 1, 0.0), ("BBB", 1): (1, 0, 0, 0.0), ("BBB", 2): (1, 0, 0, 0.0), ("CCC", 1): (0, 0, 0, None), ("CCC", 2): (0, 0, 0, None)}


def test_market_coverage_reads_landed_pages(spark, tmp_path):
    # A price page made up for the test.
    record = {"date": "2024-01-15", "mktName": "NORTH ", "cmName": "Rice", "umName": "KG", "currName": "XOF", "price": None, "usdprice": None}
    body = json.dumps({"records": [record, record | {"date": "2024-02-15", "mktName": "Elsewhere"}], "total_count": 2})
    tables = {
        "price_pages": ([("r", "AAA", 1, dt.datetime(2024, 3, 1), body)], "request_id string, country_code string, page int, fetched_at timestamp, body string"),
        "countries": ([("AAA",)], "country_code string"),
        "markets": ([("AAA", "North"), ("AAA", "South")], "country_code string, market_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = sorted(map(tuple, queries.market_coverage(spark, str(tmp_path)).collect()))
    assert found == [(d(2024, 1, 1), "AAA", 2, 1, 0, 0.5), (d(2024, 2, 1), "AAA", 2, 0, 1, 0.0)]


def test_price_revisions_compare_with_the_first_arrival(spark):
    def row(request, month, day, price, usd=None):
        at = dt.datetime(2024, month, 5)
        return (d(2024, 1, 1), d(2024, 1, day), "AAA", "M", "Rice", "KG", "XOF", price, usd, at, at, request, 1, day)

    # Stored: 10 on the 3rd. The same request has a second collection; the next run sends both again, one revised.
    rows = [row("r1", 1, 3, 10.0), row("r1", 1, 9, 11.0), row("r2", 2, 3, 12.0), row("r2", 2, 9, 11.0), row("r3", 3, 3, 10.0)]
    batch = spark.createDataFrame(rows, "time date, obs_date date, country_code string, market_name string, commodity string, unit string, currency string, price_local double, price_usd double, ingested_at timestamp, fetched_at timestamp, request_id string, page int, position int")
    pages = spark.createDataFrame([(dt.datetime(2024, m, 5),) for m in (1, 2, 3, 4)], "fetched_at timestamp")
    found = {r.run_date.month: (r.skipped, r.resent, r.revised, r.filled, r.mean_change_pct and round(r.mean_change_pct, 6)) for r in ingest.price_revisions(batch, pages).collect()}
    assert found == {1: (1, 0, 0, 0, None), 2: (2, 1, 1, 0, 20.0), 3: (1, 1, 0, 0, None), 4: (0, 0, 0, 0, None)}
