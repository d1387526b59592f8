"""Monitoring operators on hand-built rows, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from granary.operators import metrics, quality

d = dt.date
AS_OF = "2024-06-01T00:00:00Z"


def at(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def tuples(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def prices(spark):
    rows = [(d(2024, 1, 5), "AAA", None), (d(2024, 1, 5), "AAA", 2.0), (d(2024, 1, 20), "BBB", 3.0), (d(2024, 1, 20), "XXX", 3.0), (d(2024, 2, 5), None, 4.0)]
    return spark.createDataFrame(rows, "time date, country_code string, price_local double")


@pytest.fixture(scope="module")
def indicators(spark):
    rows = [(d(2022, 12, 31), "AAA", None), (d(2022, 1, 1), "CCC", 1.0), (d(2022, 1, 1), "CCC", 2.0)]
    return spark.createDataFrame(rows, "time date, country_code string, value double")


def test_countries_of_either_table_are_available(spark, prices, indicators):
    known = spark.createDataFrame([(c, c[:2], c.title(), "XOF") for c in ("CCC", "BBB", "AAA", "DDD")], "country_code string, iso2 string, name string, currency string")
    assert tuples(quality.available_countries(prices, indicators, known)) == [("AAA", "AA", "Aaa", "XOF"), ("BBB", "BB", "Bbb", "XOF"), ("CCC", "CC", "Ccc", "XOF")]


def test_freshness_is_the_age_of_the_latest_row(spark):
    landed = spark.createDataFrame([(at(2024, 5, 30),), (at(2024, 5, 31, 0, 0, 0, 500_000),)], "ingested_at timestamp")
    found = quality.source_freshness({"full": landed, "empty": landed.limit(0)}, AS_OF)
    assert sorted(tuples(found.select("source", "age_seconds", "row_count"))) == [("empty", None, 0), ("full", 86399, 2)]


def test_freshness_status_limits(spark):
    day = 86400
    ages = {"a": 36 * 3600 - 1, "b": 36 * 3600, "c": 72 * 3600, "d": 35 * day, "e": 35 * day + 1, "f": 40 * day, "g": 40 * day + 1}
    rows = [(s, at(2024, 1, 1, 9, 5), age, 1) for s, age in ages.items()] + [("h", None, None, 0)]
    found = quality.freshness_status(spark.createDataFrame(rows, "source string, last_ingested_at timestamp, age_seconds long, row_count long"))
    assert sorted(tuples(found.select("source", "status", "band", "age_hours_int"))) == [
        ("a", "ok", "green", 36), ("b", "ok", "orange", 36), ("c", "ok", "red", 72), ("d", "ok", "red", 840),
        ("e", "warn", "red", 840), ("f", "warn", "red", 960), ("g", "error", "red", 960), ("h", "error", "red", None),
    ]
    assert tuples(found.where("source = 'a'").select("last_ms", "last_text")) == [(1_704_099_900_000, "2024-01-01 09:05")]


def test_null_rates_per_year_and_month(prices, indicators):
    assert sorted(tuples(quality.null_rates(indicators, prices))) == [
        ("raw_indicators", d(2022, 1, 1), 3, 1, D("33.33")),
        ("raw_prices", d(2024, 1, 1), 4, 1, D("25.00")),
        ("raw_prices", d(2024, 2, 1), 1, 0, D("0.00")),
    ]


def test_recent_null_rates_are_banded_and_newest_first(spark):
    rates = [("p", d(2024, m, 1), None if x is None else D(x)) for m, x in enumerate(["4.99", "5.00", "15.00", "30.00", None], 1)] + [("i", d(2024, 5, 1), D("0.00"))]
    rates = spark.createDataFrame(rates, "source string, period date, null_pct decimal(5,2)")
    found = tuples(quality.null_rates_recent(rates, None).select("label", "band"))
    assert found == [("i 2024-05", "ok"), ("p 2024-05", None), ("p 2024-04", "high"), ("p 2024-03", "medium"), ("p 2024-02", "low"), ("p 2024-01", "ok")]
    assert tuples(quality.null_rates_recent(rates, 2).select("label", "band")) == found[:2]


def test_row_counts_by_country_and_source(prices, indicators):
    counts = quality.row_counts(indicators, prices)
    assert {tuple(r) for r in counts.collect()} == {
        ("raw_indicators", d(2022, 12, 31), "AAA", 1), ("raw_indicators", d(2022, 1, 1), "CCC", 2), ("raw_prices", d(2024, 1, 5), "AAA", 2),
        ("raw_prices", d(2024, 1, 20), "BBB", 1), ("raw_prices", d(2024, 1, 20), "XXX", 1), ("raw_prices", d(2024, 2, 5), None, 1),
    }
    assert {tuple(r) for r in quality.row_counts_by_source(counts).where("source = 'raw_prices'").collect()} == {
        ("raw_prices", d(2024, 1, 5), 2), ("raw_prices", d(2024, 1, 20), 2), ("raw_prices", d(2024, 2, 5), 1),
    }


def test_the_gate_needs_a_row_since_last_year(prices, indicators):
    found = quality.ingest_gate({"prices": prices, "indicators": indicators}, "2024-06-01")
    assert sorted(tuples(found)) == [("indicators", 0, False), ("prices", 5, True)]


def test_mart_checks_list_only_faults(spark):
    rows = [(d(2024, 1, 1), "AAA", 0.0, 100.0, 50.0), (d(2024, 2, 1), "AAA", -0.01, 0.0, 1.0), (d(2024, 1, 1), "ZZZ", 1.0, 1.0, 100.01), (d(2024, 3, 1), None, None, None, None)]
    risk = spark.createDataFrame(rows, "period date, country_code string, price_trend_score double, inflation_score double, risk_score double")
    assert sorted(tuples(quality.check_score_bounds(risk))) == [(d(2024, 1, 1), "ZZZ", 100.01), (d(2024, 2, 1), "AAA", 1.0)]
    key = ["period", "country_code"]
    assert tuples(quality.check_not_null([("risk", risk, "risk_score", key), ("risk", risk, "period", key)])) == [("risk", "risk_score", "2024-03-01|")]
    accepted = spark.createDataFrame([("AAA",)], "code string")
    assert tuples(quality.check_accepted_values(risk, "country_code", accepted)) == [("ZZZ", 1)]


def test_request_totals_sum_the_latest_counts(spark):
    rows = [(at(2024, 1, 1, 0, m), i, h, "GET", "200", v) for m, i, h, v in [(1, "x", "/a", 10.0), (2, "x", "/a", 3.0), (1, "y", "/a", 4.0), (1, "x", "/b", 7.0), (1, "x", "/c", 9.0)]]
    samples = spark.createDataFrame(rows, "ts timestamp, instance string, handler string, method string, status_code string, value double")
    assert tuples(metrics.request_totals(samples)) == [("/c", 9.0), ("/a", 7.0), ("/b", 7.0)]
    assert tuples(metrics.request_totals(samples, at(2024, 1, 1, 0, 1)))[0] == ("/a", 14.0)


def test_error_rate_counts_server_errors_alone(spark):
    start = dt.datetime(2026, 12, 7, 10, 0, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(minutes=m), "i", handler, "GET", status, float(value)) for handler, status, values in (("/a", "500", (0, 6, 12)), ("/a", "503", (5, 5, 8)), ("/a", "200", (0, 900, 1800)), ("/b", "502", (1, 1, 1))) for m, value in enumerate(values)]
    samples = spark.createDataFrame(rows, "ts timestamp, instance string, handler string, method string, status_code string, value double")
    found = {(r.window_start, r.handler): (round(r.rate, 6), r.flagged) for r in metrics.error_rate(samples).collect()}
    whole = min(w for w, h in found if found[w, "/a"][0] == round(12 / 120 + 3 / 120, 6))
    assert found[whole, "/a"] == (0.125, True)
    assert found[whole, "/b"] == (0.0, False)


def test_rates_across_midnight_and_restarts_match_every_window_by_itself(spark):
    rng = random.Random(4)
    midnight = dt.datetime(2026, 12, 7, tzinfo=dt.timezone.utc)
    rows = []
    for instance in "xy":
        value = 0.0
        for second in range(-900, 900, 20):
            value = float(rng.randint(0, 3)) if rng.random() < 0.1 else value + rng.randint(0, 9)  # now and then a restart
            if rng.random() < 0.8:
                rows += [(midnight + dt.timedelta(seconds=second), instance, "/a", "GET", "200", value)] * rng.randint(1, 2)
    expected = {}
    for minute in range(-20, 16):
        start, total = midnight + dt.timedelta(minutes=minute), None
        for instance in "xy":
            inside = sorted({(r[0], r[5]) for r in rows if r[1] == instance and start <= r[0] < start + dt.timedelta(minutes=5)})
            if len(inside) > 1:
                rise = sum(b - a if b >= a else b for (_, a), (_, b) in zip(inside, inside[1:]))
                total = (total or 0) + rise / (inside[-1][0] - inside[0][0]).total_seconds()
        if total is not None:
            expected[start.timestamp()] = pytest.approx(total)
    samples = spark.createDataFrame(rows, "ts timestamp, instance string, handler string, method string, status_code string, value double")
    rates = metrics.request_rate(samples).selectExpr("double(unix_seconds(window_start)) AS start", "rate")
    assert {r.start: r.rate for r in rates.collect()} == expected
