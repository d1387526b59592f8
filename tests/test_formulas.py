"""Operator semantics on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from granary.operators import direct, ingest, marts, metrics, quality, serving
from granary.sources.landed import catalog_csv_resource, indicator_candidates, price_candidates

d = dt.date


def _core(spark, rows):
    """Core price rows (period, country_code, market_name, commodity, price_local, price_usd)."""
    return spark.createDataFrame(
        [(p, c, m, k, "KG", "XOF", pl, pu, dt.datetime(2024, 6, 1)) for p, c, m, k, pl, pu in rows],
        "period date, country_code string, market_name string, commodity string, unit string, currency string, "
        "price_local decimal(12,4), price_usd decimal(12,4), ingested_at timestamp",
    )


def _macro(spark, rows):
    return spark.createDataFrame(
        [(p, c, "FP.CPI.TOTL.ZG", "CPI", v) for p, c, v in rows],
        "period date, country_code string, indicator_code string, indicator_name string, indicator_value decimal(15,4)",
    )


def test_warehouse_risk_formula(spark):
    prices = [(d(2023, 10, 1), 1.00), (d(2023, 11, 1), 1.10), (d(2023, 12, 1), 1.05), (d(2024, 1, 1), 1.40),
              (d(2024, 3, 1), 1.00), (d(2024, 4, 1), 1.20)]
    core = _core(spark, [(p, "AAA", "M", "Rice", D(str(v)), D(str(v))) for p, v in prices])
    macro = _macro(spark, [(d(2023, 1, 1), "AAA", D("5.9")), (d(2024, 1, 1), "AAA", None)])
    out = {r.period: r for r in marts.risk_score_monthly(core, macro).collect()}
    assert d(2023, 10, 1) not in out
    assert {p: out[p].risk_score for p in out} == {
        d(2023, 11, 1): D("41.80"), d(2023, 12, 1): D("11.80"), d(2024, 1, 1): D("60.00"),
        d(2024, 3, 1): D("0.00"), d(2024, 4, 1): D("13.04"),
    }
    assert out[d(2024, 4, 1)].price_trend_score == pytest.approx(21.739130, abs=1e-6)
    assert out[d(2024, 1, 1)].inflation_score == 0.0


def test_warehouse_and_direct_paths_differ(spark):
    rows = [(d(2024, 1, 1), "AAA", "M", "A", D(100), D(100)), (d(2024, 2, 1), "AAA", "M", "A", D(110), D(110)),
            (d(2024, 1, 1), "AAA", "M", "B", D(100), D(100)), (d(2024, 2, 1), "AAA", "M", "B", D(90), D(90))]
    core = _core(spark, rows)
    w = marts.risk_score_monthly(core, _macro(spark, [])).collect()
    assert [r.risk_score for r in w] == [D("0.00")]
    csv = spark.createDataFrame(
        [(i, p, c, k, "M", "KG", "XOF", pl) for i, (p, c, _, k, pl, _) in enumerate(rows)],
        "row_no long, period date, country_code string, commodity string, market string, unit string, "
        "currency string, price_local decimal(12,4)",
    )
    trends = direct.commodity_price_trend(direct.prices_monthly_direct(csv))
    empty_cpi = spark.createDataFrame([], "country_code string, year int, inflation_rate decimal(15,4)")
    r = direct.risk_score_by_commodity(trends, empty_cpi).collect()
    assert [(x.price_trend_score, x.inflation_score, x.risk_score) for x in r] == [(D("25.00"), D("0.00"), D("15.00"))]


def test_zero_baseline(spark):
    core = _core(spark, [(d(2024, 1, 1), "AAA", "M", "A", D(0), D(0)), (d(2024, 2, 1), "AAA", "M", "A", D(5), D(5))])
    w = marts.risk_score_monthly(core, _macro(spark, [])).collect()
    assert [r.price_trend_score for r in w] == [0.0]
    csv = spark.createDataFrame([(1, d(2024, 1, 1), "AAA", "A", "M", "KG", "XOF", D(0)),
                                 (2, d(2024, 2, 1), "AAA", "A", "M", "KG", "XOF", D(5))],
                                "row_no long, period date, country_code string, commodity string, market string, "
                                "unit string, currency string, price_local decimal(12,4)")
    t = direct.commodity_price_trend(direct.prices_monthly_direct(csv)).orderBy("period").collect()
    assert [r.price_trend_score for r in t] == [None, None]


@pytest.mark.parametrize(
    "values,warehouse,direct_yoy",
    [
        ([D("9.7"), D("5.9"), D("4.8")], [None, D("-39.18"), D("-18.64")], [None, D("-39.1753"), D("-18.6441")]),
        ([D(5), None, D(6), D(0), D(3)], [None, None, None, D("-100.00"), None], [None, None, None, D("-100.0000"), None]),
    ],
)
def test_yoy(spark, values, warehouse, direct_yoy):
    core = spark.createDataFrame(
        [(d(2000 + i, 1, 1), "AAA", "FP.CPI.TOTL.ZG", "CPI", v, dt.datetime(2025, 1, 1)) for i, v in enumerate(values)],
        "period date, country_code string, indicator_code string, indicator_name string, "
        "indicator_value decimal(15,4), ingested_at timestamp",
    )
    w = [r.yoy_change_pct for r in marts.indicator_yoy(core).orderBy("period").collect()]
    assert w == warehouse
    dr = [r.yoy_change_pct for r in direct.indicator_yoy_direct(core).orderBy("period").collect()]
    assert dr == direct_yoy


def test_inflation_only_fallback(spark):
    macro = _macro(spark, [(d(2020, 1, 1), "AAA", D("5.9")), (d(2021, 1, 1), "AAA", D("-1")),
                           (d(2022, 1, 1), "AAA", D("25")), (d(2023, 1, 1), "AAA", None)])
    r = direct.risk_score_inflation_only(macro).orderBy("period").collect()
    assert [x.risk_score for x in r] == [D("11.80"), D("0.00"), D("40.00")]


def test_price_mart_and_direct_mean(spark):
    core = _core(spark, [(d(2024, 1, 1), "AAA", "M1", "A", D(100), None), (d(2024, 1, 1), "AAA", "M2", "A", D(200), None),
                         (d(2024, 1, 1), "AAA", "M3", "A", None, None)])
    r = marts.prices_monthly(core).collect()[0]
    assert (r.avg_price_local, r.market_count, r.null_price_count, r.avg_price_usd) == (150.0, 3, 1, None)
    csv = spark.createDataFrame([(1, d(2024, 1, 1), "AAA", "A", "M", "KG", "XOF", D("1.0000")),
                                 (2, d(2024, 1, 1), "AAA", "A", "M", "G", "EUR", D("1.0001"))],
                                "row_no long, period date, country_code string, commodity string, market string, "
                                "unit string, currency string, price_local decimal(12,4)")
    m = direct.prices_monthly_direct(csv).collect()[0]
    assert (m.avg_price_local, m.market_count, m.unit, m.currency) == (D("1.0000"), 2, "KG", "XOF")


def test_levels(spark):
    df = spark.createDataFrame([(D(x),) for x in ["24.99", "25", "49.99", "50", "74.99", "75", "10", "65", "90"]],
                               "risk_score decimal(6,2)")
    from granary.functions import risk_level

    got = [r.l for r in df.select(risk_level("risk_score").alias("l")).collect()]
    assert got == ["low", "medium", "medium", "high", "high", "critical", "low", "high", "critical"]


def test_recent_coverage(spark):
    risk = spark.createDataFrame([(d(2026, 10, 1), "AAA", D(1)), (d(2026, 11, 1), "AAA", D(1))],
                                 "period date, country_code string, risk_score decimal(6,2)")
    countries = spark.createDataFrame([("AAA",), ("BBB",)], "country_code string")
    assert [r.country_code for r in quality.check_recent_coverage(risk, d(2026, 12, 1)).collect()] == ["AAA"]
    both = quality.check_recent_coverage(risk, d(2026, 12, 1), countries).orderBy("country_code").collect()
    assert [(r.country_code, r.n_recent) for r in both] == [("AAA", 2), ("BBB", 0)]


def test_counter_rate_with_reset(spark):
    t0 = dt.datetime(2026, 12, 7, 10, 0)
    rows = [(t0 + dt.timedelta(seconds=s), "i1", "/x", "GET", "200", float(v)) for s, v in [(0, 10), (60, 40), (120, 5)]]
    rows.append(rows[1])  # a repeated scrape
    samples = spark.createDataFrame(rows, "ts timestamp, instance string, handler string, method string, "
                                          "status_code string, value double")
    r = {x.window_start: x.rate for x in metrics.request_rate(samples).collect()}
    assert r[t0] == pytest.approx(35 / 120)
    assert metrics.error_rate(samples).count() == 0


def test_latency_quantile_interpolates(spark):
    t0 = dt.datetime(2026, 12, 7, 10, 0)
    rows = []
    for le, rate in [(0.1, 50), (0.5, 90), (1.0, 100), (float("inf"), 100)]:
        rows += [(t0, "i1", "/x", le, 0.0), (t0 + dt.timedelta(seconds=60), "i1", "/x", le, rate * 60.0)]
    buckets = spark.createDataFrame(rows, "ts timestamp, instance string, handler string, le double, value double")
    r = {x.window_start: x for x in metrics.latency_quantile(buckets).collect()}
    assert r[t0].latency_ms == pytest.approx(750.0) and r[t0].band == "warn"


def _page(records, total=None):
    body = {"records": records, "current_page": 1, "requests_per_page": 50}
    if total is not None:
        body["total_count"] = total
    return json.dumps(body)


def _rec(date="2024-03-15", m="Dakar", c="Millet", price=350):
    return {"date": date, "mktName": m, "cmName": c, "umName": "KG", "currName": "XOF", "price": price, "usdprice": 0.57}


def test_price_paging_and_rejects(spark):
    f = dt.datetime(2024, 4, 1, 7, 0)
    pages = [
        ("r1", "SEN", 1, f, _page([_rec()], 2)),
        ("r1", "SEN", 2, f, _page([_rec(m="Abidjan")], 2)),
        ("r1", "SEN", 2, f, _page([_rec(m="Abidjan")], 2)),  # the same page landed twice
        ("r2", "SEN", 1, f, _page([_rec(c="Rice")])),  # no total_count: only page 1 counts
        ("r2", "SEN", 2, f, _page([_rec(c="Maize")])),
        ("r3", "SEN", 1, f, _page([_rec(c="Oil")], 5)),
        ("r3", "SEN", 2, f, _page([], 5)),  # an empty page stops the request
        ("r3", "SEN", 3, f, _page([_rec(c="Salt")], 5)),
        ("r4", "SEN", 1, f, _page([{"date": "2024-02-30", "mktName": "A", "cmName": "B", "umName": "KG",
                                    "currName": "XOF"}, {"date": "2024-02-01", "mktName": "", "cmName": "B"}], 2)),
    ]
    df = spark.createDataFrame(pages, "request_id string, country_code string, page int, fetched_at timestamp, body string")
    cands = price_candidates(df)
    got = sorted((r.request_id, r.page, r.cmName) for r in cands.collect())
    assert got == [("r1", 1, "Millet"), ("r1", 2, "Millet"), ("r2", 1, "Rice"), ("r3", 1, "Oil"),
                   ("r4", 1, "B"), ("r4", 1, "B")]
    rej = sorted((r.request_id, r.position, r.reason) for r in ingest.price_rejects(cands).collect())
    assert rej == [("r4", 1, "bad_date"), ("r4", 2, "missing_field")]
    countries = spark.createDataFrame([("SEN",)], "country_code string")
    raw = ingest.raw_prices_from_pages(df, countries).collect()
    assert {(r.time, r.market_name, r.commodity) for r in raw} == {
        (d(2024, 3, 1), "Dakar", "Millet"), (d(2024, 3, 1), "Abidjan", "Millet"),
        (d(2024, 3, 1), "Dakar", "Rice"), (d(2024, 3, 1), "Dakar", "Oil")}


def test_first_arrival_wins_and_window(spark):
    early, late = dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1)
    pages = [
        ("a", "SEN", 1, early, _page([_rec(price=None)], 1)),
        ("b", "SEN", 1, late, _page([_rec(price=999), _rec(date="2022-12-31", c="Old")], 2)),
    ]
    df = spark.createDataFrame(pages, "request_id string, country_code string, page int, fetched_at timestamp, body string")
    countries = spark.createDataFrame([("SEN",)], "country_code string")
    raw = ingest.raw_prices_from_pages(df, countries).collect()
    assert [(r.commodity, r.price_local, r.ingested_at) for r in raw] == [("Millet", None, early)]
    stats = {r.request_id: (r.submitted, r.inserted, r.skipped) for r in ingest.price_load_stats(df, countries).collect()}
    assert stats == {"a": (1, 1, 0), "b": (1, 0, 1)}


def test_indicator_pages(spark):
    f = dt.datetime(2024, 6, 1, 6, 0)
    meta = {"page": 1, "pages": 2, "per_page": "50", "total": 3, "sourceid": "2", "lastupdated": "2024-12-01"}

    def rec(cc, date, v):
        return {"indicator": {"id": "FP.CPI.TOTL.ZG", "value": "Inflation"}, "country": {"id": "SN", "value": "S"},
                "countryiso3code": cc, "date": date, "value": v, "unit": "", "obs_status": "", "decimal": 1}

    pages = [
        ("q", "FP.CPI.TOTL.ZG", "SEN;CIV", 1, f, json.dumps([meta, [rec("SEN", "2024", 5.9), rec("CIV", "2023", 4.2)]])),
        ("q", "FP.CPI.TOTL.ZG", "SEN;CIV", 2, f, json.dumps([dict(meta, page=2), [rec("SEN", "2023", None),
                                                                                rec("", "2024", 1.0),
                                                                                rec("SEN", "2019Q1", 1.0)]])),
        ("q", "FP.CPI.TOTL.ZG", "SEN;CIV", 3, f, json.dumps([dict(meta, page=3), [rec("SEN", "2022", 1.0)]])),
        ("q", "FP.CPI.TOTL.ZG", "SEN;CIV", 2, f, json.dumps([dict(meta, page=2), None])),
    ]
    df = spark.createDataFrame(pages[:3], "request_id string, indicator_code string, country_list string, page int, "
                                          "fetched_at timestamp, body string")
    countries = spark.createDataFrame([("SEN",), ("CIV",)], "country_code string")
    raw = {(r.time.year, r.country_code): r.value for r in ingest.raw_indicators_from_pages(df, countries).collect()}
    assert raw == {(2024, "SEN"): D("5.9000"), (2023, "CIV"): D("4.2000"), (2023, "SEN"): None}
    rej = sorted((r.page, r.position, r.reason) for r in ingest.indicator_rejects(indicator_candidates(df)).collect())
    assert rej == [(2, 2, "missing_field"), (2, 3, "bad_date")]
    nulls = spark.createDataFrame(pages[3:], df.schema)
    assert indicator_candidates(nulls).count() == 0


def test_csv_normalisation(spark):
    url = "https://example.invalid/prices.csv"
    cat = spark.createDataFrame([
        ("d1", "AAA", json.dumps({"result": {"resources": [{"format": "CSV ", "url": "x"}, {"format": "csv", "url": url}]}})),
        ("d2", "BBB", json.dumps({"result": {"resources": [{"format": "JSON", "url": "y"}]}})),
        ("d3", "CCC", json.dumps({"result": {}})),
    ], "dataset_id string, country_code string, body string")
    res = {r.dataset_id: r.url for r in catalog_csv_resource(cat).collect()}
    assert res == {"d1": url, "d2": None, "d3": None}
    cols = ("source_url string, row_no long, date string, mp_year string, mp_month string, cm_name string, "
            "cmName string, mkt_name string, mktName string, um_name string, umName string, cur_name string, "
            "currName string, mp_price string, price string")
    rows = [
        (url, 1, "2021-03-05", None, None, "\xa0Millet\t", None, " Dakar ", None, "KG", None, None, None, " 1,250 ", None),
        (url, 2, "2021-03-05", None, None, "Millet", None, "Dakar", None, "KG", None, None, None, "1.25e+02", None),
        (url, 3, "", "2021", "4", "", "Rice", "", "Thies", None, "KG", "", "", "", "300"),
        (url, 4, None, "2021", "13", "Rice", None, "Thies", None, None, None, None, None, "300", None),
        (url, 5, "2019-12-01", None, None, "Rice", None, "Thies", None, None, None, None, None, "300", None),
        (url, 6, "14/11/2021", None, None, "Rice", None, "Thies", None, None, None, None, None, "300", None),
        (url, 7, "2021/11/14", None, None, "Rice", None, "Thies", None, None, None, " ", None, "NaN", None),
        (url, 8, "2021/11/14", None, None, "Rice", None, "Thies", None, None, None, " ", None, "300", None),
        ("https://example.invalid/unlisted.csv", 9, "2021-01-01", None, None, "Rice", None, "T", None, None, None,
         None, None, "1", None),
    ]
    out = direct.price_csv_ingest(spark.createDataFrame(rows, cols), catalog_csv_resource(cat))
    got = {r.row_no: (r.period, r.commodity, r.market, r.unit, r.currency, r.price_local) for r in out.collect()}
    assert got == {
        2: (d(2021, 3, 1), "Millet", "Dakar", "KG", "XOF", D("125.0000")),
        3: (d(2021, 4, 1), "Rice", "Thies", "KG", "XOF", D("300.0000")),
        8: (d(2021, 11, 1), "Rice", "Thies", "", "", D("300.0000")),
    }


def test_compare_countries_gives_empty_lists(spark):
    risk = spark.createDataFrame([], "period date, country_code string, price_trend_score double, "
                                     "inflation_score double, risk_score decimal(6,2)")
    countries = spark.createDataFrame([("AAA",)], "country_code string")
    r = serving.compare_countries(risk, countries, d(2024, 1, 1), d(2026, 12, 1)).collect()
    assert [(x.country_code, x.scores) for x in r] == [("AAA", [])]
    with pytest.raises(ValueError):
        serving.indicators(risk, countries, 1999, 2026)
    with pytest.raises(ValueError):
        serving.food_prices(risk, countries, None, None, country="XXX")


def test_no_python_udfs_in_plans(spark, sf0001):
    from granary.plans import queries as q

    for name in ["price_api_ingest", "risk_score_monthly", "price_csv_ingest", "request_rate"]:
        plan = getattr(q, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
