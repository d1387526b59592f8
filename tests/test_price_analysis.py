"""Inflation, spikes, gaps, neighbours, reconciliation and people at risk on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from granary.operators import price_series
from granary.operators.neighbours import markets_nearby, neighbour_price_gaps
from granary.operators.reconciliation import differing_prices, recorded_prices, reconciliation
from granary.plans.warehouse import RAW_PRICES_SCHEMA


def month(n: int) -> dt.date:
    """The n-th month from January 2023."""
    return dt.date(2023 + n // 12, n % 12 + 1, 1)


def prices(spark, rows):
    """Raw prices from (month, market, commodity, local price, dollar price, country)."""
    full = [(*r, None, "AAA")[:6] if len(r) < 5 else (*r, "AAA")[:6] for r in rows]
    return spark.createDataFrame([(month(m), c, market, food, "KG", "XOF", local and Decimal(str(local)), usd and Decimal(str(usd)), dt.datetime(2026, 1, 1)) for m, market, food, local, usd, c in full], RAW_PRICES_SCHEMA)


def test_inflation_compares_the_same_items(spark):
    rows = [(0, "Élan", "Rice", 100), (1, "élan ", "rice", 110), (1, "Other", "Rice", 900), (3, "Élan", "Rice", 150), (12, "Élan", "Rice", 200), (12, "Other", "Rice", None)]
    found = {r.period: tuple(r)[2:] for r in price_series.food_inflation_monthly(prices(spark, rows)).collect()}
    assert found[month(0)] == (1, 0, None, 0, None)
    assert found[month(1)] == (2, 1, pytest.approx(10), 0, None)
    assert found[month(3)] == (1, 0, None, 0, None)  # February's price is no stand-in for March's
    assert found[month(12)] == (1, 0, None, 1, pytest.approx(100))


def test_spikes_are_distances_from_a_least_squares_fit(spark):
    rng = np.random.default_rng(5)
    months = [m for m in range(50) if m not in (7, 20, 21)]
    local = [round(float(100 + m + 20 * (m % 12 == 6) + rng.normal(0, 5)), 2) for m in months]
    rows = [(m, "m", "Rice", p) for m, p in zip(months, local)]
    rows += [(m, "flat", "Rice", 50) for m in range(36)] + [(m, "short", "Rice", 50 + m) for m in range(35)]
    found = price_series.seasonal_price_spikes(prices(spark, rows)).orderBy("period").collect()
    design = np.array([[m, *(m % 12 == k for k in range(12))] for m in months], dtype=float)
    off = np.array(local) - design @ np.linalg.lstsq(design, np.array(local), rcond=None)[0]
    assert [r.spike for r in found if r.market_name == "m"] == pytest.approx(list(off / math.sqrt((off**2).mean())))
    assert {r.spike for r in found if r.market_name == "flat"} == {None}
    assert len(found) == len(months) + 36


def test_gaps_are_estimated_without_the_own_price(spark):
    def estimates(third: float):
        rows = [(0, "m", "Rice", 100), (1, "m", "Rice", None), (2, "m", "Rice", third), (4, "m", "Rice", 400), (0, "single", "Rice", 5)]
        return {r.period: (r.price_local and float(r.price_local), r.estimate) for r in price_series.price_gap_estimates(prices(spark, rows)).collect()}

    found = estimates(100)
    assert found == {
        month(0): (100, pytest.approx(100)),
        month(1): (None, pytest.approx(100)),
        month(2): (100, pytest.approx(200)),
        month(3): (None, pytest.approx(200)),
        month(4): (400, pytest.approx(100)),
    }
    assert estimates(900)[month(2)] == (900, found[month(2)][1])


def test_neighbours_are_found_across_the_date_line_and_at_the_poles(spark):
    rng = np.random.default_rng(3)
    places = [(0.0, 179.9), (0.0, -179.9), (89.9, 10.0), (89.9, -170.0), (0.0, 0.0), (0.0, 0.0), *((float(a), float(b)) for a, b in zip(rng.uniform(-10, 10, 80), rng.uniform(170, 190, 80) % 360 - 180))]
    markets = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "market_id long, lat double, lon double")

    def apart(a, b) -> float:
        (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2))

    expected = sorted((i, j) for i, a in enumerate(places) for j, b in enumerate(places) if i != j and apart(a, b) <= 200)
    assert {(0, 1), (2, 3), (4, 5)} <= set(expected)
    assert sorted(map(tuple, markets_nearby(markets, 200).collect())) == expected


def test_prices_are_compared_with_the_median_around(spark):
    places = [(1, "AAA", "One", 0.0, 0.0), (2, "AAA", "Two", 0.0, 1.0), (3, "BBB", "Three", 0.0, -1.0), (4, "AAA", "Far", 50.0, 0.0), (5, "AAA", "Twin", 0.0, 0.0), (6, "AAA", "twin", 0.1, 0.0), (7, "AAA", "Lost", None, None)]
    markets = spark.createDataFrame(places, "market_id long, country_code string, market_name string, lat double, lon double")
    rows = [(0, name, "Rice", 1, usd, c) for name, usd, c in (("ONE ", 3, "AAA"), ("One", 5, "AAA"), ("Two", 2, "AAA"), ("Three", 3, "BBB"), ("Far", 9, "AAA"), ("Twin", 9, "AAA"), ("Lost", 9, "AAA"), ("Nowhere", 9, "AAA"))]
    found = {r.market_id: (r.price_usd, r.neighbours, r.neighbour_price, r.gap_pct) for r in neighbour_price_gaps(prices(spark, rows), markets).collect()}
    assert found == {1: (4, 2, 2.5, pytest.approx(60)), 2: (2, 1, 4, -50), 3: (3, 1, 4, -25), 4: (9, 0, None, None)}


def test_pairs_of_neighbouring_prices_stay_within_tasks(spark):
    rng = np.random.default_rng(5)
    places = [(i, "AAA", f"Market {i}", float(a), float(b)) for i, (a, b) in enumerate(zip(rng.uniform(-12, 12, 150), rng.uniform(0, 25, 150)))]
    markets = spark.createDataFrame(places, "market_id long, country_code string, market_name string, lat double, lon double")
    paid = {(i, food): int(rng.integers(1, 99)) for i in range(150) for food in ("Maize", "Rice") if rng.random() < 0.8}
    gaps = neighbour_price_gaps(prices(spark, [(0, f"market {i}", food, 1, usd) for (i, food), usd in paid.items()]), markets, 300)
    # A median over joined prices would need all pairs to be dealt out.
    assert "median" not in gaps._jdf.queryExecution().optimizedPlan().toString().replace("medians_around", "")
    near = {}
    for market, other in markets_nearby(markets, 300).collect():
        near.setdefault(market, []).append(other)
    around = {(i, food): [paid[j, food] for j in near.get(i, []) if (j, food) in paid] for i, food in paid}
    found = {(r.market_id, r.commodity): (r.price_usd, r.neighbours, r.neighbour_price) for r in gaps.collect()}
    assert found == {k: (paid[k], len(v), float(np.median(v)) if v else None) for k, v in around.items()}


def test_sources_are_reconciled_record_by_record(spark):
    api = prices(spark, [(0, "One", "Rice", 10), (0, "ONE", "Rice", 11), (0, "Two", "Rice", 10), (0, "Three", "Rice", 10), (0, "Four", "Rice", None)])
    lines = [("one ", 11), ("one", 11), ("Two", 12), ("Four", 10)]
    csv = spark.createDataFrame([(month(0), "AAA", name, "rice", Decimal(price)) for name, price in lines], "period date, country_code string, market string, commodity string, price_local decimal(12,4)")
    found = recorded_prices(api, csv, 2020)
    assert [tuple(r) for r in reconciliation(found).collect()] == [(month(0), "AAA", 2, 1, 1, 1)]
    assert sorted((r.market, int(r.price_local), r.in_api, r.in_csv) for r in differing_prices(found).collect()) == [("four", 10, False, True), ("three", 10, True, False), ("two", 10, True, False), ("two", 12, False, True)]
    assert reconciliation(recorded_prices(api, csv, 2024)).first().api_only == 0
