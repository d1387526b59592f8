"""Named queries over one folder of landed tables: each takes ``(spark, data_dir)``.

These are the entry points a scheduler or notebook calls. Each one reads the
landed tables under ``data_dir``, derives what it needs with the operators in
``granary.operators`` and returns a DataFrame; parameters default to the
monthly run of December 2026.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary import config, schemas
from granary.operators import direct, early_warning, exchange, ingest, marts, metrics, neighbours, price_series, quality, reconciliation, serving
from granary.plans import warehouse
from granary.plans.context import Landed
from granary.sources.landed import catalog_csv_resource as _catalog_csv_resource
from granary.sources.landed import counted_price_pages

AS_OF = dt.date(2026, 12, 1)
AS_OF_TS = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
SERVING_START = dt.date(2024, 1, 1)


# --------------------------------------------------------------------------- ingestion


def price_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed price pages into a new raw table and return it (first arrival per key wins)."""
    return warehouse.load_prices(spark, data_dir, warehouse.store_root(spark, data_dir, "raw", fresh=True))


def price_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price records of counted pages that the raw load drops, with the reason."""
    return ingest.price_rejects(Landed(spark, data_dir).price_records)


def price_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted, inserted and skipped records per landed price request."""
    ctx = Landed(spark, data_dir)
    return ingest.price_load_stats(ctx.price_pages, ctx.countries)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly run, how many re-sent price records the first-arrival rule ignores and how far they differ."""
    ctx = Landed(spark, data_dir)
    pages = ctx.price_pages.join(counted_price_pages(ctx.price_pages), ["request_id", "page"], "left_semi")
    return ingest.price_revisions(ctx.price_batch, pages)


def market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each country's known markets that report prices, by month."""
    ctx = Landed(spark, data_dir)
    return quality.market_coverage(ctx.raw_prices, ctx.countries, ctx.markets)


def indicator_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed indicator pages into a new raw table and return it (first arrival per key wins)."""
    return warehouse.load_indicators(spark, data_dir, warehouse.store_root(spark, data_dir, "raw", fresh=True))


def indicator_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator records of counted pages that the raw load drops, with the reason."""
    return ingest.indicator_rejects(Landed(spark, data_dir).indicator_candidates)


def raw_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both raw batches that break the raw tables' declared constraints."""
    ctx = Landed(spark, data_dir)
    return ingest.price_violations(ctx.price_batch).unionByName(ingest.indicator_violations(ctx.indicator_batch))


def catalog_csv_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue dataset's first CSV resource URL."""
    return _catalog_csv_resource(Landed(spark, data_dir).catalog_docs)


def price_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated price rows from the CSV exports the catalogue selects."""
    return Landed(spark, data_dir).csv_prices


# --------------------------------------------------------------------------- warehouse marts


def prices_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price mart."""
    return Landed(spark, data_dir).price_mart


def indicator_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual macro mart with year-over-year change."""
    return Landed(spark, data_dir).macro_mart


def country_month_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean USD price per country and month, the warehouse trend input."""
    return marts.country_month_price(Landed(spark, data_dir).core_prices)


def price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row trailing mean of the country-month USD price."""
    return marts.price_baseline(marts.country_month_price(Landed(spark, data_dir).core_prices))


def risk_score_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship risk mart: score per country and month."""
    return Landed(spark, data_dir).risk_mart


def indicator_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of the raw indicators, built run by run in a new set of tables."""
    return warehouse.rebuild_indicator_history(spark, data_dir, warehouse.store_root(spark, data_dir, "history", fresh=True))


def indicator_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions opened and closed per run and indicator where revisions overwrite the value, in a new set of tables."""
    return warehouse.overwritten_indicator_history(spark, data_dir, warehouse.store_root(spark, data_dir, "history", fresh=True))


def early_warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's risk score when it first appeared against its score now that late data has arrived."""
    root = warehouse.store_root(spark, data_dir, "backtest", fresh=True)
    prices, indicators = warehouse.load_prices(spark, data_dir, root), warehouse.load_indicators(spark, data_dir, root)
    risk = marts.risk_score_monthly(marts.core_prices(prices), marts.indicator_yoy(marts.core_indicators(indicators)))
    return early_warning.early_warning_backtest(prices, indicators, risk)


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications of high and critical risk that the monthly runs send, once per country and month."""
    return warehouse.alert_outbox(spark, data_dir, warehouse.store_root(spark, data_dir, "alerts", fresh=True))


def food_inflation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food inflation per country over a month and over a year, from the same items at both dates."""
    return price_series.food_inflation_monthly(Landed(spark, data_dir).raw_prices)


def seasonal_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each market price lies from its own trend and season."""
    return price_series.seasonal_price_spikes(Landed(spark, data_dir).raw_prices)


def price_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market price series without gaps: every month with an estimate made without its own price."""
    return price_series.price_gap_estimates(Landed(spark, data_dir).raw_prices)


def neighbour_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's dollar prices against those of the markets within 200 km, across borders too."""
    ctx = Landed(spark, data_dir)
    return neighbours.neighbour_price_gaps(ctx.raw_prices, ctx.markets)


# --------------------------------------------------------------------------- direct path


def prices_monthly_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct-path monthly prices from the CSV exports."""
    return Landed(spark, data_dir).direct_prices_monthly


def direct_prices_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct-path monthly prices in dollars, at the exchange rates that the price API implies."""
    ctx = Landed(spark, data_dir)
    return exchange.direct_prices_usd(ctx.direct_prices_monthly, ctx.raw_prices, ctx.countries)


def commodity_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-commodity trend score against the three preceding observed months."""
    return Landed(spark, data_dir).commodity_trends


def risk_score_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct-path risk score from the mean commodity trend and annual CPI."""
    return Landed(spark, data_dir).risk_by_commodity


def indicator_yoy_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct-path year-over-year change at 4 places, half-even."""
    return Landed(spark, data_dir).direct_macro.select(
        "period", "country_code", "indicator_code", "indicator_value", "yoy_change_pct"
    )


def risk_score_inflation_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback risk rows from CPI alone."""
    return Landed(spark, data_dir).risk_inflation_only


def risk_score_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The direct path's final risk table."""
    return Landed(spark, data_dir).risk_published


def path_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse against direct risk per country and month."""
    ctx = Landed(spark, data_dir)
    return direct.path_divergence(ctx.risk_mart, ctx.risk_published)


# --------------------------------------------------------------------------- dashboards and serving


def food_prices_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served food prices for every country, 2025-01 to 2026-12."""
    ctx = Landed(spark, data_dir)
    return serving.food_prices(ctx.price_mart, ctx.countries, dt.date(2025, 1, 1), AS_OF)


def indicators_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served indicators with YoY change for every country, years 2000 to 2026."""
    ctx = Landed(spark, data_dir)
    return serving.indicators(ctx.macro_mart, ctx.countries, 2000, 2026)


def risk_scores_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served risk scores with their level, 2024-01 to 2026-12."""
    return serving.risk_scores(Landed(spark, data_dir).risk_mart, Landed(spark, data_dir).countries, SERVING_START, AS_OF)


def compare_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk rows of every configured country as one list per country."""
    ctx = Landed(spark, data_dir)
    return serving.compare_countries(ctx.risk_mart, ctx.countries, SERVING_START, AS_OF)


def compare_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's latest risk row in 2024-01 to 2026-12."""
    return serving.compare_latest(Landed(spark, data_dir).risk_mart, SERVING_START, AS_OF)


def risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 12 risk rows per country."""
    return serving.risk_history(Landed(spark, data_dir).risk_mart, 12)


def risk_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores aligned by month across countries, 2024-01 to 2026-12."""
    ctx = Landed(spark, data_dir)
    return serving.risk_series(ctx.risk_mart, ctx.countries, SERVING_START, AS_OF)


def latest_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-NULL CPI and, separately, latest non-NULL CPI YoY per country."""
    return serving.latest_indicator(Landed(spark, data_dir).macro_mart, config.CPI_CODE)


def inflation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPI by year per country with previous value, YoY and band (NULL values kept)."""
    return serving.inflation_history(Landed(spark, data_dir).macro_mart, drop_nulls=False)


def inflation_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPI and YoY per country aligned on the union of years 2000 to 2026."""
    ctx = Landed(spark, data_dir)
    return serving.inflation_side_by_side(ctx.macro_mart, ctx.countries, 2000, 2026)


def commodity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local price series of each country's first four commodities, 2016-01 to 2026-12."""
    return serving.commodity_series(Landed(spark, data_dir).price_mart, dt.date(2016, 1, 1), AS_OF)


def available_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries present in either raw table."""
    ctx = Landed(spark, data_dir)
    return quality.available_countries(ctx.raw_prices, ctx.raw_indicators, ctx.countries)


# --------------------------------------------------------------------------- monitoring and checks


def _sources(ctx: Landed) -> dict[str, DataFrame]:
    return {"raw_indicators": ctx.raw_indicators, "raw_prices": ctx.raw_prices}


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ingestion, age at 2026-12-01T00:00Z and rows per raw source."""
    return quality.source_freshness(_sources(Landed(spark, data_dir)), AS_OF_TS)


def freshness_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness verdict and dashboard fields per raw source."""
    return quality.freshness_status(quality.source_freshness(_sources(Landed(spark, data_dir)), AS_OF_TS))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL rates of indicator values per year and local prices per month."""
    ctx = Landed(spark, data_dir)
    return quality.null_rates(ctx.raw_indicators, ctx.raw_prices)


def null_rates_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 most recent null-rate rows with label and band."""
    ctx = Landed(spark, data_dir)
    return quality.null_rates_recent(quality.null_rates(ctx.raw_indicators, ctx.raw_prices), 24)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw source, period and country."""
    ctx = Landed(spark, data_dir)
    return quality.row_counts(ctx.raw_indicators, ctx.raw_prices)


def row_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw source and period."""
    ctx = Landed(spark, data_dir)
    return quality.row_counts_by_source(quality.row_counts(ctx.raw_indicators, ctx.raw_prices))


def ingest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-rows gate per raw source at 2026-12-01."""
    return quality.ingest_gate(_sources(Landed(spark, data_dir)), AS_OF)


def mart_not_null_checks(ctx: Landed) -> list:
    """The required-column checks of the three marts."""
    return [
        ("prices", ctx.price_mart, "market_count", schemas.PRICE_MART_KEY),
        ("macro", ctx.macro_mart, "country_code", schemas.MACRO_MART_KEY),
        ("risk", ctx.risk_mart, "risk_score", schemas.RISK_MART_KEY),
    ]


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows with a NULL in a required column."""
    return quality.check_not_null(mart_not_null_checks(Landed(spark, data_dir)))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro-mart country codes outside the country table."""
    ctx = Landed(spark, data_dir)
    return quality.check_accepted_values(ctx.macro_mart, "country_code", ctx.countries.select("country_code"))


def check_score_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk rows with a score outside [0, 100]."""
    return quality.check_score_bounds(Landed(spark, data_dir).risk_mart)


def check_recent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with fewer than three risk scores in the six months to 2026-12-01."""
    ctx = Landed(spark, data_dir)
    return quality.check_recent_coverage(ctx.risk_mart, AS_OF, ctx.countries)


# --------------------------------------------------------------------------- request metrics


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per second per handler over sliding five-minute windows."""
    return metrics.request_rate(Landed(spark, data_dir).request_counters)


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server errors per second per handler over sliding five-minute windows."""
    return metrics.error_rate(Landed(spark, data_dir).request_counters)


def latency_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """95th percentile latency per handler over sliding five-minute windows."""
    return metrics.latency_quantile(Landed(spark, data_dir).latency_buckets, 0.95)


def request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cumulative requests per handler, largest first."""
    return metrics.request_totals(Landed(spark, data_dir).request_counters)


# --------------------------------------------------------------------------- jobs that write tables


def warehouse_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monthly warehouse job for 2026-12-01 into a new folder; returns the risk mart."""
    from granary.plans.warehouse import store_root
    from granary.plans.warehouse import warehouse_monthly_refresh as run

    root = store_root(spark, data_dir, "warehouse", fresh=True)
    return run(spark, data_dir, root, AS_OF)


def _plain_number(c: str):
    """A double as plain decimal text (no exponent), trailing zeros removed."""
    txt = F.col(c).cast("decimal(38,15)").cast("string")
    return F.regexp_replace(txt, r"(\.[0-9]*[1-9])0+$|\.0+$", "$1")
