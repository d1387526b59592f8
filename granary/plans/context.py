"""Shared inputs of the jobs: the landed tables of one data folder and the tables derived from them.

Derived DataFrames are built once per context and reused, so a job that needs
the raw tables, the marts and the risk score declares each plan only once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from granary.operators import direct, ingest, marts
from granary.sources.landed import (
    catalog_csv_resource,
    indicator_candidates,
    price_records,
    read_landed,
)


class Landed:
    """The landed tables under ``data_dir`` and the warehouse and direct tables derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.data_dir, name)

    # landed inputs
    @cached_property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @cached_property
    def markets(self) -> DataFrame:
        return self.table("markets")

    @cached_property
    def price_pages(self) -> DataFrame:
        return self.table("price_pages")

    @cached_property
    def indicator_pages(self) -> DataFrame:
        return self.table("indicator_pages")

    @cached_property
    def catalog_docs(self) -> DataFrame:
        return self.table("catalog_docs")

    @cached_property
    def price_csv_rows(self) -> DataFrame:
        return self.table("price_csv_rows")

    @cached_property
    def request_counters(self) -> DataFrame:
        return self.table("request_counters")

    @cached_property
    def latency_buckets(self) -> DataFrame:
        return self.table("latency_buckets")

    # warehouse path
    @cached_property
    def price_records(self) -> DataFrame:
        return price_records(self.price_pages)

    @cached_property
    def price_batch(self) -> DataFrame:
        return ingest.price_batch(self.price_records, self.countries)

    @cached_property
    def raw_prices(self) -> DataFrame:
        return ingest.typed_raw_prices(ingest.first_price_arrivals(self.price_batch))

    @cached_property
    def indicator_candidates(self) -> DataFrame:
        return indicator_candidates(self.indicator_pages)

    @cached_property
    def indicator_batch(self) -> DataFrame:
        return ingest.indicator_batch(self.indicator_candidates, self.countries)

    @cached_property
    def raw_indicators(self) -> DataFrame:
        return ingest.typed_raw_indicators(ingest.first_indicator_arrivals(self.indicator_batch))

    @cached_property
    def core_prices(self) -> DataFrame:
        return marts.core_prices(self.raw_prices)

    @cached_property
    def core_indicators(self) -> DataFrame:
        return marts.core_indicators(self.raw_indicators)

    @cached_property
    def price_mart(self) -> DataFrame:
        return marts.prices_monthly(self.core_prices)

    @cached_property
    def macro_mart(self) -> DataFrame:
        return marts.indicator_yoy(self.core_indicators)

    @cached_property
    def risk_mart(self) -> DataFrame:
        return marts.risk_score_monthly(self.core_prices, self.macro_mart)

    # direct path
    @cached_property
    def csv_resources(self) -> DataFrame:
        return catalog_csv_resource(self.catalog_docs)

    @cached_property
    def csv_prices(self) -> DataFrame:
        return direct.price_csv_ingest(self.price_csv_rows, self.csv_resources)

    @cached_property
    def direct_prices_monthly(self) -> DataFrame:
        return direct.prices_monthly_direct(self.csv_prices)

    @cached_property
    def commodity_trends(self) -> DataFrame:
        return direct.commodity_price_trend(self.direct_prices_monthly)

    @cached_property
    def direct_macro(self) -> DataFrame:
        backfill = self.indicator_pages.join(direct.backfill_requests(self.indicator_pages), "request_id", "left_semi")
        valid = ingest.valid_indicators(indicator_candidates(backfill), self.countries)
        return direct.indicator_yoy_direct(direct.direct_indicators(valid))

    @cached_property
    def risk_inflation_only(self) -> DataFrame:
        return direct.risk_score_inflation_only(self.direct_macro)

    @cached_property
    def risk_by_commodity(self) -> DataFrame:
        return direct.risk_score_by_commodity(self.commodity_trends, direct.direct_cpi(self.direct_macro))

    @cached_property
    def risk_published(self) -> DataFrame:
        return direct.risk_score_published(self.risk_inflation_only, self.risk_by_commodity)
