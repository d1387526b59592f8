"""Price records of the two sources compared with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.names import plain_names

RECORD = ["period", "country_code", "market", "commodity"]


def recorded_prices(api_prices: DataFrame, csv_prices: DataFrame, start_year: int) -> DataFrame:
    """Every different price of each record, with the sources that have it: period, country_code, market, commodity, price_local, in_api, in_csv.

    A record is a month, country, market and commodity; case, surrounding white space
    and Unicode form of the names don't matter. API prices count from ``start_year``,
    where the CSV path begins.
    """
    plain_name = F.pandas_udf(plain_names, "string")
    api = api_prices.where(F.col("price_local").isNotNull() & (F.year("time") >= start_year))
    api = api.select(F.trunc("time", "month").alias("period"), "country_code", F.col("market_name").alias("market"), "commodity", "price_local", F.lit(True).alias("in_api"), F.lit(False).alias("in_csv"))
    csv = csv_prices.select(*RECORD, "price_local", F.lit(False).alias("in_api"), F.lit(True).alias("in_csv"))
    prices = api.unionByName(csv).withColumns({"market": plain_name("market"), "commodity": plain_name("commodity")})
    return prices.groupBy(*RECORD, "price_local").agg(F.max("in_api").alias("in_api"), F.max("in_csv").alias("in_csv"))


def differing_prices(prices: DataFrame) -> DataFrame:
    """The recorded prices of the records that one source lacks or for which the sources share no price."""
    shared = F.max(F.expr("in_api AND in_csv")).over(Window.partitionBy(*RECORD))
    return prices.withColumn("_shared", shared).where("NOT _shared").drop("_shared")


def reconciliation(prices: DataFrame) -> DataFrame:
    """Records of each country and month that both sources have, that have an equal price, and that one source lacks."""
    records = prices.groupBy(*RECORD).agg(F.max("in_api").alias("api"), F.max("in_csv").alias("csv"), F.max(F.expr("in_api AND in_csv")).alias("equal"))
    counts = {"in_both": "api AND csv", "equal_price": "equal", "api_only": "NOT csv", "csv_only": "NOT api"}
    return records.groupBy("period", "country_code").agg(*[F.count_if(F.expr(test)).alias(name) for name, test in counts.items()])
