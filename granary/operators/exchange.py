"""Exchange rates that price records imply, and local prices in dollars at these rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def implied_rates(raw_prices: DataFrame, countries: DataFrame) -> DataFrame:
    """currency, month and rate: the median of local price by dollar price over all countries with that currency.

    Equal ratios are counted before they meet, so a currency that many countries
    share is sorted by its different ratios only.
    """
    priced = raw_prices.where("price_local > 0 AND price_usd > 0").join(countries.select("country_code", F.col("currency").alias("_currency")), "country_code")
    ratio = F.col("price_local").cast("double") / F.col("price_usd").cast("double")
    counts = priced.groupBy(F.col("_currency").alias("currency"), F.col("time").alias("month"), ratio.alias("ratio")).agg(F.count("*").alias("n"))
    group = Window.partitionBy("currency", "month")
    upto = F.sum("n").over(group.orderBy("ratio").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("last", upto).withColumn("all", F.sum("n").over(group))
    # The two middle places are the same for an odd number of ratios.
    middle = ranked.where("last >= (all + 1) div 2 AND last - n < (all + 2) div 2")
    return middle.groupBy("currency", "month").agg(((F.min("ratio") + F.max("ratio")) / 2).alias("rate"))


def latest_rates(asked: DataFrame, rates: DataFrame) -> DataFrame:
    """For each currency and month of ``asked``, the latest rate that is not from a later month."""
    known = rates.select("currency", "month", F.struct(F.col("month").alias("rate_month"), "rate").alias("found"), F.lit(False).alias("asked"))
    rows = known.unionByName(asked.select("currency", "month").distinct().select("*", F.lit(None).cast(known.schema["found"].dataType).alias("found"), F.lit(True).alias("asked")))
    before = F.last("found", ignorenulls=True).over(Window.partitionBy("currency").orderBy("month").rangeBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("found", before).where("asked").select("currency", "month", "found.*")


def direct_prices_usd(monthly: DataFrame, raw_prices: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly prices of the direct path in dollars; NULL before a currency's first rate and for unknown countries."""
    own = monthly.drop("currency").join(countries.select("country_code", "currency"), "country_code", "left").withColumn("month", F.col("period"))
    rates = latest_rates(own.where(F.col("currency").isNotNull()), implied_rates(raw_prices, countries))
    return own.join(rates, ["currency", "month"], "left").select(
        "period",
        "country_code",
        "commodity",
        "unit",
        "avg_price_local",
        "rate_month",
        F.col("rate").alias("usd_rate"),
        (F.col("avg_price_local").cast("double") / F.col("rate")).alias("avg_price_usd"),
    )
