"""Warehouse marts: monthly prices, annual macro indicators with YoY, and the monthly risk score.

Every mart aggregates to its grain before any window, so the only large
shuffle is the aggregation itself (with map-side partial aggregation); the
windows then run over one small row per country-month or country-year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary import config, schemas
from granary.functions import clamp, round_dec


def exact_mean(col: str) -> F.Column:
    """Mean of the non-NULL values as a double, from an exact decimal sum.

    Spark's ``avg`` of a decimal keeps only a few extra places; dividing the
    exact sum by the count keeps ~20, so the double is the correctly rounded mean.
    """
    return F.try_divide(F.sum(col), F.count(col)).cast("double")


def core_prices(raw_prices: DataFrame) -> DataFrame:
    """Core price view: the raw columns with ``time`` renamed ``period``; NULL prices kept."""
    return raw_prices.select(
        F.col("time").alias("period"),
        "country_code",
        "market_name",
        "commodity",
        "unit",
        "currency",
        "price_local",
        "price_usd",
        "ingested_at",
    )


def core_indicators(raw_indicators: DataFrame) -> DataFrame:
    """Core indicator view: ``time`` renamed ``period`` and ``value`` renamed ``indicator_value``."""
    return raw_indicators.select(
        F.col("time").alias("period"),
        "country_code",
        "indicator_code",
        "indicator_name",
        F.col("value").alias("indicator_value"),
        "ingested_at",
    )


def prices_monthly(core: DataFrame) -> DataFrame:
    """Monthly price mart per (period, country_code, commodity, unit, currency).

    Mean local and USD prices over non-NULL values (decimal sums, so the mean
    is exact before it becomes a double), distinct markets including those
    with NULL prices, the count of NULL local prices and the latest ingestion.
    """
    return core.groupBy(*schemas.PRICE_MART_KEY).agg(
        exact_mean("price_local").alias("avg_price_local"),
        exact_mean("price_usd").alias("avg_price_usd"),
        F.count_distinct("market_name").alias("market_count"),
        F.count_if(F.col("price_local").isNull()).alias("null_price_count"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def indicator_yoy(core: DataFrame) -> DataFrame:
    """Annual macro mart: previous row's value per series and the YoY change in percent.

    The previous row is taken by period within (country_code, indicator_code)
    whatever its year or nullness. The change is rounded half away from zero
    to 2 places and is NULL if either value is NULL or the previous is 0.
    """
    w = Window.partitionBy("country_code", "indicator_code").orderBy("period")
    prev = F.lag("indicator_value").over(w)
    ratio = F.try_divide(F.col("indicator_value"), F.col("prev_year_value"))
    return (
        core.withColumn("prev_year_value", prev)
        .withColumn("yoy_change_pct", F.round((ratio - 1) * 100, 2).cast("decimal(20,2)"))
        .select(
            "period",
            "country_code",
            "indicator_code",
            "indicator_name",
            "indicator_value",
            "prev_year_value",
            "yoy_change_pct",
            "ingested_at",
        )
    )


def country_month_price(core: DataFrame) -> DataFrame:
    """Mean non-NULL USD price per country and month over all observations, and their count."""
    return (
        core.filter(F.col("price_usd").isNotNull())
        .groupBy("period", "country_code")
        .agg(exact_mean("price_usd").alias("avg_price_usd"), F.count(F.lit(1)).alias("n_obs"))
    )


def price_baseline(country_month: DataFrame) -> DataFrame:
    """Trailing mean of up to ``BASELINE_ROWS`` preceding rows per country (rows, not months).

    NULL on a country's first row only; gaps in months are crossed.
    """
    w = Window.partitionBy("country_code").orderBy("period").rowsBetween(-config.BASELINE_ROWS, -1)
    return country_month.select("period", "country_code", "avg_price_usd", F.avg("avg_price_usd").over(w).alias("baseline_3m"))


def cpi_by_year(macro: DataFrame) -> DataFrame:
    """Non-NULL annual CPI per (country_code, year) from the macro mart."""
    return macro.filter((F.col("indicator_code") == config.CPI_CODE) & F.col("indicator_value").isNotNull()).select(
        "country_code", F.year("period").alias("year"), F.col("indicator_value").alias("inflation_rate")
    )


def risk_score_monthly(core: DataFrame, macro: DataFrame) -> DataFrame:
    """Flagship risk mart: a 0-100 score per country and month.

    ``trend = clamp((price / baseline - 1) * 500, 0, 100)`` on the pooled USD
    price (0 when the baseline is 0), ``inflation = clamp(CPI * 5, 0, 100)``
    with the same year's CPI or 0, and ``risk = 0.6 * trend + 0.4 * inflation``
    rounded half away from zero to 2 places. A country's first month has no
    baseline and is dropped. CPI is joined after aggregating to months, so the
    join sees one row per country-month.
    """
    base = price_baseline(country_month_price(core)).filter(F.col("baseline_3m").isNotNull())
    cpi = cpi_by_year(macro)
    joined = base.join(cpi, (base.country_code == cpi.country_code) & (F.year(base.period) == cpi.year), "left").drop(
        cpi.country_code, cpi.year
    )
    return scored(joined)


def scored(months: DataFrame, *keep: str) -> DataFrame:
    """The risk mart's columns from avg_price_usd, baseline_3m and the year's inflation_rate, which may be NULL. Columns in ``keep`` stay."""
    ratio = F.try_divide(F.col("avg_price_usd"), F.col("baseline_3m"))
    trend = F.when(F.col("baseline_3m") == 0, F.lit(0.0)).otherwise(
        clamp((ratio - 1) * config.TREND_MULTIPLIER, 0.0, 100.0)
    )
    infl = clamp(F.coalesce(F.col("inflation_rate"), F.lit(0)) * config.INFLATION_MULTIPLIER, 0, 100)
    risk = config.TREND_WEIGHT * F.col("price_trend_score") + config.INFLATION_WEIGHT * F.col("inflation_score")
    return (
        months.withColumn("price_trend_score", trend.cast("double"))
        .withColumn("inflation_score", infl.cast("double"))
        .withColumn("risk_score", round_dec(risk, 2).cast(schemas.SCORE_DECIMAL))
        .select(
            *keep,
            "period",
            "country_code",
            "avg_price_usd",
            "baseline_3m",
            "price_trend_score",
            "inflation_rate",
            "inflation_score",
            "risk_score",
        )
    )
