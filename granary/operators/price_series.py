"""What the months of single market prices tell: inflation of the same items, abnormal prices, and prices for months without one.

A series is one market's price of a commodity in one unit and currency. A window
over it holds one row a month at most, however large the price table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.names import plain_names

SERIES = ["country_code", "market_name", "commodity", "unit", "currency"]
MIN_SEASONAL_MONTHS = 36


def _month(time: str) -> Column:
    """Calendar months since year 0, so that gaps count."""
    return F.year(time) * 12 + F.month(time)


def food_inflation_monthly(raw_prices: DataFrame) -> DataFrame:
    """Change of food prices per country over a month and over a year, from items priced at both dates.

    All items weigh the same: the change is the geometric mean of their price
    ratios. Spellings of a market or commodity that differ in case, surrounding
    white space or Unicode form are one item. Gaps are never bridged; without an
    item priced at both dates the change is NULL.
    """
    plain_name = F.pandas_udf(plain_names, "string")
    item = ["country_code", "market", "food", "unit", "currency"]
    named = raw_prices.where("price_local > 0").withColumns({"market": plain_name("market_name"), "food": plain_name("commodity"), "period": F.trunc("time", "month")})
    monthly = named.groupBy(*item, "period").agg(F.log(F.avg(F.col("price_local").cast("double"))).alias("level"))
    series = Window.partitionBy(*item).orderBy(_month("period"))

    def change(months: int) -> Column:
        return F.col("level") - F.first("level").over(series.rangeBetween(-months, -months))

    def percent(change: str) -> Column:
        return (F.exp(F.avg(change)) - 1) * 100

    changes = monthly.select("period", "country_code", change(1).alias("month"), change(12).alias("year"))
    return changes.groupBy("period", "country_code").agg(
        F.count("*").alias("items"),
        F.count("month").alias("month_items"),
        percent("month").alias("month_change_pct"),
        F.count("year").alias("year_items"),
        percent("year").alias("year_change_pct"),
    )


def seasonal_price_spikes(raw_prices: DataFrame) -> DataFrame:
    """How far each price lies from its series' own trend and season, in units of the series' usual distance.

    The expected price is the least-squares fit of a linear trend and one effect
    for each month of the year. Taking the mean of its month of the year from both
    prices and dates leaves a plain regression through zero, so sums suffice. Series
    with under 36 priced months have no rows.
    """
    series = Window.partitionBy(*SERIES)
    season = Window.partitionBy(*SERIES, F.month("time"))
    price = F.col("price_local").cast("double")
    # Counting from the series' first month keeps the numbers small.
    rows = raw_prices.where("price_local > 0").withColumns({"months": F.count("*").over(series), "at": (_month("time") - F.min(_month("time")).over(series)).cast("double")})
    rows = rows.where(F.col("months") >= MIN_SEASONAL_MONTHS).withColumns({"season_price": F.avg(price).over(season), "late": F.col("at") - F.avg("at").over(season)})
    slope = F.coalesce(F.try_divide(F.sum(F.col("late") * (price - F.col("season_price"))).over(series), F.sum(F.col("late") * F.col("late")).over(series)), F.lit(0.0))
    fitted = rows.withColumn("expected", F.col("season_price") + slope * F.col("late"))
    off = price - F.col("expected")
    fitted = fitted.withColumns({"spread": F.sqrt(F.avg(off * off).over(series)), "mean_price": F.avg(price).over(series)})
    spike = F.when(F.col("spread") >= 1e-9 * F.col("mean_price"), off / F.col("spread"))
    return fitted.select(F.trunc("time", "month").alias("period"), *SERIES, "price_local", "expected", "spread", spike.alias("spike"))


def price_gap_estimates(raw_prices: DataFrame) -> DataFrame:
    """Every month of each series from its first to its last price, with an estimate made without that month's own price.

    The estimate lies between the nearest earlier and later price, on the line that
    joins their logarithms; at a series' ends it is the only neighbour. Priced months
    get one too, so that the error can be measured. Series with one price give no rows.
    """
    series = Window.partitionBy(*SERIES).orderBy("period")
    here = F.struct(_month("period").alias("month"), F.log(F.col("price_local").cast("double")).alias("level"))
    priced = raw_prices.where("price_local > 0").select(F.trunc("time", "month").alias("period"), *SERIES, "price_local").withColumn("here", here)
    priced = priced.withColumns({"before": F.lag("here").over(series), "after": F.lead("here").over(series), "next": F.lead("period").over(series)})
    priced = priced.where("before IS NOT NULL OR after IS NOT NULL")
    # A price stands for its own month and the gaps up to the next one.
    gap_end = F.coalesce(F.add_months("next", -1), "period")
    months = priced.withColumn("month", F.explode(F.sequence("period", gap_end, F.expr("INTERVAL 1 MONTH"))))
    own = F.col("month") == F.col("period")
    months = months.withColumn("before", F.when(own, F.col("before")).otherwise(F.col("here")))
    share = (_month("month") - F.col("before.month")) / (F.col("after.month") - F.col("before.month"))
    between = F.col("before.level") + share * (F.col("after.level") - F.col("before.level"))
    return months.select(
        F.col("month").alias("period"),
        *SERIES,
        F.when(own, F.col("price_local")).alias("price_local"),
        F.exp(F.coalesce(between, "before.level", "after.level")).alias("estimate"),
    )
