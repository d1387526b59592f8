"""The direct path: CSV price exports and the indicator backfill straight into published tables.

It differs from the warehouse path on purpose: local prices per commodity
instead of pooled USD prices, the trend clamped per commodity before
averaging, all observations of a month averaged (not the first arrival), and
half-even rounding. Decimal arithmetic keeps means and ratios exact until the
final rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary import config, schemas
from granary.functions import bround_dec, clamp, first_non_empty, fitting, strip_ws, to_int
from granary.operators.common import first_by_order

# --------------------------------------------------------------------------- CSV prices


def price_csv_ingest(csv_rows: DataFrame, resources: DataFrame, min_year: int = config.CSV_MIN_YEAR) -> DataFrame:
    """Normalise CSV price cells of the files the catalogue selects into dated price rows.

    ``resources`` is ``(dataset_id, country_code, url)``; a row's country comes
    from the dataset whose CSV it is. Each field takes the first non-empty cell
    of its header pair, then is stripped of surrounding whitespace. The date is
    the ``date`` cell, else ``mp_year-MM`` from ``mp_year`` and an integer
    ``mp_month`` in 1..12; year and month are read from characters 1-4 and 6-7.
    Rows with an empty commodity, market or price, a price that is not a finite
    number, a bad date or a year below ``min_year`` are dropped. Repeated lines
    stay separate rows.
    """
    files = resources.filter(F.col("url").isNotNull()).select(
        F.col("url").alias("source_url"), F.col("country_code")
    )
    rows = csv_rows.join(files, "source_url", "inner")

    month_num = to_int("mp_month")
    from_parts = F.when(
        (F.coalesce(F.col("mp_year"), F.lit("")) != "") & month_num.between(1, 12),
        F.concat(F.col("mp_year"), F.lit("-"), F.lpad(month_num.cast("string"), 2, "0"), F.lit("-01")),
    )
    date_txt = strip_ws(F.coalesce(F.nullif(F.col("date"), F.lit("")), from_parts))
    # Year from characters 1-4 and month from 6-7, read as one calendar date so
    # the expression stays small wherever the optimizer repeats it.
    period = F.try_to_date(
        F.concat(F.substring(date_txt, 1, 4), F.lit("-"), F.trim(F.substring(date_txt, 6, 2)), F.lit("-01")), "yyyy-M-dd"
    )

    price_txt = strip_ws(first_non_empty("mp_price", "price"))
    price = fitting(price_txt.try_cast("decimal(38,10)"), schemas.PRICE_DECIMAL, "price")

    out = rows.select(
        "row_no",
        period.alias("period"),
        "country_code",
        strip_ws(F.coalesce(first_non_empty("cm_name", "cmName"), F.lit(""))).alias("commodity"),
        strip_ws(F.coalesce(first_non_empty("mkt_name", "mktName"), F.lit(""))).alias("market"),
        strip_ws(F.coalesce(first_non_empty("um_name", "umName"), F.lit(""))).alias("unit"),
        strip_ws(F.coalesce(first_non_empty("cur_name", "currName"), F.lit(config.DEFAULT_CURRENCY))).alias("currency"),
        price.alias("price_local"),
    )
    keep = (
        F.col("period").isNotNull()
        & (F.col("period") >= F.make_date(F.lit(min_year), F.lit(1), F.lit(1)))
        & (F.col("commodity") != "")
        & (F.col("market") != "")
        & F.col("price_local").isNotNull()
    )
    return out.filter(keep).select(
        "row_no",
        "period",
        "country_code",
        "commodity",
        "market",
        "unit",
        "currency",
        "price_local",
    )


def prices_monthly_direct(csv_prices: DataFrame) -> DataFrame:
    """Monthly mean local price per (period, country_code, commodity), half-even to 4 places.

    ``market_count`` is the number of rows (repeated lines and several markets
    all count); unit and currency come from the group's row with the smallest
    ``row_no``; the USD price is NULL on this path.
    """
    key = ["period", "country_code", "commodity"]
    agg = csv_prices.groupBy(*key).agg(
        F.sum("price_local").alias("_sum"),
        F.count(F.lit(1)).alias("market_count"),
        F.min_by(F.struct("unit", "currency"), F.col("row_no")).alias("_first"),
    )
    mean = F.try_divide(F.col("_sum"), F.col("market_count"))
    return agg.select(
        *key,
        F.col("_first.unit").alias("unit"),
        F.col("_first.currency").alias("currency"),
        F.bround(mean, 4).cast(schemas.PRICE_DECIMAL).alias("avg_price_local"),
        F.lit(None).cast(schemas.PRICE_DECIMAL).alias("avg_price_usd"),
        "market_count",
    )


def commodity_price_trend(monthly: DataFrame) -> DataFrame:
    """Trend score per commodity on local prices against the mean of up to 3 preceding rows.

    Rows, not months: gaps are crossed and a series' first row has no
    baseline. The score is ``clamp((price / baseline - 1) * 500, 0, 100)``
    rounded half-even to 2 places, and NULL (not 0) when the price or the
    baseline is NULL or the baseline is 0.
    """
    w = (
        Window.partitionBy("country_code", "commodity")
        .orderBy("period")
        .rowsBetween(-config.BASELINE_ROWS, -1)
    )
    base_sum = F.sum("avg_price_local").over(w)
    base_n = F.count("avg_price_local").over(w)
    df = monthly.withColumn("_bsum", base_sum).withColumn("_bn", base_n)
    baseline = F.try_divide(F.col("_bsum"), F.col("_bn"))
    ratio = F.try_divide(F.col("avg_price_local") * F.col("_bn"), F.col("_bsum"))
    score = bround_dec(clamp((ratio - 1) * config.TREND_MULTIPLIER, 0, 100), 2)
    ok = F.col("avg_price_local").isNotNull() & (F.col("_bn") > 0) & (F.col("_bsum") != 0)
    return df.select(
        "period",
        "country_code",
        "commodity",
        "avg_price_local",
        baseline.cast("double").alias("baseline"),
        F.when(ok, score).cast(schemas.SCORE_DECIMAL).alias("price_trend_score"),
    )


def _inflation_join(df: DataFrame, cpi: DataFrame) -> DataFrame:
    """Left join the same year's non-NULL CPI onto (period, country_code) rows."""
    cpi = cpi.select(F.col("country_code").alias("_cc"), F.col("year").alias("_y"), "inflation_rate")
    return df.join(
        cpi, (df.country_code == cpi._cc) & (F.year(df.period) == cpi._y), "left"
    ).drop("_cc", "_y")


def risk_score_by_commodity(trends: DataFrame, cpi: DataFrame) -> DataFrame:
    """Direct-path risk per country and month from the unweighted mean of commodity trend scores.

    Months without any non-NULL commodity score vanish. The risk uses the
    unrounded mean and inflation score; all three outputs are then rounded
    half-even to 2 places.
    """
    m = (
        trends.filter(F.col("price_trend_score").isNotNull())
        .groupBy("period", "country_code")
        .agg(F.try_divide(F.sum("price_trend_score"), F.count(F.lit(1))).alias("_m"))
    )
    joined = _inflation_join(m, cpi)
    infl = clamp(F.coalesce(F.col("inflation_rate"), F.lit(0)) * config.INFLATION_MULTIPLIER, 0, 100)
    risk = F.lit(config.TREND_WEIGHT).cast("decimal(2,1)") * F.col("_m") + F.lit(config.INFLATION_WEIGHT).cast(
        "decimal(2,1)"
    ) * F.col("_infl")
    return joined.withColumn("_infl", infl).select(
        "period",
        "country_code",
        F.bround(F.col("_m"), 2).cast(schemas.SCORE_DECIMAL).alias("price_trend_score"),
        F.bround(F.col("_infl"), 2).cast(schemas.SCORE_DECIMAL).alias("inflation_score"),
        F.bround(risk, 2).cast(schemas.SCORE_DECIMAL).alias("risk_score"),
    )


# --------------------------------------------------------------------------- indicators


def backfill_requests(indicator_pages: DataFrame) -> DataFrame:
    """``request_id`` of each requested indicator code's earliest request by ``fetched_at``."""
    first_fetch = indicator_pages.groupBy("request_id", "indicator_code").agg(F.min("fetched_at").alias("_f"))
    return first_by_order(first_fetch, ["indicator_code"], ["_f", "request_id"], ["request_id"]).select("request_id")


def direct_indicators(valid: DataFrame) -> DataFrame:
    """Published macro rows of the backfill: years 2000-2024, last arrival per key wins (even NULL).

    ``valid`` is the valid tracked-country, tracked-indicator candidates of
    the backfill requests. The indicator name comes from the tracked list.
    """
    rows = valid.filter(F.year("time").between(config.DIRECT_START_YEAR, config.DIRECT_END_YEAR))
    last = first_by_order(
        rows,
        ["time", "country_code", "indicator_code"],
        ["fetched_at", "request_id", "page", "position"],
        ["value"],
        last=True,
    )
    names = F.create_map(*[x for kv in config.TRACKED_INDICATORS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return last.select(
        F.col("time").alias("period"),
        "country_code",
        "indicator_code",
        names[F.col("indicator_code")].alias("indicator_name"),
        fitting("value", schemas.VALUE_DECIMAL).alias("indicator_value"),
    )


def indicator_yoy_direct(indicators: DataFrame) -> DataFrame:
    """YoY change per series by previous row, rounded half-even to 4 places.

    NULL on a series' first row, when either value is NULL or the previous is 0.
    """
    w = Window.partitionBy("country_code", "indicator_code").orderBy("period")
    prev = F.lag("indicator_value").over(w)
    yoy = F.bround((F.try_divide(F.col("indicator_value"), prev) - 1) * 100, 4)
    return indicators.withColumn("yoy_change_pct", yoy.cast("decimal(10,4)"))


def risk_score_inflation_only(direct_macro: DataFrame) -> DataFrame:
    """Fallback risk rows from CPI alone: trend 0 and ``risk = 0.4 * clamp(CPI * 5, 0, 100)``."""
    cpi = direct_macro.filter(
        (F.col("indicator_code") == config.CPI_CODE) & F.col("indicator_value").isNotNull()
    )
    infl = F.bround(clamp(F.col("indicator_value") * config.INFLATION_MULTIPLIER, 0, 100), 2)
    return cpi.select(
        "period",
        "country_code",
        F.lit(0).cast(schemas.SCORE_DECIMAL).alias("price_trend_score"),
        infl.cast(schemas.SCORE_DECIMAL).alias("inflation_score"),
        F.bround(F.lit(config.INFLATION_WEIGHT).cast("decimal(2,1)") * infl, 2)
        .cast(schemas.SCORE_DECIMAL)
        .alias("risk_score"),
    )


def direct_cpi(direct_macro: DataFrame) -> DataFrame:
    """Non-NULL CPI per (country_code, year) of the published macro rows."""
    return direct_macro.filter(
        (F.col("indicator_code") == config.CPI_CODE) & F.col("indicator_value").isNotNull()
    ).select("country_code", F.year("period").alias("year"), F.col("indicator_value").alias("inflation_rate"))


def risk_score_published(fallback: DataFrame, by_commodity: DataFrame) -> DataFrame:
    """Final direct risk table: fallback rows first, then commodity rows overwrite shared keys."""
    key = schemas.PUBLISHED_RISK_KEY
    kept = fallback.join(by_commodity.select(*key), key, "left_anti")
    return kept.select(*schemas.PUBLISHED_RISK_COLUMNS).unionByName(by_commodity.select(*schemas.PUBLISHED_RISK_COLUMNS))


def path_divergence(warehouse: DataFrame, published: DataFrame) -> DataFrame:
    """Warehouse against direct risk per country and month, with the difference and level agreement."""
    from granary.functions import risk_level

    w = warehouse.select(
        "period",
        "country_code",
        F.col("risk_score").alias("warehouse_risk"),
        F.col("price_trend_score").alias("warehouse_trend"),
        F.col("inflation_score").alias("warehouse_inflation"),
    )
    d = published.select(
        "period",
        "country_code",
        F.col("risk_score").alias("direct_risk"),
        F.col("price_trend_score").alias("direct_trend"),
        F.col("inflation_score").alias("direct_inflation"),
    )
    j = w.join(d, ["period", "country_code"], "full_outer")
    same = F.when(
        F.col("warehouse_risk").isNotNull() & F.col("direct_risk").isNotNull(),
        risk_level("warehouse_risk") == risk_level("direct_risk"),
    )
    return j.select(
        "period",
        "country_code",
        "warehouse_risk",
        "direct_risk",
        "warehouse_trend",
        "direct_trend",
        "warehouse_inflation",
        "direct_inflation",
        (F.col("direct_risk") - F.col("warehouse_risk")).cast("decimal(7,2)").alias("risk_diff"),
        same.alias("same_level"),
    )


__all__ = [
    "backfill_requests",
    "commodity_price_trend",
    "direct_cpi",
    "direct_indicators",
    "indicator_yoy_direct",
    "path_divergence",
    "price_csv_ingest",
    "prices_monthly_direct",
    "risk_score_by_commodity",
    "risk_score_inflation_only",
    "risk_score_published",
]
