"""Serving queries over the marts: what the API routes and dashboards return.

The original service answers one country per request; these run for every
country at once and take date and year bounds as arguments (``None`` leaves a
bound open). Bounds are applied to ``period`` itself so that they reach the
Parquet scan of a materialised mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary import config, schemas
from granary.functions import risk_level, round_dec


def _as_date(d) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def in_range(col: str, start=None, end=None) -> Column:
    """``start <= col <= end`` with either bound optional (inclusive)."""
    cond = F.lit(True)
    s, e = _as_date(start), _as_date(end)
    if s is not None:
        cond = cond & (F.col(col) >= F.lit(s))
    if e is not None:
        cond = cond & (F.col(col) <= F.lit(e))
    return cond


def check_years(start_year: int | None, end_year: int | None) -> None:
    """Reject year bounds outside the served range before any query runs."""
    for name, year in (("start_year", start_year), ("end_year", end_year)):
        if year is not None and not config.MIN_YEAR <= year <= config.MAX_YEAR:
            raise ValueError(f"{name} must lie in {config.MIN_YEAR} to {config.MAX_YEAR}")


def check_country(countries: DataFrame, country: str | None) -> None:
    """Reject an unknown country code before any query runs."""
    if country is None:
        return
    if countries.filter(F.col("country_code") == country).limit(1).count() == 0:
        raise ValueError(f"unknown country code {country!r}")


def check_dates(start, end) -> None:
    """Reject dates whose years fall outside the served range."""
    s, e = _as_date(start), _as_date(end)
    check_years(s.year if s else None, e.year if e else None)


def food_prices(price_mart: DataFrame, countries: DataFrame, start=None, end=None, country: str | None = None) -> DataFrame:
    """Published price-mart columns within the date bounds, by country, newest first, then commodity."""
    check_dates(start, end)
    check_country(countries, country)
    df = price_mart.filter(in_range("period", start, end))
    if country is not None:
        df = df.filter(F.col("country_code") == country)
    return df.select(*schemas.PUBLISHED_PRICES_COLUMNS).orderBy(
        "country_code", F.col("period").desc(), "commodity", "unit", "currency"
    )


def indicators(macro: DataFrame, countries: DataFrame, start_year: int | None = None, end_year: int | None = None, country: str | None = None) -> DataFrame:
    """All indicators with YoY change whose year lies in the bounds, by country, newest first, then code."""
    check_years(start_year, end_year)
    check_country(countries, country)
    s = dt.date(start_year, 1, 1) if start_year is not None else None
    e = dt.date(end_year, 12, 31) if end_year is not None else None
    df = macro.filter(in_range("period", s, e))
    if country is not None:
        df = df.filter(F.col("country_code") == country)
    return df.select(
        "period", "country_code", "indicator_code", "indicator_name", "indicator_value", "yoy_change_pct"
    ).orderBy("country_code", F.col("period").desc(), "indicator_code")


def risk_scores(risk: DataFrame, countries: DataFrame, start=None, end=None, country: str | None = None) -> DataFrame:
    """Risk rows within the bounds with their level (from the rounded score), newest first."""
    check_country(countries, country)
    return _levelled(risk, start, end, country).orderBy("country_code", F.col("period").desc())


def _levelled(risk: DataFrame, start=None, end=None, country: str | None = None) -> DataFrame:
    """Risk rows within the bounds with their level, in no order."""
    check_dates(start, end)
    df = risk.filter(in_range("period", start, end))
    if country is not None:
        df = df.filter(F.col("country_code") == country)
    return df.select(
        "period",
        "country_code",
        "price_trend_score",
        "inflation_score",
        "risk_score",
        risk_level("risk_score").alias("risk_level"),
    )


def compare_countries(risk: DataFrame, countries: DataFrame, start=None, end=None) -> DataFrame:
    """One row per configured country with its risk rows in range as a list, newest first.

    The list is bounded by the months in range; a country without rows gets an
    empty list, not NULL.
    """
    rows = _levelled(risk, start, end)
    item = F.struct(
        "period",
        F.col("price_trend_score").cast("double").alias("price_trend_score"),
        F.col("inflation_score").cast("double").alias("inflation_score"),
        "risk_score",
        "risk_level",
    )
    lists = rows.groupBy("country_code").agg(F.sort_array(F.collect_list(item), asc=False).alias("scores"))
    empty = F.array().cast(lists.schema["scores"].dataType)
    return (
        countries.select("country_code")
        .join(lists, "country_code", "left")
        .select("country_code", F.coalesce(F.col("scores"), empty).alias("scores"))
    )


def compare_latest(risk: DataFrame, start=None, end=None) -> DataFrame:
    """Each country's latest risk row within the bounds, with its level; countries without rows are omitted."""
    check_dates(start, end)
    latest = (
        risk.filter(in_range("period", start, end))
        .groupBy("country_code")
        .agg(
            F.max_by(
                F.struct("period", "price_trend_score", "inflation_score", "risk_score"), F.col("period")
            ).alias("r")
        )
    )
    return latest.select(
        "country_code",
        "r.period",
        F.col("r.price_trend_score").cast("double").alias("price_trend_score"),
        F.col("r.inflation_score").cast("double").alias("inflation_score"),
        "r.risk_score",
        risk_level("r.risk_score").alias("risk_level"),
    )


def risk_history(risk: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` latest risk rows per country with their components; rank 1 is the latest."""
    w = Window.partitionBy("country_code").orderBy(F.col("period").desc())
    return (
        risk.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(
            "country_code",
            F.col("rank").cast("int").alias("rank"),
            "period",
            "avg_price_usd",
            "baseline_3m",
            "price_trend_score",
            "inflation_rate",
            "inflation_score",
            "risk_score",
        )
    )


def _month_grid(countries: DataFrame, start, end) -> DataFrame:
    """Every (country_code, month) in [start, end], generated per country row."""
    s, e = _as_date(start), _as_date(end)
    months = F.sequence(F.lit(s.replace(day=1)), F.lit(e), F.expr("INTERVAL 1 MONTH"))
    return countries.select("country_code", F.explode(months).alias("period"))


def risk_series(risk: DataFrame, countries: DataFrame, start=None, end=None) -> DataFrame:
    """Scores aligned by month across countries, oldest first.

    One row per configured country and every month in range that occurs for
    any country; NULL scores where a country lacks the month. The grid is
    generated per country from the bounds, so no cross product is formed.
    """
    check_dates(start, end)
    rows = risk.filter(in_range("period", start, end))
    present = rows.select("period").distinct()
    if start is None or end is None:
        first, last = rows.agg(F.min("period"), F.max("period")).first()
        # Without any row there is no month to show; one that is absent gives an empty grid.
        start, end = start or first or end or dt.date(config.MIN_YEAR, 1, 1), end or last or start or dt.date(config.MIN_YEAR, 1, 1)
    grid = _month_grid(countries, start, end).join(present, "period", "left_semi")
    vals = rows.select(
        "period",
        "country_code",
        "risk_score",
        F.col("price_trend_score").cast("double").alias("price_trend_score"),
        F.col("inflation_score").cast("double").alias("inflation_score"),
    )
    return grid.join(vals, ["period", "country_code"], "left").orderBy("period", "country_code")


def latest_indicator(macro: DataFrame, code: str = config.CPI_CODE) -> DataFrame:
    """Per country, the latest non-NULL value of an indicator and, separately, its latest non-NULL YoY."""
    v, y = F.col("indicator_value"), F.col("yoy_change_pct")
    v_period = F.when(v.isNotNull(), F.col("period"))
    y_period = F.when(y.isNotNull(), F.col("period"))
    return (
        macro.filter(F.col("indicator_code") == code)
        .groupBy("country_code")
        .agg(
            F.max(v_period).alias("value_period"),
            F.max_by(v, v_period).alias("value"),
            F.max(y_period).alias("yoy_period"),
            F.max_by(y, y_period).alias("yoy"),
        )
    )


def inflation_band(v: Column) -> Column:
    """CPI severity: low below 5, medium below 10, high otherwise; NULL stays NULL."""
    return F.when(v.isNull(), F.lit(None).cast("string")).when(v < 5, "low").when(v < 10, "medium").otherwise("high")


def inflation_history(macro: DataFrame, drop_nulls: bool = False) -> DataFrame:
    """CPI by year per country with previous value, YoY and a severity band; charts drop NULL values."""
    df = macro.filter(F.col("indicator_code") == config.CPI_CODE)
    if drop_nulls:
        df = df.filter(F.col("indicator_value").isNotNull())
    return df.select(
        "country_code",
        F.year("period").alias("year"),
        "indicator_value",
        "prev_year_value",
        "yoy_change_pct",
        inflation_band(F.col("indicator_value")).alias("band"),
    ).orderBy("country_code", "year")


def inflation_side_by_side(macro: DataFrame, countries: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """CPI and its YoY per country aligned on the union of years in range, newest first.

    One row per configured country and every year that has CPI for any
    country; NULLs where a country has no row that year. The year grid is
    generated per country from the bounds.
    """
    check_years(start_year, end_year)
    cpi = macro.filter(
        (F.col("indicator_code") == config.CPI_CODE)
        & in_range("period", dt.date(start_year, 1, 1), dt.date(end_year, 12, 31))
    ).select(
        F.year("period").alias("year"),
        "country_code",
        round_dec(F.col("indicator_value"), 2).cast("decimal(17,2)").alias("cpi"),
        F.col("yoy_change_pct").alias("yoy"),
    )
    years = cpi.select("year").distinct()
    grid = countries.select("country_code", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year"))
    grid = grid.join(years, "year", "left_semi")
    return grid.join(cpi, ["year", "country_code"], "left").select(
        F.col("year").cast("int").alias("year"), "country_code", "cpi", "yoy"
    ).orderBy(F.col("year").desc(), "country_code")


def commodity_series(price_mart: DataFrame, start=None, end=None, commodities: list[str] | None = None, n_default: int = 4) -> DataFrame:
    """Local price series of chosen commodities per country, skipping series that are NULL throughout.

    Without a list, each country's first ``n_default`` distinct commodity
    names in binary order among its rows in range are chosen.
    """
    df = price_mart.filter(in_range("period", start, end))
    if commodities is not None:
        df = df.filter(F.col("commodity").isin(commodities))
    else:
        names = df.select("country_code", "commodity").distinct()
        rank = F.row_number().over(Window.partitionBy("country_code").orderBy("commodity"))
        df = df.join(names.withColumn("_r", rank).filter(F.col("_r") <= n_default), ["country_code", "commodity"], "left_semi")
    series = Window.partitionBy("country_code", "commodity", "unit", "currency")
    return (
        df.withColumn("_n", F.count("avg_price_local").over(series))
        .filter(F.col("_n") > 0)
        .select("country_code", "commodity", "unit", "currency", "period", "avg_price_local")
        .orderBy("country_code", "commodity", "period", "unit", "currency")
    )
