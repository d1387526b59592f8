"""Monitoring views and data tests over the raw tables and marts.

Checks return the offending rows: an empty result is a pass. Monitoring views
are global aggregates per source, so an empty source still yields its row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary import config
from granary.functions import round_dec
from granary.functions.names import plain_names
from granary.operators.serving import _as_date


def _as_ts(t) -> dt.datetime:
    if isinstance(t, dt.datetime):
        return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    if isinstance(t, dt.date):
        return dt.datetime(t.year, t.month, t.day, tzinfo=dt.timezone.utc)
    s = str(t).replace("Z", "+00:00")
    v = dt.datetime.fromisoformat(s)
    return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)


def available_countries(raw_prices: DataFrame, raw_indicators: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct country codes of either raw table that the country table knows, with name and currency."""
    codes = raw_prices.select("country_code").union(raw_indicators.select("country_code")).distinct()
    return (
        codes.join(countries.select("country_code", "iso2", "name", "currency"), "country_code")
        .orderBy("country_code")
    )


def source_freshness(sources: dict[str, DataFrame], as_of) -> DataFrame:
    """Per raw source: latest ingestion time, its age in whole seconds at ``as_of``, and the row count.

    ``sources`` maps a source name to its table. An empty source gives NULL,
    NULL, 0. The age is truncated toward zero.
    """
    ts = F.lit(_as_ts(as_of)).cast("timestamp")
    parts = []
    for name, df in sources.items():
        parts.append(
            df.agg(F.max("ingested_at").alias("last_ingested_at"), F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("source"),
                "last_ingested_at",
                ((F.unix_micros(ts) - F.unix_micros("last_ingested_at")) / F.lit(1_000_000))
                .cast("bigint")
                .alias("age_seconds"),
                "row_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def freshness_status(freshness: DataFrame) -> DataFrame:
    """Freshness verdict (warn after 35 days, error after 40) and the dashboard's display fields."""
    age = F.col("age_seconds")
    day = 86400
    status = (
        F.when(F.col("last_ingested_at").isNull(), "error")
        .when(age > config.FRESHNESS_ERROR_DAYS * day, "error")
        .when(age > config.FRESHNESS_WARN_DAYS * day, "warn")
        .otherwise("ok")
    )
    hours = age / F.lit(3600)
    green, orange = config.AGE_BANDS_HOURS
    band = F.when(age.isNull(), "red").when(hours < green, "green").when(hours < orange, "orange").otherwise("red")
    return freshness.select(
        "source",
        status.alias("status"),
        F.unix_millis("last_ingested_at").alias("last_ms"),
        F.date_format("last_ingested_at", "yyyy-MM-dd HH:mm").alias("last_text"),
        round_dec(hours, 1).cast("double").alias("age_hours"),
        round_dec(hours, 0).cast("bigint").alias("age_hours_int"),
        band.alias("band"),
    )


def null_rates(raw_indicators: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Rows, NULL values and NULL percentage of indicator values per year and local prices per month."""
    def rate(df: DataFrame, name: str, grain: str, col: str) -> DataFrame:
        g = df.groupBy(F.trunc("time", grain).alias("period")).agg(
            F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col(col).isNull()).alias("null_rows")
        )
        pct = F.try_divide(F.col("null_rows") * 100, F.col("total_rows"))
        return g.select(
            F.lit(name).alias("source"),
            "period",
            "total_rows",
            "null_rows",
            round_dec(pct, 2).cast("decimal(5,2)").alias("null_pct"),
        )

    return rate(raw_indicators, "raw_indicators", "year", "value").unionByName(
        rate(raw_prices, "raw_prices", "month", "price_local")
    )


def null_rates_recent(rates: DataFrame, n: int | None = 24) -> DataFrame:
    """The ``n`` most recent null-rate rows (period descending, then source) with a label and a band.

    ``n=None`` returns the whole trend. The limit is the feature: the dashboard
    shows the latest rows.
    """
    pct = F.col("null_pct")
    band = (
        F.when(pct.isNull(), F.lit(None).cast("string"))
        .when(pct < 5, "ok")
        .when(pct < 15, "low")
        .when(pct < 30, "medium")
        .otherwise("high")
    )
    df = rates.select(
        "source",
        "period",
        "null_pct",
        F.concat_ws(" ", F.col("source"), F.date_format("period", "yyyy-MM")).alias("label"),
        band.alias("band"),
    ).orderBy(F.col("period").desc(), "source")
    return df.limit(n) if n is not None else df


def row_counts(raw_indicators: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Rows per raw source, period and country; empty combinations are absent."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("time").alias("period"), "country_code").agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("source"), "period", "country_code", "row_count")

    return count(raw_indicators, "raw_indicators").unionByName(count(raw_prices, "raw_prices"))


def row_counts_by_source(counts: DataFrame) -> DataFrame:
    """Row counts per source and period, summed over countries."""
    return counts.groupBy("source", "period").agg(F.sum("row_count").cast("bigint").alias("row_count"))


def ingest_gate(sources: dict[str, DataFrame], as_of) -> DataFrame:
    """A source passes when it holds any row dated since 1 January of the year before ``as_of``.

    Counts the whole table, not only the latest run's inserts.
    """
    a = _as_date(as_of)
    bound = dt.date(a.year - 1, 1, 1)
    parts = [
        df.agg(F.count_if(F.col("time") >= F.lit(bound)).alias("recent_rows")).select(
            F.lit(name).alias("source"), "recent_rows", (F.col("recent_rows") > 0).alias("passed")
        )
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_text(cols: list[str]) -> F.Column:
    parts = [
        F.date_format(F.col(c), "yyyy-MM-dd") if c == "period" else F.col(c).cast("string") for c in cols
    ]
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def check_not_null(checks: list[tuple[str, DataFrame, str, list[str]]]) -> DataFrame:
    """Rows with a NULL in a required column, as (mart, column_name, row_key).

    ``checks`` lists ``(mart name, mart, column, key columns)``.
    """
    parts = [
        df.filter(F.col(col).isNull()).select(
            F.lit(mart).alias("mart"), F.lit(col).alias("column_name"), _key_text(key).alias("row_key")
        )
        for mart, df, col, key in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(df: DataFrame, column: str, accepted: DataFrame) -> DataFrame:
    """Non-NULL values of ``column`` that are not in ``accepted`` (one column), with their counts."""
    ok = accepted.select(F.col(accepted.columns[0]).alias(column))
    return (
        df.filter(F.col(column).isNotNull())
        .join(ok, column, "left_anti")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_score_bounds(risk: DataFrame) -> DataFrame:
    """Risk rows with any score below 0 or above 100."""
    bad = None
    for c in ("price_trend_score", "inflation_score", "risk_score"):
        cond = (F.col(c) < 0) | (F.col(c) > 100)
        bad = cond if bad is None else bad | cond
    return risk.filter(bad).select("period", "country_code", "risk_score")


def check_recent_coverage(risk: DataFrame, as_of, countries: DataFrame | None = None, months: int = 6, minimum: int = 3) -> DataFrame:
    """Countries with fewer than ``minimum`` risk rows since ``as_of`` minus ``months`` months.

    Without ``countries`` only countries with some recent rows can fail; with
    it, silent countries fail too.
    """
    a = _as_date(as_of)
    since = F.add_months(F.lit(a), -months)
    recent = risk.filter(F.col("period") >= since).groupBy("country_code").agg(F.count(F.lit(1)).alias("n_recent"))
    if countries is not None:
        recent = countries.select("country_code").join(recent, "country_code", "left").select(
            "country_code", F.coalesce(F.col("n_recent"), F.lit(0)).cast("bigint").alias("n_recent")
        )
    return recent.filter(F.col("n_recent") < minimum)


def market_coverage(raw_prices: DataFrame, countries: DataFrame, markets: DataFrame) -> DataFrame:
    """Known markets of each country and month that report prices, and reported ones that aren't known.

    Markets that share a name count once. Every country has a row for each month
    from the first to the last one in the prices.
    """
    plain_name = F.pandas_udf(plain_names, "string")
    known = markets.select("country_code", plain_name("market_name").alias("name")).distinct()
    reported = raw_prices.select(F.col("time").alias("period"), "country_code", "market_name").distinct()
    reported = reported.select("period", "country_code", plain_name("market_name").alias("name")).distinct()
    reported = reported.join(known.withColumn("is_known", F.lit(True)), ["country_code", "name"], "left")
    counts = reported.groupBy("period", "country_code").agg(F.count("is_known").alias("markets_reporting"), F.count_if(F.col("is_known").isNull()).alias("markets_unknown"))
    first, last = raw_prices.agg(F.min("time"), F.max("time")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = countries.select("country_code", F.explode(months).alias("period"))
    totals = known.groupBy("country_code").agg(F.count("*").alias("markets_known"))
    rows = grid.join(totals, "country_code", "left").join(counts, ["period", "country_code"], "left").fillna(0)
    share = F.try_divide(F.col("markets_reporting").cast("double"), F.col("markets_known"))
    return rows.select("period", "country_code", "markets_known", "markets_reporting", "markets_unknown", share.alias("share_reporting"))
