"""Validation, windowing and first-arrival loading of the landed API records.

The price and indicator readers (``granary.sources.landed``) yield candidate
records in arrival order. This module decides which candidates are valid,
which the run's window keeps, which one wins per raw key, and reports rejects,
constraint violations and load statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary import config, schemas
from granary.functions import fitting, nonempty, to_int
from granary.operators.common import first_by_order

ARRIVAL_ORDER = ["fetched_at", "request_id", "page", "position"]
_PRICE_REQUIRED = ["date", "mktName", "cmName", "umName", "currName"]


# --------------------------------------------------------------------------- prices


def _price_reason(cands: DataFrame) -> DataFrame:
    """Add ``obs_date`` (parsed, NULL if bad) and ``reason`` (NULL when valid)."""
    present = None
    for f in _PRICE_REQUIRED:
        ok = nonempty(f)
        present = ok if present is None else present & ok
    obs_date = F.try_to_date(F.substring("date", 1, 10), "yyyy-M-d")
    return cands.withColumn("obs_date", obs_date).withColumn(
        "reason",
        F.when(~present, F.lit("missing_field")).when(F.col("obs_date").isNull(), F.lit("bad_date")),
    )


def price_rejects(cands: DataFrame) -> DataFrame:
    """Candidates of counted pages that fail validation, with the reason.

    ``missing_field`` when date, mktName, cmName, umName or currName is absent
    or empty; otherwise ``bad_date`` when the first 10 characters of date are
    not a calendar date year-month-day.
    """
    return (
        _price_reason(cands)
        .filter(F.col("reason").isNotNull())
        .select("request_id", "page", "position", "reason")
        .distinct()
    )


def price_batch(cands: DataFrame, countries: DataFrame) -> DataFrame:
    """Valid price candidates inside their run's window for a tracked country.

    The run's window is 1 January of the year before ``fetched_at`` up to the
    first of ``fetched_at``'s month. Carries the arrival-order columns next to
    the raw-table columns; prices keep their wide decimal type here so that
    the constraint check can see out-of-range values.
    """
    valid = _price_reason(cands).filter(F.col("reason").isNull())
    time = F.trunc("obs_date", "month")
    lo = F.make_date(F.year("fetched_at") - 1, F.lit(1), F.lit(1))
    hi = F.trunc(F.to_date("fetched_at"), "month")
    batch = valid.select(
        time.alias("time"),
        "obs_date",
        "country_code",
        F.col("mktName").alias("market_name"),
        F.col("cmName").alias("commodity"),
        F.col("umName").alias("unit"),
        F.col("currName").alias("currency"),
        F.col("price").alias("price_local"),
        F.col("usdprice").alias("price_usd"),
        F.col("fetched_at").alias("ingested_at"),
        *ARRIVAL_ORDER,
    ).filter((F.col("time") >= lo) & (F.col("time") <= hi))
    return batch.join(countries.select("country_code"), "country_code", "left_semi")


def typed_raw_prices(df: DataFrame) -> DataFrame:
    """Project to the raw price table's columns and types."""
    return df.select(
        "time",
        "country_code",
        "market_name",
        "commodity",
        "unit",
        "currency",
        fitting("price_local", schemas.PRICE_DECIMAL).alias("price_local"),
        fitting("price_usd", schemas.PRICE_DECIMAL).alias("price_usd"),
        "ingested_at",
    )


def first_price_arrivals(batch: DataFrame) -> DataFrame:
    """One row per raw price key: the first candidate by arrival wins, even if later ones differ.

    Keeps the winner's arrival columns so that load statistics can attribute it.
    """
    values = ["unit", "currency", "price_local", "price_usd", "ingested_at", "request_id"]
    return first_by_order(batch, schemas.RAW_PRICE_KEY, ARRIVAL_ORDER, values)


def raw_prices_from_pages(price_pages: DataFrame, countries: DataFrame) -> DataFrame:
    """The raw price table that loading every landed page in order leaves behind."""
    from granary.sources.landed import price_records

    batch = price_batch(price_records(price_pages), countries)
    return typed_raw_prices(first_price_arrivals(batch))


def price_load_stats(price_pages: DataFrame, countries: DataFrame) -> DataFrame:
    """Submitted, inserted and skipped counts per landed price request.

    One row per request with at least one counted page. ``submitted`` counts
    valid candidates inside the window for a tracked country; ``inserted``
    those that won their key; the rest were skipped, including keys first seen
    in an earlier request or earlier in the same one.
    """
    from granary.sources.landed import price_records, without_copies

    batch = price_batch(price_records(price_pages), countries)
    submitted = without_copies(batch.select("request_id", "page", "position")).groupBy("request_id").agg(F.count(F.lit(1)).alias("submitted"))
    inserted = first_price_arrivals(batch).groupBy("request_id").agg(F.count(F.lit(1)).alias("inserted"))
    requests = price_pages.where("page = 1").select("request_id").distinct()  # page 1 always counts
    out = requests.join(submitted, "request_id", "left").join(inserted, "request_id", "left")
    sub = F.coalesce(F.col("submitted"), F.lit(0)).cast("bigint")
    ins = F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint")
    return out.select("request_id", sub.alias("submitted"), ins.alias("inserted"), (sub - ins).alias("skipped"))


def price_revisions(batch: DataFrame, pages: DataFrame) -> DataFrame:
    """Per monthly run, records that the raw load skips, and how far re-sent ones differ from the stored ones.

    ``batch`` holds valid records inside their run's window and ``pages`` the
    counted pages. A record counts as re-sent if another request stored its key
    for the same day, unit and currency; a second collection in a month doesn't.
    """
    from granary.sources.landed import without_copies

    batch = without_copies(batch)
    values = ["obs_date", "unit", "currency", "price_local", "price_usd", "request_id", "page", "position"]
    stored = first_by_order(batch, schemas.RAW_PRICE_KEY, ARRIVAL_ORDER, values)
    stored = stored.select(*schemas.RAW_PRICE_KEY, F.struct(*values).alias("stored"))
    rows = batch.join(stored, schemas.RAW_PRICE_KEY).where(F.struct("request_id", "page", "position") != F.struct("stored.request_id", "stored.page", "stored.position"))
    resent = F.col("request_id") != F.col("stored.request_id")
    for c in ("obs_date", "unit", "currency"):
        resent = resent & (F.col(c) == F.col("stored." + c))
    price, before = fitting("price_local", schemas.PRICE_DECIMAL), fitting("stored.price_local", schemas.PRICE_DECIMAL, "price_local")
    usd, usd_before = fitting("price_usd", schemas.PRICE_DECIMAL), fitting("stored.price_usd", schemas.PRICE_DECIMAL, "price_usd")
    rows = rows.select(F.trunc(F.to_date("fetched_at"), "month").alias("run_date"), resent.alias("resent"), price.alias("price"), before.alias("before"), (~usd.eqNullSafe(usd_before)).alias("usd_differs"))
    differs = ~F.col("price").eqNullSafe(F.col("before"))
    change = F.abs(F.try_divide(F.col("price").cast("double"), F.col("before").cast("double")) - 1) * 100
    runs = rows.groupBy("run_date").agg(
        F.count("*").alias("skipped"),
        F.count_if("resent").alias("resent"),
        F.count_if(F.col("resent") & (differs | F.col("usd_differs"))).alias("revised"),
        F.count_if(F.col("resent") & F.col("price").isNotNull() & F.col("before").isNull()).alias("filled"),
        F.avg(F.when(F.col("resent") & differs, change)).alias("mean_change_pct"),
    )
    months = pages.select(F.trunc(F.to_date("fetched_at"), "month").alias("run_date")).distinct()
    return months.join(runs, "run_date", "left").fillna(0, ["skipped", "resent", "revised", "filled"])


# --------------------------------------------------------------------------- indicators


def _indicator_reason(cands: DataFrame) -> DataFrame:
    """Add ``year`` (NULL if bad) and ``reason`` (NULL when valid)."""
    present = nonempty("date") & nonempty("countryiso3code")
    year = to_int("date")
    year = F.when((year >= 1) & (year <= 9999), year)
    return cands.withColumn("year", year).withColumn(
        "reason",
        F.when(~present, F.lit("missing_field")).when(F.col("year").isNull(), F.lit("bad_date")),
    )


def indicator_rejects(cands: DataFrame) -> DataFrame:
    """Candidates of counted indicator pages that fail validation, with the reason.

    ``missing_field`` when date or countryiso3code is absent or empty;
    otherwise ``bad_date`` when date is not an integer year.
    """
    return (
        _indicator_reason(cands)
        .filter(F.col("reason").isNotNull())
        .select("request_id", "page", "position", "reason")
    )


def valid_indicators(cands: DataFrame, countries: DataFrame) -> DataFrame:
    """Valid indicator candidates of tracked countries and indicators, typed as raw rows.

    ``time`` is 1 January of the record's year; a missing indicator id or name
    becomes ``''``. The run's year window is applied by the caller.
    """
    valid = _indicator_reason(cands).filter(F.col("reason").isNull())
    batch = valid.select(
        F.make_date("year", F.lit(1), F.lit(1)).alias("time"),
        F.col("countryiso3code").alias("country_code"),
        F.coalesce(F.col("indicator_id"), F.lit("")).alias("indicator_code"),
        F.coalesce(F.col("indicator_label"), F.lit("")).alias("indicator_name"),
        "value",
        F.col("fetched_at").alias("ingested_at"),
        "requested_code",
        *ARRIVAL_ORDER,
    ).filter(F.col("indicator_code").isin(list(config.TRACKED_INDICATORS)))
    return batch.join(countries.select("country_code"), "country_code", "left_semi")


def indicator_batch(cands: DataFrame, countries: DataFrame) -> DataFrame:
    """Valid, tracked indicator candidates whose year is ``fetched_at``'s year or the one before."""
    batch = valid_indicators(cands, countries)
    y = F.year("time")
    fy = F.year("fetched_at")
    return batch.filter((y == fy) | (y == fy - 1))


def typed_raw_indicators(df: DataFrame) -> DataFrame:
    """Project to the raw indicator table's columns and types."""
    return df.select(
        "time",
        "country_code",
        "indicator_code",
        "indicator_name",
        fitting("value", schemas.VALUE_DECIMAL).alias("value"),
        "ingested_at",
    )


def first_indicator_arrivals(batch: DataFrame) -> DataFrame:
    """One row per raw indicator key; the first arrival wins, so a first NULL is never replaced."""
    values = ["indicator_name", "value", "ingested_at", "request_id"]
    return first_by_order(batch, schemas.RAW_INDICATOR_KEY, ARRIVAL_ORDER, values)


def raw_indicators_from_pages(indicator_pages: DataFrame, countries: DataFrame) -> DataFrame:
    """The raw indicator table that loading every landed page in order leaves behind."""
    from granary.sources.landed import indicator_candidates

    batch = indicator_batch(indicator_candidates(indicator_pages), countries)
    return typed_raw_indicators(first_indicator_arrivals(batch))


# --------------------------------------------------------------------------- constraints


def _violations(df: DataFrame, source: str, name_1: str, name_2: str | None, rules) -> DataFrame:
    checks = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules])
    return (
        df.select(
            F.lit(source).alias("source"),
            "time",
            "country_code",
            F.col(name_1).alias("name_1"),
            (F.col(name_2) if name_2 else F.lit(None).cast("string")).alias("name_2"),
            F.explode(F.array_compact(checks)).alias("rule"),
        )
    ).distinct()


def price_violations(batch: DataFrame) -> DataFrame:
    """Rows of a raw price batch that break the raw price table's declared constraints."""
    big = F.lit(10**8)
    rules = [
        ("length:country_code", F.length("country_code") > 3),
        ("length:market_name", F.length("market_name") > 100),
        ("length:commodity", F.length("commodity") > 100),
        ("length:unit", F.length("unit") > 50),
        ("length:currency", F.length("currency") > 3),
        ("range:price_local", F.abs("price_local") >= big),
        ("range:price_usd", F.abs("price_usd") >= big),
    ]
    return _violations(batch, "raw_prices", "market_name", "commodity", rules)


def indicator_violations(batch: DataFrame) -> DataFrame:
    """Rows of a raw indicator batch that break the raw indicator table's declared constraints."""
    rules = [
        ("length:country_code", F.length("country_code") > 3),
        ("length:indicator_code", F.length("indicator_code") > 50),
        ("length:indicator_name", F.length("indicator_name") > 200),
        ("range:value", F.abs("value") >= F.lit(10**11)),
    ]
    return _violations(batch, "raw_indicators", "indicator_code", None, rules)


def blocks_load() -> F.Column:
    """Whether a violation stops the load of its source. Over-long texts of prices are only recorded."""
    return ~((F.col("source") == "raw_prices") & F.col("rule").startswith("length:"))
