"""Readers for landed payloads: market-price pages, indicator pages and catalogue documents.

Fetching is outside the engine: an extractor lands each API page as a row
``(request_id, ..., page, fetched_at, body)``. These readers decide which pages
the original paging loop would have consumed and flatten their records, one
candidate row per record, carrying ``(fetched_at, request_id, page, position)``
so that "first arrival" has an explicit order downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary import schemas


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _one_copy_per_page(pages: DataFrame) -> DataFrame:
    """Keep one row per (request_id, page); landed copies of a page are identical.

    The window shuffles on (request_id, page), which spreads even a very large
    request evenly over tasks.
    """
    w = Window.partitionBy("request_id", "page").orderBy("fetched_at")
    return pages.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def _page_decisions(price_pages: DataFrame) -> DataFrame:
    """Whether the paging loop consumes a page: request_id, page and counted.

    Page 1 counts; page k counts when page k-1 counted, was non-empty and the
    records counted over pages 1..k-1 stay below page k-1's ``total_count``
    (a missing total counts as 0, so only page 1 is read). Bodies are read for
    their counts; only these, one small row for each page, are shuffled.
    """
    body = F.from_json("body", schemas.PRICE_PAGE_META)
    pages = price_pages.filter(F.col("page") >= 1).select("request_id", "page", body.alias("j"))
    # Landed copies of a page are identical.
    meta = pages.groupBy("request_id", "page").agg(
        F.coalesce(F.max(F.size("j.records")), F.lit(0)).alias("n"), F.coalesce(F.max("j.total_count"), F.lit(0)).alias("total")
    )
    w = Window.partitionBy("request_id").orderBy("page")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    meta = (
        meta.withColumn("_rn", F.row_number().over(w))
        .withColumn("_cum", F.sum("n").over(upto))
        .withColumn("_stop", ((F.col("n") == 0) | (F.col("_cum") >= F.col("total"))).cast("int"))
        .withColumn("_stopped_before", F.coalesce(F.max("_stop").over(before), F.lit(0)))
    )
    return meta.select("request_id", "page", ((F.col("page") == F.col("_rn")) & (F.col("_stopped_before") == 0)).alias("counted"))


def counted_price_pages(price_pages: DataFrame) -> DataFrame:
    """(request_id, page) of the pages the paging loop consumes."""
    return _page_decisions(price_pages).filter("counted").select("request_id", "page")


def price_records(price_pages: DataFrame) -> DataFrame:
    """One row per record of every counted price page as it was landed.

    Columns: request_id, country_code (the requested country; records carry
    none), page, position (1-based in the page), fetched_at, and the record
    fields date, mktName, cmName, umName, currName, price, usdprice.

    A page that was landed twice gives its records twice. Loads keep the first
    record of a key, so copies change nothing there; ``without_copies`` drops them
    where records are counted. Few pages don't count, so these are looked up, and
    the bodies of all others stay where they are.
    """
    skipped = _page_decisions(price_pages).filter("NOT counted").select("request_id", "page")
    pages = price_pages.filter(F.col("page") >= 1).join(skipped, ["request_id", "page"], "left_anti")
    return pages.select(
        "request_id",
        "country_code",
        "page",
        "fetched_at",
        F.posexplode(F.from_json("body", schemas.PRICE_PAGE)["records"]).alias("_pos", "rec"),
    ).select(
        "request_id",
        "country_code",
        "page",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "fetched_at",
        "rec.*",
    )


def without_copies(records: DataFrame) -> DataFrame:
    """Each landed record once, whatever pages were landed twice."""
    return records.dropDuplicates(["request_id", "page", "position"])


def price_candidates(price_pages: DataFrame) -> DataFrame:
    """The records of ``price_records``, those of a page that was landed twice only once."""
    return without_copies(price_records(price_pages))


def indicator_candidates(indicator_pages: DataFrame) -> DataFrame:
    """One row per record of every counted indicator page.

    A page counts when it is page 1 or its number is at most ``metadata.pages``;
    a NULL record list is empty. Columns: request_id, requested_code, page,
    position (1-based), fetched_at and the record fields flattened
    (indicator_id, indicator_value, countryiso3code, date, value, ...).
    """
    pages = indicator_pages.filter(F.col("page") >= 1).select(
        "request_id",
        F.col("indicator_code").alias("requested_code"),
        "page",
        "fetched_at",
        F.from_json("body", "array<string>").alias("_parts"),
    )
    pages = _one_copy_per_page(pages)
    pages = pages.select(
        "request_id",
        "requested_code",
        "page",
        "fetched_at",
        F.from_json(F.try_element_at("_parts", F.lit(1)), schemas.INDICATOR_META).alias("meta"),
        F.from_json(F.try_element_at("_parts", F.lit(2)), T.ArrayType(schemas.INDICATOR_RECORD)).alias("records"),
    )
    pages = pages.filter((F.col("page") == 1) | (F.col("page") <= F.col("meta.pages")))
    return pages.select(
        "request_id",
        "requested_code",
        "page",
        "fetched_at",
        F.posexplode("records").alias("_pos", "rec"),
    ).select(
        "request_id",
        "requested_code",
        "page",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "fetched_at",
        F.col("rec.indicator.id").alias("indicator_id"),
        F.col("rec.indicator.value").alias("indicator_label"),
        F.col("rec.countryiso3code").alias("countryiso3code"),
        F.col("rec.date").alias("date"),
        F.col("rec.value").alias("value"),
    )


def catalog_csv_resource(catalog_docs: DataFrame) -> DataFrame:
    """URL of each catalogue dataset's first resource whose upper-cased format is exactly ``CSV``.

    NULL when no resource matches or the list is absent. Blanks are not
    trimmed, so ``'CSV '`` does not match.
    """
    doc = F.from_json("body", schemas.CATALOG_DOC)
    csvs = F.filter(doc.getField("result").getField("resources"), lambda r: F.upper(r["format"]) == F.lit("CSV"))
    return catalog_docs.select(
        "dataset_id",
        "country_code",
        F.try_element_at(csvs, F.lit(1)).getField("url").alias("url"),
    )
