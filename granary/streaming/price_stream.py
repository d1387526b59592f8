"""Incremental price ingest with Structured Streaming.

Landed price pages arrive as Parquet files in a landing folder, in fetch
order. Each micro-batch appends its pages to a landed-pages table, re-reads
every page of the requests it touched (so paging decisions see pages from
earlier batches), validates and windows their records exactly as the batch
load does, and appends the keys the raw table lacks. Both writes are
insert-if-absent, so a micro-batch retried after a failure changes nothing,
and the checkpoint makes a restarted stream resume after the last committed
batch. When the stream has caught up, the raw table equals the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary import schemas
from granary.operators import ingest
from granary.plans.warehouse import RAW_PRICES_SCHEMA, load_raw
from granary.sources.landed import price_records
from granary.sources.store import TableStore

PRICE_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

def merge_price_pages(store: TableStore, pages: DataFrame, countries: DataFrame) -> None:
    """Merge one batch of landed pages into the landed-pages and raw price tables.

    A broken constraint stops the stream before the raw table is touched, as in the batch load.
    """
    seen = store.read_or_empty("landed_price_pages", PRICE_PAGES_SCHEMA)
    new_pages = pages.dropDuplicates(["request_id", "page"]).join(
        seen.select("request_id", "page"), ["request_id", "page"], "left_anti"
    )
    store.append("landed_price_pages", new_pages)
    touched = pages.select("request_id").distinct()
    all_pages = store.read("landed_price_pages", PRICE_PAGES_SCHEMA).join(touched, "request_id", "left_semi")
    # Checked, windowed and loaded from the same records, which are parsed once.
    batch = ingest.price_batch(price_records(all_pages), countries).persist()
    try:
        winners = ingest.typed_raw_prices(ingest.first_price_arrivals(batch))
        load_raw(store, "raw_prices", winners, ingest.price_violations(batch), schemas.RAW_PRICE_KEY, RAW_PRICES_SCHEMA)
    finally:
        batch.unpersist()


def run_price_stream(spark: SparkSession, landing_dir: str, countries: DataFrame, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file not yet processed, then stop; return the raw price table.

    ``checkpoint`` records which files were committed, so calling this again
    later processes only newly landed files.
    """
    store = TableStore(spark, root)
    reader = spark.readStream.schema(PRICE_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_price_pages(store, batch, countries)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read_or_empty("raw_prices", RAW_PRICES_SCHEMA).select(*schemas.RAW_PRICE_COLUMNS)
