"""The monthly warehouse refresh, run as a job that keeps its tables between runs.

Load both API feeds into the raw tables (insert-if-absent), gate on recent
rows, update the indicator history, rebuild the marts and monitoring views,
then run the data tests on what was written. Every step reads the tables the
previous step wrote, so each stage starts from materialised data rather than
from a long lineage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary import schemas
from granary.functions import fitting
from granary.operators import ingest, marts, quality, tables
from granary.operators.common import first_by_order
from granary.operators.early_warning import run_alerts
from granary.operators.history import extend_history, history_changes
from granary.plans.context import Landed
from granary.session import work_dir
from granary.sources.store import TableStore

RAW_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("time", T.DateType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("market_name", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("price_local", T.DecimalType(12, 4)),
        T.StructField("price_usd", T.DecimalType(12, 4)),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
RAW_INDICATORS_SCHEMA = T.StructType(
    [
        T.StructField("time", T.DateType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("value", T.DecimalType(15, 4)),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("snap_id", T.StringType()),
        T.StructField("time", T.DateType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("value", T.DecimalType(15, 4)),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)


RUNS_SCHEMA = T.StructType([T.StructField("run", T.DateType())])
OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("risk_score", T.DecimalType(6, 2)),
        T.StructField("risk_level", T.StringType()),
        T.StructField("change", T.DecimalType(7, 2)),
    ]
)


class ConstraintViolation(RuntimeError):
    """A raw batch breaks the raw table's declared constraints."""


class GateFailed(RuntimeError):
    """A raw source holds no recent rows; the transforms must not run."""


def store_root(spark: SparkSession, data_dir: str, kind: str, fresh: bool = False) -> str:
    """A folder for one data folder's tables under the shared work folder.

    ``fresh=True`` gives a new folder per call, for a run that must not see
    tables left by earlier runs.
    """
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    suffix = f"/{uuid.uuid4().hex}" if fresh else ""
    return f"{work_dir(spark)}/granary/{kind}/{tag}{suffix}"


def load_raw(store: TableStore, name: str, winners: DataFrame, violations: DataFrame, keys: list[str], schema: T.StructType) -> None:
    """Check a raw batch, then append the keys the table lacks.

    All violations of the batch are recorded in ``<name>_violations``. Over-long texts
    of prices are loaded all the same. Any other violation, also in a record that
    would not be stored, raises before the raw table is touched.
    """
    store.commit({f"{name}_violations": violations})
    blocking = store.read(f"{name}_violations").where(ingest.blocks_load()).groupBy("rule").count().collect()
    if blocking:
        rules = ", ".join(f"{r['count']} of {r['rule']}" for r in sorted(blocking))
        raise ConstraintViolation(f"the {name} batch breaks constraints and was not loaded: {rules}")
    # Only the months of the batch can hold its keys, so only their folders are read.
    span = winners.agg(F.min("time"), F.max("time")).first()
    existing = store.read_or_empty(name, schema).where(F.col("time").between(*map(F.lit, span)))
    new_rows = tables.insert_if_absent(existing, winners.select(*schema.fieldNames()), keys)
    store.append(name, new_rows.select(*schema.fieldNames()), partition_by=["time"])


def run_of(column: str) -> F.Column:
    """Monthly runs are known by the first of their month."""
    return F.trunc(F.to_date(column), "month")


def new_runs(store: TableStore, name: str, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Those of ``runs`` (run) that the table has not seen, and all runs it will have seen after them."""
    applied = store.read_or_empty(f"{name}_runs", RUNS_SCHEMA)
    last = applied.agg(F.max("run")).first()[0]
    new = runs.select("run").distinct().where(F.col("run") > F.lit(last) if last else F.lit(True))
    return new, applied.union(new)


def apply_runs(store: TableStore, name: str, rows: DataFrame) -> None:
    """Bring a type 2 history up to date with all runs that it lacks, in one pass.

    ``rows`` are raw indicators with ``run``: what each run left of the keys it touched.
    """
    snap_id = F.concat_ws("_", F.date_format("time", "yyyy-MM-dd"), "country_code", "indicator_code")
    new, applied = new_runs(store, name, rows)
    values = rows.join(new, "run", "left_semi").select(snap_id.alias("snap_id"), "time", "country_code", "indicator_code", "indicator_name", "value", "run")
    history = store.read_or_empty(name, HISTORY_SCHEMA)
    store.commit({name: extend_history(history, values, "snap_id", "value"), f"{name}_runs": applied})


def first_arrivals_by_run(batch: DataFrame) -> DataFrame:
    """The raw indicators with the run that stored them. They never change after it."""
    return ingest.typed_raw_indicators(ingest.first_indicator_arrivals(batch)).withColumn("run", run_of("ingested_at"))


def last_arrivals_by_run(batch: DataFrame) -> DataFrame:
    """What each run leaves of the keys it touches in a table whose values are overwritten by every arrival."""
    staged = batch.withColumn("run", run_of("fetched_at"))
    last = first_by_order(staged, [*schemas.RAW_INDICATOR_KEY, "run"], ingest.ARRIVAL_ORDER, ["indicator_name", "value", "ingested_at"], last=True)
    return last.select("run", "time", "country_code", "indicator_code", "indicator_name", fitting("value", schemas.VALUE_DECIMAL).alias("value"))


def data_tests(store: TableStore, countries: DataFrame, as_of: dt.date) -> DataFrame:
    """All data tests on the written marts: one row per test with its failing-row count."""
    price_mart = store.read("price_mart")
    macro = store.read("macro_mart")
    risk = store.read("risk_mart")
    checks = {
        "not_null": quality.check_not_null(
            [
                ("prices", price_mart, "market_count", schemas.PRICE_MART_KEY),
                ("macro", macro, "country_code", schemas.MACRO_MART_KEY),
                ("risk", risk, "risk_score", schemas.RISK_MART_KEY),
            ]
        ),
        "accepted_values": quality.check_accepted_values(macro, "country_code", countries.select("country_code")),
        "score_bounds": quality.check_score_bounds(risk),
        "recent_coverage": quality.check_recent_coverage(risk, as_of, countries),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("failing_rows")).select(F.lit(name).alias("test"), "failing_rows")
        for name, df in checks.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failing_rows") == 0, "pass").otherwise("fail"))


def refresh_monitoring(store: TableStore, as_of: dt.datetime) -> DataFrame:
    """Rebuild the freshness, null-rate and row-count views from the stored raw tables."""
    raw_p = store.read_or_empty("raw_prices", RAW_PRICES_SCHEMA)
    raw_i = store.read_or_empty("raw_indicators", RAW_INDICATORS_SCHEMA)
    views = {
        "monitoring_freshness": quality.source_freshness({"raw_indicators": raw_i, "raw_prices": raw_p}, as_of),
        "monitoring_null_rates": quality.null_rates(raw_i, raw_p),
        "monitoring_row_counts": quality.row_counts(raw_i, raw_p),
    }
    store.commit(views)
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("view"), "rows") for n in views]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_monthly_refresh(spark: SparkSession, data_dir: str, root: str, as_of: dt.date) -> DataFrame:
    """Run the whole monthly warehouse job into the tables under ``root``; return the risk mart.

    Running it twice on the same landed pages leaves the same tables: raw
    loads insert only unseen keys, the history ignores unchanged values, and
    marts and views are rebuilt in full.
    """
    ctx = Landed(spark, data_dir)
    store = TableStore(spark, root)

    # Stage each validated batch once: the constraint check and the load both
    # read the written batch instead of parsing the landed pages again.
    store.commit({"staged_price_batch": ctx.price_batch, "staged_indicator_batch": ctx.indicator_batch})
    price_batch = store.read("staged_price_batch")
    indicator_batch = store.read("staged_indicator_batch")
    load_raw(
        store,
        "raw_prices",
        ingest.typed_raw_prices(ingest.first_price_arrivals(price_batch)),
        ingest.price_violations(price_batch),
        schemas.RAW_PRICE_KEY,
        RAW_PRICES_SCHEMA,
    )
    load_raw(
        store,
        "raw_indicators",
        ingest.typed_raw_indicators(ingest.first_indicator_arrivals(indicator_batch)),
        ingest.indicator_violations(indicator_batch),
        schemas.RAW_INDICATOR_KEY,
        RAW_INDICATORS_SCHEMA,
    )
    raw_p = store.read_or_empty("raw_prices", RAW_PRICES_SCHEMA)
    raw_i = store.read_or_empty("raw_indicators", RAW_INDICATORS_SCHEMA)

    gate = quality.ingest_gate({"raw_indicators": raw_i, "raw_prices": raw_p}, as_of)
    failed = [r.source for r in gate.filter(~F.col("passed")).select("source").collect()]
    if failed:
        raise GateFailed(f"no recent rows in {', '.join(failed)}; transforms not run")

    apply_runs(store, "indicator_history", first_arrivals_by_run(indicator_batch))

    core_p = marts.core_prices(raw_p)
    store.commit({"price_mart": marts.prices_monthly(core_p)})
    store.commit({"macro_mart": marts.indicator_yoy(marts.core_indicators(raw_i))})
    store.commit({"risk_mart": marts.risk_score_monthly(core_p, store.read("macro_mart"))})

    refresh_monitoring(store, dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc))
    store.commit({"data_tests": data_tests(store, ctx.countries, as_of)})
    return store.read("risk_mart")


def rebuild_indicator_history(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Bring the indicator history under ``root`` up to date with the runs of all landed pages."""
    store = TableStore(spark, root)
    store.commit({"staged_indicator_batch": Landed(spark, data_dir).indicator_batch})
    apply_runs(store, "indicator_history", first_arrivals_by_run(store.read("staged_indicator_batch")))
    return store.read_or_empty("indicator_history", HISTORY_SCHEMA)


def load_prices(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Load the landed price pages into the raw table under ``root`` and return it."""
    store = TableStore(spark, root)
    store.commit({"staged_price_batch": Landed(spark, data_dir).price_batch})
    batch = store.read("staged_price_batch")
    winners = ingest.typed_raw_prices(ingest.first_price_arrivals(batch))
    load_raw(store, "raw_prices", winners, ingest.price_violations(batch), schemas.RAW_PRICE_KEY, RAW_PRICES_SCHEMA)
    return store.read_or_empty("raw_prices", RAW_PRICES_SCHEMA)


def load_indicators(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Load the landed indicator pages into the raw table under ``root`` and return it."""
    store = TableStore(spark, root)
    store.commit({"staged_indicator_batch": Landed(spark, data_dir).indicator_batch})
    batch = store.read("staged_indicator_batch")
    winners = ingest.typed_raw_indicators(ingest.first_indicator_arrivals(batch))
    load_raw(store, "raw_indicators", winners, ingest.indicator_violations(batch), schemas.RAW_INDICATOR_KEY, RAW_INDICATORS_SCHEMA)
    return store.read_or_empty("raw_indicators", RAW_INDICATORS_SCHEMA)


def overwritten_indicator_history(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Keep the history of indicators whose revisions overwrite the value, and report each run's changes to it.

    Runs that the history under ``root`` has seen are not applied again.
    """
    store = TableStore(spark, root)
    store.commit({"staged_indicator_batch": Landed(spark, data_dir).indicator_batch})
    rows = last_arrivals_by_run(store.read("staged_indicator_batch"))
    apply_runs(store, "overwritten_history", rows)
    touched = rows.select(F.col("run").alias("run_date"), "indicator_code").distinct()
    return history_changes(store.read("overwritten_history"), touched, "indicator_code", "value")


def send_alerts(store: TableStore, runs: DataFrame) -> DataFrame:
    """Add to the outbox what the runs it has not seen would send, and return the outbox.

    A country's month is sent once. What was sent stays as it was, also when late
    data changes the score. The outbox and the list of runs are replaced together,
    so a job that stops in between can be repeated.
    """
    new, applied = new_runs(store, "alert_outbox", runs)
    sent = store.read_or_empty("alert_outbox", OUTBOX_SCHEMA)
    alerts = run_alerts(store.read_or_empty("raw_prices", RAW_PRICES_SCHEMA), store.read_or_empty("raw_indicators", RAW_INDICATORS_SCHEMA), new)
    alerts = alerts.join(sent, ["country_code", "period"], "left_anti").select(*OUTBOX_SCHEMA.fieldNames())
    store.commit({"alert_outbox": sent.union(alerts), "alert_outbox_runs": applied})
    return store.read("alert_outbox", OUTBOX_SCHEMA)


def alert_outbox(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Load the landed pages into the tables under ``root``, then fill the outbox run by run."""
    load_prices(spark, data_dir, root)
    load_indicators(spark, data_dir, root)
    ctx = Landed(spark, data_dir)
    runs = ctx.price_pages.select(run_of("fetched_at").alias("run")).union(ctx.indicator_pages.select(run_of("fetched_at")))
    return send_alerts(TableStore(spark, root), runs)
