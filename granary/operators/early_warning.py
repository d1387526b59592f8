"""The risk score as each monthly run knew it: back-test of the early warning, and alerts to send.

Late prices change scores of months long past. Raw rows are added up once by
month and by the run that brought them. What a run knew of a month is then the
sum over the runs up to it, so no mart is computed again for any run. These
sums have one row per country, month and run, however many prices there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary import config
from granary.functions import risk_level
from granary.operators import marts

ALERT_FROM = config.LEVEL_BOUNDS[1]
MONTH = ["country_code", "period"]


def run_date(ingested_at: str) -> F.Column:
    """A run is known by the first of its month."""
    return F.trunc(F.to_date(ingested_at), "month")


def prices_by_run(raw_prices: DataFrame) -> DataFrame:
    """Sum and number of dollar prices that each run brought for a country and month."""
    priced = raw_prices.where(F.col("price_usd").isNotNull())
    return priced.groupBy("country_code", F.col("time").alias("period"), run_date("ingested_at").alias("run")).agg(F.sum("price_usd").alias("total"), F.count("*").alias("n"))


def first_runs(by_run: DataFrame) -> DataFrame:
    """The run from which the mart holds a month: it has a price then, and so has an earlier month."""
    seen = by_run.groupBy(*MONTH).agg(F.min("run").alias("seen"))
    before = F.min("seen").over(Window.partitionBy("country_code").orderBy("period").rowsBetween(Window.unboundedPreceding, -1))
    return seen.withColumn("before", before).where(F.col("before").isNotNull()).select(*MONTH, F.greatest("seen", "before").alias("run"))


def scores_as_known(by_run: DataFrame, raw_indicators: DataFrame, asked: DataFrame) -> DataFrame:
    """risk_score of each row of ``asked`` (country_code, period, run) from what the run knew.

    Months without a price then, or without an earlier one, are left out.
    """
    asked = asked.select("country_code", F.col("period").alias("asked"), F.col("run").alias("known_at"))
    known = asked.join(by_run, "country_code").where("period <= asked AND run <= known_at")
    months = known.groupBy("country_code", "asked", "known_at", "period").agg(F.try_divide(F.sum("total"), F.sum("n")).cast("double").alias("avg_price_usd"))
    order = Window.partitionBy("country_code", "asked", "known_at").orderBy("period")
    months = months.withColumn("baseline_3m", F.avg("avg_price_usd").over(order.rowsBetween(-config.BASELINE_ROWS, -1))).where("period = asked AND baseline_3m IS NOT NULL")
    cpi = raw_indicators.where((F.col("indicator_code") == config.CPI_CODE) & F.col("value").isNotNull())
    cpi = cpi.select(F.col("country_code").alias("_country"), F.year("time").alias("_year"), run_date("ingested_at").alias("_run"), F.col("value").alias("inflation_rate"))
    same = (F.col("country_code") == F.col("_country")) & (F.year("period") == F.col("_year")) & (F.col("_run") <= F.col("known_at"))
    return marts.scored(months.join(cpi, same, "left"), "known_at").select(*MONTH, F.col("known_at").alias("run"), "risk_score")


def early_warning_backtest(raw_prices: DataFrame, raw_indicators: DataFrame, risk: DataFrame) -> DataFrame:
    """Each month's score when it first appeared, against its score in ``risk``, the mart over all data."""
    by_run = prices_by_run(raw_prices)
    first = scores_as_known(by_run, raw_indicators, first_runs(by_run)).select(*MONTH, F.col("run").alias("first_run"), F.col("risk_score").alias("first_score"))
    both = risk.select(*MONTH, F.col("risk_score").alias("final_score")).join(first, MONTH)
    return both.select(
        "period",
        "country_code",
        "first_run",
        "first_score",
        "final_score",
        (F.col("final_score") - F.col("first_score")).cast("decimal(7,2)").alias("score_change"),
        risk_level("first_score").alias("first_level"),
        risk_level("final_score").alias("final_level"),
    )


def run_alerts(raw_prices: DataFrame, raw_indicators: DataFrame, runs: DataFrame) -> DataFrame:
    """What each of ``runs`` (run) would send: countries whose latest month scores high or critical.

    A country's month is listed for the first of these runs alone. ``change`` is
    the difference to the month before in the same run's mart, 0 without one.
    """
    by_run = prices_by_run(raw_prices)
    held = first_runs(by_run).withColumnRenamed("run", "held_from").join(runs, F.col("held_from") <= F.col("run"))
    newest = Window.partitionBy("country_code", "run").orderBy(F.desc("period"))
    latest = held.withColumn("nth", F.row_number().over(newest)).where("nth <= 2").select(*MONTH, "run", "nth")
    scores = scores_as_known(by_run, raw_indicators, latest).join(latest, [*MONTH, "run"])
    now = F.max_by("risk_score", F.when(F.col("nth") == 1, 1))
    before = F.max_by("risk_score", F.when(F.col("nth") == 2, 1))
    rows = scores.groupBy("country_code", "run").agg(F.max("period").alias("period"), now.alias("risk_score"), before.alias("before")).where(F.col("risk_score") >= ALERT_FROM)
    change = F.coalesce(F.col("risk_score") - F.col("before"), F.lit(0)).cast("decimal(7,2)")
    first = rows.withColumn("nth", F.row_number().over(Window.partitionBy(*MONTH).orderBy("run"))).where("nth = 1")
    return first.select(F.col("run").alias("run_date"), *MONTH, "risk_score", risk_level("risk_score").alias("risk_level"), change.alias("change"))
