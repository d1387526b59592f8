"""Request metrics from scraped cumulative counters and latency histograms.

A series is one label set. Its rate in a sliding window is the sum of the
increases between consecutive samples inside the window (a drop means the
counter restarted, so the increase is the new value), divided by the seconds
between its first and last sample there; a series needs two samples in the
window. There is no extrapolation to the window edges.

Samples are sent to their series and day once, and with them the few samples of the
next day that the last windows of a day reach into. So no task needs a whole series,
however long it is, and the windows are built where the samples already are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTER_SERIES = ["instance", "handler", "method", "status_code"]
BUCKET_SERIES = ["instance", "handler", "le"]

DAY_MICROS = 86_400_000_000


def _micros(interval: str) -> Column:
    return F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {interval}"))


def _start(micros: Column, length: Column) -> Column:
    """Start of the span of this length, counted from 1970, that a time lies in."""
    return micros - F.pmod(micros, length)


def series_window_rates(samples: DataFrame, series: list[str], window: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Per-second rate of every series in every sliding window where it has samples of at least two times.

    Repeated scrapes change nothing. Returns the series columns, ``window_start`` and ``rate``.
    """
    length, step, now = _micros(window), _micros(slide), F.unix_micros("ts")
    day = F.greatest(F.lit(DAY_MICROS), length)
    first, last = _start(now - length, step) + step, _start(now, step)  # starts of the windows that hold a sample
    dealt = samples.select(*series, "ts", "value", F.explode(F.sequence(_start(first, day), _start(last, day), day)).alias("_day"))
    # The increase since the sample before counts in the windows that hold both.
    before = F.lag(F.struct("ts", "value")).over(Window.partitionBy(*series, "_day").orderBy("ts", "value"))
    steps = dealt.withColumn("_before", before)
    steps = steps.withColumn("_start", F.explode(F.sequence(first, last, step))).where(_start(F.col("_start"), day) == F.col("_day"))
    rise = F.col("value") - F.when(F.col("value") >= F.col("_before.value"), F.col("_before.value")).otherwise(0.0)
    sums = steps.groupBy(*series, "_day", "_start").agg(
        F.sum(F.when(F.unix_micros("_before.ts") >= F.col("_start"), rise)).alias("_rise"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / F.lit(1_000_000.0)).alias("_seconds"),
    )
    return sums.where("_seconds > 0").select(*series, F.timestamp_micros("_start").alias("window_start"), (F.col("_rise") / F.col("_seconds")).alias("rate")).where("rate IS NOT NULL")


def request_rate(samples: DataFrame, window: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Per-second request rate per handler and window: the sum of its series' rates."""
    rates = series_window_rates(samples, COUNTER_SERIES, window, slide)
    return rates.groupBy("window_start", "handler").agg(F.sum("rate").alias("rate"))


def error_rate(samples: DataFrame, window: str = "5 minutes", slide: str = "1 minute", threshold: float = 0.01) -> DataFrame:
    """Rate of server errors (status codes 5xx) per handler and window, flagged from ``threshold`` per second.

    A rate, not a share of all requests.
    """
    errors = samples.filter(F.col("status_code").rlike("^5..$"))
    return request_rate(errors, window, slide).withColumn("flagged", F.col("rate") >= threshold)


def latency_quantile(buckets: DataFrame, q: float = 0.95, window: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """The ``q`` latency quantile per handler and window in milliseconds, from cumulative buckets.

    Bucket rates are summed over instances; the quantile is interpolated
    linearly inside the first bucket whose rate reaches ``q`` times the total
    (the rate of the infinite bucket). A rank in the infinite bucket gives the
    largest finite bound. Bands: ok below 200 ms, warn below 1000 ms, slow.
    """
    rates = series_window_rates(buckets, BUCKET_SERIES, window, slide)
    per_le = rates.groupBy("window_start", "handler", "le").agg(F.sum("rate").alias("rate"))
    w = Window.partitionBy("window_start", "handler").orderBy("le")
    inf = F.lit(float("inf"))
    df = (
        per_le.withColumn("_prev_le", F.coalesce(F.lag("le").over(w), F.lit(0.0)))
        .withColumn("_prev_rate", F.coalesce(F.lag("rate").over(w), F.lit(0.0)))
    )
    per_handler = df.groupBy("window_start", "handler").agg(
        F.max(F.when(F.col("le") == inf, F.col("rate"))).alias("_total"),
        F.max(F.when(F.col("le") != inf, F.col("le"))).alias("_max_finite"),
        F.collect_list(F.struct("le", "rate", "_prev_le", "_prev_rate")).alias("_b"),
    ).filter(F.col("_total") > 0)
    rank = F.col("_total") * q
    first = F.expr("array_min(filter(_b, x -> x.rate >= _total * {q}))".format(q=repr(q)))
    out = per_handler.withColumn("_hit", first)
    frac = F.try_divide(rank - F.col("_hit._prev_rate"), F.col("_hit.rate") - F.col("_hit._prev_rate"))
    value = F.when(F.col("_hit.le") == inf, F.col("_max_finite")).otherwise(
        F.col("_hit._prev_le") + (F.col("_hit.le") - F.col("_hit._prev_le")) * F.coalesce(frac, F.lit(1.0))
    )
    ms = F.col("latency_ms")
    band = F.when(ms < 200, "ok").when(ms < 1000, "warn").otherwise("slow")
    return (
        out.filter(F.col("_hit").isNotNull())
        .select("window_start", "handler", (value * 1000).alias("latency_ms"))
        .filter(ms.isNotNull())
        .withColumn("band", band)
    )


def request_totals(samples: DataFrame, as_of=None) -> DataFrame:
    """Latest cumulative count of each series summed per handler, largest first.

    Counts are since each instance's last restart, as the counters hold them.
    """
    df = samples if as_of is None else samples.filter(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    latest = df.groupBy(*COUNTER_SERIES).agg(F.max_by("value", "ts").alias("value"))
    return latest.groupBy("handler").agg(F.sum("value").alias("total")).orderBy(F.col("total").desc(), "handler")
