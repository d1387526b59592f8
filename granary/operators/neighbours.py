"""Prices of markets compared with those of the markets around them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.names import plain_names

EARTH_RADIUS_KM = 6371.0
# Edge of the blocks in which prices are compared, in distances to the farthest neighbour.
BLOCK = 5
# Distances that a task works out at once.
PAIRS = 4_000_000


def on_sphere() -> dict[str, F.Column]:
    """Place of lat and lon around the centre of a sphere of radius 1."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def markets_nearby(markets: DataFrame, km: float) -> DataFrame:
    """Pairs market_id, neighbour_id at most ``km`` apart (great circle), in both directions.

    Places are put in cubes of that edge length around the earth's centre. A straight
    line is never longer than the way over the ground, so all neighbours are in the
    same or an adjoining cube, at the poles and the date line too.
    """
    places = markets.select("market_id", *[place.alias(axis) for axis, place in on_sphere().items()])
    cube = {f"c{axis}": F.floor(F.col(axis) * EARTH_RADIUS_KM / km) for axis in "xyz"}
    here = places.withColumns(cube)
    around = here
    for axis in cube:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    around = around.select(F.col("market_id").alias("neighbour_id"), *[F.col(axis).alias(f"n{axis}") for axis in "xyz"], *cube)
    half_line = F.sqrt(sum((F.col(axis) - F.col(f"n{axis}")) ** 2 for axis in "xyz")) / 2
    apart = 2 * EARTH_RADIUS_KM * F.asin(F.least(half_line, F.lit(1.0)))
    return here.join(around, list(cube)).where((F.col("market_id") != F.col("neighbour_id")) & (apart <= km)).select("market_id", "neighbour_id")


def medians_around(table: pa.Table, km: float) -> pa.Table:
    """The ``own`` rows of one month, with the number and median price of the markets around each.

    Prices are compared within a commodity and unit. Each market has one there.
    """
    goods = [table[c].combine_chunks().dictionary_encode("encode").indices.to_numpy() for c in ("commodity", "unit")]
    table = table.take(np.lexsort((table["price_usd"].to_numpy(), *goods)))
    goods = [table[c].combine_chunks().dictionary_encode("encode").indices.to_numpy() for c in ("commodity", "unit")]
    starts = np.flatnonzero(np.any([np.diff(codes, prepend=-1) != 0 for codes in goods], axis=0))
    place = np.column_stack([table[axis].to_numpy() for axis in "xyz"])
    market, price, own = (table[c].to_numpy() for c in ("market_id", "price_usd", "own"))
    counts, medians = np.zeros(len(table), np.int64), np.full(len(table), np.nan)
    nearest = np.cos(km / EARTH_RADIUS_KM) if km < np.pi * EARTH_RADIUS_KM else -2.0
    for start, stop in zip(starts, np.append(starts[1:], len(table))):
        rows = start + np.flatnonzero(own[start:stop])
        for part in np.array_split(rows, len(rows) * (stop - start) // PAIRS + 1):
            near = (place[part] @ place[start:stop].T >= nearest) & (market[part, None] != market[start:stop])
            n = near.sum(axis=1)
            # Prices are in order, so the middle ones of each row's neighbours are known by their places.
            around, first = price[start + np.nonzero(near)[1]], np.cumsum(n) - n
            some = n > 0
            low, high = (first + (n - 1) // 2)[some], (first + n // 2)[some]
            counts[part] = n
            medians[part[some]] = (around[low] + around[high]) / 2
    found = table.select(["period", "market_id", "country_code", "commodity", "unit", "price_usd"])
    found = found.append_column("neighbours", pa.array(counts)).append_column("neighbour_price", pa.array(medians, mask=counts == 0))
    return found.filter(table["own"])


def neighbour_price_gaps(raw_prices: DataFrame, markets: DataFrame, km: float = 200.0) -> DataFrame:
    """Each market's dollar price of a commodity and month against the median of the markets around it.

    Price records name markets only. Names that fit no market of their country, or
    several, are left out, as are markets without a position.

    Pairs of neighbouring prices are many times the prices, so they never leave a
    task: each price is sent to the block of its own market and to those where it
    has neighbours, and is compared there.
    """
    plain_name = F.pandas_udf(plain_names, "string")
    known = markets.withColumn("name", plain_name("market_name")).groupBy("country_code", "name").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("market_id", "lat", "lon")])
    known = known.where("n = 1 AND lat IS NOT NULL AND lon IS NOT NULL")
    home = F.xxhash64(*[F.floor(place * EARTH_RADIUS_KM / (BLOCK * km)) for place in on_sphere().values()])
    homes = known.select("market_id", home.alias("block"))
    visits = markets_nearby(known, km).join(F.broadcast(homes), "market_id").select(F.col("neighbour_id").alias("market_id"), "block").distinct()
    visits = visits.groupBy("market_id").agg(F.collect_list("block").alias("visits"))
    places = known.withColumns({"home": home, **on_sphere()}).join(visits, "market_id", "left")
    places = places.withColumn("block", F.explode(F.array_union(F.array("home"), F.coalesce("visits", F.array().cast("array<long>")))))
    places = places.select("country_code", "name", "market_id", "x", "y", "z", "block", (F.col("block") == F.col("home")).alias("own"))

    # Summed by the columns that raw prices are dealt out by, so that they stay where they are.
    sums = raw_prices.where("price_usd > 0").groupBy("time", "country_code", "market_name", "commodity", "unit").agg(F.sum(F.col("price_usd").cast("double")).alias("total"), F.count("*").alias("n"))
    placed = sums.withColumn("name", plain_name("market_name")).join(F.broadcast(places), ["country_code", "name"])
    placed = placed.withColumn("period", F.trunc("time", "month")).drop("time", "name", "market_name").repartition("block", "period")
    prices = placed.groupBy("block", "period", "commodity", "unit", "market_id", "country_code", "x", "y", "z", "own").agg((F.sum("total") / F.sum("n")).alias("price_usd"))
    schema = "period date, market_id long, country_code string, commodity string, unit string, price_usd double, neighbours long, neighbour_price double"
    found = prices.groupBy("block", "period").applyInArrow(lambda table: medians_around(table, km), schema)
    return found.withColumn("gap_pct", (F.col("price_usd") / F.col("neighbour_price") - 1) * 100)
