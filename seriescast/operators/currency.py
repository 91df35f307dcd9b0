"""Prices of all markets in US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.operators.common import broadcast_if_small

CONVERTED_CLASSES = ("metal", "future")


def rate_instruments(instruments: DataFrame) -> DataFrame:
    """The instrument that gives each currency's dollar rate: ``currency``, ``symbol``, ``per_dollar``.

    ``USD/C`` (C per dollar) where it exists, else ``C/USD`` (dollars per C).
    """
    currencies = instruments.select("currency").filter(F.col("currency") != "USD").distinct()
    options = F.array(
        F.struct(F.lit(0).alias("choice"), F.concat(F.lit("USD/"), "currency").alias("symbol")),
        F.struct(F.lit(1).alias("choice"), F.concat("currency", F.lit("/USD")).alias("symbol")),
    )
    existing = currencies.select("currency", F.inline(options)).join(instruments.select("symbol"), "symbol", "left_semi")
    chosen = existing.groupBy("currency").agg(F.min(F.struct("choice", "symbol")).alias("_c"))
    return chosen.select("currency", "_c.symbol", (F.col("_c.choice") == 0).alias("per_dollar"))


def usd_price_series(medians: DataFrame, instruments: DataFrame) -> DataFrame:
    """Daily metal and future prices with their value in US dollars.

    ``medians`` holds ``median_price`` per ``symbol`` and ``time`` for prices and
    exchange rates alike. The rate is the latest non-zero one dated on or before
    the day; without one, ``rate_date`` and ``price_usd`` are null. A dollar
    price stays as it is.

    Each currency's rates are merged in time order with the days that need one,
    not with the prices, so the merge never holds more than a calendar of days.
    """
    quoted = instruments.filter(F.col("asset_class").isin(*CONVERTED_CLASSES)).select("symbol", "currency")
    prices = medians.join(broadcast_if_small(quoted), "symbol").select("symbol", "time", "currency", F.col("median_price").alias("price"))
    rates = medians.join(broadcast_if_small(rate_instruments(instruments)), "symbol").filter(F.col("median_price") != 0)
    rate = F.struct(F.col("time").alias("rate_date"), F.col("median_price").alias("rate"), "per_dollar")
    days = prices.filter(F.col("currency") != "USD").select("currency", "time").distinct()
    merged = rates.select("currency", "time", rate.alias("_rate")).unionByName(days, allowMissingColumns=True)
    so_far = Window.partitionBy("currency").orderBy("time")  # rows of the same day included
    in_force = merged.withColumn("_rate", F.last("_rate", ignorenulls=True).over(so_far)).dropDuplicates(["currency", "time"])
    converted = F.when(F.col("_rate.per_dollar"), F.try_divide("price", "_rate.rate")).otherwise(F.col("price") * F.col("_rate.rate"))
    return prices.join(in_force, ["currency", "time"], "left").select(
        "symbol",
        "time",
        "currency",
        "price",
        "_rate.rate_date",
        F.when(F.col("currency") == "USD", F.col("price")).otherwise(converted).alias("price_usd"),
    )
