"""Every value a daily price ever had, and what was known of a series at a past moment.

A day's price changes when a later file re-sends it. Each stretch of time in
which the value in force stays the same is one version, so any past state of the
daily series is a filter on the version table:
``valid_from <= t and (valid_to is null or valid_to > t)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.operators.cleaning import PRICE_COLUMNS
from seriescast.operators.common import SERIES_KEYS
from seriescast.sources.tables import write_and_read_back

DAY = (*SERIES_KEYS, "time")

# Calendar days of a series whose versions are looked up together. A forecast
# usually finds its window within one or two of these blocks.
BLOCK_DAYS = 91


def price_versions(lines: DataFrame, values: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """The versions of each day's ``values``, numbered in time order.

    ``lines`` are clean lines with their file's ``received_at``. Files received
    at the same moment give one state, by the order in which deliveries replace
    each other. A state equal to the one before it (null equals null, NaN equals
    NaN) starts no version. ``valid_to`` is null for the version in force.
    """
    latest = F.max(F.struct("batch_id", "line_no", "row_id", *values)).alias("_latest")
    states = lines.groupBy(*DAY, "received_at").agg(latest)
    states = states.select(*DAY, "received_at", "_latest.batch_id", *[F.col(f"_latest.{c}").alias(c) for c in values])
    w = Window.partitionBy(*DAY).orderBy("received_at")
    now = F.struct(*values)
    changed = states.withColumn("_same", now.eqNullSafe(F.lag(now).over(w))).filter(~F.col("_same"))
    return changed.select(
        *DAY,
        F.row_number().over(w).alias("version"),
        *values,
        "batch_id",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(w).alias("valid_to"),
    )


def _block_before(day: Column) -> Column:
    """Block that holds the day before ``day``."""
    return F.floor((F.unix_date(day) - 1) / F.lit(BLOCK_DAYS)).cast("int")


def _version_blocks(versions: DataFrame) -> DataFrame:
    """Versions of each series gathered by block of days; each block also holds the one before it.

    A block has at most two times ``BLOCK_DAYS`` days, whatever the length of the series.
    """
    final = F.max_by("price", "version").over(Window.partitionBy(*DAY))
    entry = F.struct("time", "valid_from", "valid_to", "price", (~F.col("price").eqNullSafe(final)).alias("revised"))
    own = F.floor(F.unix_date("time") / F.lit(BLOCK_DAYS)).cast("int")
    spread = versions.select(*SERIES_KEYS, entry.alias("_entry"), F.explode(F.array(own, own + 1)).alias("block"))
    return spread.groupBy(*SERIES_KEYS, "block").agg(F.sort_array(F.collect_list("_entry")).alias("days"))


def _known_days(questions: DataFrame, blocks: DataFrame, window: int) -> DataFrame:
    """Add ``seen``: the latest ``window`` days of the question's block known by ``issued_at`` and before ``target_date``.

    A day has its ``time``, its ``price`` as known then, and whether that was ``revised`` since.
    """

    def known(day: Column) -> Column:
        in_force = day["valid_to"].isNull() | (day["valid_to"] > F.col("issued_at"))
        return (day["time"] < F.col("target_date")) & (day["valid_from"] <= F.col("issued_at")) & in_force

    joined = questions.join(blocks, [*SERIES_KEYS, "block"], "left")
    seen = _last(F.coalesce(F.filter("days", known), F.array()), window)
    day = F.transform(seen, lambda day: F.struct(day["time"].alias("time"), day["price"].alias("price"), day["revised"].alias("revised")))
    return joined.withColumn("seen", day).drop("days")


def _last(days: Column, n: int) -> Column:
    return F.slice(days, F.greatest(F.size(days) - (n - 1), F.lit(1)), n)


def forecast_inputs_as_known(forecasts: DataFrame, versions: DataFrame, out: str, window: int = 30) -> DataFrame:
    """The prices each forecast could have seen when it was issued, and how many were revised since.

    One row per row of ``forecasts``. ``x`` holds the latest ``window`` prices of
    its series dated before ``target_date``, oldest first, as in force at
    ``issued_at``. ``n_revised`` counts those that differ from the price in force
    today. ``versions`` come from :func:`price_versions`.

    The two-time lookup is an equality join: a forecast meets the block of days
    before its target. Only forecasts that find too few known days there look
    through the earlier blocks. Tables between the steps are written under ``out``.
    """
    moment = [*SERIES_KEYS, "target_date", "issued_at"]
    # Questions carry the ids of their forecasts, so the windows found needn't be shuffled to meet them again.
    questions = forecasts.groupBy(*moment).agg(F.collect_list("forecast_id").alias("ids")).withColumn("block", _block_before(F.col("target_date")))
    blocks = write_and_read_back(_version_blocks(versions), f"{out}/version_blocks")
    near = write_and_read_back(_known_days(questions, blocks, window), f"{out}/near_windows")

    # Every second block holds all earlier days once.
    first = blocks.groupBy(*SERIES_KEYS).agg(F.min("block").alias("_first"))
    short = near.filter(F.size("seen") < window).drop("seen").join(first, list(SERIES_KEYS), "left")
    back = F.when(F.col("block") >= F.col("_first"), F.sequence("block", "_first", F.lit(-2)))
    far = _known_days(short.select(*moment, "ids", F.explode_outer(back).alias("block")), blocks, window)
    gathered = far.groupBy(*moment).agg(F.any_value("ids").alias("ids"), F.sort_array(F.flatten(F.collect_list("seen"))).alias("seen"))
    windows = near.filter(F.size("seen") >= window).select(*moment, "ids", "seen").unionByName(
        gathered.select(*moment, "ids", _last(F.col("seen"), window).alias("seen"))
    )

    found = windows.withColumn("forecast_id", F.explode("ids"))
    revised = F.filter("seen", lambda day: day["revised"])
    return found.select(
        "forecast_id",
        *SERIES_KEYS,
        "target_date",
        "issued_at",
        F.size("seen").alias("n_known"),
        F.try_element_at("seen", F.lit(-1))["time"].alias("last_time"),
        F.transform("seen", lambda day: day["price"]).alias("x"),
        F.size(revised).alias("n_revised"),
    )
