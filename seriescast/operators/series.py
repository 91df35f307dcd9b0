"""The daily series: one row per feed, instrument and day, the latest delivery winning.

Plan shape. Lines are reduced to one winner per ``(source_id, symbol, time)``
by ``max`` over an ordering struct, a hash aggregate with map-side partial
aggregation, so a day re-sent many times (or a hot instrument) is reduced
before the shuffle. Position numbers then need one window per series; a
series has at most one row per calendar day, so its window partition has a
calendar bound whatever the data volume.

For per-line numbering (``ingest_quotes``), where a series may repeat lines
without bound, :func:`sequence_index` numbers rows through per-day counts and
their running totals instead of one window over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.calendar import (
    is_weekday,
    next_weekday,
    previous_weekday,
    weekdays_between,
    whole_days_between,
)
from seriescast.functions.parsing import is_usable, parse_percent, usable
from seriescast.operators.cleaning import PRICE_COLUMNS, clean_lines
from seriescast.operators.common import SERIES_KEYS

# Order in which deliveries of the same day supersede each other: later
# arrival, then larger file id, then larger line number (row_id settles
# anything still tied).
DELIVERY_ORDER = ("received_at", "batch_id", "line_no", "row_id")

DAILY_COLUMNS = (*SERIES_KEYS, "time", *PRICE_COLUMNS, "batch_id")


def latest_per_day(
    lines: DataFrame, extra: Sequence[str] = (), values: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """One row per ``(source_id, symbol, time)``: the latest-delivered line's values.

    ``lines`` needs the delivery-order columns. The winner keeps its price even
    when that price is null or NaN. Only ``values`` (and ``extra``) are carried,
    so a query that needs the closing price alone never parses the others.
    """
    payload = [*DELIVERY_ORDER, "kind", *values, *extra]
    winner = F.max(F.struct(*[F.col(c) for c in payload])).alias("_w")
    agg = lines.groupBy(*SERIES_KEYS, "time").agg(winner)
    return agg.select(*SERIES_KEYS, "time", *[F.col(f"_w.{c}").alias(c) for c in payload])


def index_by_time(daily: DataFrame) -> DataFrame:
    """Add ``idx``: 1..N per series in time order (one row per day per series)."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("time")
    return daily.withColumn("idx", F.row_number().over(w).cast("long"))


def daily_series(
    quote_rows: DataFrame,
    quote_batches: DataFrame,
    instruments: DataFrame,
    extra: Sequence[str] = (),
    values: Sequence[str] = PRICE_COLUMNS,
) -> DataFrame:
    """The indexed daily series with delivery columns (``received_at``, ``line_no``, ...)."""
    lines = clean_lines(quote_rows, quote_batches, instruments, keep=extra)
    return index_by_time(latest_per_day(lines, extra, values))


def upsert_clean_series(
    quote_rows: DataFrame, quote_batches: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Merge all delivered files into the daily series (published columns and idx)."""
    return daily_series(quote_rows, quote_batches, instruments).select(*DAILY_COLUMNS, "idx")


def index_series(quote_rows: DataFrame, quote_batches: DataFrame, instruments: DataFrame):
    """Gap-free 1..N position of each daily row per series, in date order."""
    return daily_series(quote_rows, quote_batches, instruments).select(
        *SERIES_KEYS, "time", "idx"
    )


def sequence_index(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    name: str = "idx",
) -> DataFrame:
    """Number rows 1..N per ``keys`` ordered by ``bucket`` then ``order``, without one
    task per key.

    Rows are counted per ``(keys, bucket)``; a running sum over those counts
    (one small row per bucket) gives each bucket's offset, and a
    ``row_number`` within each bucket finishes the numbering. A key holding a
    large share of all rows is spread over its buckets.
    """
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*keys, bucket).orderBy(*order)
    return (
        df.join(offsets, [*keys, bucket])
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_offset")
    )


def ingest_lines(
    quote_rows: DataFrame, quote_batches: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Clean, typed lines per feed and instrument with a per-series line index.

    Repeated lines are all kept; ``idx`` orders each series by time, then
    arrival, file and line number.
    """
    return index_lines(clean_lines(quote_rows, quote_batches, instruments))


# Lines of one file and day numbered by one window at most.
LINE_BLOCK = 65_536


def index_lines(lines: DataFrame) -> DataFrame:
    """Clean lines numbered per series by time, then arrival, file and line number.

    Lines are counted per block (day, arrival, file, and range of line numbers).
    A running total over the days of a series, and one over the blocks of a day,
    give each block its first number. So no window holds more than a series'
    days, a day's deliveries or the lines of one block.
    """
    day = [*SERIES_KEYS, "time"]
    block = F.struct("received_at", "batch_id", F.floor(F.col("line_no") / LINE_BLOCK).alias("part"))
    blocked = lines.withColumn("_block", block)
    counts = blocked.groupBy(*day, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier_blocks = Window.partitionBy(*day).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy(*SERIES_KEYS).orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    days = counts.groupBy(*day).agg(F.sum("_n").alias("_n"))
    days = days.select(*day, F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias("_before_day"))
    in_day = counts.select(*day, "_block", F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0)).alias("_in_day"))
    offsets = in_day.join(days, day).select(*day, "_block", (F.col("_before_day") + F.col("_in_day")).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(*day, "_block").orderBy("line_no", "row_id"))
    indexed = blocked.join(offsets, [*day, "_block"]).withColumn("idx", (F.col("_offset") + place).cast("long"))
    return indexed.select(*SERIES_KEYS, "time", *PRICE_COLUMNS, "idx")


def yearly_row_counts(daily: DataFrame) -> DataFrame:
    """Rows and priced rows of each series per calendar year."""
    return daily.groupBy(*SERIES_KEYS, F.year("time").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(is_usable("price")).alias("n_priced")
    )


def feed_coverage(daily: DataFrame) -> DataFrame:
    """First and last day, days present, priced days and weekdays missing in between."""
    agg = daily.groupBy(*SERIES_KEYS).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(is_usable("price")).alias("n_priced"),
        F.count_if(is_weekday("time")).alias("_weekday_rows"),
    )
    missing = weekdays_between("first_time", "last_time") - F.col("_weekday_rows")
    return agg.select(
        *SERIES_KEYS,
        "first_time",
        "last_time",
        "n_days",
        "n_priced",
        missing.cast("long").alias("n_missing_weekdays"),
    )


def series_calendar_gaps(daily: DataFrame) -> DataFrame:
    """Runs of missing weekdays between consecutive rows of each series.

    Every maximal run of missing weekdays lies between two consecutive rows,
    so pairing each row with the next (``lead`` over the series window) finds
    them all without generating calendar days.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("time")
    pairs = daily.select(
        *SERIES_KEYS, "time", "idx", F.lead("time").over(w).alias("_next")
    ).filter(F.col("_next").isNotNull())
    n = weekdays_between(F.date_add("time", 1), F.date_sub("_next", 1))
    return pairs.withColumn("n_weekdays", n.cast("int")).filter(F.col("n_weekdays") > 0).select(
        *SERIES_KEYS,
        next_weekday("time").alias("gap_start"),
        previous_weekday("_next").alias("gap_end"),
        "n_weekdays",
        F.col("idx").alias("idx_before"),
    )


def ohlc_consistency_check(daily: DataFrame) -> DataFrame:
    """Daily rows whose open, high, low and close contradict one another.

    Only usable values are compared; a comparison with null or NaN never fails.
    """
    p, o, h, lo = (usable(c) for c in ("price", "open", "high", "low"))

    def holds(cond):
        return F.coalesce(cond, F.lit(False))

    violation = (
        F.when(holds(lo > h), F.lit("low_above_high"))
        .when(holds(p < lo) | holds(p > h), F.lit("price_outside"))
        .when(holds(o < lo) | holds(o > h), F.lit("open_outside"))
    )
    return (
        daily.withColumn("violation", violation)
        .filter(F.col("violation").isNotNull())
        .select(*SERIES_KEYS, "time", *PRICE_COLUMNS, "violation")
    )


def change_pct_check(daily_with_change: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose stated percentage change disagrees with the change from the previous row.

    ``daily_with_change`` is the daily series carrying its winning line's
    ``change_text``.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("time")
    prev = usable(F.lag("price").over(w))
    cur = usable("price")
    computed = F.when(prev != 0, (cur / prev - F.lit(1.0)) * F.lit(100.0))
    out = daily_with_change.select(
        *SERIES_KEYS,
        "time",
        "idx",
        parse_percent("change_text").alias("stated"),
        computed.alias("computed"),
    )
    return out.filter(
        F.col("stated").isNotNull()
        & F.col("computed").isNotNull()
        & (F.abs(F.col("stated") - F.col("computed")) > tolerance)
    )


def cross_source_price_spread(daily: DataFrame) -> DataFrame:
    """Per instrument and day: feeds, lowest, highest and median price, and the spread.

    The exact median comes from ranking prices within each day (a window
    that can spill), not from collecting a day's prices into one array.
    """
    priced = daily.filter(is_usable("price")).select("symbol", "time", "price")
    w = Window.partitionBy("symbol", "time").orderBy("price")
    whole = Window.partitionBy("symbol", "time")
    ranked = priced.select(
        "symbol",
        "time",
        "price",
        F.row_number().over(w).alias("_r"),
        F.count(F.lit(1)).over(whole).alias("_n"),
    )
    lower_mid = F.floor((F.col("_n") + 1) / 2)
    upper_mid = F.floor(F.col("_n") / 2) + 1
    is_mid = (F.col("_r") == lower_mid) | (F.col("_r") == upper_mid)
    agg = ranked.groupBy("symbol", "time").agg(
        F.count(F.lit(1)).alias("n_feeds"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(F.when(is_mid, F.col("price"))).alias("_a"),
        F.max(F.when(is_mid, F.col("price"))).alias("_b"),
    )
    median = (F.col("_a") + F.col("_b")) / F.lit(2.0)
    spread = F.when(
        median != 0, (F.col("max_price") - F.col("min_price")) / median * F.lit(100.0)
    )
    return agg.select(
        "symbol",
        "time",
        "n_feeds",
        "min_price",
        "max_price",
        median.alias("median_price"),
        spread.alias("spread_pct"),
    )


def preview_series(daily: DataFrame, n: int = 20) -> DataFrame:
    """The earliest ``n`` rows of every daily series."""
    return daily.filter(F.col("idx") <= n).select(
        *SERIES_KEYS, "idx", "time", *PRICE_COLUMNS
    )


# Days after a quote's date beyond which a non-backfill line counts as late.
LATE_AFTER_DAYS = 40


def with_delay(lines: DataFrame) -> DataFrame:
    """Add ``delay_days`` (quote day to file arrival, UTC, rounded down) and ``late``."""
    delay = whole_days_between("time", "received_at")
    late = (F.col("kind") != "backfill") & (delay > LATE_AFTER_DAYS)
    return lines.withColumn("delay_days", delay).withColumn("late", late)


def late_quotes_report(
    quote_rows: DataFrame, quote_batches: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Per series: lines, late lines and the largest delay of a non-backfill line."""
    lines = with_delay(clean_lines(quote_rows, quote_batches, instruments))
    return lines.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("late").alias("n_late"),
        F.max(F.when(F.col("kind") != "backfill", F.col("delay_days"))).alias("max_delay_days"),
    )


def correction_changes(
    quote_rows: DataFrame, quote_batches: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Prices that correction files changed, against the value in force before each arrived.

    Each file's last line per day is its contribution; ``lag`` over the files
    of a day (ordered by arrival) gives the value in force just before a file.
    Lines of correction files are then compared with that value.
    """
    lines = clean_lines(quote_rows, quote_batches, instruments)
    day = [*SERIES_KEYS, "time"]
    per_file = lines.groupBy(*day, "batch_id", "received_at").agg(
        F.max(F.struct("line_no", "row_id", "price")).alias("_last")
    )
    w = Window.partitionBy(*day).orderBy("received_at", "batch_id")
    prior = per_file.select(
        *day,
        "batch_id",
        F.lag(F.struct(F.col("_last.price").alias("p"))).over(w).alias("_prev"),
    )
    corrections = lines.filter(F.col("kind") == "correction")
    joined = corrections.join(prior, [*day, "batch_id"])
    old = F.col("_prev.p")
    has_prev = F.col("_prev").isNotNull()
    differs = ~F.col("price").eqNullSafe(old)
    return joined.filter(~has_prev | differs).select(
        "batch_id",
        "line_no",
        *SERIES_KEYS,
        "time",
        F.when(has_prev, old).alias("old_price"),
        F.col("price").alias("new_price"),
        F.when(has_prev, F.lit("revised")).otherwise(F.lit("new_day")).alias("change"),
    )


def quote_arrival_summary(
    quote_batches: DataFrame, quote_rows: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Per feed and UTC arrival month: files by kind, lines, late and quarantined lines.

    Line-level facts are reduced to one row per file before meeting the file
    table, so the join and the monthly aggregate see one row per file.
    """
    from seriescast.functions.calendar import utc_month
    from seriescast.operators.cleaning import quarantine_reasons

    late = (
        with_delay(clean_lines(quote_rows, quote_batches, instruments))
        .groupBy("batch_id")
        .agg(F.count_if("late").alias("_late"))
    )
    per_file = (
        quarantine_reasons(quote_rows, instruments)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("_quarantined"),
        )
    )
    files = (
        quote_batches.select("batch_id", "source_id", "kind", utc_month("received_at").alias("month"))
        .join(per_file, "batch_id", "left")
        .join(late, "batch_id", "left")
    )

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return files.groupBy("source_id", "month").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("kind") == "backfill").alias("n_backfill"),
        F.count_if(F.col("kind") == "monthly").alias("n_monthly"),
        F.count_if(F.col("kind") == "correction").alias("n_correction"),
        total("_lines").alias("n_lines"),
        total("_late").alias("n_late"),
        total("_quarantined").alias("n_quarantined"),
    )


def rolling_volatility(daily: DataFrame, window: int = 30) -> DataFrame:
    """Daily log return of each series and its rolling volatility.

    ``log_return`` is ``ln(price / previous price)`` (the row at idx - 1), null
    when either price is unusable or not positive. ``volatility`` is the sample
    standard deviation of the returns among the last ``window`` rows (the row
    itself included), null below two returns; ``n_returns`` counts them. Both
    windows run over the series partition, like the index.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("time")
    prev, cur = usable(F.lag("price").over(w)), usable("price")
    ret = F.when((prev > 0) & (cur > 0), F.log(cur / prev))
    with_ret = daily.select(*SERIES_KEYS, "time", "idx", ret.alias("log_return"))
    rolling = w.rowsBetween(-(window - 1), Window.currentRow)
    return with_ret.select(
        *SERIES_KEYS,
        "time",
        "idx",
        "log_return",
        F.count("log_return").over(rolling).alias("n_returns"),
        F.stddev_samp("log_return").over(rolling).alias("volatility"),
    )
