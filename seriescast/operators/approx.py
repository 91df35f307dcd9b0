"""Approximate statistics: sketches that stay small however large a group grows.

``percentile_approx`` keeps a bounded quantile summary per group and
``approx_count_distinct`` a HyperLogLog++ sketch, both merged map-side, so
the hot instrument (a tenth of all rows) costs no more memory than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.parsing import canonical_symbol, is_usable
from seriescast.operators.cleaning import known_symbols

# Rank error of the quantile summaries is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_price_quantiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of usable daily prices per instrument and year, over all feeds."""
    priced = daily.filter(is_usable("price"))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = priced.groupBy("symbol", F.year("time").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "symbol",
        "year",
        "n",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def approx_feeds_per_symbol(
    quote_rows: DataFrame, instruments: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Exact line count and approximate distinct feed count per known instrument."""
    lines = quote_rows.select(canonical_symbol("symbol").alias("symbol"), "source_id")
    lines = lines.join(known_symbols(instruments), "symbol", "left_semi")
    return lines.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("source_id", rsd).alias("approx_feeds"),
    )
