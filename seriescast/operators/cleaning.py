"""Cleaning and auditing raw quote lines.

A raw quote line carries text as the vendor typed it. Parsing is lenient
(bad text becomes null) unless ``strict=True``. Lines are matched to
instruments by canonical symbol through a broadcast of the (size-checked)
instrument list, so the large line table is never shuffled for that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.parsing import (
    canonical_symbol,
    is_missing,
    parse_date,
    parse_number,
)
from seriescast.operators.common import SERIES_KEYS, broadcast_if_small

PRICE_COLUMNS = ("price", "open", "high", "low")
TEXT_OF = {"price": "price_text", "open": "open_text", "high": "high_text", "low": "low_text"}
DROPPED_RAW_COLUMNS = ("volume_text", "change_text")

QUARANTINE_REASONS = ("unknown_symbol", "bad_date", "missing_date", "bad_price", "missing_price")


def parse_quote_dates(quote_rows: DataFrame, strict: bool = False) -> DataFrame:
    """One row per raw line: its date text and the parsed ``time``."""
    return quote_rows.select("row_id", "date_text", parse_date("date_text", strict).alias("time"))


def parse_quote_prices(quote_rows: DataFrame, strict: bool = False) -> DataFrame:
    """One row per raw line: the four prices parsed from comma-grouped text."""
    return quote_rows.select(
        "row_id", *[parse_number(TEXT_OF[c], strict).alias(c) for c in PRICE_COLUMNS]
    )


def parse_lines(quote_rows: DataFrame, strict: bool = False, keep=()) -> DataFrame:
    """Raw lines with canonical symbol, parsed time and prices; ``keep`` adds raw columns."""
    return quote_rows.select(
        "row_id",
        "batch_id",
        "line_no",
        "source_id",
        canonical_symbol("symbol").alias("symbol"),
        parse_date("date_text", strict).alias("time"),
        *[parse_number(TEXT_OF[c], strict).alias(c) for c in PRICE_COLUMNS],
        *keep,
    )


def known_symbols(instruments: DataFrame) -> DataFrame:
    """The instrument codes, broadcast when the list is small (it is fixed-size)."""
    return broadcast_if_small(instruments.select("symbol").distinct())


def known_lines(
    quote_rows: DataFrame, instruments: DataFrame, strict: bool = False, keep=()
) -> DataFrame:
    """Parsed lines of known instruments, null times included."""
    return parse_lines(quote_rows, strict, keep).join(
        known_symbols(instruments), "symbol", "left_semi"
    )


def with_batch(lines: DataFrame, quote_batches: DataFrame) -> DataFrame:
    """Attach each line's file arrival time and kind."""
    return lines.join(quote_batches.select("batch_id", "received_at", "kind"), "batch_id")


def clean_lines(
    quote_rows: DataFrame,
    quote_batches: DataFrame,
    instruments: DataFrame,
    strict: bool = False,
    keep=(),
) -> DataFrame:
    """Lines the cleaning job keeps: known instrument and a valid date, with arrival data."""
    lines = known_lines(quote_rows, instruments, strict, keep).filter(F.col("time").isNotNull())
    return with_batch(lines, quote_batches)


def classify_lines(quote_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every raw line with its parsed values, ``known`` and ``reason`` (the first check
    it fails, or null when it passes).

    Raw columns are kept as they are; ``canonical`` is the canonical symbol.
    One pass computes everything the cleaning job needs from a line.
    """
    known = known_symbols(instruments).select(
        F.col("symbol").alias("canonical"), F.lit(True).alias("known")
    )
    raw = quote_rows.withColumn("canonical", canonical_symbol("symbol")).join(
        known, "canonical", "left"
    )
    date_text, price_text = F.col("date_text"), F.col("price_text")
    raw = raw.withColumns(
        {
            "known": F.coalesce(F.col("known"), F.lit(False)),
            "time": parse_date(date_text),
            **{c: parse_number(TEXT_OF[c]) for c in PRICE_COLUMNS},
        }
    )
    # Checks in order; the first that fails is the reason. Any non-null date
    # text that does not parse (empty text included) is a bad date.
    date_absent = date_text.isNull() | (date_text == "")
    price_absent = price_text.isNull() | (price_text == "")
    price = F.col("price")
    reason = (
        F.when(~F.col("known"), F.lit("unknown_symbol"))
        .when(date_text.isNotNull() & F.col("time").isNull(), F.lit("bad_date"))
        .when(date_absent, F.lit("missing_date"))
        .when(~price_absent & price.isNull(), F.lit("bad_price"))
        .when(price_absent | F.isnan(price), F.lit("missing_price"))
    )
    return raw.withColumn("reason", reason)


def quarantine_reasons(quote_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every raw line with ``reason``: the first check it fails, or null when it passes."""
    return classify_lines(quote_rows, instruments)


def known_from_classified(classified: DataFrame) -> DataFrame:
    """Parsed lines of known instruments from :func:`classify_lines`, null times included."""
    return classified.filter("known").select(
        "row_id",
        "batch_id",
        "line_no",
        "source_id",
        F.col("canonical").alias("symbol"),
        "time",
        *PRICE_COLUMNS,
    )


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    """Failing lines from :func:`classify_lines`, raw columns and reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "row_id",
        "batch_id",
        "line_no",
        "source_id",
        "symbol",
        "date_text",
        "price_text",
        "reason",
    )


def quarantine_bad_quotes(quote_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Lines the cleaning job cannot use, each with the first reason it fails."""
    return quarantine_from_classified(classify_lines(quote_rows, instruments))


def validate_batches(
    quote_batches: DataFrame, quote_rows: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Per delivered file: declared against actual line counts, and failing lines per check.

    Lines are aggregated per file before the join, so only one row per file
    meets the file table.
    """
    reason = F.col("reason")
    per_batch = (
        quarantine_reasons(quote_rows, instruments)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(reason == "unknown_symbol").alias("n_unknown_symbol"),
            F.count_if(reason.isin("bad_date", "missing_date")).alias("n_bad_date"),
            F.count_if(reason.isin("bad_price", "missing_price")).alias("n_bad_price"),
        )
    )
    out = quote_batches.select("batch_id", "source_id", "kind", "declared_lines").join(
        per_batch, "batch_id", "left"
    )
    counts = ["n_lines", "n_unknown_symbol", "n_bad_date", "n_bad_price"]
    out = out.fillna(0, subset=counts)
    return out.select(
        "batch_id",
        "source_id",
        "kind",
        F.col("n_lines").cast("long").alias("n_lines"),
        "declared_lines",
        (F.col("declared_lines") == F.col("n_lines") + 1).alias("count_ok"),
        *[F.col(c).cast("long").alias(c) for c in counts[1:]],
    )


def quote_duplicates(quote_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Groups of lines repeating the same parsed data values, with their line count.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    keys = [*SERIES_KEYS, "time", *PRICE_COLUMNS]
    return (
        known_lines(quote_rows, instruments)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def quote_audit_report(quote_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per series: lines, repeated lines and missing values per column; removes nothing.

    Two aggregations, both with map-side partial aggregation: lines collapse
    to distinct data tuples first, then tuples to series.
    """
    return audit_of_lines(known_lines(quote_rows, instruments))


def audit_of_lines(known: DataFrame) -> DataFrame:
    """The audit of :func:`quote_audit_report` over already parsed known lines."""
    tuple_keys = ["time", *PRICE_COLUMNS]
    tuples = (
        known
        .groupBy(*SERIES_KEYS, *tuple_keys)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    c = F.col("c")

    def lines_where(cond):
        return F.sum(F.when(cond, c).otherwise(F.lit(0))).cast("long")

    return tuples.groupBy(*SERIES_KEYS).agg(
        F.sum(c).cast("long").alias("n_lines"),
        (F.sum(c) - F.count(F.lit(1))).cast("long").alias("duplicate_lines"),
        lines_where(F.col("time").isNull()).alias("missing_time"),
        *[lines_where(is_missing(p)).alias(f"missing_{p}") for p in PRICE_COLUMNS],
    )


def quote_missing_values(quote_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Missing-value counts per series and column, zero counts included."""
    counts = known_lines(quote_rows, instruments).groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("time").isNull()).alias("m_time"),
        *[F.count_if(is_missing(p)).alias(f"m_{p}") for p in PRICE_COLUMNS],
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(f"m_{name}").alias("n_missing"))
            for name in ("time", *PRICE_COLUMNS)
        ]
    )
    return counts.select(*SERIES_KEYS, "n_lines", F.inline(rows)).select(
        *SERIES_KEYS, "column_name", "n_lines", "n_missing"
    )


def symbol_normalization(quote_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every raw symbol spelling with its canonical code, whether it is known, and its lines."""
    spellings = quote_rows.groupBy(F.col("symbol").alias("raw_symbol")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    spellings = spellings.withColumn("canonical", canonical_symbol("raw_symbol"))
    known = known_symbols(instruments).select(
        F.col("symbol").alias("canonical"), F.lit(True).alias("known")
    )
    return spellings.join(known, "canonical", "left").select(
        "raw_symbol", "canonical", F.coalesce("known", F.lit(False)).alias("known"), "n_lines"
    )


def raw_table_profile(quote_rows: DataFrame) -> DataFrame:
    """One row per raw column: position, name, type, whether the cleaning job keeps it,
    and the table's row and column counts.

    The column list is schema metadata; the row count is one aggregate, and
    the per-column rows are generated from that single row.
    """
    fields = quote_rows.schema.fields
    n_columns = len(fields)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.name not in DROPPED_RAW_COLUMNS).alias("kept"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counted = quote_rows.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(rows), "n_rows").select(
        "position",
        "column_name",
        "data_type",
        "kept",
        "n_rows",
        F.lit(n_columns).alias("n_columns"),
    )


def raw_quote_preview(quote_rows: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` data lines of every delivered file, raw text unchanged.

    ``row_number() <= n`` lets Spark cut each file to ``n`` rows per task
    before the shuffle (window group limit), so a huge file costs no more.
    """
    w = Window.partitionBy("batch_id").orderBy("line_no", "row_id")
    return (
        quote_rows.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= n)
        .select(
            "batch_id",
            "line_no",
            "row_id",
            "source_id",
            "symbol",
            "date_text",
            "price_text",
            "open_text",
            "high_text",
            "low_text",
            "volume_text",
            "change_text",
        )
    )
