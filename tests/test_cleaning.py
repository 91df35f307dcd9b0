"""Parsing, quarantine and audit of raw quote lines on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from builders import at, instruments, line, quote_batches, quote_rows
from seriescast.operators import cleaning, series


def _dirty(spark):
    # Made-up dirty quotes: repeats, empty, NaN and dash prices, an impossible
    # and an unpadded date.
    rows = [
        line(1, 10, "01/04/2021", "1,900.50"),
        line(2, 10, "01/04/2021", "1,900.50"),
        line(3, 10, "01/04/2021", "1,901.00"),
        line(4, 10, "01/05/2021", ""),
        line(5, 10, "01/06/2021", "NaN"),
        line(6, 10, "01/07/2021", "-"),
        line(7, 10, "02/30/2021", "1,800.00"),
        line(8, 10, "1/8/2021", "999.5"),
    ]
    return quote_rows(spark, rows), quote_batches(spark, [(10, 1, "monthly", at(1, 2, 2021), 9)])


def test_dates_parse_strictly_as_month_day_year(spark):
    rows = quote_rows(spark, [
        line(1, 1, "12/31/2020", "1"), line(2, 1, "6/9/2015", "1"), line(3, 1, "2015-06-09", "1"),
        line(4, 1, "02/30/2019", "1"), line(5, 1, "", "1"), line(6, 1, None, "1"),
        line(7, 1, " 01/02/2020", "1"),
    ])
    got = {r.row_id: r.time for r in cleaning.parse_quote_dates(rows).collect()}
    assert got == {1: dt.date(2020, 12, 31), 2: None, 3: None, 4: None, 5: None, 6: None, 7: None}


def test_prices_parse_comma_grouped_decimals(spark):
    rows = quote_rows(spark, [
        line(1, 1, "01/02/2020", "1,826.20"), line(2, 1, "01/02/2020", "36,125,000"),
        line(3, 1, "01/02/2020", "NaN"), line(4, 1, "01/02/2020", "-"),
        line(5, 1, "01/02/2020", "n/a"), line(6, 1, "01/02/2020", ""),
        line(7, 1, "01/02/2020", None), line(8, 1, "01/02/2020", "-0.5"),
        line(9, 1, "01/02/2020", "1e5"),
    ])
    got = {r.row_id: r.price for r in cleaning.parse_quote_prices(rows).collect()}
    assert got[1] == 1826.2 and got[2] == 36125000.0 and got[8] == -0.5
    assert math.isnan(got[3])
    assert all(got[k] is None for k in (4, 5, 6, 7, 9))


def test_strict_parsing_fails_on_bad_text(spark):
    rows, _ = _dirty(spark)
    with pytest.raises(Exception, match="unparsable"):
        cleaning.parse_quote_dates(rows, strict=True).collect()
    with pytest.raises(Exception, match="unparsable"):
        cleaning.parse_quote_prices(rows, strict=True).collect()


def test_audit_counts_repeats_and_missing_values(spark):
    rows, _ = _dirty(spark)
    (r,) = cleaning.quote_audit_report(rows, instruments(spark)).collect()
    assert (r.n_lines, r.duplicate_lines, r.missing_time, r.missing_price) == (8, 1, 2, 3)
    assert r.missing_open == 8


def test_quarantine_gives_first_failing_reason(spark):
    rows = quote_rows(spark, [
        line(1, 1, "01/02/2020", "x", symbol="NOPE"), line(2, 1, "13/45/2020", "1"),
        line(3, 1, "", "1"), line(4, 1, None, "1"), line(5, 1, "01/02/2020", "n/a"),
        line(6, 1, "01/02/2020", "NaN"), line(7, 1, "01/02/2020", ""),
        line(8, 1, "01/02/2020", "5", symbol=" xau/usd "),
    ])
    got = {r.row_id: r.reason for r in cleaning.quarantine_bad_quotes(rows, instruments(spark)).collect()}
    assert got == {1: "unknown_symbol", 2: "bad_date", 3: "bad_date", 4: "missing_date",
                   5: "bad_price", 6: "missing_price", 7: "missing_price"}


def test_symbols_are_canonicalised_by_trimming_and_upper_casing(spark):
    rows = quote_rows(spark, [
        line(1, 1, "01/02/2020", "1", symbol=" xau/usd"), line(2, 1, "01/02/2020", "1", symbol="XAU/USD"),
        line(3, 1, "01/02/2020", "1", symbol="Xau/Usd  "), line(4, 1, "01/02/2020", "1", symbol="ZZZ"),
    ])
    got = {r.raw_symbol: (r.canonical, r.known, r.n_lines)
           for r in cleaning.symbol_normalization(rows, instruments(spark)).collect()}
    assert got == {" xau/usd": ("XAU/USD", True, 1), "XAU/USD": ("XAU/USD", True, 1),
                   "Xau/Usd  ": ("XAU/USD", True, 1), "ZZZ": ("ZZZ", False, 1)}


def test_clean_series_orders_by_date_not_text(spark):
    rows = quote_rows(spark, [
        line(1, 1, "01/03/2022", "1,200.00"), line(2, 1, "12/31/2020", "999.50"),
        line(3, 1, "01/04/2021", "1,100.50"),
    ])
    batches = quote_batches(spark, [(1, 1, "backfill", at(5), 4)])
    got = [(r.idx, r.time, r.price) for r in
           series.ingest_lines(rows, batches, instruments(spark)).orderBy("idx").collect()]
    assert got == [(1, dt.date(2020, 12, 31), 999.5), (2, dt.date(2021, 1, 4), 1100.5),
                   (3, dt.date(2022, 1, 3), 1200.0)]


def test_latest_delivery_wins_even_with_a_missing_price(spark):
    rows = quote_rows(spark, [
        line(1, 1, "01/03/2022", "10", line_no=2), line(2, 2, "01/03/2022", "20", line_no=2),
        line(3, 3, "01/03/2022", "", line_no=2), line(4, 4, "01/04/2022", "40", line_no=2),
        line(5, 4, "01/04/2022", "41", line_no=3), line(6, 5, "01/04/2022", "50", line_no=2),
    ])
    batches = quote_batches(spark, [
        (1, 1, "monthly", at(1, 2), 2), (2, 1, "correction", at(1, 3), 2),
        (3, 1, "correction", at(1, 4), 2), (4, 1, "monthly", at(1, 5), 3),
        (5, 1, "monthly", at(1, 5), 2),
    ])
    daily = series.upsert_clean_series(rows, batches, instruments(spark))
    got = {r.time: (r.price, r.batch_id, r.idx) for r in daily.collect()}
    assert got == {dt.date(2022, 1, 3): (None, 3, 1), dt.date(2022, 1, 4): (50.0, 5, 2)}


def test_validate_batches_counts_failures_and_checks_declared_lines(spark):
    rows, batches = _dirty(spark)
    empty = quote_batches(spark, [(11, 1, "monthly", at(1, 3, 2021), None)])
    got = {r.batch_id: r for r in
           cleaning.validate_batches(batches.unionByName(empty), rows, instruments(spark)).collect()}
    assert (got[10].n_lines, got[10].count_ok, got[10].n_bad_date, got[10].n_bad_price) == (8, True, 2, 3)
    assert (got[11].n_lines, got[11].count_ok, got[11].n_bad_date) == (0, None, 0)


def test_raw_profile_lists_every_column_in_order(spark):
    rows, _ = _dirty(spark)
    got = cleaning.raw_table_profile(rows).orderBy("position").collect()
    assert [r.column_name for r in got][:3] == ["row_id", "batch_id", "line_no"]
    assert {r.column_name for r in got if not r.kept} == {"volume_text", "change_text"}
    assert all(r.n_rows == 8 and r.n_columns == 12 for r in got)
    assert got[2].data_type == "int" and got[4].data_type == "string"


def test_sequence_index_matches_a_global_row_number(spark):
    # Many lines on few days of one series, in several partitions.
    df = spark.range(0, 5000).select(
        F.lit(1).alias("k"), (F.col("id") % 7).alias("day"), (F.col("id") * 7919 % 5000).alias("o")
    ).repartition(7)
    got = series.sequence_index(df, ["k"], "day", ["o"]).select("day", "o", "idx")
    from pyspark.sql import Window

    want = df.withColumn("idx", F.row_number().over(Window.partitionBy("k").orderBy("day", "o")))
    assert got.exceptAll(want.select("day", "o", "idx")).count() == 0
    assert got.count() == 5000


def test_vendor_csv_files_read_as_text_columns(spark, tmp_path):
    # A made-up vendor file: comma-grouped quoted prices, an empty volume.
    path = tmp_path / "quotes.csv"
    path.write_text(
        'Date,Price,Open,High,Low,Vol.,Change %\n'
        '01/03/2022,"1,200.00","1,150.00","1,210.00","1,140.00",12.50K,9.04%\n'
        '12/31/2020,999.50,990.00,"1,001.00",985.25,,-0.10%\n'
    )
    from seriescast.sources.tables import read_quote_csv

    rows = read_quote_csv(spark, str(path)).collect()
    assert [r.price_text for r in rows] == ["1,200.00", "999.50"]
    assert rows[1].volume_text is None and rows[0].change_text == "9.04%"


def test_a_number_or_date_followed_by_a_line_break_is_not_one(spark):
    from seriescast.functions.parsing import parse_date, parse_number

    df = spark.createDataFrame([("12\n", "01/02/2020\n")], "n string, d string")
    assert tuple(df.select(parse_number("n"), parse_date("d")).first()) == (None, None)
