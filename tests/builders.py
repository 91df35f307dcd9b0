"""Small quote tables built row by row for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from seriescast.sources.tables import INSTRUMENTS, QUOTE_BATCHES, QUOTE_ROWS

INSTRUMENT_ROWS = [
    ("XAU/USD", "Gold spot", "metal", "USD", "troy ounce", 2),
    ("XAG/USD", "Silver spot", "metal", "USD", "troy ounce", 3),
]


def quote_rows(spark, rows):
    """``rows``: (row_id, batch_id, line_no, source_id, symbol, date_text, price_text,
    open_text, high_text, low_text, volume_text, change_text)."""
    return spark.createDataFrame(rows, QUOTE_ROWS)


def quote_batches(spark, rows):
    """``rows``: (batch_id, source_id, kind, received_at (datetime), declared_lines)."""
    full = [(b, s, k, f"landing/{b}.csv", t, n) for b, s, k, t, n in rows]
    return spark.createDataFrame(full, QUOTE_BATCHES)


def instruments(spark):
    return spark.createDataFrame(INSTRUMENT_ROWS, INSTRUMENTS)


def line(row_id, batch_id, date_text, price_text, symbol="XAU/USD", source_id=1, line_no=None,
         open_text=None, high_text=None, low_text=None, change_text=None):
    return (row_id, batch_id, line_no if line_no is not None else row_id + 1, source_id, symbol,
            date_text, price_text, open_text, high_text, low_text, None, change_text)


def at(day: int, month: int = 1, year: int = 2022) -> dt.datetime:
    return dt.datetime(year, month, day, 12, 0, 0)
