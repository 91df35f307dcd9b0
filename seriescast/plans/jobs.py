"""Jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet table per name (``quote_rows.parquet``,
``quote_batches.parquet``, ``instruments.parquet``, ``forecasts.parquet``,
``fit_runs.parquet``, ``fit_traces.parquet``). Jobs that persist tables
write under the session's checkpoint directory (see
:func:`seriescast.sources.tables.work_dir`).

Parameters are the project's: holdout year 2021, window 30, validation
fraction 0.1, scaling fitted on the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.operators import (
    approx,
    cleaning,
    currency,
    forecasts,
    least_squares,
    linear,
    samples,
    series,
    training_logs,
    versions,
)
from seriescast.operators.common import SERIES_KEYS
from seriescast.sources.tables import read_table, work_dir, write_and_read_back, write_table
from seriescast.sources.vendor_csv import read_vendor_files


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def quotes(self):
        return self.quote_rows, self.quote_batches, self.instruments


def _daily(t: Tables, extra=()) -> DataFrame:
    return series.daily_series(*t.quotes(), extra=extra)


def _closing(t: Tables) -> DataFrame:
    """The daily series with the closing price only (no open, high or low parsed)."""
    return series.daily_series(*t.quotes(), values=("price",))


def _frame(t: Tables, fit_on: str = "all") -> DataFrame:
    return samples.sample_frame(_closing(t), fit_on=fit_on)


def _samples(t: Tables) -> DataFrame:
    return samples.prepared_samples(_frame(t))


# Raw lines and cleaning -----------------------------------------------------


def raw_table_profile(spark, root):
    """Shape and schema of the raw quote table, and which columns the cleaning keeps."""
    return cleaning.raw_table_profile(Tables(spark, root).quote_rows)


def raw_quote_preview(spark, root):
    """The first ten data lines of every delivered file, raw, for inspection."""
    return cleaning.raw_quote_preview(Tables(spark, root).quote_rows)


def parse_quote_dates(spark, root):
    """Each raw line's date text and the date it parses to (null when invalid)."""
    return cleaning.parse_quote_dates(Tables(spark, root).quote_rows)


def parse_quote_prices(spark, root):
    """Each raw line's four prices parsed from comma-grouped text."""
    return cleaning.parse_quote_prices(Tables(spark, root).quote_rows)


def symbol_normalization(spark, root):
    """Every raw symbol spelling, its canonical code, whether it is known, and its lines."""
    t = Tables(spark, root)
    return cleaning.symbol_normalization(t.quote_rows, t.instruments)


def quarantine_bad_quotes(spark, root):
    """Lines the cleaning job cannot use, written to their own table and read back."""
    t = Tables(spark, root)
    bad = cleaning.quarantine_bad_quotes(t.quote_rows, t.instruments)
    return write_and_read_back(bad, f"{work_dir(spark, 'quarantine')}/quarantine")


def validate_batches(spark, root):
    """Per delivered file: declared against actual lines, and lines failing each check."""
    t = Tables(spark, root)
    return cleaning.validate_batches(t.quote_batches, t.quote_rows, t.instruments)


def quote_duplicates(spark, root):
    """Groups of lines that repeat the same parsed values, with their line counts."""
    t = Tables(spark, root)
    return cleaning.quote_duplicates(t.quote_rows, t.instruments)


def quote_missing_values(spark, root):
    """Missing-value counts per series and column, zero counts included."""
    t = Tables(spark, root)
    return cleaning.quote_missing_values(t.quote_rows, t.instruments)


def quote_audit_report(spark, root):
    """Per series: lines, repeated lines and missing values per column."""
    t = Tables(spark, root)
    return cleaning.quote_audit_report(t.quote_rows, t.instruments)


def run_ingest(
    quote_rows: DataFrame, quote_batches: DataFrame, instruments: DataFrame, out: str
) -> DataFrame:
    """The cleaning job: writes the clean line table, its audit and the quarantine.

    Volume and change text are dropped. Returns the clean table as stored at
    ``{out}/clean_lines`` (the audit goes to ``{out}/audit``, failing lines
    to ``{out}/quarantine``, all lines with their checks to ``{out}/classified_lines``).
    """
    kept = quote_rows.drop(*cleaning.DROPPED_RAW_COLUMNS)
    # Stored, not cached: cached lines would be read back by one task for each input split, many times its size.
    # Only the text of failing lines is still needed.
    failing = {c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("date_text", "price_text")}
    lines = cleaning.classify_lines(kept, instruments).withColumns(failing).drop("open_text", "high_text", "low_text")
    classified = write_and_read_back(lines, f"{out}/classified_lines")
    known = cleaning.known_from_classified(classified)
    write_table(cleaning.audit_of_lines(known), f"{out}/audit")
    write_table(cleaning.quarantine_from_classified(classified), f"{out}/quarantine")
    clean = cleaning.with_batch(known.filter(F.col("time").isNotNull()), quote_batches)
    return write_and_read_back(series.index_lines(clean), f"{out}/clean_lines")


def ingest_quotes(spark, root):
    """The cleaning job: writes the indexed clean lines, their audit and the quarantine."""
    return run_ingest(*Tables(spark, root).quotes(), work_dir(spark, "ingest"))


def run_vendor_ingest(spark: SparkSession, landing: str) -> DataFrame:
    """Quote lines of the CSV files delivered under ``landing``, stored as a table with their malformed lines."""
    return write_and_read_back(read_vendor_files(spark, landing), f"{work_dir(spark, 'vendor-lines')}/quote_lines")


def quote_arrival_summary(spark, root):
    """Per feed and arrival month: files by kind, lines, late and quarantined lines."""
    t = Tables(spark, root)
    return series.quote_arrival_summary(t.quote_batches, t.quote_rows, t.instruments)


def late_quotes_report(spark, root):
    """Per series: lines, late lines and the longest delay of a non-backfill line."""
    return series.late_quotes_report(*Tables(spark, root).quotes())


def correction_changes(spark, root):
    """Prices changed by correction files, against the value in force before them."""
    return series.correction_changes(*Tables(spark, root).quotes())


def approx_feeds_per_symbol(spark, root):
    """Per instrument: exact line count and approximate distinct feeds."""
    t = Tables(spark, root)
    return approx.approx_feeds_per_symbol(t.quote_rows, t.instruments)


# Daily series -----------------------------------------------------------------


def run_upsert(
    spark: SparkSession,
    quote_rows: DataFrame,
    quote_batches: DataFrame,
    instruments: DataFrame,
    store_path: str,
) -> DataFrame:
    """Merge delivered quote lines into the stored daily series at ``store_path``.

    New days are inserted, days with a later line replaced, and the positions
    of touched series renumbered; merging the same files again changes
    nothing. Returns the stored table.
    """
    from seriescast.streaming.jobs import daily_store, merge_into_daily

    store = daily_store(store_path)
    merge_into_daily(spark, store, cleaning.clean_lines(quote_rows, quote_batches, instruments))
    return store.read(spark).select(*series.DAILY_COLUMNS, "idx")


def upsert_clean_series(spark, root):
    """Merge all delivered files into the stored daily series and return it."""
    return run_upsert(spark, *Tables(spark, root).quotes(), f"{work_dir(spark, 'upsert')}/daily")


def index_series(spark, root):
    """Gap-free 1..N position of each daily row per series, in date order."""
    return series.index_series(*Tables(spark, root).quotes())


def clean_series_roundtrip(spark, root):
    """Write the daily series replacing the target, and read it back."""
    daily = series.upsert_clean_series(*Tables(spark, root).quotes())
    return write_and_read_back(daily, f"{work_dir(spark, 'daily')}/daily_series")


def yearly_row_counts(spark, root):
    """Rows and priced rows per series and calendar year."""
    return series.yearly_row_counts(_closing(Tables(spark, root)))


def feed_coverage(spark, root):
    """Per series: first and last day, days present, priced days, missing weekdays."""
    return series.feed_coverage(_closing(Tables(spark, root)))


def series_calendar_gaps(spark, root):
    """Runs of missing weekdays inside each daily series."""
    return series.series_calendar_gaps(_closing(Tables(spark, root)))


def ohlc_consistency_check(spark, root):
    """Daily rows whose open, high, low and close contradict one another."""
    return series.ohlc_consistency_check(_daily(Tables(spark, root)))


def change_pct_check(spark, root):
    """Daily rows whose stated percentage change disagrees with the computed one."""
    return series.change_pct_check(_daily(Tables(spark, root), extra=("change_text",)))


def cross_source_price_spread(spark, root):
    """Per instrument and day: how far the feeds' closing prices disagree."""
    return series.cross_source_price_spread(_closing(Tables(spark, root)))


def price_versions(spark, root):
    """Every value each daily price ever had, with the time it was in force, written as a table."""
    lines = cleaning.clean_lines(*Tables(spark, root).quotes())
    return write_and_read_back(versions.price_versions(lines), f"{work_dir(spark, 'versions')}/price_versions")


def usd_price_series(spark, root):
    """Metal and future prices in US dollars, at the latest exchange rate of their day."""
    t = Tables(spark, root)
    medians = series.cross_source_price_spread(_closing(t)).select("symbol", "time", "median_price")
    # Prices and rates both come from the medians, so these are computed once.
    stored = write_and_read_back(medians, f"{work_dir(spark, 'usd')}/median_prices")
    return currency.usd_price_series(stored, t.instruments)


def rolling_volatility(spark, root):
    """Daily log returns and their 30-row rolling volatility per series."""
    return series.rolling_volatility(_closing(Tables(spark, root)))


def preview_series(spark, root):
    """The earliest 20 rows of every daily series."""
    return series.preview_series(_daily(Tables(spark, root)))


def approx_price_quantiles(spark, root):
    """Approximate quartiles of daily prices per instrument and year."""
    return approx.approx_price_quantiles(_closing(Tables(spark, root)))


# Holdout, scaling and samples -------------------------------------------------


def holdout_size(spark, root):
    """Per series: N rows and T, the rows dated in the holdout year."""
    return samples.holdout_size(_closing(Tables(spark, root)))


def split_tail(spark, root):
    """Every daily row labelled train or test (the last T rows are test)."""
    return samples.split_tail(_closing(Tables(spark, root)))


def holdout_with_context(spark, root):
    """Test rows plus the window of training rows before them."""
    return samples.holdout_with_context(samples.with_split(_closing(Tables(spark, root))))


def minmax_stats(spark, root):
    """Per series scaling range fitted on the whole series."""
    return samples.minmax_stats(_closing(Tables(spark, root)))


def minmax_stats_train_only(spark, root):
    """Per series scaling range fitted on training rows only."""
    split = samples.with_split(_closing(Tables(spark, root)))
    return samples.minmax_stats(split, train_only=True)


def scale_prices(spark, root):
    """Min-max scaled price of every daily row."""
    return samples.scale_prices(_closing(Tables(spark, root)))


def unscale_prices(spark, root):
    """Scaled prices mapped back to price units (the true inverse)."""
    scaled = samples.with_scaling(samples.with_split(_closing(Tables(spark, root))))
    return samples.unscale_prices(scaled)


def sliding_windows(spark, root):
    """Windowed samples: previous 30 scaled prices and the next one."""
    return samples.sliding_windows(_frame(Tables(spark, root)))


def sample_counts(spark, root):
    """Kept and dropped samples per series and split."""
    return samples.sample_counts(_frame(Tables(spark, root)))


def validation_split(spark, root):
    """Fit or validation role of each training sample (latest tenth validates)."""
    return samples.validation_split(_frame(Tables(spark, root)))


def run_prepare(daily: DataFrame, out: str) -> DataFrame:
    """The preparation job: writes samples, per-series scaling statistics and sample counts.

    Returns the sample table as stored at ``{out}/samples``.
    """
    daily = daily.persist()
    frame = samples.sample_frame(daily)
    stored = write_and_read_back(samples.prepared_samples(frame), f"{out}/samples")
    stats = samples.minmax_stats(daily).select(*SERIES_KEYS, "lo", "hi", "n_used")
    write_table(stats, f"{out}/scaling")
    daily.unpersist()
    counts = stored.groupBy(*SERIES_KEYS, "role").agg(F.count(F.lit(1)).alias("n_samples"))
    write_table(counts, f"{out}/sample_counts")
    return stored


def prepare_samples(spark, root):
    """The preparation job: writes samples with roles, scaling statistics and counts."""
    return run_prepare(_closing(Tables(spark, root)), work_dir(spark, "prepare"))


def holdout_summary(spark, root):
    """One row per series: lengths, sample counts, first test day, scaling range."""
    return samples.holdout_summary(_frame(Tables(spark, root)))


def price_history_table(spark, root):
    """Chart data: usable prices in price units, labelled train or test."""
    return samples.price_history_table(samples.with_split(_closing(Tables(spark, root))))


# Linear forecasters -------------------------------------------------------------


def fit_linear_one_lag(spark, root):
    """Per series least-squares line of the next scaled price on the previous one."""
    return linear.fit_linear_one_lag(_samples(Tables(spark, root)))


def fit_linear_30_lag(spark, root):
    """Per series regression of the next scaled price on the 30 previous ones."""
    return linear.fit_linear_30_lag(_samples(Tables(spark, root)))


def predict_next(spark, root):
    """One-lag line predictions for every test window, in both units."""
    s = _samples(Tables(spark, root))
    return linear.predict_next(s, linear.fit_linear_one_lag(s))


def last_value_baseline(spark, root):
    """Holdout metrics of repeating the last observed value."""
    return linear.last_value_baseline(_samples(Tables(spark, root)))


def holdout_linear_forecast(spark, root):
    """Holdout metrics of the 30-lag linear forecaster, in both units."""
    return linear.holdout_linear_forecast(_samples(Tables(spark, root)))


def walk_forward_backtest(spark, root):
    """Errors of the 30-lag linear forecaster in every year, fitted on the years before it."""
    windowed = samples.with_windows(_closing(Tables(spark, root)), value="price")
    out = work_dir(spark, "walk-forward")
    stored = write_and_read_back(least_squares.price_samples(windowed), f"{out}/samples")
    return least_squares.walk_forward_scores(stored, least_squares.walk_forward_models(stored))


def tune_window_length(spark, root):
    """Errors of the linear forecaster for several window lengths, and the one that validation chooses."""
    split = samples.with_split(_closing(Tables(spark, root)))
    longest = max(samples.WINDOW_CHOICES)
    rows = samples.with_roles(samples.with_windows(split, longest, value="price")).filter("keep")
    return least_squares.window_errors(rows.select(*SERIES_KEYS, "role", "x", F.col("price").alias("y")), samples.WINDOW_CHOICES)


def horizon_backtest(spark, root):
    """Errors of the 30-lag linear forecaster one to ten rows ahead, fed with its own predictions."""
    frame = _frame(Tables(spark, root))
    stored = write_and_read_back(frame.select(*SERIES_KEYS, "idx", "time", "role", "x", "scaled", "lo", "hi"), f"{work_dir(spark, 'horizon')}/frame")
    train = linear.train_samples(stored).withColumn("y", F.col("scaled"))
    enough = train.groupBy(*SERIES_KEYS).count().filter(F.col("count") >= linear.MIN_TRAIN)
    fitted = linear.fit_linear_lags(train.join(enough, list(SERIES_KEYS), "left_semi"))
    return linear.horizon_errors(linear.with_future(stored), fitted)


def run_pooled_fit(stored_samples: DataFrame, out: str) -> None:
    """Fit one linear forecaster on the train samples of all series and save it at ``{out}/model``.

    One row per term: 0 the intercept, k the coefficient of ``x[k]``. Without
    train samples the table is empty.
    """
    fitted = least_squares.fit_pooled(linear.train_samples(stored_samples), out)
    terms = list(enumerate(fitted[1])) if fitted else []
    write_table(stored_samples.sparkSession.createDataFrame(terms, linear.TERM_SCHEMA), f"{out}/model")


def pooled_linear_forecast(spark, root):
    """Holdout metrics per series of one linear forecaster fitted over all series together."""
    out = work_dir(spark, "pooled")
    stored = run_prepare(_closing(Tables(spark, root)), f"{out}/prepared")
    run_pooled_fit(stored, out)
    model = spark.read.schema(linear.TERM_SCHEMA).parquet(f"{out}/model")
    return linear.score_with_terms(stored, model)


# Stored forecasts ---------------------------------------------------------------


def forecast_inputs_as_known(spark, root):
    """The price window each stored forecast could have seen when issued, and prices revised since."""
    t = Tables(spark, root)
    out = work_dir(spark, "known-inputs")
    history = versions.price_versions(cleaning.clean_lines(*t.quotes()), values=("price",))
    return versions.forecast_inputs_as_known(t.forecasts, history, out)


def _scored(t: Tables) -> DataFrame:
    return forecasts.scored_forecasts(t.forecasts, _closing(t))


def forecast_metrics(spark, root):
    """Error metrics of stored forecasts per series and model, in price units."""
    return forecasts.forecast_metrics(_scored(Tables(spark, root)))


def metrics_by_symbol(spark, root):
    """Error metrics of stored forecasts per instrument and model over all feeds."""
    return forecasts.metrics_by_symbol(_scored(Tables(spark, root)))


def best_model_per_series(spark, root):
    """Per series, the stored model with the least error."""
    return forecasts.best_model_per_series(forecasts.forecast_metrics(_scored(Tables(spark, root))))


def forecast_reissue_report(spark, root):
    """Forecasts issued more than once for the same series, day and model."""
    return forecasts.forecast_reissue_report(Tables(spark, root).forecasts)


def approx_error_quantiles(spark, root):
    """Approximate median and 90th percentile of relative forecast error."""
    return forecasts.approx_error_quantiles(_scored(Tables(spark, root)))


def trade_on_forecasts(spark, root):
    """What each stored model would have earned by holding only on days it forecast a rise."""
    t = Tables(spark, root)
    daily = write_and_read_back(_closing(t), f"{work_dir(spark, 'trade')}/daily")
    return forecasts.trade_on_forecasts(forecasts.scored_forecasts(t.forecasts, daily), daily)


def forecast_error_by_month(spark, root):
    """Monthly error of stored forecasts per series and model, to watch for degradation."""
    return forecasts.forecast_error_by_month(_scored(Tables(spark, root)))


def scored_forecasts(spark, root):
    """Stored forecasts in force with a usable actual price, and their errors."""
    return _scored(Tables(spark, root))


# Training logs --------------------------------------------------------------------


def training_history(spark, root):
    """Clean per-epoch loss curves of logged runs (latest line of each epoch)."""
    return training_logs.training_history(Tables(spark, root).fit_traces)


def best_epoch_per_run(spark, root):
    """Per logged run, the epoch a keep-best checkpoint would hold."""
    t = Tables(spark, root)
    return training_logs.best_epoch_per_run(training_logs.training_history(t.fit_traces), t.fit_runs)


def replay_lr_schedule(spark, root):
    """Learning rate each logged epoch would use under the plateau rule."""
    t = Tables(spark, root)
    return training_logs.replay_lr_schedule(training_logs.training_history(t.fit_traces))


def early_stop_replay(spark, root):
    """Where each logged run should have stopped, against its log."""
    t = Tables(spark, root)
    return training_logs.early_stop_replay(training_logs.training_history(t.fit_traces), t.fit_runs)


def training_runs_summary(spark, root):
    """Per instrument and model: runs, restarted runs and best losses."""
    t = Tables(spark, root)
    return training_logs.training_runs_summary(t.fit_runs, t.fit_traces)
