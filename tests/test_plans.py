"""Physical plans stay JVM-side, prune columns, broadcast only the small lookup,
and never gather unaggregated rows into a single partition."""

from __future__ import annotations

import pytest
from conftest import data_dir

from seriescast.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["quote_audit_report", "validate_batches", "prepare_samples", "holdout_summary",
     "cross_source_price_spread", "forecast_metrics", "replay_lr_schedule", "sliding_windows"],
)
def test_relational_queries_run_without_python_or_single_partition_exchanges(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text


def test_scan_reads_only_needed_columns_and_broadcasts_instruments(spark):
    df = jobs.quote_duplicates(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    scan = [ln for ln in text.splitlines() if "quote_rows" in ln and "ReadSchema" in ln]
    assert scan and all("volume_text" not in ln and "change_text" not in ln for ln in scan)


def test_sample_preparation_shuffles_once_after_the_daily_reduction(spark):
    frame = jobs._frame(jobs.Tables(spark, data_dir("sf0.001")))
    text = frame._jdf.queryExecution().executedPlan().toString()
    partitioned = text.count("hashpartitioning(source_id")
    assert partitioned <= 3, text


def test_first_lines_per_file_are_cut_before_the_shuffle(spark):
    text = plan(jobs.raw_quote_preview(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_ingest_reads_classified_lines_from_storage(spark, monkeypatch, tmp_path):
    t = jobs.Tables(spark, data_dir("sf0.001"))
    monkeypatch.setattr(type(t.quote_rows), "persist", None)
    jobs.run_ingest(*t.quotes(), str(tmp_path))
    lines = spark.read.parquet(f"{tmp_path}/classified_lines")
    assert lines.count() == t.quote_rows.count()
    assert lines.filter("reason is null and date_text is not null").count() == 0
