"""Price versions and what forecasts could have known."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from seriescast.operators import cleaning, versions
from seriescast.plans import jobs


def test_last_versions_are_the_daily_series(spark):
    root = data_dir("sf0.001")
    columns = ["source_id", "symbol", "time", "price", "open", "high", "low"]
    last = jobs.price_versions(spark, root).filter("valid_to is null").select(*columns)
    daily = jobs.upsert_clean_series(spark, root).select(*columns)
    assert last.exceptAll(daily).count() == 0 and daily.exceptAll(last).count() == 0


def test_windows_between_steps_hold_only_what_is_returned(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "work_dir", lambda _, name: f"{tmp_path}/{name}")
    found = jobs.forecast_inputs_as_known(spark, data_dir("sf0.001"))
    assert found.count() == jobs.Tables(spark, data_dir("sf0.001")).forecasts.count()
    near = spark.read.parquet(f"{tmp_path}/known-inputs/near_windows")
    assert near.schema["seen"].dataType.elementType.fieldNames() == ["time", "price", "revised"]


def test_forecasts_of_unknown_series_have_empty_windows(spark, tmp_path):
    t = jobs.Tables(spark, data_dir("sf0.001"))
    unknown = t.forecasts.limit(3).withColumn("symbol", F.lit("none"))
    history = versions.price_versions(cleaning.clean_lines(*t.quotes()), values=("price",))
    found = versions.forecast_inputs_as_known(unknown, history, str(tmp_path)).collect()
    assert [(r.n_known, r.last_time, r.x, r.n_revised) for r in found] == [(0, None, [], 0)] * 3
