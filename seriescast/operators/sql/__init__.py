"""Expected-result SQL (DuckDB dialect) stating what the relational queries return.

Each ``<name>.sql`` file computes the query of the same name over the raw
tables, registered as views under their table names. It is an independent
statement of the query's meaning, used by the tests to check the Spark
operators.

A file may start with ``-- needs: a, b``: the named files are placed before
it as common table expressions (recursively, each once). ``{{name}}`` inside a
file is replaced by the body of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent

# Queries with an expected-result statement (the other .sql files are shared parts).
QUERIES = (
    "raw_table_profile",
    "raw_quote_preview",
    "parse_quote_dates",
    "parse_quote_prices",
    "symbol_normalization",
    "quarantine_bad_quotes",
    "validate_batches",
    "quote_duplicates",
    "quote_missing_values",
    "quote_audit_report",
    "ingest_quotes",
    "quote_arrival_summary",
    "late_quotes_report",
    "correction_changes",
    "upsert_clean_series",
    "index_series",
    "clean_series_roundtrip",
    "yearly_row_counts",
    "feed_coverage",
    "series_calendar_gaps",
    "ohlc_consistency_check",
    "change_pct_check",
    "cross_source_price_spread",
    "preview_series",
    "rolling_volatility",
    "holdout_size",
    "split_tail",
    "holdout_with_context",
    "minmax_stats",
    "minmax_stats_train_only",
    "scale_prices",
    "unscale_prices",
    "sliding_windows",
    "sample_counts",
    "validation_split",
    "prepare_samples",
    "holdout_summary",
    "price_history_table",
    "fit_linear_one_lag",
    "predict_next",
    "last_value_baseline",
    "scored_forecasts",
    "forecast_error_by_month",
    "forecast_metrics",
    "metrics_by_symbol",
    "best_model_per_series",
    "forecast_reissue_report",
    "training_history",
    "best_epoch_per_run",
    "replay_lr_schedule",
    "early_stop_replay",
    "training_runs_summary",
    "price_versions",
    "forecast_inputs_as_known",
    "usd_price_series",
    "trade_on_forecasts",
)

_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
_WITH = re.compile(r"^\s*WITH(\s+RECURSIVE)?\s", re.IGNORECASE)


def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    found = _NEEDS.search(text)
    return [n.strip() for n in found.group(1).split(",")] if found else []


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    return _INCLUDE.sub(lambda m: _body(m.group(1)), body)


def _ordered_needs(name: str, seen: list[str]) -> list[str]:
    for dep in _needs(_text(name)):
        if dep not in seen:
            _ordered_needs(dep, seen)
            seen.append(dep)
    return seen


def load(name: str) -> str:
    """The complete SQL of ``name`` with its shared parts as CTEs."""
    deps = _ordered_needs(name, [])
    body = _body(name)
    if not deps:
        return body
    recursive = False
    match = _WITH.match(body)
    if match:
        recursive = bool(match.group(1))
        rest = body[match.end():]
        ctes = [f"{d} AS (\n{_body(d)}\n)" for d in deps]
        head = "WITH RECURSIVE " if recursive else "WITH "
        return head + ",\n".join(ctes) + ",\n" + rest
    ctes = [f"{d} AS (\n{_body(d)}\n)" for d in deps]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Expected-result SQL of every query that has one."""
    return {name: load(name) for name in QUERIES}
