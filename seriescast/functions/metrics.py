"""Forecast error metrics as one partial + final hash aggregate.

For actual ``y`` and prediction ``p`` over a group:

- ``mse``: mean of ``(y - p)^2``
- ``mape``: mean of ``|y - p| / max(|y|, eps)``, a fraction, ``eps`` the float64
  machine epsilon
- ``accuracy``: ``1 - mape``, not clamped
- ``r2``: ``1 - mse / var_pop(y)``; when ``var_pop(y) = 0`` it is 1 for a perfect
  fit and 0 otherwise; null below two rows. This is not the squared correlation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Float64 machine epsilon: the floor of |y| in the MAPE denominator.
MAPE_EPSILON = 2.220446049250313e-16

METRIC_COLUMNS = ("n", "mse", "mape", "accuracy", "r2")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def metric_partials(y, p, prefix: str = "") -> list[Column]:
    """Aggregate expressions whose results :func:`finish_metrics` turns into metrics."""
    y, p = _col(y), _col(p)
    err = y - p
    return [
        F.count(F.lit(1)).alias(f"{prefix}n"),
        F.avg(err * err).alias(f"{prefix}mse"),
        F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(MAPE_EPSILON))).alias(f"{prefix}mape"),
        F.var_pop(y).alias(f"{prefix}var_y"),
    ]


def metric_struct(prefix: str = "", unit: str | None = None) -> Column:
    """Finished metrics of :func:`metric_partials` columns, as one struct."""
    n, mse = F.col(f"{prefix}n"), F.col(f"{prefix}mse")
    mape, var_y = F.col(f"{prefix}mape"), F.col(f"{prefix}var_y")
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(var_y == 0, F.when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - mse / var_y)
    )
    fields = [] if unit is None else [F.lit(unit).alias("unit")]
    fields += [
        n.cast("long").alias("n"),
        mse.alias("mse"),
        mape.alias("mape"),
        (F.lit(1.0) - mape).alias("accuracy"),
        r2.alias("r2"),
    ]
    return F.struct(*fields)


def forecast_metrics(df: DataFrame, keys: Sequence[str], y="y", p="prediction") -> DataFrame:
    """Metrics of ``p`` against ``y`` per group of ``keys``."""
    agg = df.groupBy(*keys).agg(*metric_partials(y, p))
    return agg.select(*keys, metric_struct().alias("m")).select(*keys, "m.*")


def metrics_in_both_units(
    df: DataFrame, keys: Sequence[str], y="y", p="prediction", lo="lo", hi="hi"
) -> DataFrame:
    """Metrics in scaled units and in price units (``v * (hi - lo) + lo``), one row per unit.

    Both units come out of a single aggregation pass; the two rows per group
    are generated after the shuffle.
    """
    lo_c, hi_c = _col(lo), _col(hi)
    y_price = _col(y) * (hi_c - lo_c) + lo_c
    p_price = _col(p) * (hi_c - lo_c) + lo_c
    agg = df.groupBy(*keys).agg(
        *metric_partials(y, p, "s_"), *metric_partials(y_price, p_price, "p_")
    )
    both = F.array(metric_struct("s_", "scaled"), metric_struct("p_", "price"))
    return agg.select(*keys, F.inline(both))
