"""Linear next-value forecasters per series, and the naive last-value baseline.

The one-lag line is closed form: population covariance over variance, one
hash aggregate per series. The 30-lag regression solves a least-squares
problem per series with NumPy inside ``applyInPandas``; a series' training
samples are bounded by its calendar length, so each group fits in a task.
Predictions stay in Spark: ``x`` times the coefficient array is a
higher-order expression, not a Python UDF.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriescast.functions.metrics import metric_partials, metrics_in_both_units
from seriescast.functions.parsing import is_usable
from seriescast.operators.common import SERIES_KEYS
from seriescast.functions.shipping import ship_by_value
from seriescast.operators.samples import unscale_value

ship_by_value(__name__)

TRAIN_ROLES = ("fit", "validation")

# Train samples below which a backtest doesn't trust the all-lags regression.
MIN_TRAIN = 250


def train_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("role").isin(*TRAIN_ROLES))


def test_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("role") == "test")


def fit_linear_one_lag(samples: DataFrame) -> DataFrame:
    """Per series least-squares line of the next scaled price on the previous one."""
    u, y = F.element_at("x", -1), F.col("y")
    agg = train_samples(samples).groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(u, y).alias("_cov"),
        F.var_pop(u).alias("_var"),
        F.avg(u).alias("_mu"),
        F.avg(y).alias("_my"),
    )
    ok = (F.col("n") >= 2) & (F.col("_var") != 0)
    slope = F.when(ok, F.col("_cov") / F.col("_var"))
    return agg.select(
        *SERIES_KEYS,
        "n",
        slope.alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mu")).alias("intercept"),
    )


def predict_next(samples: DataFrame, model: DataFrame) -> DataFrame:
    """One-step-ahead predictions of the one-lag line on every test window.

    Inputs are the observed window values; predictions are never fed back.
    """
    test = test_samples(samples)
    fitted = model.filter(F.col("slope").isNotNull()).select(*SERIES_KEYS, "slope", "intercept")
    pred = F.col("intercept") + F.col("slope") * F.element_at("x", -1)
    out = test.join(fitted, list(SERIES_KEYS)).withColumn("prediction", pred)
    return out.select(
        *SERIES_KEYS,
        "idx",
        "time",
        "y",
        "prediction",
        unscale_value("y", "lo", "hi").alias("y_price"),
        unscale_value("prediction", "lo", "hi").alias("prediction_price"),
    )


def _least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and coefficients minimising squared error; among minimisers, the one
    with the least squared norm of the coefficients (the intercept is free).

    Centering separates the intercept, and ``lstsq`` returns the minimum-norm
    solution of the centred problem.
    """
    mx, my = x.mean(axis=0), y.mean()
    beta = np.linalg.lstsq(x - mx, y - my, rcond=None)[0]
    return np.concatenate([[my - mx @ beta], beta])


COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    ]
)


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    x = np.vstack(pdf["x"].to_numpy()).astype(np.float64)
    y = pdf["y"].to_numpy(dtype=np.float64)
    coef = _least_squares(x, y)
    return pd.DataFrame(
        {
            "source_id": [pdf["source_id"].iloc[0]],
            "symbol": [pdf["symbol"].iloc[0]],
            "coefficients": [coef.tolist()],
        }
    )


def fit_linear_lags(samples: DataFrame) -> DataFrame:
    """Per series coefficient array ``[b0, b1..bw]`` of the all-lags regression."""
    train = train_samples(samples).select(*SERIES_KEYS, "x", "y")
    return train.groupBy(*SERIES_KEYS).applyInPandas(_fit_group, COEFFICIENT_SCHEMA)


def fit_linear_30_lag(samples: DataFrame) -> DataFrame:
    """One row per series and term: term 0 the intercept, term k multiplying ``x[k]``."""
    coefs = fit_linear_lags(samples)
    return coefs.select(*SERIES_KEYS, F.posexplode("coefficients").alias("term", "coefficient"))


def linear_prediction(coefficients="coefficients", x="x"):
    """``b0 + sum_k b_k * x_k`` as a higher-order expression."""
    return _predict(F.col(x), F.col(coefficients))


def _predict(x: Column, b: Column | None = None) -> Column:
    b = F.col("coefficients") if b is None else b
    terms = F.zip_with(F.slice(b, 2, 1 << 20), x, lambda c, v: c * v)
    return F.element_at(b, 1) + F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)


def holdout_linear_forecast(samples: DataFrame) -> DataFrame:
    """Holdout metrics per series and unit of the all-lags linear forecaster."""
    coefs = fit_linear_lags(samples)
    scored = test_samples(samples).join(coefs, list(SERIES_KEYS))
    scored = scored.withColumn("prediction", linear_prediction())
    return metrics_in_both_units(scored, SERIES_KEYS)


def with_future(frame: DataFrame, steps: int = 10) -> DataFrame:
    """Test samples of ``frame`` with ``future``: the scaled prices of the target row and those after it."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("time")
    ahead = F.array(*[F.lead("scaled", h).over(w) for h in range(steps)])
    return frame.withColumn("future", ahead).filter(F.col("role") == "test").select(*SERIES_KEYS, "idx", "x", "future", "lo", "hi")


def horizon_errors(test: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Errors in price units of forecasting several rows ahead, per series and number of rows.

    Each prediction becomes the latest input of the next one, so no price from
    the target row on is ever used. ``test`` comes from :func:`with_future`.
    ``naive_mse`` is the error of repeating the last known price.
    """
    # F.aggregate carries the window along and appends each prediction to it.
    n = F.size("x")
    fed = F.aggregate("future", F.col("x"), lambda seen, _: F.concat(seen, F.array(_predict(F.slice(seen, -n, n)))))
    predicted = test.join(coefficients, list(SERIES_KEYS)).withColumn("_fed", fed)
    pairs = F.arrays_zip(F.slice("_fed", n + 1, F.size("future")).alias("p"), F.col("future").alias("y"))
    rows = predicted.select(*SERIES_KEYS, "lo", "hi", F.element_at("x", -1).alias("last"), F.posexplode(pairs).alias("_h", "_pair"))
    scored = rows.filter(is_usable(F.col("_pair.y"))).select(
        *SERIES_KEYS,
        (F.col("_h") + 1).alias("horizon"),
        *[(v * (F.col("hi") - F.col("lo")) + F.col("lo")).alias(name) for name, v in (("y", F.col("_pair.y")), ("p", F.col("_pair.p")), ("last", F.col("last")))],
    )
    naive = F.col("y") - F.col("last")
    errors = scored.groupBy(*SERIES_KEYS, "horizon").agg(*metric_partials("y", "p"), F.avg(naive * naive).alias("naive_mse"))
    return errors.select(*SERIES_KEYS, "horizon", F.col("n").cast("long").alias("n"), "mse", "mape", "naive_mse")


TERM_SCHEMA = "term int, coefficient double"


def score_with_terms(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Holdout metrics per series and unit of one linear model for all series.

    ``model`` has one row per term (0 the intercept, k multiplying ``x[k]``), as
    saved. An empty model predicts nothing and gives no rows.
    """
    terms = [row["coefficient"] for row in model.orderBy("term").collect()]
    test = test_samples(samples).filter(F.lit(bool(terms)))
    coefficients = F.array(*[F.lit(c) for c in terms or [0.0]])
    scored = test.withColumn("coefficients", coefficients).withColumn("prediction", linear_prediction())
    return metrics_in_both_units(scored, SERIES_KEYS)


def last_value_baseline(samples: DataFrame) -> DataFrame:
    """Holdout metrics of repeating the last observed value, per series and unit."""
    scored = test_samples(samples).withColumn("prediction", F.element_at("x", -1))
    return metrics_in_both_units(scored, SERIES_KEYS)
