"""Least squares over groups of any size through mergeable triangular factors.

The samples ``[1, x, y]`` of a group are reduced to the triangular factor of
their QR decomposition, a fixed-size matrix with the same least-squares
solution. Factors stacked on each other reduce again, so they add up like sums:
over tasks, over years, over series. Unlike the sums of products (XᵀX, Xᵀy), they
keep the full precision of the samples, which matters for prices in the
millions that hardly change from day to day.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriescast.functions.metrics import metric_partials, metric_struct
from seriescast.functions.shipping import ship_by_value
from seriescast.operators.common import SERIES_KEYS
from seriescast.operators.linear import linear_prediction
from seriescast.sources.tables import write_and_read_back

ship_by_value(__name__)

# Factors merged by one task.
FAN_IN = 64


def reduce_rows(rows: np.ndarray) -> np.ndarray:
    """Square triangular factor of ``rows``."""
    width = rows.shape[1]
    factor = np.linalg.qr(rows, mode="r")
    return np.vstack([factor, np.zeros((width - len(factor), width))])


def sample_rows(x: pd.Series, y: pd.Series) -> np.ndarray:
    """The rows ``[1, x, y]`` of some samples."""
    inputs = np.vstack(x.to_numpy()).astype(np.float64)
    return np.column_stack([np.ones(len(inputs)), inputs, y.to_numpy(dtype=np.float64)])


def merge_factors(factors: Sequence[np.ndarray]) -> np.ndarray:
    """Factor of all samples behind ``factors``, each given flat or square."""
    width = int(np.sqrt(np.size(factors[0])))
    return reduce_rows(np.vstack([np.reshape(f, (width, width)) for f in factors]))


def solve_factor(factor: np.ndarray, n: int) -> np.ndarray:
    """Intercept and coefficients with the least squared error over the ``n`` samples of a factor.

    Of several solutions, the one with the least squared norm of the
    coefficients; the intercept is free. The first row of the factor holds the
    means, the others belong to the centred samples.
    """
    means = factor[0] / factor[0, 0]
    u, s, vt = np.linalg.svd(factor[1:, 1:-1], full_matrices=False)
    # What is left of constant inputs after centring is rounding error of their level.
    kept = s > np.finfo(np.float64).eps * max(n, len(factor)) * np.linalg.norm(factor[:, 1:-1])
    beta = vt[kept].T @ ((u.T @ factor[1:, -1])[kept] / s[kept])
    return np.concatenate([[means[-1] - means[1:-1] @ beta], beta])


def fit_pooled(samples: DataFrame, out: str) -> tuple[int, list[float]] | None:
    """One regression over all ``samples`` (``x``, ``y``): their number and ``[b0, b1..bw]``.

    Every task reduces its samples to one factor; factors are merged in a tree,
    ``FAN_IN`` at a time, whose levels are written under ``out``. The last few
    fixed-size factors are solved on the driver. Returns None without samples.
    """

    def reduce_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        n, factor = 0, None
        for pdf in batches:
            if len(pdf):
                rows = sample_rows(pdf["x"], pdf["y"])
                factor = reduce_rows(rows if factor is None else np.vstack([factor, rows]))
                n += len(pdf)
        if n:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "n": [n], "factor": [factor.ravel().tolist()]})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = merge_factors(pdf.sort_values("part")["factor"].tolist())
        return pd.DataFrame({"part": [pdf["part"].min() // FAN_IN], "n": [pdf["n"].sum()], "factor": [merged.ravel().tolist()]})

    schema = "part long, n long, factor array<double>"
    level = 0
    factors = write_and_read_back(samples.select("x", "y").mapInPandas(reduce_task, schema), f"{out}/factors-{level}")
    while factors.count() > FAN_IN:
        level += 1
        merged = factors.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(merge, schema)
        factors = write_and_read_back(merged, f"{out}/factors-{level}")
    last = factors.orderBy("part").collect()
    if not last:
        return None
    n = sum(r["n"] for r in last)
    return n, solve_factor(merge_factors([r["factor"] for r in last]), n).tolist()


def sample_factors(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Factors of the samples (``x``, ``y``) of each group ``by`` and their number ``n``; a group may have several.

    Tasks reduce the samples as they come, in whatever order. So only factors are
    sorted and shuffled, never the samples, which are as wide as their window.
    """
    fields = [T.StructField("n", T.LongType()), T.StructField("width", T.LongType()), T.StructField("factor", T.ArrayType(T.DoubleType()))]
    schema = T.StructType([*[samples.schema[c] for c in by], *fields])

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.select(list(by))
            inputs = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            rows = np.column_stack([np.ones(len(inputs)), inputs, batch.column("y").to_numpy(zero_copy_only=False)])
            group = keys.to_pandas().groupby(list(by), sort=False, dropna=False).ngroup().to_numpy()
            order = np.argsort(group, kind="stable")
            first = np.flatnonzero(np.diff(group[order], prepend=-1))
            parts = np.split(rows[order], first[1:])
            factors = [np.linalg.qr(part, mode="r").ravel() if len(part) > part.shape[1] else part.ravel() for part in parts]
            columns = [pa.array([len(part) for part in parts], pa.int64()), pa.array([rows.shape[1]] * len(parts), pa.int64()), pa.array(factors, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*keys.take(pa.array(order[first])).columns, *columns], schema.names)

    return samples.select(*by, "x", "y").mapInArrow(reduce_batches, schema)


def group_factor(parts: pd.DataFrame) -> tuple[int, np.ndarray]:
    """Number of samples and square factor of a group from its rows of :func:`sample_factors`."""
    rows = [np.reshape(factor, (-1, width)) for width, factor in zip(parts["width"], parts["factor"])]
    return int(parts["n"].sum()), reduce_rows(np.vstack(rows))


def price_samples(windowed: DataFrame) -> DataFrame:
    """Samples in price units with their year; ``windowed`` rows carry ``x`` and ``keep`` over prices."""
    return windowed.filter("keep").select(*SERIES_KEYS, F.year("time").alias("year"), "x", F.col("price").alias("y"))


def walk_forward_models(samples: DataFrame, min_train: int = 250) -> DataFrame:
    """For each series and year with samples, the regression over all its earlier years.

    Samples are reduced once, to factors per series and year; a year's model
    comes from the factors of the years before it. Years with fewer than
    ``min_train`` earlier samples have none. Columns: the series, ``year``,
    ``n_train`` and ``coefficients``.
    """

    def fit_years(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        rows, n, before = [], 0, None
        for year, parts in pdf.groupby("year"):
            count, factor = group_factor(parts)
            if n >= max(min_train, 1):
                rows.append((*key, year, n, solve_factor(before, n).tolist()))
            before = merge_factors([factor] if before is None else [before, factor])
            n += count
        return pd.DataFrame(rows, columns=["source_id", "symbol", "year", "n_train", "coefficients"])

    yearly = sample_factors(samples, (*SERIES_KEYS, "year"))
    schema = "source_id long, symbol string, year int, n_train long, coefficients array<double>"
    return yearly.groupBy(*SERIES_KEYS).applyInPandas(fit_years, schema)


def walk_forward_scores(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Errors of each year's model on the samples of that year, beside those of repeating the last price."""
    scored = samples.join(models, [*SERIES_KEYS, "year"]).withColumn("prediction", linear_prediction())
    naive = F.col("y") - F.element_at("x", -1)
    errors = scored.groupBy(*SERIES_KEYS, "year").agg(
        F.max("n_train").alias("n_train"), *metric_partials("y", "prediction"), F.avg(naive * naive).alias("naive_mse")
    )
    metrics = errors.select(*SERIES_KEYS, "year", "n_train", metric_struct().alias("_m"), "naive_mse")
    return metrics.select(*SERIES_KEYS, "year", "n_train", F.col("_m.n").alias("n_test"), "_m.mse", "_m.mape", "naive_mse")


def squared_error(factor: np.ndarray, coefficients: np.ndarray) -> float:
    """Sum of squared errors of a model over all samples behind a factor."""
    return float(np.sum((factor @ np.concatenate([-coefficients, [1.0]])) ** 2))


def window_errors(samples: DataFrame, windows: Sequence[int], min_fit: int = 250) -> DataFrame:
    """Validation and test errors of the regression on the latest prices, for each length in ``windows``.

    ``samples`` hold a ``role`` and as many inputs ``x`` as the longest window.
    They are reduced once, to factors per series and role. A shorter window uses
    some of the columns of the same factor, and errors follow from it as well.
    ``chosen`` marks the window with the least validation error (ties: the
    shorter). Series with fewer than ``min_fit`` fit samples or without
    validation or test samples are left out.
    """
    columns = ["source_id", "symbol", "window", "n_fit", "val_mse", "test_mse", "chosen"]

    def compare(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        n = pdf.groupby("role")["n"].sum().to_dict()
        if n.get("fit", 0) < min_fit or "validation" not in n or "test" not in n:
            return pd.DataFrame(columns=columns)
        width = int(pdf["width"].iloc[0])
        factors = {role: group_factor(parts)[1] for role, parts in pdf.groupby("role")}
        rows = []
        for window in sorted(windows):
            used = [0, *range(width - 1 - window, width)]
            b = solve_factor(factors["fit"][:, used], n["fit"])
            val, test = (squared_error(factors[role][:, used], b) / n[role] for role in ("validation", "test"))
            rows.append([*key, window, n["fit"], val, test, False])
        min(rows, key=lambda row: row[4])[-1] = True
        return pd.DataFrame(rows, columns=columns)

    by_role = sample_factors(samples, (*SERIES_KEYS, "role"))
    schema = "source_id long, symbol string, window int, n_fit long, val_mse double, test_mse double, chosen boolean"
    return by_role.groupBy(*SERIES_KEYS).applyInPandas(compare, schema)
