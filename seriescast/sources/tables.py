"""Reading the raw tables with declared schemas, and writing result tables.

Schemas are declared, never inferred: a scan of a 100 TB landing zone must
not start with an inference pass, and a vendor changing a column type should
fail loudly instead of silently changing results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTE_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("open_text", T.StringType()),
        T.StructField("high_text", T.StringType()),
        T.StructField("low_text", T.StringType()),
        T.StructField("volume_text", T.StringType()),
        T.StructField("change_text", T.StringType()),
    ]
)

QUOTE_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_lines", T.IntegerType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("price_decimals", T.IntegerType()),
    ]
)

FORECASTS = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("model", T.StringType()),
        T.StructField("predicted", T.DoubleType()),
        T.StructField("issued_at", T.TimestampType()),
    ]
)

FIT_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("window_size", T.IntegerType()),
        T.StructField("holdout_year", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("max_epochs", T.IntegerType()),
        T.StructField("random_state", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

FIT_TRACES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "quote_rows": QUOTE_ROWS,
    "quote_batches": QUOTE_BATCHES,
    "instruments": INSTRUMENTS,
    "forecasts": FORECASTS,
    "fit_runs": FIT_RUNS,
    "fit_traces": FIT_TRACES,
}

# Column names of a vendor quote CSV file, in file order, and the raw
# quote-line columns they land in.
VENDOR_CSV_COLUMNS = (
    ("Date", "date_text"),
    ("Price", "price_text"),
    ("Open", "open_text"),
    ("High", "high_text"),
    ("Low", "low_text"),
    ("Vol.", "volume_text"),
    ("Change %", "change_text"),
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_quote_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan vendor quote CSV files (with header) as text columns named like quote lines.

    Every column is read as a string under a declared schema; parsing is the
    job of :mod:`seriescast.functions.parsing`, so malformed text never fails
    the scan.
    """
    schema = T.StructType([T.StructField(src, T.StringType()) for src, _ in VENDOR_CSV_COLUMNS])
    df = spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
    return df.select(*[df[f"`{src}`"].alias(dst) for src, dst in VENDOR_CSV_COLUMNS])


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write Parquet, replacing whatever the target held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` replacing ``path`` and return a scan of what was written.

    Reading back cuts the lineage: later actions start from the stored table
    rather than recomputing the plan.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The folder for this library's tables under the session's checkpoint directory.

    The checkpoint directory (``spark.checkpoint.dir`` or the one set with
    ``setCheckpointDir``) is the shared folder a cluster names for such data;
    it is an error to have neither.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir or call setCheckpointDir"
        )
    return f"{base.rstrip('/')}/seriescast"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables in the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
