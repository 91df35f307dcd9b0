"""Intermediate tables in the folder that driver and executors share."""

from pyspark.sql import DataFrame

from seriescast.sources.tables import work_dir, write_and_read_back


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that a lost executor costs no earlier step."""
    return write_and_read_back(df, work_dir(df.sparkSession, name))
