"""seriescast: preparing, auditing and forecasting daily price series on Spark.

Every operator takes and returns DataFrames and stays distributed. The
package is organised as:

- ``sources``: reading the raw tables with declared schemas, writing and
  re-reading result tables.
- ``functions``: column expressions (text parsing, calendars, metrics).
- ``operators``: the DataFrame operators (cleaning, daily series, splits,
  scaling, windowed samples, linear models, forecast scoring, training-log
  analysis, quality reports).
- ``models``: the recurrent forecaster trained inside Spark tasks.
- ``plans``: whole jobs composed from the operators.
- ``streaming``: Structured Streaming ingestion and scoring.
"""

__all__ = ["sources", "functions", "operators", "models", "plans", "streaming"]
