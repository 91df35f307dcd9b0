"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames. Work on whole texts runs in Arrow
batches inside tasks; counting, joining and grouping across documents is left
to Spark. Column names are arguments where an operator is of general use, and
columns an operator does not need are ignored.
"""

from seriescast.functions.shipping import ship_by_value

ship_by_value(__name__)
