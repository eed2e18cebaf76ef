"""Sizes of the batches in which Spark hands texts to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark's usual batch of 10,000 rows takes gigabytes when the rows are long documents.
BATCH_BYTES = 8 << 20
BATCH_ROWS = 1000


def in_small_batches(df: DataFrame) -> DataFrame:
    """`df` as it is, in a session that bounds its batches for Python by bytes and rows.
    Spark reads these settings when a plan runs, so they stay set for the session."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df
