"""Arrow batches small enough for long texts."""

from pyspark.sql import SparkSession


def bound_batches(spark: SparkSession) -> None:
    """Let Python workers take at most 500 rows at a time, so that memory does not follow the texts' length."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
