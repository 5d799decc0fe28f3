"""Intermediate tables in the shared folder, so that lost executors cost no upstream work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from etalage.session import new_output_path


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write df to a new folder of its own and return the table read back from it."""
    spark = df.sparkSession
    path = new_output_path(spark, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
