"""Writers. Every write goes to a fresh folder, so inputs are never overwritten
and a retried task or job never sees half of an earlier attempt."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from etalage.session import new_output_path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def persist_table(spark: SparkSession, df: DataFrame, job: str, name: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Write df as a new Parquet table for this run and return it read back.

    Reading the written table cuts the lineage, so later steps start from
    stored files rather than recomputing the plan.
    """
    path = f"{new_output_path(spark, job)}/{name}"
    write_parquet(df, path, partition_by)
    back = spark.read.parquet(path)
    return back.select(*df.columns)


def persist_tables(spark: SparkSession, job: str, tables: dict[str, DataFrame],
                   partition_by: dict[str, Sequence[str]] | None = None) -> dict[str, str]:
    """Write several tables under one run folder; returns their paths."""
    root = new_output_path(spark, job)
    paths = {}
    for name, df in tables.items():
        paths[name] = write_parquet(df, f"{root}/{name}", (partition_by or {}).get(name, ()))
    return paths
