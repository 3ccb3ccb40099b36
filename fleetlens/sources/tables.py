"""Reading the fleet tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named table, e.g. ``read_table(spark, "/data/fleet", "fleet_records")``.

    Parquet keeps column pruning and predicate pushdown in the scan.
    """
    return spark.read.parquet(table_path(data_dir, name))
