"""Loading the retail tables from a data folder holding one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``.

    Known tables are read with their declared schema, so downstream code never depends on
    the physical column order or on types inferred from a file.
    """
    schema = schemas.BY_TABLE.get(name)
    if schema is None:
        return spark.read.parquet(table_path(data_dir, name))
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def client_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "client_orders")


def stock_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_orders")


def client_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "client_registry")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiles")


def matrix_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_left")


def matrix_right(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_right")
