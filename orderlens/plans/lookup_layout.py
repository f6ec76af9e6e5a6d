"""A file layout in which rows are found quickly by either of two keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _range_number(key: Column, bounds: Column) -> Column:
    """In which of the ranges between the sorted ``bounds`` a key lies, from 0 on."""
    return F.size(F.filter(bounds, lambda bound: bound < key))


def write_two_key_layout(df: DataFrame, first: str, second: str, path: str, side: int = 8) -> None:
    """Write rows as Parquet such that few files can hold any one value of either integer column.

    The rows are cut into ``side`` ranges of ``first`` with equally many rows each, and every one of these into
    ``side`` ranges of ``second``. That makes up to ``side * side`` files of nearly equal size, and a value of
    either column usually lies in the range of ``side`` of them. Choose ``side`` by the size that files should have.

    A value that fills more than a range is spread over several: each row's keys are moved by a random part of 1,
    so equal keys have an order too. Rows with a null key are spread likewise.
    """
    cuts = [k / side for k in range(1, side)]
    spread = lambda name, seed: F.coalesce(F.col(name).cast("double"), F.lit(-(2.0**40))) + F.rand(seed)
    keyed = df.withColumns({"_first": spread(first, 1), "_second": spread(second, 2)})
    quantiles = lambda key: F.percentile_approx(key, cuts, 10_000)
    bounds = keyed.agg(quantiles("_first")).first()[0] or []
    keyed = keyed.withColumn("_range", _range_number(F.col("_first"), F.array(*map(F.lit, bounds))))
    inner = dict(keyed.groupBy("_range").agg(quantiles("_second")).collect())  # a row for each range
    of_range = F.array(*[F.array(*map(F.lit, inner.get(k, [0.0]))) for k in range(side)])
    cell = F.col("_range") * side + _range_number(F.col("_second"), F.get(of_range, F.col("_range")))
    placed = keyed.withColumn("_cell", cell.cast("int")).repartitionById(side * side, F.col("_cell"))
    placed.sortWithinPartitions(first, second).select(*df.columns).write.parquet(path)


def files_per_value(written: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many files a look-up of one value must open, for each of the ``keys`` of a table of files.

    Returns ``key_column``, ``files`` (with rows), ``rows``, ``key_values`` (distinct, without null) and
    ``files_per_value``: the mean number of files between whose smallest and largest value a value lies.
    """
    ranges = [F.struct(F.min(k).alias("low"), F.max(k).alias("high")).alias(k) for k in keys]
    files_found = written.groupBy("_metadata.file_path").agg(F.count("*").alias("rows"), *ranges).collect()  # a row for each file

    def measured(key: str) -> DataFrame:
        spans = [F.struct(F.lit(f[key].low).alias("low"), F.lit(f[key].high).alias("high")) for f in files_found if f[key].low is not None]
        value = F.col("value")
        holding = F.size(F.filter(F.array(*spans), lambda s: value.between(s["low"], s["high"]))) if spans else F.lit(0)
        return (
            written.select(F.col(key).alias("value"))
            .dropna()
            .distinct()
            .agg(F.count("*").alias("key_values"), F.avg(holding).alias("files_per_value"))
            .select(
                F.lit(key).alias("key_column"),
                F.lit(len(files_found)).cast("bigint").alias("files"),
                F.lit(sum(f.rows for f in files_found)).cast("bigint").alias("rows"),
                "key_values",
                "files_per_value",
            )
        )

    return reduce(DataFrame.unionByName, map(measured, keys))


def orders_two_key_layout(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """Store orders so that one client or one product is found in few files, and measure the files written."""
    write_two_key_layout(orders, "client_id", "product_id", path)
    return files_per_value(spark.read.schema(orders.schema).parquet(path), ["client_id", "product_id"])
