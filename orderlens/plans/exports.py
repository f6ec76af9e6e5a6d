"""Exports of many small CSV files, merged into few large ones while they stay readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources import files, schemas, storage
from orderlens.sources.versions import current_version, new_version, publish_version

#: Size of a merged file.
FILE_BYTES = 128 * 2**20


class MergeError(RuntimeError):
    """Raised when merged files don't hold what the old ones do. The old ones stay in use."""


def _rows_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """All rows with every value as text, so that merging can't alter one.

    A null value that no text equals keeps quoted empty texts apart from nulls.
    """
    return spark.read.options(header="true", multiLine="true", nullValue="\0").csv(folder)


def _content(rows: DataFrame) -> tuple:
    """Number of rows and a sum over them that any changed value would change, whatever their order."""
    digest = F.xxhash64(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).cast("decimal(38,0)")
    return tuple(rows.agg(F.count("*"), F.sum(digest)).first())


def merge_export(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> str:
    """Merge the header CSV files of the dataset at ``root`` into files of about ``file_bytes``.

    The merged files are written apart, read back and compared with the old ones. Only then do they replace them,
    at once. If anything fails before, readers keep the old files. Returns the folder that is now in use.
    """
    old = current_version(spark, root)
    rows = _rows_as_text(spark, old)
    new = new_version(spark, root)
    files.write_csv(rows.coalesce(max(1, -(-storage.total_bytes(spark, old) // file_bytes))), new)
    before, after = _content(rows), _content(_rows_as_text(spark, new))
    if before != after:
        raise MergeError(f"{new} holds {after[0]} rows, but {old} holds {before[0]}, or their values differ")
    publish_version(spark, new)
    return new


def export_state(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Files with rows, rows, distinct ids and units of the stock export at ``root``, read from its files."""
    rows = files.read_csv(spark, current_version(spark, root), schema=schemas.STOCK_ORDERS, header=True)
    return rows.agg(
        F.lit(state).alias("state"),
        F.count_distinct("_metadata.file_path").alias("files"),
        F.count("*").alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum("quantity").alias("units"),
    )


def export_compaction(spark: SparkSession, stock: DataFrame, root: str, most_files: int = 800) -> DataFrame:
    """Export ``stock`` to up to ``most_files`` CSV files, merge them, and describe both states."""
    small = new_version(spark, root)
    files.write_csv(stock, small, partitions=most_files)
    publish_version(spark, small)
    before = files.checkpointed(export_state(spark, root, "before"))
    merge_export(spark, root)
    return before.unionByName(files.checkpointed(export_state(spark, root, "after")))
