"""Physical data layout: repartitioning, per-partition sizes and range-layout checks."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that :func:`in_pieces` gives to a task.
TASK_ROWS = 500_000


def layout(
    df: DataFrame, n: int | None = None, range_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Lay ``df`` out in ``n`` partitions.

    ``range_by`` gives key ranges (rows with equal keys share a partition; nulls sort first);
    without it rows are spread round-robin. With neither, the scan's own partitions are kept.
    With ``range_by`` and no ``n``, the count is left to the engine.
    """
    if range_by:
        return df.repartitionByRange(n, *range_by) if n else df.repartitionByRange(*range_by)
    if n:
        return df.repartition(n)
    return df


def in_pieces(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Lay ``df`` out by ``keys``, such that a task gets about ``TASK_ROWS`` of its ``rows`` rows.

    For steps that sort or group rows in memory: a task then needs no more of it when the table grows.
    """
    return df.repartition(rows // TASK_ROWS + 1, *keys)


def rows_per_partition(df: DataFrame, n: int | None = None) -> DataFrame:
    """``(partition_index, partition_size)`` for every partition of ``df``, empty ones included.

    When the layout's partition count ``n`` is fixed (an explicit repartition), counting stays
    in the JVM: rows are grouped by ``spark_partition_id()`` with partial aggregation, and one
    zero row per index ``0 .. n-1`` is added so empty partitions appear too.

    Otherwise (a scan, or a count chosen by the engine) each task counts its own rows in
    Python and emits one row. Only a constant column crosses, as Arrow batches, and empty
    partitions report 0. The counting function is defined here, so it travels to the
    executors by value and needs no installed package there.
    """
    if n is not None:
        counted = df.groupBy(F.spark_partition_id().alias("partition_index")).agg(
            F.count(F.lit(1)).alias("partition_size")
        )
        zeros = df.sparkSession.range(n).select(
            F.col("id").cast("int").alias("partition_index"), F.lit(0).cast("bigint").alias("partition_size")
        )
        return counted.unionByName(zeros).groupBy("partition_index").agg(
            F.sum("partition_size").alias("partition_size")
        )

    def count_rows(batches):
        rows = 0
        for batch in batches:
            rows += batch.num_rows
        pid = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict(
            {"partition_index": [pid], "partition_size": [rows]},
            schema=pa.schema([("partition_index", pa.int32()), ("partition_size", pa.int64())]),
        )

    return df.select(F.lit(True).alias("_row")).mapInArrow(
        count_rows, "partition_index int, partition_size bigint"
    )


def key_placement(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(partition, *keys, rows)``: where each key value sits, one row per partition and key.

    Computed in the stage that reads the laid-out partitions, with partial aggregation, so
    the shuffle carries one row per (partition, key) rather than per input row.
    """
    return df.groupBy(F.spark_partition_id().alias("partition"), *keys).agg(
        F.count(F.lit(1)).alias("rows")
    )


def keys_split_across_partitions(placement: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (null counted as a value) found in more than one partition."""
    return placement.groupBy(*keys).agg(F.count(F.lit(1)).alias("partitions")).where(
        F.col("partitions") > 1
    )


def partition_key_ranges(placement: DataFrame, key: str) -> DataFrame:
    """``(partition, lo, hi)``: the smallest and largest non-null key of each partition."""
    return placement.groupBy("partition").agg(F.min(key).alias("lo"), F.max(key).alias("hi"))


def count_overlapping_ranges(ranges: DataFrame) -> Column:
    """Number of pairs of closed ranges ``[lo, hi]`` that share at least one value.

    A sweep over the sorted range ends counts, at each start, how many ranges are still open,
    so no pairs are formed. Starts sort before ends at the same value, because closed ranges
    that touch share that value. Returned as a scalar subquery column.
    """
    valid = ranges.where(F.col("lo").isNotNull())
    events = valid.select(F.col("lo").alias("at"), F.lit(0).alias("kind"), F.lit(1).alias("delta")).unionByName(
        valid.select(F.col("hi").alias("at"), F.lit(1).alias("kind"), F.lit(-1).alias("delta"))
    )
    # At most two events per partition, so one window over all events stays small.
    w = Window.orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum("delta").over(w), F.lit(0))
    swept = events.withColumn("open_before", open_before)
    return swept.where(F.col("kind") == 0).agg(
        F.coalesce(F.sum("open_before"), F.lit(0)).cast("bigint")
    ).scalar()
