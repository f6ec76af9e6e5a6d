"""Stream sources, batch-versioned publishing and reading the latest published result."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from orderlens.sources import storage


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Files of ``folder`` whose names match ``file_glob``, read as a stream.

    New files dropped into the folder are picked up by later batches. The declared schema is
    required, since a stream cannot infer one safely.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(folder)


PUBLISHED_MARKER = "_PUBLISHED"


def mark_published(spark: SparkSession, folder: str) -> None:
    """Mark a batch folder complete; readers only read folders carrying the marker."""
    fs, hpath = storage._fs_path(spark, folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, PUBLISHED_MARKER)
    fs.create(marker, True).close()


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id:012d}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself (used only for superseded batch versions)."""
    fs, hpath = storage._fs_path(spark, path)
    fs.delete(hpath, True)


class BatchPublisher:
    """A ``foreachBatch`` function writing each batch's (transformed) output to its own folder.

    The folder is named after the batch id and overwritten, so a batch replayed after a
    restart replaces its own earlier attempt instead of adding to it. With ``keep``, folders
    that this publisher wrote earlier in the same run are removed once ``keep`` newer ones
    exist, so a long-running stream holds a bounded number of versions; folders from other
    runs are never touched.
    """

    def __init__(
        self,
        out: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        keep: int | None = 2,
    ):
        self.out = out
        self.transform = transform
        self.keep = keep
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        result = self.transform(batch) if self.transform else batch
        target = batch_folder(self.out, batch_id)
        result.write.mode("overwrite").parquet(target)
        mark_published(batch.sparkSession, target)
        if target not in self.written:
            self.written.append(target)
        if self.keep:
            while len(self.written) > self.keep:
                remove_own(batch.sparkSession, self.written.pop(0))


def publish_each_batch(out: str, transform: Callable[[DataFrame], DataFrame] | None = None, keep: int | None = 2):
    """See :class:`BatchPublisher`."""
    return BatchPublisher(out, transform, keep)


def published_batches(spark: SparkSession, out: str) -> list[str]:
    """Completed batch folders under ``out``, oldest first."""
    if not storage.path_exists(spark, out):
        return []
    fs, hpath = storage._fs_path(spark, out)
    done = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and re.fullmatch(r"batch_id=\d+", name):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), PUBLISHED_MARKER)):
                done.append(st.getPath().toString())
    return sorted(done)


def read_latest(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The most recent complete published result, or an empty table before the first batch."""
    batches = published_batches(spark, out)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batches[-1])


def read_all_batches(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """Every complete published batch together (for append-style outputs)."""
    batches = published_batches(spark, out)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*batches)


def _newest_rows(spark: SparkSession, out: str, key: str, schema: StructType, upto: int | None = None) -> DataFrame:
    """The newest row of each key, from the last merged folder and the batches after it."""

    def numbered(folder: str) -> dict[int, str]:
        found = {int(path.rsplit("=", 1)[1]): path for path in published_batches(spark, folder)}
        return {n: path for n, path in found.items() if upto is None or n <= upto}

    merged, batches = numbered(f"{out}/merged"), numbered(f"{out}/batches")
    last = max(merged, default=-1)
    parts = [(f"{out}/merged", [merged[last]])] if merged else []
    later = [path for n, path in batches.items() if n > last]
    parts += [(f"{out}/batches", later)] if later else []
    if not parts:
        return spark.createDataFrame([], schema)
    columns = [F.col(f"`{f.name}`") for f in schema.fields]
    with_batch = StructType([*schema.fields, StructField("batch_id", LongType())])
    rows = reduce(
        DataFrame.unionByName,
        (spark.read.schema(with_batch).option("basePath", base).parquet(*paths) for base, paths in parts),
    )
    newest = rows.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*columns), "batch_id").alias("newest"))
    return newest.select("newest.*")


def publish_keyed_batch(batch: DataFrame, batch_id: int, out: str, key: str, merge_every: int) -> None:
    """Add a batch of rows, each the new state of its key, to the keyed table at ``out``.

    After every ``merge_every`` batches, the newest rows of all keys are written together, so that
    readers never have to look at more batches than that.
    """
    spark = batch.sparkSession
    target = batch_folder(f"{out}/batches", batch_id)
    batch.write.mode("overwrite").parquet(target)
    mark_published(spark, target)
    if (batch_id + 1) % merge_every == 0:
        merged = batch_folder(f"{out}/merged", batch_id)
        if f"batch_id={batch_id:012d}" not in {p.rsplit("/", 1)[1] for p in published_batches(spark, f"{out}/merged")}:
            _newest_rows(spark, out, key, batch.schema, batch_id).write.mode("overwrite").parquet(merged)
            mark_published(spark, merged)


def read_keyed_table(spark: SparkSession, out: str, schema: str, key: str = "client_id") -> DataFrame:
    """The table that :func:`publish_keyed_batch` keeps at ``out``: the newest row of each key."""
    return _newest_rows(spark, out, key, spark.createDataFrame([], schema).schema)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present and stop."""
    query.awaitTermination()
    return query
