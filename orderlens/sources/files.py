"""Readers and writers for the text formats the retail feeds use.

Feeds arrive as gzip JSON Lines shards (``*.jsonl.gz``) and matrices as headerless CSV.
Reports leave as header CSV or JSON Lines. Every writer refuses to overwrite an existing path
unless told otherwise, so one run cannot silently replace another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV text is written as given: no trimming of surrounding spaces, no quote escaping changes.
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_jsonl(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    first_shard: bool = False,
) -> DataFrame:
    """Read the ``*.jsonl.gz`` shards of a folder.

    With ``first_shard=True`` only files whose names end in ``00000.jsonl.gz`` are read, for
    quick runs. A declared ``schema`` avoids the inference scan; without one, the schema is
    inferred.
    """
    reader = spark.read.option("pathGlobFilter", "*00000.jsonl.gz" if first_shard else "*.jsonl.gz")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(folder)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with a declared (possibly nested) schema."""
    return spark.read.schema(schema).json(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, header: bool = False
) -> DataFrame:
    """Read CSV; without a schema, types are inferred (integers as int or bigint, else double)."""
    reader = spark.read.option("header", str(header).lower())
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def run_path(path: str, run_id: str | None) -> str:
    """``path/run_id`` when a run label is given, so runs stay apart; else ``path``."""
    return f"{path.rstrip('/')}/{run_id}" if run_id else path


def _single(df: DataFrame, single_file: bool) -> DataFrame:
    # coalesce(1) merges partitions in order without a shuffle, so a sorted input stays sorted.
    return df.coalesce(1) if single_file else df


def write_json(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    mode: str = "errorifexists",
    compression: str | None = None,
    run_id: str | None = None,
) -> str:
    """Write JSON Lines; in parallel unless ``single_file`` (for small, ordered results).

    With ``run_id`` the files go to ``path/run_id``; the default mode refuses an existing path.
    """
    target = run_path(path, run_id)
    writer = _single(df, single_file).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(target)
    return target


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    single_file: bool = False,
    partitions: int | None = None,
    mode: str = "errorifexists",
    run_id: str | None = None,
) -> str:
    """Write comma-separated text.

    ``partitions=n`` spreads the rows without a key over ``n`` tasks, so at most ``n`` files;
    ``n <= 0`` or ``None`` keeps the current layout. ``single_file`` writes one ordered file.
    With ``run_id`` the files go to ``path/run_id``; the default mode refuses an existing path.
    """
    path = run_path(path, run_id)
    out = df
    if partitions is not None and partitions > 0:
        out = out.repartition(partitions)
    out = _single(out, single_file)
    options = dict(_CSV_WRITE_OPTIONS, header=str(header).lower())
    out.write.mode(mode).options(**options).csv(path)
    return path


def group_folder_column(column: str) -> str:
    """Name of the folder key used by :func:`write_by_group` for ``column``."""
    return f"by_{column}"


def write_by_group(
    df: DataFrame,
    path: str,
    column: str,
    mode: str = "errorifexists",
    cluster: bool = False,
    run_id: str | None = None,
) -> str:
    """Write header CSV into one ``by_<column>=<label>`` folder per label.

    The label column stays inside the files as well: the folder key is a copy, so files are
    complete on their own while readers can still prune folders by label. With ``cluster``
    the rows of a label are first gathered into one task, giving one file per label; use it
    for small results only, since a label's rows then go through a single task. Without it
    every task writes its own rows, so a large table keeps its parallelism.
    """
    path = run_path(path, run_id)
    key = group_folder_column(column)
    out = df.withColumn(key, F.col(column))
    if cluster:
        out = out.repartition(key)
    out.write.mode(mode).options(**_CSV_WRITE_OPTIONS).partitionBy(key).csv(path)
    return path


def rows_per_file(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """``(file_path, rows)`` for every written file holding at least one data row."""
    df = read_csv(spark, path, schema=schema, header=header)
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def rows_per_label(spark: SparkSession, path: str, column: str) -> DataFrame:
    """``(label, rows)`` counted from the folders written by :func:`write_by_group`."""
    key = group_folder_column(column)
    df = spark.read.option("header", "true").option("basePath", path).csv(path)
    return df.groupBy(F.col(key).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the cluster's checkpoint folder and cut its lineage.

    Used before a result is both written and returned, so it is computed once, and later
    stages never recompute it after an executor is lost.
    """
    from orderlens.sources.storage import shared_root

    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


