"""Matrix jobs over wide matrices (``_c0`` row index, ``_c1`` .. ``_cN`` values)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import matrix as mx
from orderlens.sources import files


def matrix_to_entries(wide: DataFrame) -> DataFrame:
    """Every cell as ``(i, j, v)``; repeated indices are not merged, zeros are kept."""
    return mx.to_entries(wide)


def matrix_entries_to_wide(wide: DataFrame) -> DataFrame:
    """Entries pivoted back to ``(index, values)`` rows 0..max(i), zero-filled; the pivot adds
    up entries with equal coordinates in the same shuffle."""
    entries = mx.to_entries(wide)
    n_cols = len(mx.value_columns(wide))
    return mx.to_wide(entries, mx.row_count(entries), n_cols).orderBy("index")


def matrix_multiply_entries(a_wide: DataFrame, b_wide: DataFrame) -> DataFrame:
    """``A x B`` in coordinate form, one row per index of ``A`` and column of ``B``."""
    return mx.to_entries(mx.multiply_wide(a_wide, b_wide), "index")


def matrix_product(a_wide: DataFrame, b_wide: DataFrame) -> DataFrame:
    """``A x B`` in wide form ``index, value_0 .. value_{n-1}``, rows 0..max index of ``A``."""
    return mx.multiply_wide(a_wide, b_wide, all_rows=True)


def matrix_low_rank(wide: DataFrame, rank: int = 10) -> DataFrame:
    """The closest approximation of ``A`` by a matrix of at most ``rank``, as ``(index, values)``."""
    return mx.low_rank(wide, rank).select("index", F.array(*mx.value_columns(wide)).alias("values"))


def matrix_gram(wide: DataFrame) -> DataFrame:
    """``transpose(A) x A`` as ``(p, q, g)``."""
    return mx.gram(wide)


def matrix_power_iteration(wide: DataFrame, squarings: int = 12) -> DataFrame:
    """Dominant eigenvalue and unit eigenvector of the Gram matrix of ``A``."""
    g = mx.gram(wide).select(
        F.col("p").cast("bigint").alias("i"), F.col("q").cast("bigint").alias("j"), F.col("g").alias("v")
    )
    return mx.dominant_eigenpair(g.checkpoint(), squarings)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless numeric CSV matrix with inferred types.

    The index becomes bigint and every value column double: a column inferred as integer is
    widened, never rejected.
    """
    df = files.read_csv(spark, path)
    index, *values = df.columns
    return df.select(
        F.col(index).cast("bigint").alias("_c0"),
        *[F.col(c).cast("double").alias(f"_c{n}") for n, c in enumerate(values, start=1)],
    )


def write_wide_csv(wide: DataFrame, path: str) -> str:
    """Write a wide matrix as one headerless CSV file, one line per row, index first."""
    return files.write_csv(wide, path, header=False, single_file=True)


def matrix_csv_roundtrip(spark: SparkSession, wide: DataFrame, folder: str) -> DataFrame:
    """Write ``wide`` as headerless CSV, read it back with inferred types, as ``(index, values)``."""
    write_wide_csv(wide, folder)
    back = read_wide_csv(spark, folder)
    cols = mx.value_columns(back)
    return back.select(F.col("_c0").alias("index"), F.array(*cols).alias("values"))


def matrix_product_from_csv(
    spark: SparkSession, a_path: str, b_path: str, out_path: str
) -> DataFrame:
    """Read two headerless CSV operands, multiply, and write one headerless CSV by index.

    Operands whose inner sizes differ are rejected before any product is computed.
    """
    result = files.checkpointed(matrix_product(read_wide_csv(spark, a_path), read_wide_csv(spark, b_path)))
    files.write_csv(result.orderBy("index"), out_path, header=False, single_file=True)
    return result
