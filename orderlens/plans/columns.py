"""Profiles of the columns of feeds, to be read before the feeds are used."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(table: DataFrame) -> DataFrame:
    """Gaps, distinct values and the most frequent value's rows, for every column of a table.

    Returns ``column_name``, ``rows``, ``nulls``, ``blanks`` (texts that are empty or only spaces; null for other
    types), ``distinct_values`` and ``top_rows``, also for a table without rows. Text is compared exactly; 0.0
    equals -0.0, and all NaN are one value.

    Each column is read and counted by itself, so that a task holds the distinct values of one column only. They are
    counted within each task before they are shuffled, so a value that fills most rows isn't gathered in one task.
    """
    types = dict(table.dtypes)
    as_text = lambda name: (F.col(f"`{name}`") + F.lit(0.0) if types[name] in ("double", "float") else F.col(f"`{name}`")).cast("string")
    known = F.col("value").isNotNull()
    number = lambda x: F.coalesce(x, F.lit(0)).cast("bigint")
    counted = lambda at, name: table.select(as_text(name).alias("value")).groupBy("value").agg(F.count("*").alias("n")).agg(
        F.lit(at).alias("at"),
        F.sum("n").alias("rows"),
        F.sum(F.when(~known, F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("value").rlike(r"^ *+\z"), F.col("n"))).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(known, F.col("n"))).alias("top_rows"),
    )
    found = reduce(DataFrame.unionByName, [counted(at, name) for at, name in enumerate(types)])
    names = F.array(*[F.struct(F.lit(at).alias("at"), F.lit(n).alias("column_name"), F.lit(t == "string").alias("is_text")) for at, (n, t) in enumerate(types.items())])
    return (
        table.sparkSession.range(1)
        .select(F.inline(names))
        .join(found, "at", "left")
        .select(
            "column_name",
            number(F.col("rows")).alias("rows"),
            number(F.col("nulls")).alias("nulls"),
            F.when(F.col("is_text"), number(F.col("blanks"))).alias("blanks"),
            number(F.col("distinct_values")).alias("distinct_values"),
            number(F.col("top_rows")).alias("top_rows"),
        )
    )


def feed_column_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`column_profile` of several tables, with their ``table_name``."""
    return reduce(DataFrame.unionByName, [column_profile(t).select(F.lit(name).alias("table_name"), "*") for name, t in feeds.items()])
