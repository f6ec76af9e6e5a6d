"""Running values along a time line, without one task for all rows of a busy key.

Each key's line is cut into slices. A first pass reduces every slice to one value and runs over those; the second
runs over the rows of each slice, starting from what came before it. A key with many rows is so spread over as many
tasks as it has slices, and the first pass sees only one row for each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEFORE = (Window.unboundedPreceding, -1)
_UP_TO_NOW = (Window.unboundedPreceding, Window.currentRow)


def running_total(rows: DataFrame, key: str, at: str, amount: str, then: tuple[str, ...] = ()) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over the key's rows up to this one, by time and the columns ``then``.

    Lines are cut into days. The key, the time and the amount may not be null, and rows that agree in the
    key, the time and ``then`` come in any order, so a caller adds them up first.
    """
    rows = rows.withColumn("_day", F.to_date(at))
    days = rows.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_on")).agg(F.sum(amount).alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy("_key").orderBy("_on").rowsBetween(*_BEFORE))
    days = days.select("_key", "_on", F.coalesce(earlier, F.lit(0)).alias("_before"))
    today = F.sum(amount).over(Window.partitionBy(key, "_day").orderBy(at, *then).rowsBetween(*_UP_TO_NOW))
    joined = rows.join(days, (rows[key] == days["_key"]) & (rows["_day"] == days["_on"]))
    return joined.withColumn("total", F.col("_before") + today).drop("_key", "_on", "_before", "_day")


def as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    slice_of: Callable[[Column], Column] = F.to_date,
    best: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Add ``version`` to every fact: the best one that its key had by then.

    ``versions`` has the columns ``key``, ``at`` and ``version``. Of those at or before the fact, the largest
    counts, or what another aggregate function ``best`` picks. A struct is compared field by field, so its first
    field ranks it. ``version`` is null where there is none, or where the fact has no key or time.

    ``slice_of`` maps ``at`` to a slice and may not fall as ``at`` rises. Facts and versions meet in one sorted
    pass over each slice, so they are never paired with one another.
    """
    kind = versions.schema["version"].dataType
    fact = F.struct(*(F.col(f"`{c}`") for c in facts.columns)).alias("_fact")
    placed = facts[key].isNotNull() & facts[at].isNotNull()
    # Facts without a key or time meet no version, so any task may have them.
    spread = F.when(placed, 0).otherwise(F.monotonically_increasing_id() % 1000)
    line = facts.select(
        facts[key].alias("_key"), facts[at].alias("_at"), F.lit(None).cast(kind).alias("version"), F.lit(True).alias("_is_fact"), spread.alias("_spread"), fact
    )
    known = versions.filter(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), "version", F.lit(False).alias("_is_fact"), F.lit(0).cast("bigint").alias("_spread")
    )
    line = line.unionByName(known, allowMissingColumns=True).withColumn("_slice", slice_of(F.col("_at")))
    slices = line.filter("_key is not null and _at is not null").groupBy("_key", "_slice").agg(best(F.col("version")).alias("version"), F.max("_is_fact").alias("_is_fact"))
    earlier = best(F.col("version")).over(Window.partitionBy("_key").orderBy("_slice").rowsBetween(*_BEFORE))
    # What was known before a slice joins it as a version without a time, which sorts first.
    brought = slices.select("_key", "_slice", earlier.alias("version"), "_is_fact").filter("_is_fact and version is not null")
    brought = brought.withColumns({"_is_fact": F.lit(False), "_spread": F.lit(0).cast("bigint")})
    line = line.unionByName(brought, allowMissingColumns=True)
    by_now = Window.partitionBy("_key", "_slice", "_spread").orderBy(F.asc_nulls_first("_at"))  # facts see versions of the same time
    return line.withColumn("version", best(F.col("version")).over(by_now)).filter("_is_fact").select("_fact.*", "version")
