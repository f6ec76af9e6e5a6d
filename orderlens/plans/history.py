"""The history of client details: which applied when, with unchanged re-sends merged."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.loading import append_missing
from orderlens.sources.versions import current_version, new_version, publish_version

DETAILS = ("name", "gender", "country", "registration_date")
#: Arrival numbers in a slice. No task sorts more records of one client than that.
SLICE = 1_000_000


def _same(a: Column, b: Column) -> Column:
    return reduce(and_, (a[c].eqNullSafe(b[c]) for c in DETAILS))


def detail_history(log: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """One row for each version of a client's details, in which consecutive equal records are merged.

    Returns ``id``, ``first_seq`` and ``received_at`` of the record that starts the version, ``next_seq`` and
    ``replaced_at`` of the one that ends it (null for the last), the details, and the number of ``records``.
    Records are ordered by ``ingest_seq``. Null equals only null, and text is compared exactly.

    Records are compared within slices of arrival numbers first. A second pass over one row for each client and
    slice tells how slices continue each other, so a client with very many records is spread over tasks.
    """
    in_slice = Window.partitionBy("id", "slice")
    in_order = in_slice.orderBy("seq")
    starts = (
        log.select(
            "id",
            F.col("ingest_seq").alias("seq"),
            "received_at",
            F.struct(*DETAILS).alias("details"),
            F.floor(F.col("ingest_seq") / slice_size).alias("slice"),
        )
        .withColumns({"at": F.row_number().over(in_order), "before": F.lag("details").over(in_order), "n": F.count("*").over(in_slice)})
        .filter((F.col("at") == 1) | ~_same(F.col("details"), F.col("before")))
        .withColumn("start", F.struct("seq", "received_at", F.col("at").cast("bigint").alias("at")))
        .withColumn("next", F.lead("start").over(in_order))
    )

    slices = starts.groupBy("id", "slice").agg(
        F.first("n").alias("n"),
        F.min_by(F.struct("details", "start", "next"), "seq").alias("first"),
        F.max_by("details", "seq").alias("last"),
    )
    of_client = Window.partitionBy("id").orderBy("slice")
    moved = lambda start: F.when(start.isNotNull(), start.withField("at", start["at"] + F.col("offset")))
    slices = (
        slices.withColumns(
            {
                "offset": F.coalesce(F.sum("n").over(of_client.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
                "total": F.sum("n").over(Window.partitionBy("id")),
                "before": F.lag("last").over(of_client),
            }
        )
        .withColumn("opens", F.col("before").isNull() | ~_same(F.col("before"), F.col("first.details")))
        .withColumn("opening", moved(F.when(F.col("opens"), F.col("first.start")).otherwise(F.col("first.next"))))
        .withColumn("later", F.first("opening", ignorenulls=True).over(of_client.rowsBetween(1, Window.unboundedFollowing)))
        .select("id", "slice", "offset", "total", "opens", "later")
    )
    return (
        starts.drop("n", "before")
        .join(slices, ["id", "slice"])
        .filter((F.col("at") > 1) | F.col("opens"))
        .withColumn("next", F.coalesce(moved(F.col("next")), "later"))
        .select(
            "id",
            F.col("seq").alias("first_seq"),
            F.col("next.seq").alias("next_seq"),
            "received_at",
            F.col("next.received_at").alias("replaced_at"),
            "details.*",
            (F.coalesce("next.at", F.col("total") + 1) - F.col("offset") - F.col("at")).alias("records"),
        )
    )


def add_to_history(log: DataFrame, root: str) -> str:
    """Add a delivery of records to the history under ``root``, and return the folder with its new state.

    Deliveries may come in any order, overlap, or come twice. Their records are kept in ``records``, since a late
    one can split a version. Only clients whose history doesn't cover all their records are worked out anew, so a
    load that broke off is made good by the next one. Readers see the old history until the new one is complete.
    """
    spark = log.sparkSession
    append_missing(log.select("ingest_seq", "received_at", "id", *DETAILS), f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    old = current_version(spark, f"{root}/history")
    if old is None:
        history = detail_history(records)
    else:
        stored = spark.read.parquet(old)
        covered = stored.groupBy("id").agg(F.sum("records").alias("covered"))
        changed = records.groupBy("id").agg(F.count("*").alias("n")).join(covered, "id", "left").filter("covered is null or covered != n").select("id")
        if changed.isEmpty():
            return old
        history = stored.join(changed, "id", "left_anti").unionByName(detail_history(records.join(changed, "id", "left_semi")))
    folder = new_version(spark, f"{root}/history")
    history.write.parquet(folder)
    publish_version(spark, folder)
    return folder
