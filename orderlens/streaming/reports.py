"""Running reports over order streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions import exact, hour_label, parse_local_datetime, round_money, weekday_name
from orderlens.plans import integrity, sales
from orderlens.streaming.io import publish_each_batch


def _start(stream_df: DataFrame, writer_fn, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    w = stream_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer_fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def product_units(orders: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running units per product; the full table is published after every batch."""
    agg = orders.groupBy("product_id").agg(F.sum("quantity").alias("orders_count"))
    return _start(agg, publish_each_batch(out), checkpoint, "complete", available_now)


def hourly_spending(orders: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running mean (rounded), minimum and maximum order total per hour; no event-time cut-off."""
    ts = parse_local_datetime("timestamp")
    agg = (
        orders.select(hour_label(ts).alias("hour"), "total")
        .groupBy("hour")
        .agg(
            F.avg(exact("total")).alias("_avg"),
            F.min("total").alias("min_spending"),
            F.max("total").alias("max_spending"),
        )
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "hour", round_money(F.col("_avg"), 2).alias("average_spending"), "min_spending", "max_spending"
        )

    return _start(agg, publish_each_batch(out, finish), checkpoint, "complete", available_now)


def top_products_by_weekday(
    orders: DataFrame, out: str, checkpoint: str, k: int = 10, available_now: bool = True
) -> StreamingQuery:
    """Per-product weekday units kept as state; the top ``k`` per weekday republished each batch."""
    ts = parse_local_datetime("timestamp")
    agg = (
        orders.select(weekday_name(ts).alias("weekday"), "product_id", "quantity")
        .where(F.col("weekday").isNotNull())
        .groupBy("weekday", "product_id")
        .agg(F.sum("quantity").alias("total_items"))
    )
    return _start(
        agg, publish_each_batch(out, lambda b: sales.rank_weekday_items(b, k)), checkpoint, "complete", available_now
    )


def stock_balance(
    stock: DataFrame, orders: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running units bought against units sold per product from two streams in one query.

    Both streams feed one aggregation, so one checkpoint holds the progress of both. A side
    without rows for a product counts 0; a side whose quantities are all null stays null.
    """
    tagged = stock.select("product_id", "quantity", F.lit(True).alias("_stock")).unionByName(
        orders.select("product_id", "quantity", F.lit(False).alias("_stock"))
    ).where(F.col("product_id").isNotNull())
    agg = tagged.groupBy("product_id").agg(
        F.count(F.when(F.col("_stock"), F.lit(1))).alias("_stock_rows"),
        F.sum(F.when(F.col("_stock"), F.col("quantity"))).alias("_bought"),
        F.count(F.when(~F.col("_stock"), F.lit(1))).alias("_sale_rows"),
        F.sum(F.when(~F.col("_stock"), F.col("quantity"))).alias("_sold"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        bought = F.when(F.col("_stock_rows") == 0, F.lit(0).cast("bigint")).otherwise(F.col("_bought"))
        sold = F.when(F.col("_sale_rows") == 0, F.lit(0).cast("bigint")).otherwise(F.col("_sold"))
        return batch.select(
            "product_id",
            bought.alias("total_bought"),
            sold.alias("total_sold"),
            (bought >= sold).alias("is_valid"),
        )

    return _start(agg, publish_each_batch(out, finish), checkpoint, "complete", available_now)


def invalid_client_orders(
    orders: DataFrame, registry: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving order whose client is null or unknown; exactly once per row.

    The registry is a fixed table: its ids are read once, before the stream starts, and joined to
    each batch (stream-static anti join). The file sink's commit log keeps replayed batches from
    appearing twice.
    """
    from orderlens.sources.files import checkpointed

    flagged = integrity.invalid_client_orders(orders, checkpointed(registry.select("id").distinct()))
    w = flagged.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(out)


def distinct_orders(orders: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each order id once, with the contents of the first row seen for it.

    Seen ids live in the checkpointed state store, so a restart never emits an id again.
    Without an event-time bound the state keeps every id; on large streams use a state store
    that spills to disk (RocksDB).
    """
    first = orders.dropDuplicates(["id"])
    w = first.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(out)


def ingest_orders(orders: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate arriving orders into a clean table and a quarantine, exactly once.

    Each batch is written to ``clean/batch_id=N`` and ``quarantine/batch_id=N``; a replayed
    batch overwrites its own folders, so no row is written twice and none is lost.
    """
    validated = integrity.orders_validated(orders)

    def write(batch: DataFrame, batch_id: int) -> None:
        from orderlens.streaming.io import batch_folder, mark_published

        batch.persist()
        try:
            for name, rows in (
                ("clean", batch.where(F.col("problem").isNull())),
                ("quarantine", batch.where(F.col("problem").isNotNull())),
            ):
                target = batch_folder(f"{out}/{name}", batch_id)
                rows.write.mode("overwrite").parquet(target)
                mark_published(batch.sparkSession, target)
        finally:
            batch.unpersist()

    return _start(validated, write, checkpoint, "append", available_now)


def client_spend_upsert(
    spark: SparkSession,
    orders: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    merge_every: int = 20,
) -> StreamingQuery:
    """Merge each batch into a table keyed by client id (insert new, update existing).

    The running totals are Spark aggregation state; update mode hands each batch the full new
    values of the clients it touched. These are added to the table under the batch's number, and
    :func:`orderlens.streaming.io.read_keyed_table` takes the newest row of each client. Every
    ``merge_every`` batches, the newest rows of all clients go to a new folder, which readers use once
    it is complete. Nothing that holds the only copy of a client is ever replaced, so a crash at any
    point loses none, and a replayed batch writes the same values again.
    """
    from orderlens.streaming.io import publish_keyed_batch

    ts = parse_local_datetime("timestamp")
    agg = (
        orders.where(F.col("client_id").isNotNull())
        .select("client_id", "quantity", "total", ts.alias("order_ts"))
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum(exact("total")).cast("double").alias("spend"),
            F.min("order_ts").alias("first_order"),
            F.max("order_ts").alias("last_order"),
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        publish_keyed_batch(batch, batch_id, out, "client_id", merge_every)

    return _start(agg, merge, checkpoint, "update", available_now)
