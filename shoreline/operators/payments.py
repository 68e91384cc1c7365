"""Failed payments and the orders they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.functions.time import iso_instant

RANGE_MICROS = 6 * 3_600_000_000


def link_failures(records: DataFrame) -> DataFrame:
    """Each failed payment with the latest order for its product up to then.

    Time is cut into six-hour ranges, so the events of a product that sells
    very often are sorted in many tasks. Inside a range the last order is
    carried along; a failure before the first order of its range takes the
    last one of the ranges before, found among one row per product and range.
    Orders at the same time count as one, with their smallest event id.
    Failures without order keep null; records without event time or product
    take no part.
    """
    at = iso_instant("timestamp")
    events = (records.where(F.col("message").isin("order_created", "payment_failed"))
              .select("landing_id", "event_id", F.col("payload.sku").alias("sku"), at.alias("at"), "message")
              .where("sku is not null and at is not null")
              .withColumn("range", F.floor(F.unix_micros("at") / RANGE_MICROS)))
    failures = events.where("message = 'payment_failed'").drop("message")
    orders = (events.where("message = 'order_created'").groupBy("sku", "range", "at")
              .agg(F.min("event_id").alias("event_id"))
              .withColumn("order", F.struct(F.col("at").alias("ordered_at"), F.col("event_id").alias("order_event_id"))))
    ranges = (orders.select("sku", "range", "order")
              .unionByName(failures.select("sku", "range"), allowMissingColumns=True)
              .groupBy("sku", "range").agg(F.max("order").alias("last")))
    before = Window.partitionBy("sku").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("sku", "range", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    # At equal times orders come first: their struct is not null.
    upto = (Window.partitionBy("sku", "range").orderBy("at", F.col("order").isNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = failures.unionByName(orders.withColumn("is_order", F.lit(True)), allowMissingColumns=True)
    linked = both.withColumn("found", F.last("order", ignorenulls=True).over(upto)).where("is_order is null")
    return (linked.join(ranges, ["sku", "range"])
            .withColumn("found", F.coalesce("found", "earlier"))
            .select("landing_id", "event_id", "sku", F.col("at").alias("failed_at"), "found.*"))
