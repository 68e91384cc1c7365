"""Reports on event payloads: tags, amounts, products, raw blobs, flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.operators.volumes import n_rows


def tag_frequencies(staged: DataFrame) -> DataFrame:
    """Rows carrying each tag per source, and their share of the source's rows.

    A tag listed twice on a row counts once.
    """
    totals = staged.groupBy("source").agg(n_rows().alias("_source_rows"))
    tags = (staged.select("source", F.explode(F.array_distinct("payload.tags")).alias("tag"))
            .groupBy("source", "tag").agg(n_rows().alias("n_rows")))
    joined = tags.join(totals.withColumnRenamed("source", "_s"),
                       tags["source"].eqNullSafe(F.col("_s")))
    return joined.select("source", "tag", "n_rows",
                         (F.col("n_rows") / F.col("_source_rows")).alias("share"))


def tag_pairs(staged: DataFrame) -> DataFrame:
    """Rows holding each unordered pair of different tags, ``tag_a < tag_b``."""
    tags = F.array_sort(F.array_distinct("payload.tags"))
    pairs = F.flatten(F.transform(
        tags, lambda a, i: F.transform(F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                                       lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (staged.where(F.size(F.array_distinct("payload.tags")) >= 2)
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(n_rows().alias("n_rows")))


def payment_failure_rate(staged: DataFrame) -> DataFrame:
    """Per (dt, source): orders created, payments failed and the failure rate."""
    relevant = staged.where(F.col("message").isin("order_created", "payment_failed"))
    counts = relevant.groupBy("dt", "source").agg(
        F.sum((F.col("message") == "order_created").cast("int")).cast("bigint").alias("n_orders"),
        F.sum((F.col("message") == "payment_failed").cast("int")).cast("bigint").alias("n_failed"))
    return counts.withColumn(
        "failure_rate", F.col("n_failed") / (F.col("n_orders") + F.col("n_failed")))


def raw_blob_kind(blob) -> "F.Column":
    """Kind of a raw blob: null, tail (``unparsed tail <digits>``), trace,
    fragment (starts with ``{``) or other."""
    b = F.col(blob) if isinstance(blob, str) else blob
    return (F.when(b.isNull(), "null")
            .when(b.rlike(r"^unparsed tail [0-9]+\z"), "tail")
            .when(b.startswith("trace "), "trace")
            .when(b.startswith("{"), "fragment")
            .otherwise("other"))


def raw_blob_profile(staged: DataFrame) -> DataFrame:
    """Per (source, blob kind): rows, the sum of tail numbers and longest blob."""
    kinded = staged.withColumn("kind", raw_blob_kind("raw_blob"))
    tail_number = F.when(F.col("kind") == "tail",
                         F.regexp_extract("raw_blob", r"([0-9]+)\z", 1).try_cast("decimal(38,0)"))
    return kinded.groupBy("source", "kind").agg(
        n_rows().alias("n_rows"), F.sum(tail_number).try_cast("bigint").alias("sum_tail"),
        F.max(F.length("raw_blob")).alias("max_chars"))


def flatten_payload(staged: DataFrame) -> DataFrame:
    """Nested payload fields as plain columns; tags joined with commas."""
    tags = F.col("payload.tags")
    return staged.select(
        "landing_id", "event_id", "event_ts", "dt", "source", "message",
        F.col("payload.amount").alias("amount"), F.col("payload.region").alias("region"),
        F.col("payload.sku").alias("sku"), F.col("payload.nested.note").alias("note"),
        F.array_join(tags, ",").alias("tags"), F.size(tags).alias("n_tags"), "raw_blob")


def category_revenue_by_month(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows and amount per (calendar month, product category).

    ``catalog`` is the product list (one row per sku). The join is left, so
    events without a catalog match keep a NULL category.
    """
    products = catalog.select(F.col("sku").alias("_sku"), "category")
    events = staged.select(F.trunc("dt", "MM").alias("month"),
                           F.col("payload.sku").alias("sku"),
                           F.col("payload.amount").alias("amount"))
    joined = events.join(products, events["sku"] == products["_sku"], "left")
    return joined.groupBy("month", "category").agg(
        n_rows().alias("n_rows"), F.sum("amount").alias("total_amount"))
