"""Mixing sources to target weights along a training curriculum.

Every source has a weight schedule over training progress ``t`` from 0 to 1,
``w(t) = weight * (1 + slope * (2t - 1))``: a positive slope brings a source
late, a negative one early, and its integral is the plain weight. Targets
share out all words by weight, but no source repeats more than ``max_repeats``
times. Documents are laid end to end per source in hashed order; the source's
cumulative demand, the integral of its schedule, is inverted at each
document's place to give its training position.

Everything is DataFrame operations. The running sums are taken in two levels
(buckets, then documents inside a bucket), so a source that holds a large part
of all rows is never sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.llm.storage import materialise
from shoreline.llm.text import word_count

ROWS_PER_BUCKET = 50_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], slopes: tuple[float, ...],
                   max_repeats: int) -> DataFrame:
    """Target words per source from ``(source, size)``: one row per source.

    Weights and slopes go to the sources by code point order, null last, and
    repeat. A source above ``max_repeats`` times its size is held there and
    the excess shared by weight: with sources in order of limit per weight,
    the common share per weight is the largest of ``(total - limits so far) /
    (weights left)``.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(order) - 1
    pick = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), (turn % len(values) + 1).cast("int"))
    s = (per_source.withColumn("weight", pick(weights).cast("double"))
         .withColumn("slope", pick(slopes).cast("double"))
         .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats))))
    before = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    everything = Window.partitionBy()
    held = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    s = s.withColumn("level", (F.sum("source_size").over(everything) - held) / left)
    return s.select("source", "source_size", "slope", F.least(
        "limit", F.col("weight") * F.max("level").over(everything)).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                slopes: tuple[float, ...] = (-0.5, 0.0, 0.5), max_repeats: int = 3,
                id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", order_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per document, in training order.

    Columns: id, ``size`` (words, 0 for null text), ``source_size``,
    ``target`` of the source, ``copies`` and ``taken`` (words the mix takes,
    repeats counted), ``positions`` (one per copy, from 0 to 1) and
    ``position`` (the first copy's, null if not taken). Whole passes over a
    source are followed by a partial one that stops where the target is met,
    within half a document. The order is a hash of the id,
    or of ``order_columns`` if given, so reruns agree.
    Empty documents take nothing but belong to every pass; a null source is a
    source. Repeated ids count as documents of their own.
    """
    sizes = materialise(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                    word_count(F.col(text_column)).alias("size"),
                                    F.xxhash64(*(order_columns or (id_column,))).alias("order")), "sizes")
    buckets = max(16, math.ceil(sizes.count() / ROWS_PER_BUCKET))
    # Null-safe keys for joins and windows.
    key = ["key", "no_source"]
    keyed = lambda df: df.withColumn("key", F.coalesce("source", F.lit(""))).withColumn("no_source", F.col("source").isNull())
    placed = keyed(sizes).withColumn(
        "bucket", F.floor((F.shiftrightunsigned("order", 1) / float(2 ** 63)) * buckets))
    starts = placed.groupBy(*key, "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(*key, "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    inside = (Window.partitionBy(*key, "bucket").orderBy("order", "id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    targets = keyed(source_targets(sizes, weights, slopes, max_repeats)).drop("source")
    d = (placed.withColumn("upto", F.sum("size").over(inside))
         .join(starts, [*key, "bucket"]).join(targets, key))
    # place: where the document's middle lies in one pass over its source, 0 to 1.
    d = d.withColumn("place", F.coalesce(F.try_divide(F.col("start") + F.col("upto") - F.col("size") / 2, "source_size"), F.lit(0.5)))
    d = d.withColumn("passes", F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0)))
    d = d.withColumn("copies", (F.floor("passes") + (F.col("place") <= F.col("passes") - F.floor("passes")).cast("int")).cast("int"))
    # Solve t + slope * (t^2 - t) = u for t.
    u = lambda k: F.least(F.lit(1.0), (k + F.col("place")) / F.col("passes"))
    b = F.col("slope")
    when = lambda k: F.when(b == 0, u(k)).otherwise((b - 1 + F.sqrt((1 - b) * (1 - b) + 4 * b * u(k))) / (2 * b))
    d = d.withColumn("positions", F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.greatest("copies", F.lit(1)) - 1), when))
                     .otherwise(F.array().cast("array<double>")))
    return materialise(d.select(
        F.col("id").alias(id_column), "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"), "positions",
        F.try_element_at("positions", F.lit(1)).alias("position")), "mix").orderBy("position", id_column)
