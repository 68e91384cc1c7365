"""Event volume reports over staged events (``dt``, ``event_ts``, ``source``...).

All counts include repeated rows. Text keys (source, message, sku, region)
compare as exact text and NULL is a value of its own. Aggregations are
partial-then-final, so a hot key is combined in each task before any
shuffle; window functions only ever run over already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreline.functions.time import event_instant, utc_hour

def n_rows() -> Column:
    """Count of every row, NULLs and repeats included."""
    return F.count(F.lit(1))


def _with_instant(staged: DataFrame) -> DataFrame:
    return staged.withColumn("_t", event_instant("event_ts", staged.schema["event_ts"].dataType))


def message_mix(staged: DataFrame) -> DataFrame:
    """Rows per (dt, source, message) and each message's share of its (dt, source)."""
    counts = staged.groupBy("dt", "source", "message").agg(n_rows().alias("n_rows"))
    day = Window.partitionBy("dt", "source")
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(day))


def region_breakdown(staged: DataFrame) -> DataFrame:
    """Rows and total amount per (dt, payload region); a missing region is NULL."""
    return (staged.groupBy("dt", F.col("payload.region").alias("region"))
            .agg(n_rows().alias("n_rows"), F.sum("payload.amount").alias("total_amount")))


def sku_daily_amount(staged: DataFrame) -> DataFrame:
    """Rows, total and average amount per (dt, sku)."""
    return (staged.groupBy("dt", F.col("payload.sku").alias("sku"))
            .agg(n_rows().alias("n_rows"), F.sum("payload.amount").alias("total_amount"),
                 F.avg("payload.amount").alias("avg_amount")))


def top_skus_by_amount(staged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` skus with the largest total amount, ranked; ties by sku."""
    totals = (staged.where(F.col("payload.sku").isNotNull())
              .groupBy(F.col("payload.sku").alias("sku"))
              .agg(F.sum("payload.amount").alias("total_amount"), n_rows().alias("n_rows"))
              .where(F.col("total_amount").isNotNull()))
    order = [F.col("total_amount").desc(), F.col("sku").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "sku", "total_amount", "n_rows")


def hourly_volumes(staged: DataFrame) -> DataFrame:
    """Rows and exact distinct ids per (UTC hour, source), dated rows only."""
    timed = _with_instant(staged).where(F.col("_t").isNotNull())
    return (timed.groupBy(utc_hour("_t").alias("hour"), "source")
            .agg(n_rows().alias("n_rows"), F.count_distinct("event_id").alias("n_distinct_ids")))


def daily_counts(staged: DataFrame) -> DataFrame:
    """Rows per (source, dt) for dated rows."""
    return (staged.where(F.col("dt").isNotNull()).groupBy("source", "dt")
            .agg(n_rows().alias("n_rows")))


def day_over_day(staged: DataFrame) -> DataFrame:
    """Each (source, day) against the same source's previous calendar day."""
    counts = daily_counts(staged)
    prev = counts.select(F.col("source").alias("_s"), F.date_add("dt", 1).alias("_d"),
                         F.col("n_rows").alias("prev_rows"))
    joined = counts.join(prev, counts["source"].eqNullSafe(prev["_s"])
                         & (counts["dt"] == prev["_d"]), "left")
    prev_rows = F.coalesce("prev_rows", F.lit(0)).cast("bigint")
    return joined.select(
        "source", "dt", "n_rows", prev_rows.alias("prev_rows"),
        (F.col("n_rows") - prev_rows).alias("change"),
        F.when(prev_rows != 0, (F.col("n_rows") - prev_rows) / prev_rows).alias("pct_change"))


def gap_free_daily(staged: DataFrame) -> DataFrame:
    """Per source, every day from its first to last dt with its row count (0 if none)."""
    counts = daily_counts(staged)
    spans = counts.groupBy("source").agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    days = spans.select(F.col("source").alias("_s"),
                        F.explode(F.sequence("lo", "hi")).alias("_d"))
    joined = days.join(counts, days["_s"].eqNullSafe(counts["source"])
                       & (days["_d"] == counts["dt"]), "left")
    return joined.select(F.col("_s").alias("source"), F.col("_d").alias("dt"),
                         F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def rolling_7day(staged: DataFrame) -> DataFrame:
    """Gap-free daily series per source with the trailing seven-day total."""
    series = gap_free_daily(staged)
    w = Window.partitionBy("source").orderBy("dt").rowsBetween(-6, 0)
    return series.withColumn("rolling_7d", F.sum("n_rows").over(w).cast("bigint"))


def volume_anomalies(staged: DataFrame, window_days: int = 28, z: float = 3.0) -> DataFrame:
    """Days whose count departs from the trailing ``window_days`` mean by more
    than ``z`` population standard deviations."""
    series = gap_free_daily(staged)
    w = Window.partitionBy("source").orderBy("dt").rowsBetween(-window_days, -1)
    first = F.min("dt").over(Window.partitionBy("source"))
    scored = (series
              .withColumn("mean_28", F.avg("n_rows").over(w))
              .withColumn("std_28", F.stddev_pop("n_rows").over(w))
              .withColumn("_age", F.datediff("dt", first)))
    flagged = scored.where((F.col("n_rows") > 0) & (F.col("_age") >= window_days)
                           & (F.col("std_28") > 0)
                           & (F.abs(F.col("n_rows") - F.col("mean_28")) > z * F.col("std_28")))
    return flagged.select("source", "dt", "n_rows", "mean_28", "std_28",
                          ((F.col("n_rows") - F.col("mean_28")) / F.col("std_28")).alias("z"))


def volume_rollup(staged: DataFrame) -> DataFrame:
    """Row counts per (dt, source), per dt and overall, told apart by ``level``."""
    rolled = staged.rollup("dt", "source").agg(n_rows().alias("n_rows"),
                                               F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "day_source").when(F.col("_g") == 1, "day")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "dt", "source", "n_rows")


def per_day_top_sources(staged: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sources with most rows on each day, ties by source (NULL first)."""
    counts = daily_counts(staged)
    w = Window.partitionBy("dt").orderBy(F.col("n_rows").desc(), F.col("source").asc_nulls_first())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("dt", "rank", "source", "n_rows")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def region_pivot(staged: DataFrame, regions=("us-east-1", "eu-west-1", "ap-south-1")) -> DataFrame:
    """One row per source with a count column per known region, missing and other."""
    region = F.col("payload.region")
    known = [_count_if(region == r).alias(r.replace("-", "_")) for r in regions]
    return staged.groupBy("source").agg(
        *known,
        _count_if(region.isNull()).alias("no_region"),
        _count_if(region.isNotNull() & ~region.isin(*regions)).alias("other_region"),
        n_rows().alias("total"))


def sku_first_last_seen(staged: DataFrame) -> DataFrame:
    """Per sku: rows, first and last event time, and distinct UTC days seen."""
    timed = _with_instant(staged).where(F.col("payload.sku").isNotNull())
    return (timed.groupBy(F.col("payload.sku").alias("sku"))
            .agg(n_rows().alias("n_rows"), F.min("_t").alias("first_seen"),
                 F.max("_t").alias("last_seen"),
                 F.count_distinct(F.when(F.col("_t").isNotNull(), F.col("dt")))
                 .alias("active_days")))


def partition_inventory(staged: DataFrame) -> DataFrame:
    """Per dt: rows, distinct landings and the range of event times."""
    timed = _with_instant(staged)
    return timed.groupBy("dt").agg(n_rows().alias("n_rows"),
                                   F.count_distinct("landing_id").alias("n_landings"),
                                   F.min("_t").alias("min_event_ts"),
                                   F.max("_t").alias("max_event_ts"))
