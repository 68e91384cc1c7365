"""Data-quality checks on event records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.functions.time import iso_date_text
from shoreline.operators.volumes import n_rows

_DIGITS = r"^[0-9]+\z"


def timestamp_form(ts: Column | str) -> Column:
    """Textual form of a timestamp: null, empty, iso_offset, iso_z, iso_space,
    date_only, epoch_digits or other (the first that applies)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    base = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    clock = r"[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
    return (F.when(t.isNull(), "null").when(F.length(t) == 0, "empty")
            .when(t.rlike(base + "T" + clock + r"[+-][0-9]{2}:[0-9]{2}\z"), "iso_offset")
            .when(t.rlike(base + "T" + clock + r"Z\z"), "iso_z")
            .when(t.rlike(base + " " + clock + r"\z"), "iso_space")
            .when(t.rlike(base + r"\z"), "date_only")
            .when(t.rlike(_DIGITS), "epoch_digits")
            .otherwise("other"))


def timestamp_format_audit(records: DataFrame) -> DataFrame:
    """Per (source, timestamp form): rows and rows that yield a partition date."""
    return (records.groupBy("source", timestamp_form("timestamp").alias("form"))
            .agg(n_rows().alias("n_rows"),
                 F.count(iso_date_text("timestamp")).alias("n_dated")))


def undated_reason(ts: Column | str) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return (F.when(t.isNull(), "missing").when(F.length(t) == 0, "empty")
            .when(t.rlike(_DIGITS), "epoch_digits").otherwise("other"))


def undated_rows(records: DataFrame, landings: DataFrame) -> DataFrame:
    """Rows with no partition date, per (landing, reason), with an example."""
    undated = records.where(iso_date_text("timestamp").isNull())
    groups = undated.groupBy("landing_id", undated_reason("timestamp").alias("reason")).agg(
        n_rows().alias("n_rows"), F.min("timestamp").alias("example"))
    keys = landings.select("landing_id", "object_key")
    return groups.join(keys, "landing_id", "left").select(
        "landing_id", "object_key", "reason", "n_rows", "example")


CONTENT_COLUMNS = ("event_id", "message", "payload", "raw_blob", "source", "timestamp")


def duplicate_ids(records: DataFrame, key: str = "event_id",
                  content: tuple[str, ...] = CONTENT_COLUMNS) -> DataFrame:
    """Keys held by more than one row, with rows, landings and distinct contents."""
    present = [c for c in content if c in records.columns]
    return (records.where(F.col(key).isNotNull()).groupBy(key)
            .agg(n_rows().alias("n_rows"), F.count_distinct("landing_id").alias("n_landings"),
                 F.count_distinct(F.struct(*present)).alias("n_versions"))
            .where(F.col("n_rows") > 1))


def normalize_source(c: Column) -> Column:
    return F.regexp_replace(F.lower(F.regexp_replace(c, r"\A\s+|\s+\z", "")), "-", "_")


def feed_registry_check(records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Each event source against the feed registry, plus silent registered feeds."""
    seen = records.groupBy("source").agg(n_rows().alias("n_rows"))
    registry = feeds.select(F.col("source").alias("_reg"), "active")
    exact = seen.join(registry, seen["source"] == registry["_reg"], "left")
    near = F.broadcast(registry.select(F.col("_reg").alias("_near"),
                                       normalize_source(F.col("_reg")).alias("_norm")))
    matched = exact.join(near, (exact["_reg"].isNull())
                         & (normalize_source(exact["source"]) == near["_norm"]), "left")
    status = (F.when(F.col("_reg").isNotNull() & F.col("active"), "registered")
              .when(F.col("_reg").isNotNull(), "inactive")
              .when(F.col("_near").isNotNull(), "near_match").otherwise("unknown"))
    observed = matched.select("source", status.alias("status"),
                              F.coalesce("_reg", "_near").alias("matched_source"), "n_rows")
    silent = registry.join(seen, registry["_reg"] == seen["source"], "left_anti").select(
        F.col("_reg").alias("source"), F.lit("silent").alias("status"),
        F.col("_reg").alias("matched_source"), F.lit(0).cast("bigint").alias("n_rows"))
    return observed.unionByName(silent)


COMPLETENESS_FIELDS = ("event_id", "timestamp", "message", "payload", "payload.amount",
                       "payload.region", "payload.sku", "payload.tags", "raw_blob")


def column_completeness(records: DataFrame, fields=COMPLETENESS_FIELDS) -> DataFrame:
    """Per (source, field): rows, NULL rows and the NULL share, in one pass."""
    sums = [F.sum(F.col(f).isNull().cast("int")).cast("bigint").alias(f"n{i}")
            for i, f in enumerate(fields)]
    wide = records.groupBy("source").agg(n_rows().alias("n_rows"), *sums)
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"n{i}").alias("n_null"))
                                for i, f in enumerate(fields)]))
    long = wide.select("source", "n_rows", pairs.alias("p"))
    return long.select("source", F.col("p.field").alias("field"), "n_rows",
                       F.col("p.n_null").alias("n_null"),
                       (F.col("p.n_null") / F.col("n_rows")).alias("null_share"))


def sku_catalog_check(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Status of every row's sku against the catalog, counted per (status, sku)."""
    products = catalog.select(F.col("sku").alias("_exact"), "discontinued")
    upper = catalog.select(F.col("sku").alias("_upper"))
    rows = staged.select(F.col("payload.sku").alias("sku"), "dt")
    joined = (rows.join(products, rows["sku"] == products["_exact"], "left")
              .join(upper, (F.col("_exact").isNull()) & (F.upper(rows["sku"]) == upper["_upper"]),
                    "left"))
    status = (F.when(F.col("sku").isNull(), "missing")
              .when(F.col("_exact").isNull() & F.col("_upper").isNotNull(), "case")
              .when(F.col("_exact").isNull(), "unknown")
              .when(F.col("discontinued").isNotNull() & (F.col("dt") > F.col("discontinued")),
                    "discontinued")
              .otherwise("ok"))
    return joined.groupBy(status.alias("status"), "sku").agg(n_rows().alias("n_rows"))


def amount_range_violations(staged: DataFrame, low: float = 0.5, high: float = 500.0) -> DataFrame:
    """Rows per (dt, source, problem) whose amount is missing or out of range."""
    amount = F.col("payload.amount")
    problem = (F.when(amount.isNull(), "missing").when(amount < low, "below_range")
               .when(amount > high, "above_range"))
    return (staged.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .groupBy("dt", "source", "problem").agg(n_rows().alias("n_rows")))
