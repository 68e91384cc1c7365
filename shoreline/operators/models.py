"""Learned reports: message classifier, volume forecast and sku segments.

All three train with Spark ML or plain aggregations, so training data never
passes through the driver; only fitted coefficients do.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.operators.payload import raw_blob_kind
from shoreline.operators.volumes import gap_free_daily, n_rows

MESSAGE_LABELS = ("heartbeat", "order_created", "inventory_sync", "payment_failed",
                  "rate_limit_near", "unknown_payload_shape")


def message_features(records: DataFrame) -> DataFrame:
    """Model inputs from every column but the message."""
    p = F.col("payload")
    return records.select(
        "*",
        F.coalesce(F.col("source"), F.lit("<null>")).alias("f_source"),
        F.coalesce(p["region"], F.lit("<null>")).alias("f_region"),
        raw_blob_kind("raw_blob").alias("f_blob"),
        F.coalesce(p["amount"], F.lit(0.0)).alias("f_amount"),
        p["amount"].isNull().cast("double").alias("f_no_amount"),
        F.coalesce(F.size(p["tags"]), F.lit(0)).cast("double").alias("f_n_tags"),
        p["nested"].isNotNull().cast("double").alias("f_nested"),
        *[F.coalesce(F.array_contains(p["tags"], t), F.lit(False)).cast("double").alias(f"f_tag_{t}")
          for t in ("trial", "vip", "repeat", "new")])


def classify_missing_messages(records: DataFrame, holdout_pattern: str = "[012]$"):
    """Train on labelled rows, report held-out accuracy against the per-source
    majority baseline, and predict a label for every row without a message.

    Returns ``(predictions, metrics)``; metrics is a dict with
    ``accuracy`` and ``baseline_accuracy`` on the held-out rows.
    """
    feats = message_features(records)
    labelled = feats.where(F.col("message").isin(*MESSAGE_LABELS))
    held = F.coalesce(F.col("event_id").rlike(holdout_pattern), F.lit(False))
    train, test = labelled.where(~held), labelled.where(held)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep")
                for c in ("f_source", "f_region", "f_blob")]
    label = StringIndexer(inputCol="message", outputCol="label", stringOrderType="alphabetAsc")
    onehot = OneHotEncoder(inputCols=[f"{c}_i" for c in ("f_source", "f_region", "f_blob")],
                           outputCols=["f_source_v", "f_region_v", "f_blob_v"], handleInvalid="keep")
    numeric = ["f_amount", "f_no_amount", "f_n_tags", "f_nested",
               "f_tag_trial", "f_tag_vip", "f_tag_repeat", "f_tag_new"]
    assemble = VectorAssembler(inputCols=["f_source_v", "f_region_v", "f_blob_v", *numeric],
                               outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(maxIter=60, regParam=0.0005, family="multinomial")
    model = Pipeline(stages=[*indexers, label, onehot, assemble, scale, lr]).fit(train)
    labels = model.stages[len(indexers)].labelsArray[0]
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_message", labels=labels)

    scored = to_text.transform(model.transform(test))
    majority = (train.groupBy("source", "message").agg(n_rows().alias("n"))
                .withColumn("_r", F.row_number().over(
                    Window.partitionBy("source").orderBy(F.col("n").desc(), F.col("message"))))
                .where(F.col("_r") == 1).select(F.col("source").alias("_s"),
                                                F.col("message").alias("baseline")))
    overall = train.groupBy("message").agg(n_rows().alias("n")).orderBy(
        F.col("n").desc(), "message").first()["message"]
    compared = scored.join(majority, scored["source"].eqNullSafe(majority["_s"]), "left")
    stats = compared.agg(
        F.avg((F.col("predicted_message") == F.col("message")).cast("double")).alias("accuracy"),
        F.avg((F.coalesce("baseline", F.lit(overall)) == F.col("message")).cast("double"))
        .alias("baseline_accuracy"),
        n_rows().alias("n_held_out")).first().asDict()

    missing = feats.where(F.col("message").isNull())
    predictions = to_text.transform(model.transform(missing)).select(
        "landing_id", "event_id", "predicted_message")
    return predictions, stats


def _per_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
    """Left join on ``source`` and ``more``; a NULL source is a source."""
    keys = ("source", *more)
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(renamed, same, "left").drop(*[f"_{k}" for k in keys])


def extend_series(series: DataFrame, horizon_days: int) -> DataFrame:
    """Continue each source's gap-free ``(source, dt, n_rows)`` by a linear
    trend scaled by day-of-week factors.

    The fit uses only per-source sums, so it is one aggregation; day-of-week
    factors are a second, small one.
    """
    x = F.datediff("dt", F.lit("2000-01-01")).cast("double")
    series = series.withColumn("x", x).withColumn("y", F.col("n_rows").cast("double"))
    fit = series.groupBy("source").agg(
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), F.max("dt").alias("last_dt"))
    trend = F.greatest(F.col("mean_y") + F.col("slope") * (F.col("x") - F.col("mean_x")), F.lit(0.0))
    dow = (_per_source(series, fit).withColumn("trend", trend).groupBy("source", F.dayofweek("dt").alias("dow"))
           .agg((F.sum("y") / F.greatest(F.sum("trend"), F.lit(1e-9))).alias("dow_factor")))
    future = (fit.withColumn("dt", F.explode(F.sequence(F.date_add("last_dt", 1), F.date_add("last_dt", horizon_days))))
              .withColumn("x", x).withColumn("trend", trend).withColumn("dow", F.dayofweek("dt")))
    factor = F.coalesce("dow_factor", F.lit(1.0))
    return _per_source(future, dow, "dow").select(
        "source", "dt", "trend", factor.alias("dow_factor"), (F.col("trend") * factor).alias("forecast_rows"))


def forecast_daily_volume(staged: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast each source's rows per day for ``horizon_days`` past its last day.

    ``held_out_error`` says how far to trust it: the same forecast made without
    the last ``horizon_days``, its absolute errors summed and divided by the
    rows of those days. NULL for a source with no earlier days.
    """
    series = gap_free_daily(staged).select("source", F.col("dt").cast("date").alias("dt"), "n_rows")
    last = series.groupBy("source").agg(F.date_sub(F.max("dt"), horizon_days).alias("cut"))
    known = _per_source(series, last).where(F.col("dt") <= F.col("cut")).drop("cut")
    errors = (_per_source(extend_series(known, horizon_days), series, "dt").groupBy("source")
              .agg(F.try_divide(F.sum(F.abs(F.col("forecast_rows") - F.col("n_rows"))), F.sum("n_rows")).alias("held_out_error")))
    return _per_source(extend_series(series, horizon_days), errors)


def sku_profiles(staged: DataFrame, tags: list[str], regions: list[str]) -> DataFrame:
    """Per sku: tag shares, region shares, average amount and row count."""
    p = F.col("payload")
    aggs = [n_rows().alias("n_rows"), F.avg(p["amount"]).alias("avg_amount")]
    aggs += [F.avg(F.coalesce(F.array_contains(p["tags"], t), F.lit(False)).cast("double"))
             .alias(f"tag_{i}") for i, t in enumerate(tags)]
    aggs += [F.avg(p["region"].eqNullSafe(r).cast("double")).alias(f"region_{i}") for i, r in enumerate(regions)]
    aggs.append(F.avg(p["region"].isNull().cast("double")).alias("region_none"))
    return (staged.where(p["sku"].isNotNull()).groupBy(p["sku"].alias("sku")).agg(*aggs)
            .fillna(0.0))


def cluster_skus(profiles: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means segments over standardised sku profiles."""
    inputs = [c for c in profiles.columns if c not in ("sku", "n_rows")]
    assemble = VectorAssembler(inputCols=inputs, outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=40, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assemble, scale, kmeans]).fit(profiles)
    return model.transform(profiles).select("sku", "segment", "n_rows", "avg_amount", *inputs[1:])
