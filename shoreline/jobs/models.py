"""Learned reports over the event records."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.jobs.common import staged_events, table
from shoreline.operators import models
from shoreline.session import new_run_folder


def missing_message_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the message of records that lack one; held-out accuracy and
    the per-source majority baseline are stored beside the predictions."""
    predictions, stats = models.classify_missing_messages(table(spark, data_dir, "event_records"))
    root = new_run_folder(spark, "missing_message_classifier")
    spark.createDataFrame([(json.dumps(stats),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{root}/metrics")
    predictions.write.mode("overwrite").parquet(f"{root}/predictions")
    return spark.read.parquet(f"{root}/predictions")


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each source's daily rows for the four weeks after its last day."""
    return models.forecast_daily_volume(staged_events(spark, data_dir), 28)


def sku_tag_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment skus by tag, region and amount profile with k-means."""
    staged = staged_events(spark, data_dir)
    # Tag and region vocabularies are as small as the feeds' enumerations.
    tags = sorted(r.t for r in staged.select(F.explode("payload.tags").alias("t")).distinct().collect())
    regions = sorted(r.r for r in staged.select(F.col("payload.region").alias("r"))
                     .where("r IS NOT NULL").distinct().collect())
    return models.cluster_skus(models.sku_profiles(staged, tags, regions))
