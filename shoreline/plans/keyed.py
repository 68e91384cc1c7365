"""Tables with one current row per key, refreshed by merging new landings.

Keys are hashed into a fixed number of buckets. A merge reads and rewrites
only the buckets its keys fall in, as a new version beside the old ones, and
then commits: the log names the buckets of each version, and a reader takes
the newest version of each bucket. The landings merged so far are stored with
each version, so a landing is merged exactly once however the arrivals are
grouped, and a merge that died before its commit leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.operators.archive import latest_by_key
from shoreline.sources.tables import rows_or_none
from shoreline.sources.zones import ZONE_CODEC


class KeyedTable:
    """A table at ``path`` keyed by ``key``.

    ``order`` names the columns that decide which row of a key is newest (for
    landings: ``landed_at`` then ``landing_id``). ``buckets`` is fixed when
    the table is created; aim at buckets of about a gigabyte.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: list[str], buckets: int = 16):
        self.spark, self.path, self.key, self.order, self.buckets = spark, path.rstrip("/"), key, order, buckets

    def committed(self) -> dict[int, int]:
        """The newest version of each bucket."""
        log = rows_or_none(self.spark, f"{self.path}/_log", "version long, bucket int")
        if log is None:
            return {}
        return {r.bucket: r.version for r in log.groupBy("bucket").agg(F.max("version").alias("version")).collect()}

    def _read(self, versions: dict[int, int]) -> DataFrame | None:
        if not versions:
            return None
        folders = [f"{self.path}/version={v}/bucket={b}" for b, v in versions.items()]
        return self.spark.read.option("basePath", self.path).parquet(*folders).drop("version")

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first merge."""
        current = self._read(self.committed())
        return None if current is None else current.drop("bucket")

    def merge(self, rows: DataFrame) -> bool:
        """Upsert the rows of landings not merged before; False if there are none.

        Rows without key are left out.
        """
        versions = self.committed()
        version = max(versions.values(), default=-1) + 1
        merged = rows_or_none(self.spark, f"{self.path}/_landings", "landing_id long, version long")
        if merged is not None:
            rows = rows.join(merged.where(F.col("version") < version).select("landing_id"), "landing_id", "left_anti").select(rows.columns)
        landings = rows.select("landing_id").distinct()
        rows = rows.where(F.col(self.key).isNotNull()).withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return False
        current = self._read({b: versions[b] for b in touched if b in versions})
        (latest_by_key(rows if current is None else rows.unionByName(current), self.key, self.order)
         .write.mode("overwrite").option("compression", ZONE_CODEC).partitionBy("bucket").parquet(f"{self.path}/version={version}"))
        landings.write.mode("overwrite").parquet(f"{self.path}/_landings/version={version}")
        (self.spark.createDataFrame([(version, b) for b in touched], "version long, bucket int")
         .coalesce(1).write.mode("append").parquet(f"{self.path}/_log"))
        return True
