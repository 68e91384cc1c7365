"""The raw zone: objects landed under keys.

Each object lives in its own folder under the raw root, named for its key
(``object_key=<escaped key>``). Landing a batch replaces the folders of the
keys it carries and leaves every other key alone, which is Spark's dynamic
partition overwrite: a reused key replaces the earlier object, a new key adds
one. Every object is written by a single task, so it is one file.

The landing log (one row per landing: ``landing_id``, ``object_key``,
``kind``, ``landed_at``) says which landing currently backs each key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEY_COLUMN = "object_key"
EVENT_KINDS = ("events", "events_replay")
FOLDER_LANDINGS = 1000


def current_landings(landings: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """The landing that currently backs each key: latest ``landed_at``,
    ties broken by the larger ``landing_id``."""
    if kinds is not None:
        landings = landings.where(F.col("kind").isin(*kinds))
    latest = F.max_by(F.struct("landing_id", "landed_at", "kind"),
                      F.struct("landed_at", "landing_id"))
    return (landings.groupBy(KEY_COLUMN).agg(latest.alias("c"))
            .select(F.col("c.landing_id").alias("landing_id"), KEY_COLUMN,
                    F.col("c.kind").alias("kind"), F.col("c.landed_at").alias("landed_at")))


def landing_versions(landings: DataFrame) -> DataFrame:
    """Every landing with its successor at the same key.

    ``is_current`` marks the last landing of its key, ``replaced_by`` names the
    next landing at the key (NULL for the last) and ``versions`` counts the
    landings sharing the key.
    """
    by_key = Window.partitionBy(KEY_COLUMN).orderBy("landed_at", "landing_id")
    return (landings
            .withColumn("replaced_by", F.lead("landing_id").over(by_key))
            .withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy(KEY_COLUMN)))
            .select("landing_id", KEY_COLUMN,
                    F.col("replaced_by").isNull().alias("is_current"),
                    "replaced_by", "versions"))


def land_records(records: DataFrame, raw_root: str) -> None:
    """Land JSON records, grouped into objects by ``object_key``.

    Each object becomes one gzipped JSONL file, NULL fields omitted. Keys in
    the batch replace their earlier objects; other keys are kept.
    """
    fields = F.struct(*[c for c in records.columns if c != KEY_COLUMN])
    # As text, records take less room in the shuffle.
    (records.select(KEY_COLUMN, F.to_json(fields).alias("record")).repartition(KEY_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy(KEY_COLUMN)
        .text(raw_root))


def land_lines(lines: DataFrame, raw_root: str, order_column: str = "line_no",
               text_column: str = "line") -> None:
    """Land text objects given as lines, in ``order_column`` order per key.

    Lines are written exactly as given, one per line, into one file per key.
    """
    (lines.repartition(KEY_COLUMN)
        .sortWithinPartitions(KEY_COLUMN, order_column)
        .select(KEY_COLUMN, text_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .partitionBy(KEY_COLUMN)
        .text(raw_root))


def numbered_lines(objects: DataFrame) -> DataFrame:
    """Whole text objects (``value``) as one row per line, with ``line_no`` and ``line``.

    Every object is one row until it is split, so line numbers are exact
    positions in the file, and objects are spread over tasks.
    """
    parts = F.split(F.col("value"), "\n", -1)
    # The writer ends every line with a newline, so the last piece is empty.
    lines = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    others = [c for c in objects.columns if c != "value"]
    return objects.select(*others, F.posexplode(lines).alias("line_no", "line")) \
        .withColumn("line_no", F.col("line_no").cast("bigint"))


def read_landed_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read text objects back as ``(object_key, line_no, line)``."""
    return numbered_lines(spark.read.schema(f"value string, {KEY_COLUMN} string").text(raw_root, wholetext=True))


def land_versions(lines: DataFrame, raw_root: str) -> None:
    """Write each landing's lines as a file of its own, named by ``landing_id``.

    Unlike ``land_lines``, a landing leaves earlier files of its key in place.
    Landings with neighbouring ids share a folder, so that some can be found
    without listing all. Time goes by files rather than bytes, so they are
    spread over a fixed number of tasks however small they are.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (lines.withColumn("landings", _folder("landing_id")).repartition(tasks, "landing_id")
     .sortWithinPartitions("landings", "landing_id", "line_no").select("landings", "landing_id", "line")
     .write.mode("append").option("lineSep", "\n").partitionBy("landings", "landing_id").text(raw_root))


def _folder(landing_id: str) -> Column:
    return F.floor(F.col(landing_id) / FOLDER_LANDINGS)


def read_versions(spark: SparkSession, raw_root: str, landing_ids: list[int]) -> DataFrame:
    """``(landing_id, line_no, line)`` of the given landings; one without lines has no file."""
    schema = "value string, landings long, landing_id long"
    folders = sorted({i // FOLDER_LANDINGS for i in landing_ids})
    try:
        files = (spark.read.schema(schema).option("basePath", raw_root)
                 .text(f"{raw_root}/landings={{{','.join(map(str, folders))}}}", wholetext=True)
                 .where(F.col("landing_id").isin(landing_ids)))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = spark.createDataFrame([], schema)
    return numbered_lines(files.drop("landings"))


def event_objects(records: DataFrame, landings: DataFrame,
                  kinds: tuple[str, ...] = EVENT_KINDS) -> DataFrame:
    """Event records of the current landing of each event key, with the key.

    The records carry ``landing_id``; it is replaced by the key of the
    object that holds them.
    """
    current = current_landings(landings, kinds).select("landing_id", KEY_COLUMN)
    return records.join(current, "landing_id").drop("landing_id")


def land_event_objects(records: DataFrame, landings: DataFrame, raw_root: str,
                       kinds: tuple[str, ...] = EVENT_KINDS) -> None:
    """Land each event landing's records as one JSONL object at its key."""
    land_records(event_objects(records, landings, kinds), raw_root)
