"""Year-dated archive records: staging rules, summaries and checks.

Archive records carry a ``year`` text instead of an event time; staging
dates them 1 January of that year (see
:func:`shoreline.functions.time.year_partition_date`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.functions.time import year_partition_date
from shoreline.operators.sketches import nearest_rank
from shoreline.operators.volumes import n_rows

_MASS = r"^[+-]?[0-9]+([.][0-9]+)?\z"


def with_year_date(records: DataFrame) -> DataFrame:
    return records.withColumn("dt", year_partition_date("year"))


def decade_histogram(records: DataFrame) -> DataFrame:
    """Rows per (decade of dt, fall)."""
    dated = with_year_date(records)
    decade = (F.floor(F.year("dt") / 10) * 10).cast("int")
    return dated.groupBy(decade.alias("decade"), "fall").agg(n_rows().alias("n_rows"))


def parsed_mass(text) -> "F.Column":
    """Mass text as a number when it is a plain signed decimal, else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_MASS), t.cast("double"))


def mass_by_category(records: DataFrame) -> DataFrame:
    """Per category: rows, rows with a mass, total and nearest-rank median mass."""
    massed = records.withColumn("_mass", parsed_mass("mass_g"))
    base = massed.groupBy("category").agg(n_rows().alias("n_rows"), F.count("_mass").alias("n_mass"),
                                         F.sum("_mass").alias("total_mass_g"))
    medians = nearest_rank(massed, ["category"], "_mass", [0.5]) \
        .select(F.col("category").alias("_c"), F.col("p_0").alias("median_mass_g"))
    return base.join(medians, base["category"].eqNullSafe(medians["_c"]), "left").drop("_c")


def undated_year_problem(year) -> "F.Column":
    y = F.col(year) if isinstance(year, str) else year
    return (F.when(y.isNull(), "missing").when(y.rlike(r"^[0-9]+[.][0-9]+\z"), "decimal")
            .when(y.rlike(r"^[0-9]{1,3}\z"), "short_year").otherwise("other"))


def undated_years(records: DataFrame) -> DataFrame:
    """Rows without a year date, per kind of problem, with the smallest example."""
    undated = with_year_date(records).where(F.col("dt").isNull())
    return undated.groupBy(undated_year_problem("year").alias("problem")).agg(
        n_rows().alias("n_rows"), F.min("year").alias("example"))


ARCHIVE_CONTENT = ("category", "fall", "id", "mass_g", "name", "site", "year")


def duplicate_archive_ids(records: DataFrame) -> DataFrame:
    """Ids held by more than one row, with rows, landings and distinct contents."""
    return (records.where(F.col("id").isNotNull()).groupBy("id")
            .agg(n_rows().alias("n_rows"), F.count_distinct("landing_id").alias("n_landings"),
                 F.count_distinct(F.struct(*ARCHIVE_CONTENT)).alias("n_versions"))
            .where(F.col("n_rows") > 1))


def latest_by_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the one greatest in ``order``.

    A max-by aggregate, so each task keeps only its current best row per
    key and a hot key is reduced before it is shuffled.
    """
    cols = [c for c in rows.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct(*order))
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_r"))
            .select(key, "_r.*"))
