"""JSON array documents: one record per element, with positional ingest ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.functions.json import strict_json

INGEST_ID = "_ingest_id"


def is_json_array(body: Column | str) -> Column:
    """True when the text is one valid JSON array."""
    b = F.col(body) if isinstance(body, str) else body
    v = strict_json(b)
    return v.isNotNull() & F.schema_of_variant(v).startswith("ARRAY")


def array_elements(docs: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of every valid array document, with ``pos``
    (0-based, int) and ``element`` as compact JSON text. Invalid documents
    and empty arrays give no rows."""
    valid = docs.where(is_json_array(body))
    pairs = F.arrays_zip(F.from_json(F.col(body), "array<string>").alias("text"),
                         F.from_json(F.col(body), "array<variant>").alias("value"))
    kind = F.schema_of_variant("_e.value")
    # As strings, text elements lose their quotes and a null its name.
    element = (F.when(F.col("_e.text").isNull(), "null")
               .when(kind == "STRING", F.to_json("_e.value")).otherwise(F.col("_e.text")))
    kept = [c for c in docs.columns if c != body]
    return valid.select(*kept, F.posexplode(pairs).alias("pos", "_e")).select(*kept, "pos", element.alias("element"))


def invalid_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Documents that are not one valid JSON array."""
    return docs.where(~is_json_array(body)).drop(body)


def _keys(element: Column) -> Column:
    return F.coalesce(F.json_object_keys(element), F.array().cast("array<string>"))


def with_ingest_id(elements: DataFrame, prefix: str = "rec") -> DataFrame:
    """Add ``_ingest_id``: the element's own value when it has the key
    (NULL stays NULL), else ``<prefix>-<pos>``, pos zero-padded to 5 digits."""
    e = F.col("element")
    present = F.array_contains(_keys(e), INGEST_ID)
    generated = F.format_string("%s-%05d", F.lit(prefix), F.col("pos"))
    own = F.get_json_object(e, f"$.{INGEST_ID}")
    return elements.withColumn(INGEST_ID, F.when(present, own).otherwise(generated)) \
        .withColumn("_has_id", present)


def _json_string(text: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), '"', '\\\\"')
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def with_record(elements: DataFrame) -> DataFrame:
    """``record``: the element as a JSON object carrying its ingest id.

    Elements that already name ``_ingest_id`` are kept as they are; the
    others get the generated id as their first key.
    """
    e = F.col("element")
    n_keys = F.size(_keys(e))
    inserted = F.concat(F.lit('{"_ingest_id":'), _json_string(F.col(INGEST_ID)),
                        F.when(n_keys > 0, F.lit(",")).otherwise(F.lit("")),
                        F.expr("substr(element, 2)"))
    return elements.withColumn("record", F.when(F.col("_has_id"), e).otherwise(inserted))


def element_id(element: str = "element") -> Column:
    return F.get_json_object(F.col(element), "$.id")
