"""Copies of event records that may leave the house.

Ids become keyed pseudonyms (HMAC-SHA256), so whoever lacks the secret can
neither reverse them nor test a guess. The secret lives only in the code sent
to the tasks: as a column expression it would show in query plans and event
logs. Only the id column goes through Python.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.functions.time import iso_date_text

KNOWN_MESSAGES = ("heartbeat", "order_created", "inventory_sync", "payment_failed",
                  "rate_limit_near", "unknown_payload_shape")


def pseudonym(text: Column | str, secret: bytes) -> Column:
    """A stable stand-in for a text under ``secret``: 64 hex digits, NULL for NULL."""
    if not secret:
        raise ValueError("pseudonyms need a secret that is not empty")

    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else hmac.digest(secret, t.encode(), hashlib.sha256).hex())

    return F.pandas_udf(digests, "string")(text)


def shareable_events(records: DataFrame, secret: bytes) -> DataFrame:
    """One row per record without free text, exact times and real ids.

    Messages other than the known ones become ``other``, since an odd message
    may hold anything. Records that are equal stay as repeated rows.
    """
    message = F.when(F.col("message").isin(*KNOWN_MESSAGES) | F.col("message").isNull(), F.col("message")).otherwise("other")
    return records.select(
        pseudonym("event_id", secret).alias("pseudo_id"), iso_date_text("timestamp").alias("dt"),
        "source", message.alias("message"),
        *[F.col(f"payload.{name}").alias(name) for name in ("amount", "region", "sku", "tags")])
