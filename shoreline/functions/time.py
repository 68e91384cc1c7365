"""Time rules of the lake.

An event time is accepted only in ISO-8601 form: ``yyyy-MM-dd``, optionally
followed by ``T`` or a space and ``HH:mm:ss`` with an optional fraction and
an optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset. Text without an offset is
UTC; a date alone is midnight UTC. Anything else (epoch digits, ``03/01/2025``
forms, empty text, impossible dates) gives NULL.

Every expression here fixes the offset in the text before parsing and takes
dates from epoch arithmetic, so results do not depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text: Column | str) -> Column:
    """The instant named by ISO-8601 text, or NULL when the text is not one."""
    t = _col(text)
    explicit = (
        F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(_HAS_OFFSET), t)
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(explicit))


def _whole(micros: Column, unit: int) -> Column:
    """Whole units in ``micros``, rounded down, in integer arithmetic."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(_whole(micros, _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its whole UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(_whole(micros, _MICROS_PER_HOUR) * F.lit(_MICROS_PER_HOUR))


def event_instant(column: Column | str, data_type: DataType | None = None) -> Column:
    """Event time of a time column of either type.

    Text columns follow the ISO rule. Numeric columns hold epoch seconds, as
    JSON numbers in a time column do.
    """
    c = _col(column)
    if data_type is not None and isinstance(data_type, NumericType):
        return F.timestamp_seconds(c.cast("double"))
    if isinstance(data_type, TimestampType):
        return c
    if data_type is not None and not isinstance(data_type, StringType):
        c = c.cast("string")
    return iso_instant(c)


def event_date(column: Column | str, data_type: DataType | None = None) -> Column:
    """Partition date of a time column: the UTC date of its event time."""
    return utc_date(event_instant(column, data_type))


def year_partition_date(year_text: Column | str) -> Column:
    """Partition date of a year column, read as text.

    ``-01-01`` is appended; the result must start with a valid date written
    ``yyyy-MM-dd`` with four year digits, followed by the end of the text or
    by ``T``. ``1999`` gives 1999-01-01 and ``1880-06-15T00:00:00.000`` keeps
    its own date; ``860``, ``1999.0`` and ``1880-06-15`` give NULL.
    """
    padded = F.concat(_col(year_text).cast("string"), F.lit("-01-01"))
    ok = padded.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T|\z)")
    parsed = F.try_to_timestamp(F.substring(padded, 1, 10), F.lit("yyyy-MM-dd"))
    return F.when(ok, F.to_date(parsed))


def iso_date_text(text: Column | str) -> Column:
    """The UTC date of ISO-8601 text, NULL when the text is not one."""
    return utc_date(iso_instant(text))
