"""Scalar column functions.

All parsing is lenient by construction (``try_*`` casts behind a shape check),
so results never depend on the session's ANSI setting or time zone: reading
times are local wall-clock text and stay zoneless.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.schemas import AQI_BANDS, AQI_TOP_CATEGORY, AQI_UNKNOWN

ColumnLike = Column | str

# Shapes checked before casting; \z anchors at the very end of the text.
_DAY_FIRST = r"^\d{2}-\d{2}-\d{2}\z"
_ISO_DAY_PREFIX = r"^\d{4}-\d{2}-\d{2}"
_MINUTE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}\z"
_MINUTE_OPT_SECONDS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?\z"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_NAN = r"^(?i)nan\z"
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)\z"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_date(c: ColumnLike) -> Column:
    """Day-first ``dd-MM-yy`` text (two digits each, year 2000+yy) as ISO text.

    Anything else - unpadded parts, ISO input, impossible days, blanks - is NULL.
    """
    c = _col(c)
    parsed = F.try_to_date(c, "dd-MM-yy")
    return F.when(c.rlike(_DAY_FIRST), F.date_format(parsed, "yyyy-MM-dd"))


def parse_measure(c: ColumnLike) -> Column:
    """Measure text as a double: trimmed decimal text or NaN; other text is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL) | t.rlike(_NAN), t.try_cast("double"))


def reading_date(c: ColumnLike) -> Column:
    """Calendar day of a reading time, leniently: trimmed text starting yyyy-MM-dd."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_ISO_DAY_PREFIX), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def reading_hour(c: ColumnLike) -> Column:
    """Hour 0-23 of a local date-time text with optional seconds, else NULL."""
    t = F.trim(_col(c))
    ts = F.when(t.rlike(_MINUTE_OPT_SECONDS), t.try_cast("timestamp_ntz"))
    return F.hour(ts).cast("int")


def is_strict_minute(c: ColumnLike) -> Column:
    """True when the text is exactly yyyy-MM-ddTHH:mm naming a real minute."""
    return strict_minute(c).isNotNull()


def strict_minute(c: ColumnLike) -> Column:
    """Exact ``yyyy-MM-ddTHH:mm`` text as a zoneless timestamp, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_MINUTE), c.try_cast("timestamp_ntz"))


def parse_observed_at(c: ColumnLike) -> Column:
    """Strict parse of a reading time: NULL stays NULL, other bad text raises."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(
            strict_minute(c),
            F.raise_error(F.concat(F.lit("reading time is not yyyy-MM-ddTHH:mm: "), c)).cast(
                "timestamp_ntz"
            ),
        )
    )


def parse_iso_date(c: ColumnLike) -> Column:
    """ISO day text as a date (NULL when it does not parse)."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def parse_offset_instant(c: ColumnLike) -> Column:
    """ISO instant text with offset +00:00 or Z as a zoneless UTC timestamp."""
    c = _col(c)
    body = F.regexp_replace(c, r"(Z|\+00:00)\z", "")
    return F.when(c.rlike(_INSTANT), body.try_cast("timestamp_ntz"))


def day_of(c: ColumnLike) -> Column:
    """Day of a (zoneless) timestamp."""
    return F.to_date(_col(c))


def round_measure(c: ColumnLike, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``, never banker's rounding)."""
    return F.round(_col(c), digits)


def first_present(*cols: ColumnLike) -> Column:
    """First non-NULL of the columns; NULL only when all are NULL (NaN counts)."""
    return F.coalesce(*[_col(c) for c in cols])


def aqi_category(c: ColumnLike) -> Column:
    """Health category of a US AQI value by the standard bands."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(AQI_UNKNOWN))
    for bound, label in AQI_BANDS:
        expr = expr.when(c <= bound, F.lit(label))
    return expr.otherwise(F.lit(AQI_TOP_CATEGORY))


def run_slot(ts: ColumnLike) -> tuple[Column, Column]:
    """Bronze slot of a run start time: ISO day text and two-digit hour.

    Zoneless times are taken as stored, whatever the session's time zone.
    """
    ts = _col(ts)
    return F.to_date(ts).cast("string"), F.lpad(F.hour(ts).cast("string"), 2, "0")
