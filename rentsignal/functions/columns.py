"""Column expressions for the stateless listing features.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Interest levels and their encoded labels; every other value is medium.
LOW, MEDIUM, HIGH = 0.0, 1.0, 2.0

#: Exact creation-time layout, ``yyyy-MM-dd HH:mm:ss``.
CREATED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

#: A piece of a description is a maximal run of characters that are neither
#: ASCII punctuation nor ASCII white space (Java's ``\p{Punct}`` and ``\s``).
TOKEN_PIECE = r"[^\p{Punct}\s]+"
TOKEN_DELIMITER_AT_START = r"^[\p{Punct}\s]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_label(interest_level: str | Column = "interest_level") -> Column:
    """``low`` -> 0, ``high`` -> 2, anything else (null and odd spellings) -> 1.

    Case-sensitive and untrimmed on purpose: ``LOW`` and `` low`` are medium.
    """
    c = _col(interest_level)
    return F.when(c == "low", F.lit(LOW)).when(c == "high", F.lit(HIGH)).otherwise(F.lit(MEDIUM))


def label_recognized(interest_level: str | Column = "interest_level") -> Column:
    """True when the level is exactly one of ``low``, ``medium``, ``high``."""
    return F.coalesce(_col(interest_level).isin("low", "medium", "high"), F.lit(False))


def normalize_tag(tag: str | Column) -> Column:
    """Lower-case a tag and delete every ASCII hyphen-minus; nothing is trimmed."""
    return F.replace(F.lower(_col(tag)), F.lit("-"), F.lit(""))


def normalized_tags(tags: str | Column = "features") -> Column:
    """Normalise every entry of a tag list, keeping order and repeats."""
    return F.transform(_col(tags), normalize_tag)


def list_size(values: str | Column) -> Column:
    """Number of entries of a list, repeats and empty strings counted."""
    return F.size(_col(values))


def clamp_bedrooms(bedrooms: str | Column = "bedrooms") -> Column:
    """Bedrooms clamped into [1, 4]; null stays null."""
    c = _col(bedrooms)
    return F.when(c > 4, F.lit(4.0)).when(c < 1, F.lit(1.0)).otherwise(c.cast("double"))


def clamp_bathrooms(bathrooms: str | Column = "bathrooms") -> Column:
    """Bathrooms capped at 2 with no lower bound; null stays null."""
    c = _col(bathrooms)
    return F.when(c > 2, F.lit(2.0)).otherwise(c.cast("double"))


def price_per_unit(
    price: str | Column = "price",
    bedrooms: str | Column = "bedrooms",
    bathrooms: str | Column = "bathrooms",
) -> Column:
    """Rent over a room-weighted size: ``price / (1 + nbed + 0.5 * nbath)``."""
    return _col(price) / (F.lit(1.0) + clamp_bedrooms(bedrooms) + F.lit(0.5) * clamp_bathrooms(bathrooms))


def description_tokens(description: str | Column = "description") -> Column:
    """Number of pieces Java's ``split("[\\p{Punct}\\s]+")`` returns.

    Java drops trailing empty pieces and keeps a leading one, so: the empty
    text gives 1, a text of delimiters only gives 0, otherwise the number of
    non-delimiter runs plus one when the text starts with a delimiter.
    """
    c = _col(description)
    pieces = F.regexp_count(c, F.lit(TOKEN_PIECE))
    leading = F.when(c.rlike(TOKEN_DELIMITER_AT_START), F.lit(1)).otherwise(F.lit(0))
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c == "", F.lit(1))
        .when(pieces == 0, F.lit(0))
        .otherwise(pieces + leading)
        .cast("int")
    )


def created_valid(created: str | Column = "created") -> Column:
    """True when ``created`` is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time.

    The check is arithmetic on the digits, read as wall-clock time with no
    zone, so times inside daylight-saving gaps are valid.
    """
    c = _col(created)
    year = F.substring(c, 1, 4).cast("int")
    month = F.substring(c, 6, 2).cast("int")
    day = F.substring(c, 9, 2).cast("int")
    hour = F.substring(c, 12, 2).cast("int")
    minute = F.substring(c, 15, 2).cast("int")
    second = F.substring(c, 18, 2).cast("int")
    shaped = F.coalesce(c.rlike(CREATED_PATTERN), F.lit(False))
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return (
        F.when(~shaped, F.lit(False))
        .when((month < 1) | (month > 12), F.lit(False))
        .when((day < 1) | (day > month_days), F.lit(False))
        .otherwise((hour <= 23) & (minute <= 59) & (second <= 59))
    )


def created_part(created: str | Column, part: str) -> Column:
    """Month, day of month or hour of a valid creation time, as a double."""
    c = _col(created)
    start = {"month": 6, "day": 9, "hour": 12}[part]
    return F.when(created_valid(c), F.substring(c, start, 2).cast("double"))


def row_is_valid(description: str | Column = "description", created: str | Column = "created") -> Column:
    """A listing can be featurised when it has a description and a valid time."""
    return _col(description).isNotNull() & created_valid(created)
