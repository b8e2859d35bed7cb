"""Column expressions shared by the analyses.

Every function returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatwise.functions.categories import PUBLISHED

ColumnOrName = Column | str

# Month text of exactly four digits, a hyphen and two digits.
MONTH_SHAPE = r"^[0-9]{4}-[0-9]{2}\z"
# The same, with the month restricted to 01-12.
VALID_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# Surrounding white space of any Unicode kind.
_EDGE_SPACE = r"(?U)^[\s\p{Z}\x{1C}-\x{1F}]+|[\s\p{Z}\x{1C}-\x{1F}]+$"

EARTH_RADIUS_KM = 6371.0088


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_prefix(month: ColumnOrName = "month") -> Column:
    """The first four characters of the month text, unvalidated.

    A null month gives a null year and ``'bad-value'`` gives ``'bad-'``.
    """
    return F.substring(_col(month), 1, 4)


def month_shaped(month: ColumnOrName = "month") -> Column:
    """True when the month is ``YYYY-MM`` with digits (null month is false)."""
    return F.coalesce(_col(month).rlike(MONTH_SHAPE), F.lit(False))


def month_valid(month: ColumnOrName = "month") -> Column:
    """True when the month is ``YYYY-MM`` with digits and MM in 01-12."""
    return F.coalesce(_col(month).rlike(VALID_MONTH), F.lit(False))


def month_index(month: ColumnOrName = "month") -> Column:
    """Months since year 0 (``year * 12 + month - 1``) of a ``YYYY-MM`` text."""
    m = _col(month)
    return (F.substring(m, 1, 4).cast("int") * 12
            + F.substring(m, 6, 2).cast("int") - 1)


def month_text(index: ColumnOrName) -> Column:
    """Inverse of :func:`month_index`: ``YYYY-MM`` text of a month number."""
    i = _col(index)
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"),
                           (F.pmod(i, F.lit(12)) + 1).cast("int"))


def in_set(column: ColumnOrName, values: Iterable[str]) -> Column:
    """Exact, case-sensitive membership; null is never a member."""
    vals = list(values)
    c = _col(column)
    if len(vals) == 1:
        return c == F.lit(vals[0])
    return c.isin(vals)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as a double, null for a null or zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_up(value: ColumnOrName, scale: int = 3) -> Column:
    """Round half away from zero on the shortest decimal form (1001/2000 gives 0.501)."""
    return F.round(_col(value), scale)


def strip_unicode(text: ColumnOrName) -> Column:
    """Remove surrounding white space of any Unicode kind."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def canonical_crime_type(crime_type: ColumnOrName = "crime_type",
                         names: Iterable[str] = PUBLISHED) -> Column:
    """The published category equal to the text after trimming and ignoring case, else null."""
    pairs = []
    for name in names:
        pairs += [F.lit(name.lower()), F.lit(name)]
    lookup = F.create_map(*pairs)
    key = F.lower(strip_unicode(crime_type))
    return F.when(key.isNull(), F.lit(None).cast("string")).otherwise(
        F.try_element_at(lookup, key))


def street_of(location: ColumnOrName = "location", prefix: str = "On or near ") -> Column:
    """The location text after an exact leading prefix, null when the prefix is absent."""
    loc = _col(location)
    return F.when(loc.startswith(prefix), F.substring(loc, len(prefix) + 1, 1 << 30))


def decimal_floor_100(value: ColumnOrName) -> Column:
    """``floor(100 * x)`` evaluated on the shortest decimal form of a double.

    Casting through the decimal text keeps 51.59 in cell 5159, where binary
    multiplication would give 5158. NaN and infinities give null.
    """
    v = _col(value)
    dec = v.cast("string").try_cast("decimal(38,18)")
    return F.floor(dec * F.lit(100)).cast("int")


def haversine_km(lat1: ColumnOrName, lon1: ColumnOrName,
                 lat2: ColumnOrName, lon2: ColumnOrName,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
