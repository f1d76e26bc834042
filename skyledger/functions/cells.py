"""Typing and normalising the text cells of CSV exports.

Patterns (applied to the whole cell):

* digits only: one or more ASCII digits, nothing else;
* integer: optional sign and digits, surrounding white space allowed;
* decimal number: optional sign, digits with an optional point (or a
  point and digits), optional exponent, surrounding white space allowed.

Float text is the shortest that reads back as the same number, with a point
and never with an exponent (``-6.0``, ``1.5``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Float text as :func:`shortest_text` writes it, of 15 digits at most: no two
#: of these stand for the same double, so none can be shorter.
FLOAT_TEXT = r"^-?(?=[0-9.]{3,16}\z)(0|[1-9][0-9]*)\.(0|[0-9]*[1-9])\z"

#: Significant digits that may be needed to tell floats of each type apart.
#: The least of them writes every number that a shorter text stands for.
FLOAT_DIGITS = {"double": (15, 16, 17), "float": (6, 7, 8, 9)}


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_digits(c: Column) -> Column:
    return c.rlike(DIGITS)


def is_integer(c: Column) -> Column:
    return strip_space(c).rlike(INTEGER)


def is_decimal(c: Column) -> Column:
    return strip_space(c).rlike(DECIMAL)


def plain_digits(c: Column) -> Column:
    """A digit string without leading zeros (``007`` -> ``7``)."""
    return F.regexp_replace(c, r"^0+(?=[0-9])", "")


def _bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def shortest_text(number: Column, kind: str) -> Column:
    """Shortest text that reads back as the same ``number`` of type ``kind``
    (``double`` or ``float``).  NULL and NaN give NULL.

    Spark's own cast to text switches to exponents from 10^7 on, and some Java
    versions write more digits than needed."""

    def scientific(x: Column) -> Column:
        *fewer, most = [F.format_string(f"%.{digits - 1}e", x.cast("double")) for digits in FLOAT_DIGITS[kind]]
        return F.coalesce(*[F.when(text.cast(kind) == x, text) for text in fewer], most)

    def positional(text: Column) -> Column:
        digits = F.regexp_replace(text, r"^-|\.|0*e.*", "")
        exponent = F.regexp_extract(text, "e(.*)", 1).cast("int")
        # Zeros on both sides, as far as the point is away from the digits.
        padded = F.concat(F.repeat(F.lit("0"), -exponent), F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0"))
        point = F.greatest(exponent, F.lit(0)) + 1
        sign = F.when(text.startswith("-"), "-").otherwise("")
        return F.concat(sign, F.substring(padded, F.lit(1), point), F.lit("."), F.substring(padded, point + 1, F.length(padded)))

    plain = number.cast("string")
    infinite = F.abs(number) == float("inf")
    # So few digits stand for no other number, so no shorter text exists.
    short = (F.length(plain) <= FLOAT_DIGITS[kind][0] + 1) & ~plain.contains("E")
    return (
        F.when(number.isNull() | F.isnan(number), None)
        .when(infinite, F.when(number > 0, "inf").otherwise("-inf"))
        .when(short, plain)
        .otherwise(_bound(_bound(number, scientific), positional))
    )


def normalize_cell(c: Column) -> Column:
    """Digits-only -> integer text; decimal number -> float text with a
    point; anything else -> trimmed text."""

    def other(t: Column) -> Column:
        number = _bound(t.try_cast("double"), lambda x: shortest_text(x, "double"))
        return F.when(t.rlike(DECIMAL), number).otherwise(t)

    # Most cells are done after one look; the rest is dearer.
    return (
        F.when((c == "") | c.rlike(FLOAT_TEXT), c)
        .when(is_digits(c), plain_digits(c))
        .otherwise(_bound(strip_space(c), other))
    )


def strict_int(c: Column) -> tuple[Column, Column]:
    """(value, ok): empty -> NULL and ok; integer text -> value; else not ok."""
    t = strip_space(c)
    value = F.when(t.rlike(INTEGER), t.try_cast("int"))
    ok = (c == "") | value.isNotNull()
    return F.when(c != "", value), ok


def strict_double(c: Column) -> tuple[Column, Column]:
    t = strip_space(c)
    value = F.when(t.rlike(DECIMAL), t.try_cast("double"))
    ok = (c == "") | value.isNotNull()
    return F.when(c != "", value), ok


def strict_date(c: Column) -> tuple[Column, Column]:
    value = F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
    ok = (c == "") | value.isNotNull()
    return F.when(c != "", value), ok


def lenient_int(c: Column) -> Column:
    t = strip_space(c)
    return F.when(t.rlike(INTEGER), t.try_cast("int"))


def lenient_double(c: Column) -> Column:
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def lenient_label(c: Column) -> Column:
    return F.when(strip_space(c) == "", F.lit("Unknown")).otherwise(c)


def csv_quote(c: Column) -> Column:
    """Quote a cell for CSV, doubling inner quotes."""
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def csv_minimal(c: Column) -> Column:
    """Quote only cells holding a separator, quote or line break."""
    return F.when(c.rlike('[,"\\r\\n]'), csv_quote(c)).otherwise(c)
