"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits, an optional '.', then zero or more digits, matching
# the whole value.  '\z' is the true end: Java's '$' also accepts a final newline.
UNSIGNED_DECIMAL = r"^[0-9]+[.]?[0-9]*\z"

# A number with optional sign, decimals and exponent, matching the whole value.
SIGNED_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def hashed_id(*parts: Column, sep: str = "_") -> Column:
    """First 20 lower-case hex digits of MD5 over the UTF-8 text of the parts joined by ``sep``."""
    text = parts[0] if len(parts) == 1 else F.concat_ws(sep, *parts)
    return F.substring(F.md5(text), 1, 20)


def unsigned_decimal(value: Column) -> Column:
    """The value as double when it is an unsigned decimal text, else null."""
    return F.when(value.rlike(UNSIGNED_DECIMAL), value.try_cast("double"))


def signed_number(value: Column) -> Column:
    """The value as double when it reads as a (signed, exponent) number, else null."""
    return F.when(value.rlike(SIGNED_NUMBER), F.trim(value).try_cast("double"))


def round_half_even(value: Column, digits: int) -> Column:
    """Round with halves to even after scaling the binary value (NumPy's rule).

    ``round`` and ``bround`` work on the decimal expansion instead, which
    differs for values such as 2.675.  The value is first snapped to 9
    decimals, so that a mean that lies on a tie in decimal (0.4935) rounds the
    same whatever order its sum was accumulated in.
    """
    scale = float(10 ** digits)
    return F.rint(F.round(value, 9) * F.lit(scale)) / F.lit(scale)


def has_non_space(text: Column) -> Column:
    """True when the text holds a character that is not Unicode white space."""
    return text.rlike(r"(?U)\S")


def json_scalar_text(js: Column) -> Column:
    """Text of a compact JSON value the way the extraction step stores it.

    Strings are unquoted and unescaped, ``true``/``false`` become ``True``/``False``,
    numbers keep their shortest round-trip form (non-finite ones print as nan,
    inf, -inf), arrays and objects stay compact JSON, and JSON ``null`` gives null.
    """
    return (
        F.when(js.isNull() | (js == "null"), F.lit(None).cast("string"))
        .when(js.startswith('"'), F.get_json_object(F.concat(F.lit('{"v":'), js, F.lit("}")), "$.v"))
        .when(js == "true", F.lit("True"))
        .when(js == "false", F.lit("False"))
        .when(js == "NaN", F.lit("nan"))
        .when(js == "Infinity", F.lit("inf"))
        .when(js == "-Infinity", F.lit("-inf"))
        .otherwise(js)
    )


def json_truthy(js: Column) -> Column:
    """True unless the compact JSON value is null, "", a numeric zero, false, [] or {}."""
    return js.isNotNull() & ~js.isin("null", '""', "0", "0.0", "-0.0", "false", "[]", "{}")
