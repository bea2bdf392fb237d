"""Amount cleaning: the cents rule, balboa amounts in text, lenient tag numbers.

All rules are plain column expressions, so they run inside whole-stage
codegen with no Python in the hot path. Decimal arithmetic is used instead of
doubles so that half-cent values round away from zero exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollspark.functions.jsvalues import JS_BLANK, js_trim

# A finite plain decimal number: optional sign, digits with at most one point,
# optional exponent. Hexadecimal, "Infinity" and similar are not accepted.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# First balboa amount in free text: "B/." (dot optional), blanks, digits,
# optionally a point or comma and one or two decimals; case-insensitive.
BALBOA_AMOUNT = rf"(?i)B/\.?{JS_BLANK}*([0-9]+(?:[.,][0-9]{{1,2}})?)"

# Longest leading number read by a lenient float parser: blanks skipped,
# optional sign, digits, optional point and digits.
LEADING_NUMBER = rf"^{JS_BLANK}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"

# Balboa amount as printed on tag balance pages.
PAGE_AMOUNT = r"B/\.(\d+\.\d+)"

_WIDE = "decimal(38,18)"


def normalize_amount(raw: Column) -> Column:
    """Clean one raw amount text into a decimal(22,2), applying the cents rule.

    Trim blanks, read commas as points; a value whose text had a point or
    comma is in units, otherwise in cents. NULL, empty, unparsable or huge
    values give 0.00.
    """
    text = F.translate(js_trim(raw), ",", ".")
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast(_WIDE))
    in_units = raw.contains(".") | raw.contains(",")
    scaled = F.when(in_units, value).otherwise(value / F.lit(100))
    # decimal(38,18) holds magnitudes below 1e20 only, so the cast itself
    # turns larger values into NULL and hence 0.00.
    return F.coalesce(F.round(scaled, 2), F.lit(0)).cast("decimal(22,2)")


def extract_amount(message: Column) -> Column:
    """First balboa amount written in a text, in units; NULL when absent."""
    found = F.regexp_extract(message, BALBOA_AMOUNT, 1)
    number = F.translate(found, ",", ".").try_cast("decimal(22,2)")
    return F.when(message.rlike(BALBOA_AMOUNT), number).cast("decimal(22,2)")


def lenient_amount(raw: Column, scale_type: str = "decimal(20,2)") -> Column:
    """Longest leading decimal number of a text, in units; NULL when none."""
    found = F.regexp_extract(raw, LEADING_NUMBER, 1)
    number = found.try_cast(_WIDE)
    return F.when(raw.rlike(LEADING_NUMBER), F.round(number, 2)).cast(scale_type)


def amount_text(amount: Column) -> Column:
    """Two decimals, leading minus, no thousands separator; NULL stays NULL."""
    return F.round(amount, 2).cast("decimal(38,2)").cast("string")


def balboa_text(amount: Column) -> Column:
    return F.concat(F.lit("B/."), amount_text(amount))


def exact_mean(total: Column, count: Column, scale_type: str = "decimal(38,2)") -> Column:
    """Mean of two-decimal amounts, rounded half away from zero to cents.

    Computed on whole cents with integer division, so it is exact for any
    number of rows (``avg`` on decimals keeps only a few extra digits, and a
    double mean misrounds values such as 1.005). NULL when ``count`` is 0.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numer = F.abs(cents) * F.lit(2) + n
    denom = n * F.lit(2)
    # numer - numer % denom is a multiple of denom, so the division is exact.
    quotient = ((numer - numer % denom) / denom).cast("decimal(38,0)")
    rounded = F.when(cents < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, (rounded / F.lit(100)).cast(scale_type))
