"""Reading captured JSON bodies the way the lookup service's JavaScript did.

Bodies are parsed once into a Variant. Field values are then rendered as the
text JavaScript's ``String(value)`` would give, because the amount rules look
at that text (a JSON number ``25.0`` prints as ``25`` and so means cents).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters JavaScript's String.prototype.trim removes: ASCII whitespace,
# Unicode space separators, line/paragraph separators and the byte-order mark.
JS_BLANK = r"[\s\p{Z}\x{FEFF}]"


def js_trim(col: Column) -> Column:
    """JavaScript's trim, for short values (the pattern is anchored at both
    ends, which costs a scan per blank run on long texts)."""
    return F.regexp_replace(col, rf"^{JS_BLANK}+|{JS_BLANK}+$", "")


def first_char(text: Column) -> Column:
    """First character that is not blank; '' when there is none.

    Anchored at the start, so it reads only the leading blanks.
    """
    return F.regexp_extract(text, rf"^{JS_BLANK}*(.)", 1)


def with_parsed(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the Variant of a ``text`` that is exactly one JSON document, else NULL.

    ``try_parse_json`` ignores what follows a document. Put first in an array
    before a known last element, a text with anything after it either breaks
    the array or moves that element.

    The Variants come out of one-element arrays, because the optimizer copies plain
    expressions into every filter and column that uses them, and each copy would
    parse the text again.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(',"end"]')))
    alone = ((F.try_variant_get(name, "$[1]", "string") == F.lit("end"))
             & F.try_variant_get(name, "$[2]", "variant").isNull())
    document = F.when(alone, F.try_variant_get(name, "$[0]", "variant"))
    return (df.select("*", F.explode(F.array(framed)).alias(name))
            .select(*df.columns, F.explode(F.array(document)).alias(name)))


def is_json_object(body: Column, parsed: Column) -> Column:
    """True when the body parsed and is a JSON object."""
    return parsed.isNotNull() & (first_char(body) == F.lit("{"))


def _field_variant(parsed: Column, field: str) -> Column:
    return F.try_variant_get(parsed, f"$.{field}", "variant")


def _js_number_text(as_double: Column) -> Column:
    """JavaScript's shortest text for a double that arrived in exponent form."""
    integral = (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(1e21))
    # Spark prints 1.0E21 where JavaScript prints 1e+21.
    plain = F.regexp_replace(
        F.regexp_replace(F.lower(as_double.cast("string")), r"\.0e", "e"), r"e(\d)", "e+$1")
    return F.when(integral, as_double.cast("decimal(38,0)").cast("string")).otherwise(plain)


def js_text(parsed: Column, field: str) -> Column:
    """``String(payload[field])`` as text; NULL when the field is missing or null.

    Strings come back unquoted, decimals without trailing zeros (as Variant
    renders them), booleans as ``true``/``false``. Numbers written with an
    exponent are stored as doubles and need JavaScript's integer form, so
    only texts that look like a double pay for the type check.
    """
    value = _field_variant(parsed, field)
    text = F.try_variant_get(parsed, f"$.{field}", "string")
    # Numbers start before ":" in the order of characters, most other texts after it.
    looks_double = (text < F.lit(":")) & (F.contains(F.upper(text), F.lit("E")) | text.endswith(".0"))
    is_double = F.schema_of_variant(value) == F.lit("DOUBLE")
    return F.when(looks_double & is_double,
                  _js_number_text(F.try_variant_get(parsed, f"$.{field}", "double"))
                  ).otherwise(text)


def js_is_string(parsed: Column, field: str) -> Column:
    return F.schema_of_variant(_field_variant(parsed, field)) == F.lit("STRING")


def js_present(parsed: Column, field: str) -> Column:
    """Field is present, not null and not the empty string."""
    text = js_text(parsed, field)
    return text.isNotNull() & (text != F.lit(""))


def js_truthy(parsed: Column, field: str) -> Column:
    """JavaScript truthiness of a payload field.

    Falsy: missing, null, false, 0 and the empty string. The string
    ``"false"`` and the string ``"0"`` are truthy, so the falsy-looking texts
    check whether the value was a string.
    """
    text = F.try_variant_get(parsed, f"$.{field}", "string")
    falsy_looking = text.isin("false", "0", "0.0", "-0.0")
    return (
        F.when(text.isNull() | (text == F.lit("")), F.lit(False))
        .when(falsy_looking, js_is_string(parsed, field))
        .otherwise(F.lit(True))
    )


def js_is_false(parsed: Column, field: str) -> Column:
    """The field is exactly the boolean ``false`` (not the string, not 0)."""
    value = _field_variant(parsed, field)
    return F.coalesce(
        (F.try_variant_get(parsed, f"$.{field}", "string") == F.lit("false"))
        & (F.schema_of_variant(value) == F.lit("BOOLEAN")),
        F.lit(False),
    )
