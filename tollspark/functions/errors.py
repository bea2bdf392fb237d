"""Error texts: captcha refusals, error classes and embedded diagnostics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollspark.functions.jsvalues import js_is_false

# Prefix the lookup page puts before a JSON diagnostic inside an error message.
DEBUG_PREFIX = "PLACA_HTTP_DEBUG|"


def classify_error(message: Column) -> Column:
    """recaptcha_invalid, navigation or generic; the first rule that holds wins."""
    low = F.lower(F.coalesce(message, F.lit("")))
    return (
        F.when(low.contains("recaptcha") & low.contains("inv"), F.lit("recaptcha_invalid"))
        .when(low.contains("navigation") | low.contains("timeout") | low.contains("networkidle"),
              F.lit("navigation"))
        .otherwise(F.lit("generic"))
    )


def is_captcha_rejection(parsed: Column, message: Column) -> Column:
    """A refusal worth retrying: success exactly false and a captcha message.

    The accent in ``inválido`` is required, which is narrower than
    :func:`classify_error`.
    """
    low = F.lower(F.coalesce(message, F.lit("")))
    return F.coalesce(
        js_is_false(parsed, "success") & low.contains("recaptcha") & low.contains("inválido"),
        F.lit(False),
    )


def diagnostic_payload(message: Column) -> Column:
    """Text after the first debug prefix; NULL when the prefix is absent."""
    start = F.instr(message, DEBUG_PREFIX) + F.lit(len(DEBUG_PREFIX))
    return F.when(message.contains(DEBUG_PREFIX), F.substr(message, start))
