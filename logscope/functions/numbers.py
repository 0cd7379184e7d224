"""Lenient numeric reading of log fields and status-code flags."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .text import WHITE_SPACE_CLASS

# A plain decimal number: optional sign, digits with an optional fraction, and an optional
# exponent ('0.003', '200.0', '1e3', '-.5'), with white space around it at most.
_DECIMAL_NUMBER = (rf"\A[{WHITE_SPACE_CLASS}]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"
                   rf"[{WHITE_SPACE_CLASS}]*+\z")

# What nearly all fields hold: digits without white space, too few to exceed a double.
_PLAIN_NUMBER = r"\A[0-9]{1,300}+(?:\.[0-9]*+)?+\z"


def coerce_number(text: Column) -> Column:
    """Read a text field as a double; null, empty, '-', 'NaN' and anything that
    is not a finite decimal number become 0.0."""
    bare = F.regexp_replace(text, f"[{WHITE_SPACE_CLASS}]+", "").try_cast("double")
    # The remainder by infinity is the number itself, or NaN for one too large for a double. Naming each
    # step once keeps the generated code of a whole request small enough for the JVM to compile.
    finite = F.nanvl(bare % F.lit(float("inf")), F.lit(0.0))
    return (F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))
             .when(text.rlike(_DECIMAL_NUMBER), finite).otherwise(F.lit(0.0)))


def status_flags(status: Column) -> tuple[Column, Column]:
    """(is_error, is_redirect) as 0/1 integers from a numeric status.

    Errors are status >= 400 with no upper bound; redirects are
    300 <= status < 400, so 304 counts.
    """
    is_error = (status >= 400).cast("int")
    is_redirect = ((status >= 300) & (status < 400)).cast("int")
    return is_error, is_redirect
