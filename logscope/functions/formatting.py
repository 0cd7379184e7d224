"""Rendering numbers, instants and text for messages, alert lines and HTML.

Numbers follow the usual conventions of report output: fixed decimals round
the exact binary value of a double (ties between two decimals go to the even
one), and free-form doubles print as the shortest plain decimal that reads
back as the same value.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Veltkamp splitting constant 2^27 + 1, used to get the exact rounding error
# of a double product without fused multiply-add.
_SPLITTER = 134217729.0


def _two_product_sign(a: Column, c: float, n: Column) -> Column:
    """Sign of the exact value a*c - n, for doubles a, c and an integer-valued n
    close to a*c. ``c`` is a power of ten small enough to split exactly."""
    p = a * F.lit(c)
    t = a * F.lit(_SPLITTER)
    a_hi = t - (t - a)
    a_lo = a - a_hi
    # c is exactly representable with at most 26 significant bits, so its low
    # half is zero and the error term reduces to two products.
    err = (a_hi * F.lit(c) - p) + a_lo * F.lit(c)
    diff = p - n
    return F.when(diff != 0, F.signum(diff)).otherwise(F.signum(err))


def fixed_decimals(x: Column, digits: int) -> Column:
    """``x`` rounded to ``digits`` decimals, as text ('0.12', '-0.00').

    ``format_number`` rounds half-even on the shortest decimal form of the
    double. That differs from rounding the exact binary value only when the
    shortest form ends exactly on a tie (for example 2.675, which is really
    2.67499999...). Those rows are detected and resolved with an exact product.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    plain = F.call_function("format_number", x, F.lit(pattern))
    scale = 10.0 ** (digits + 1)
    a = F.abs(x)
    n = F.rint(a * F.lit(scale))
    is_tie = (F.pmod(n, F.lit(10.0)) == 5.0) & ((n / F.lit(scale)) == a) & (n < F.lit(2.0 ** 52))
    sign = _two_product_sign(a, scale, n)
    up = (n + 5.0) / 10.0
    down = (n - 5.0) / 10.0
    even = F.when(F.pmod(up, F.lit(2.0)) == 0.0, up).otherwise(down)
    units = F.when(sign > 0, up).when(sign < 0, down).otherwise(even)
    magnitude = F.call_function("format_number", units / F.lit(10.0 ** digits), F.lit(pattern))
    resolved = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), magnitude)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(is_tie, resolved).otherwise(plain)


_SCIENTIFIC = r"^(-?)([0-9]+)\.([0-9]*)E(-?[0-9]+)$"


def plain_double(x: Column) -> Column:
    """Shortest decimal text of a double in plain (non-scientific) notation,
    with at least one fractional digit: 0.25, 1.0, 0.0001, 12345678.0."""
    s = x.cast("string")
    sign = F.regexp_extract(s, _SCIENTIFIC, 1)
    int_part = F.regexp_extract(s, _SCIENTIFIC, 2)
    frac_part = F.regexp_extract(s, _SCIENTIFIC, 3)
    exponent = F.regexp_extract(s, _SCIENTIFIC, 4).try_cast("int")
    digits = F.regexp_replace(F.concat(int_part, frac_part), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = F.length(int_part) + exponent
    n_digits = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    large = F.concat(digits, F.repeat(F.lit("0"), point - n_digits), F.lit(".0"))
    middle = F.concat(F.substring(digits, 1, 10_000).substr(F.lit(1), point), F.lit("."),
                      digits.substr(point + 1, F.lit(10_000)))
    expanded = F.concat(sign, F.when(point <= 0, small).when(point >= n_digits, large).otherwise(middle))
    return F.when(s.rlike(_SCIENTIFIC), expanded).otherwise(s)


def timestamp_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, plus '.ffffff' when the instant has a
    fraction of a second."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(base, F.coalesce(fraction, F.lit("")))


def html_escape(text: Column) -> Column:
    """Escape & < > " ' for HTML text (& first, so nothing is escaped twice)."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
