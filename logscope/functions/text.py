"""Text helpers: white space, JSON payload boundaries and request-line endpoints."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters treated as white space when splitting or stripping text: the
# Unicode White_Space property plus the four information separators
# U+001C..U+001F, which is what Python's str.split() and str.strip() use.
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"
_WS = f"[{WHITE_SPACE_CLASS}]"
_NON_WS = f"[^{WHITE_SPACE_CLASS}]"

# The second white-space separated token of a request line.
_SECOND_TOKEN = f"^{_WS}*+{_NON_WS}++{_WS}++({_NON_WS}++)"

UNKNOWN_ENDPOINT = "unknown"


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware).

    Only the first and last characters are tested before the regular
    expression runs, so long values without surrounding white space (most
    request lines and agents) are not scanned.
    """
    edge = F.substring(col, 1, 1).rlike(_WS) | F.substring(col, -1, 1).rlike(_WS)
    return F.when(edge, F.regexp_replace(col, f"^{_WS}+|{_WS}+$", "")).otherwise(col)


def extract_endpoint(request: Column) -> Column:
    """The requested path of a request line, query string included.

    Tokens are separated by runs of white space and leading white space is
    ignored; a null request or one with fewer than two tokens gives 'unknown'.
    Case, escapes and non-ASCII characters are kept exactly.
    """
    token = F.regexp_extract(request, _SECOND_TOKEN, 1)
    return F.coalesce(F.nullif(token, F.lit("")), F.lit(UNKNOWN_ENDPOINT))
