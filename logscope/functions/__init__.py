"""Column expressions shared by the operators. All run inside the JVM
(whole-stage code generation); none is a Python UDF."""

from .text import WHITE_SPACE_CLASS, extract_endpoint, strip_white_space
from .numbers import coerce_number, status_flags
from .time import bucket_start, parse_timestamp
from .formatting import fixed_decimals, html_escape, plain_double, timestamp_text

__all__ = [
    "WHITE_SPACE_CLASS", "extract_endpoint", "strip_white_space", "coerce_number",
    "status_flags", "bucket_start", "parse_timestamp", "fixed_decimals", "html_escape",
    "plain_double", "timestamp_text",
]
