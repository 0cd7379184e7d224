"""Raw access-log lines as landed by a log shipper.

A line is ``<optional prefix><JSON object>``. The payload runs from the first
'{' to the end of the line, surrounding white space stripped. A line is valid
when its payload is exactly one JSON object with at least one member (double
quotes only, no trailing data, NaN accepted as a number, the last of a
repeated name winning).

Strictness comes from a sentinel: the payload is parsed as the first element
of a two-element JSON array whose second element carries the payload's hash.
The JSON reader ignores text after a complete value, so only a payload that is
exactly one object yields both elements with the matching hash.

The reader renders numbers anew (1.50 as 1.5), so each number is first put in quotes
behind the payload's hash, which no text of the payload can hold, and taken out
again from the parsed value. Every line is parsed once. All of this runs in the JVM's
JSON reader; no Python touches the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions import strip_white_space
from ..sources.access_records import REQUEST_FIELDS
from ..tables import read_table

# A file is read when its name ends in '.log' or '.txt' (case-sensitive) and no
# folder or file name on its path starts with '_' or '.'.
_ELIGIBLE_NAME = r"\.(log|txt)$"
_HIDDEN_COMPONENT = r"(^|/)[_.]"

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true",
                 "allowUnquotedControlChars": "false", "allowNumericLeadingZeros": "false",
                 "allowBackslashEscapingAnyCharacter": "false", "mode": "PERMISSIVE"}

_SENTINEL = "_logscope_end"
_RECORD = StructType([StructField(name, StringType()) for name in REQUEST_FIELDS])
_WRAPPED = f"array<struct<{', '.join(f'`{n}`: string' for n in REQUEST_FIELDS)}, `{_SENTINEL}`: string>>"

# Rejection reasons, in the order they are tested.
NO_BRACE, EMPTY_OBJECT, TRAILING_DATA, NOT_JSON = "no_brace", "empty_object", "trailing_data", "not_json"


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def is_eligible(path: Column) -> Column:
    return path.rlike(_ELIGIBLE_NAME) & ~path.rlike(_HIDDEN_COMPONENT)


def eligible(lines: DataFrame) -> DataFrame:
    """Rows of files a run reads (the filter is pushed into the scan)."""
    return lines.where(is_eligible(F.col("path")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, line_no): re-deliveries collapse into the first
    delivery (its ``received_at`` and ``line_id``) with their count.

    A re-delivery repeats the line's text, so the text is part of the grouping
    key; every aggregate then has a fixed-width buffer and the grouping runs
    as a hash aggregation with partial aggregation before the shuffle.
    """
    return lines.groupBy("path", "line_no", "value").agg(
        F.min("received_at").alias("received_at"),
        F.max("received_at").alias("last_received"),
        F.min("line_id").alias("line_id"),
        F.count(F.lit(1)).alias("deliveries"))


def payload(value: Column) -> Column:
    """Text from the first '{' to the end, white space stripped; null without '{'."""
    start = F.instr(value, "{")
    text = F.substring(value, start, 1 << 30)
    # Nearly all payloads end in a bracket, so that there is nothing to strip and the long text is not searched for it.
    return F.when(start > 0, F.when(value.endswith("}"), text).otherwise(strip_white_space(text)))


# JSON strings, and everything that is neither a string nor begins a number.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NO_NUMBER = rf'(?:[^"0-9NI-]++|{_STRING})*+'
# A number as JSON has it, up to what may follow one. Each match starts where the last one ended,
# so text within strings is never taken for a number.
_NUMBER = (rf'\G({_NO_NUMBER})(-?(?:(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|NaN|Infinity))'
           r'(?=[ \t\r\n,\]}])')
# What text with a number holds: the number is the value of a member or stands in an array.
_BEFORE_NUMBER = r'\[|"[ \t\r\n]*+:[ \t\r\n]*+[-0-9NI]'


def _parsed(value: Column) -> Column:
    """Struct of the payload, whether it is one whole object, and the request fields; each step is worked out once."""
    texts = F.transform(F.array(payload(value)), lambda text: F.struct(text.alias("text"), F.md5(text).alias("hash")))

    def parse(line: Column) -> Column:
        marked = F.when(line["text"].rlike(_BEFORE_NUMBER), F.regexp_replace(
            line["text"], F.lit(_NUMBER), F.concat(F.lit('$1"'), line["hash"], F.lit('$2"')))).otherwise(line["text"])
        wrapped = F.concat(F.lit("["), marked, F.lit(f',{{"{_SENTINEL}":"'), line["hash"], F.lit('"}]'))
        return F.struct(line["text"].alias("text"), line["hash"].alias("hash"),
                        F.from_json(wrapped, _WRAPPED, _JSON_OPTIONS).alias("parsed"))

    def take_out(line: Column) -> Column:
        whole = (F.size(line["parsed"]) == 2) & (F.get(line["parsed"], F.lit(1))[_SENTINEL] == line["hash"])
        record = F.get(line["parsed"], F.lit(0))
        return F.struct(line["text"].alias("text"), F.coalesce(whole, F.lit(False)).alias("whole"),
                        *[_as_written(record[name], line["hash"]).alias(name) for name in REQUEST_FIELDS])

    return F.transform(F.transform(texts, parse), take_out)


def _as_written(value: Column, mark: Column) -> Column:
    """A parsed value with its numbers as they were in the payload."""
    nested = F.regexp_replace(value, F.concat(F.lit('"'), mark, F.lit('([^"]*)"')), F.lit("$1"))
    return F.when(value.startswith(mark), F.substring(value, 33, 1 << 30)).when(
        F.contains(value, mark), nested).otherwise(value)


def parse_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``valid`` (boolean), ``reason`` (null for valid lines) and the 14
    request fields (text; numbers and booleans as JSON text, nested values
    as compact JSON) to rows carrying a raw line."""
    columns = [c for c in df.columns if c not in REQUEST_FIELDS]
    # A generator is worked out once per row: Spark copies neither it nor what it is made of into filters.
    df = df.select(*columns, F.explode(_parsed(F.col(value_col))).alias("_line"))
    text, whole = F.col("_line.text"), F.col("_line.whole")
    empty = text.rlike(r"^\{[ \t\r\n]*\}$")
    prefix_object = F.from_json(text, "map<string,string>", _JSON_OPTIONS).isNotNull()  # only for lines that are not whole
    reason = (F.when(text.isNull(), F.lit(NO_BRACE))
               .when(whole & empty, F.lit(EMPTY_OBJECT))
               .when(whole, F.lit(None).cast("string"))
               .when(prefix_object, F.lit(TRAILING_DATA))
               .otherwise(F.lit(NOT_JSON)))
    valid = whole & ~empty
    fields = [F.when(whole, F.col(f"_line.{name}")).alias(name) for name in REQUEST_FIELDS]
    return df.select(*columns, F.coalesce(valid, F.lit(False)).alias("valid"), reason.alias("reason"), *fields)


def member_kinds(df: DataFrame, value_col: str = "value") -> DataFrame:
    """For valid lines: one row per top-level member name with the kind of its
    (last) value: array, boolean, null, number, object or string."""
    # With an s in front of every string, a value's first character tells its kind.
    marked = F.regexp_replace(payload(F.col(value_col)), f'"({_STRING[1:-1]})"', '"s$1"')
    entries = F.map_entries(F.from_json(marked, "map<string,string>", _JSON_OPTIONS))

    def last_of_each(found: Column) -> Column:
        """A repeated name keeps only its last value."""
        return F.filter(found, lambda e, i: ~F.exists(F.slice(found, i + 2, 1 << 20), lambda x: x["key"] == e["key"]))

    # Within an array of one, a line's members are worked out once, not again for every member.
    exploded = df.select(F.explode(F.flatten(F.transform(F.array(entries), last_of_each))).alias("e"))
    value = F.col("e.value")
    kind = (F.when(value.isNull(), "null").when(value.startswith("s"), "string").when(value.startswith("{"), "object")
             .when(value.startswith("["), "array").when(value.isin("true", "false"), "boolean").otherwise("number"))
    return exploded.select(F.substring("e.key", 2, 1 << 30).alias("name"), kind.alias("kind"))
