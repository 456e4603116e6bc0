"""Expressions for parsing individual CSV lines from files with different headers.

Spark's CSV reader applies one schema to all files by position. These expressions split lines into
fields so that each line can be mapped to its own file's header instead. All regex repetitions are
possessive, so matching takes linear time and constant stack space on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortmill.functions.numbers import INT_MAX, INT_MIN

# Patterns for RFC 4180 fields and the accepted numeric formats.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_STRICT_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_STRICT_LINE = rf"\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"
_FIELD_AFTER_COMMA = rf',("{_QUOTED_TEXT}(?:"[^,]*+)?|[^,]*+)'
_QUOTED_FIELD = rf'\A"({_QUOTED_TEXT})"?\z'
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = (
    r"\A *+(?:[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN) *+\z"
)


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields.

    An unclosed quote runs to the end of the line. A field with a misplaced quote is kept verbatim.
    Lines without quotes, usually the vast majority, use a plain split as a fast path.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def has_bad_quotes(line: Column) -> Column:
    """Check whether a line has an unclosed or misplaced quote."""
    return line.contains('"') & ~line.rlike(_STRICT_LINE)


def narrowest_type(field: Column) -> Column:
    """Infer a field's narrowest type: ``int``, ``bigint``, ``double`` or ``string``.

    Returns null for an empty field. Uses range checks instead of trying each cast, since a failed
    cast incurs the overhead of an exception.
    """
    integer = F.trim(field).try_cast("bigint")
    return (
        F.when(field == "", None)
        .when(~field.rlike(_NUMBER), "string")
        .when(field.contains(".") | parse_field(field, "bigint").isNull(), "double")
        .when(integer.between(INT_MIN, INT_MAX), "int")
        .otherwise("bigint")
    )


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a field as ``string``, ``double``, ``int`` or ``bigint``; null if empty or invalid."""
    if data_type == "string":
        return F.nullif(field, F.lit(""))
    pattern = {"double": _NUMBER, "int": _INTEGER, "bigint": _INTEGER}[data_type]
    return F.when(field.rlike(pattern), F.trim(field).try_cast(data_type))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(_QUOTED_FIELD), unquoted).otherwise(field)
