"""Strict parsing of CSV lines and their values.

Spark's CSV reader repairs malformed quoting and parses numbers and dates leniently, so it cannot
identify the lines to reject. These expressions return null for any malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TYPE_PATTERNS = {
    "bigint": r"-?0*[0-9]{1,19}",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN} {_TIME_PATTERN}",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), raw_fields
    )


def field_text(field: Column) -> Column:
    """Unquote a field from `split_fields`. Return null if it is empty, whether quoted or not."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast text to `data_type`, returning null if it is malformed, invalid or out of range."""
    if data_type == "string":
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
