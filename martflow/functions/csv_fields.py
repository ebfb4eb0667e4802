"""Column expressions for strict parsing of CSV fields and values.

Spark's CSV reader repairs malformed quotes, and its casts accept padded numbers and partial dates.
Reporting every invalid line requires the stricter patterns below. Their possessive quantifiers
keep matching linear and avoid stack overflows on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
VALUE_PATTERNS = {
    "bigint": r"\A-?[0-9]++\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_fields(line: Column) -> Column:
    """Split a line and unquote its fields; null unless each is fully quoted or has no quotes."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    unquoted_fields = F.transform(
        raw_fields,
        lambda field: F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        ),
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), unquoted_fields
    )


def parse_value(field: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or fails strict validation."""
    if data_type == "string":
        return F.when(field != "", field)
    return F.when(field.rlike(VALUE_PATTERNS[data_type]), field.try_cast(data_type))
