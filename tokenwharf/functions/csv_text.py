"""The lake's CSV dialect, shared by the writer and the readers.

Files have no header and follow RFC 4180: a field is double-quoted, with embedded quotes doubled, when it is
empty or contains a comma, quote or line break. An unquoted empty field is null, `""` is an empty string, and
whitespace is preserved. Timestamps use the format `yyyy-MM-dd HH:mm:ss[.ffffff][ UTC]`.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tokenwharf.schemas import TIMESTAMP

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_TERMINATED_RECORD = r'((?:[^"\n]++|"[^"]*+")*+)\n'
_UNCLOSED_FIELD = r'"(?:[^"]++|"")*+'
_UNCLOSED_RECORD = rf'\A(?:(?:{_UNCLOSED_FIELD}"|(?!"))[^,]*+,)*+{_UNCLOSED_FIELD}\z'
_INTEGER = r"\A[+-]?[0-9]+\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?(?: UTC)?\z"
_FULL_TIMESTAMP_CHARS = len("yyyy-MM-dd HH:mm:ss.ffffff")


def format_record(schema: StructType) -> Column:
    """Serialize the row as one CSV record, without a line terminator."""
    fields = F.transform(F.array(*map(_format_field, schema)), _quote_field)
    return F.array_join(fields, ",", null_replacement="").alias("csv_text")


def split_records(text: Column) -> Column:
    """Split well-formed CSV text into records, without their line terminators."""
    return F.regexp_extract_all(text, F.lit(_TERMINATED_RECORD), 1)


def parse_fields(record: Column) -> Column:
    """Parse the record into an array of field values, or null if its quoting is malformed."""
    is_plain = ~_contains_any(record, '"\r\n')
    matched_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.transform(
        F.when(is_plain, F.split(record, ",")).when(
            record.rlike(_RECORD), matched_fields
        ),
        _unquote_field,
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return true if the line ends inside a quoted field. A field is quoted only if it starts with a quote."""
    record_text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(line.contains('"'), record_text.rlike(_UNCLOSED_RECORD)).otherwise(
        starts_in_quotes
    )


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as `data_type`, returning null if malformed or out of range."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in the lake's format, returning null if it is malformed or not a valid date and time."""
    return F.when(
        text.rlike(_TIMESTAMP), F.replace(text, F.lit(" UTC")).try_cast("timestamp_ntz")
    )


def _format_field(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    if field.dataType != TIMESTAMP:
        return text
    padded = F.when(
        text.contains("."), F.rpad(text, _FULL_TIMESTAMP_CHARS, "0")
    ).otherwise(text)
    return F.concat(padded, F.lit(" UTC"))


def _quote_field(text: Column) -> Column:
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when((text == "") | _contains_any(text, ',"\r\n'), quoted).otherwise(text)


def _unquote_field(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def _contains_any(text: Column, characters: str) -> Column:
    return reduce(or_, map(text.contains, characters))
