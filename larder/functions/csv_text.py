"""Parse CSV text into arrays of records and fields.

Spark's CSV reader exposes neither a record's position in its file nor its field count, and ingestion
needs both. Every quantifier below is possessive, so matching takes linear time and constant stack space
regardless of file or field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a quoted field only at the start of a field, so a stray quote cannot consume later records.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n])"{_INSIDE_QUOTES}"|"|\r(?!\n))*+'
_HEADER = rf"\A{_RECORD}"
_LINE_ENDS = r"(?:\r?\n)++"
_FIELD_AFTER_COMMA = rf',"?+((?<="){_INSIDE_QUOTES}|[^,]*+)'


def split_records(file_text: Column | str) -> Column:
    """Split CSV text into records, dropping the header, line terminators and empty lines."""
    return F.regexp_extract_all(
        file_text, F.lit(rf"\G(?:{_HEADER})?+{_LINE_ENDS}(?!\z)({_RECORD})"), 1
    )


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, stripping enclosing quotes. Read them with ``field_value``."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )


def field_value(fields: Column | str, index: int) -> Column:
    """Return the field at the zero-based ``index`` with doubled quotes unescaped, or null if out of range."""
    return F.replace(F.get(fields, index), F.lit('""'), F.lit('"'))
