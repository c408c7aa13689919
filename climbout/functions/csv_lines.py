"""Strict CSV parsing, with one record per line.

Spark's CSV reader is unsuitable for source files that must be staged unchanged. It maps columns by
position although column order varies between files, repairs malformed quoting that should be
quarantined, and drops NUL characters adjacent to quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climbout.functions.columns import ColumnOrName, as_column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive quantifiers
# prevent the regex engine from recursing on long fields.
FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def split_nonempty_lines(text: ColumnOrName) -> Column:
    """Split file contents on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    text = as_column(text)
    content = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    lines = F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.filter(lines, lambda line: line != "")


def extract_raw_fields(line: ColumnOrName) -> Column:
    """Extract a line's fields with quotes preserved, stopping at the first malformed field."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def is_well_quoted(line: ColumnOrName, fields: ColumnOrName) -> Column:
    """Check whether ``extract_raw_fields`` parsed the entire line."""
    return F.array_join(fields, ",") == as_column(line)


def field_text(field: Column) -> Column:
    """Unquote a raw field without trimming whitespace. Empty fields become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(field.startswith('"'), unquoted).otherwise(field)
    return F.when(~field.isin("", '""'), text)
