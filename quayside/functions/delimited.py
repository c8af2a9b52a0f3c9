"""Parsing of semicolon-delimited records.

Spark's CSV reader applies one column order to every file in a scan. Column order varies between
source files, so records are split here and mapped to the header of their own file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
    zip_with,
)

_FIELD_PATTERN = r'(?s);(?:"((?:[^"]++|"")*+)")?(".*+|[^;]*+)'


def split_fields(record: Column) -> Column:
    """Split a record on semicolons outside double quotes.

    A quote starts a quoted field only as its first character; elsewhere it is literal, as in
    ``tubo 20"``. Enclosing quotes are stripped and doubled quotes inside them are unescaped. An
    unterminated quoted field consumes the rest of the record verbatim.
    """
    prefixed = concat(lit(";"), record)
    pattern = lit(_FIELD_PATTERN)
    unquoted = zip_with(
        regexp_extract_all(prefixed, pattern, 1),
        regexp_extract_all(prefixed, pattern, 2),
        lambda quoted, rest: concat(replace(quoted, lit('""'), lit('"')), rest),
    )
    return when(record.contains('"'), unquoted).otherwise(split(record, ";"))
