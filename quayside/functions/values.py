"""Parse raw strings into typed values. Missing and malformed values both become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, trim, upper, when

from quayside.schemas import MEASURE, TEXT

# Strings that represent a missing value in the source files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_MANTISSA_PATTERN = r"(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)"
_NUMBER_PATTERN = rf"\A *[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})? *\z"
# Zeros and near-zero values whose exponent is out of range for a decimal cast.
_ZERO_PATTERN = rf"\A *[+-]?(?:(?:0++[.,]?0*+|[.,]0++)[eE][+-]?[0-9]+|{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5,}}) *\z"


def is_missing_token(text: Column) -> Column:
    """Check whether the text exactly matches one of ``MISSING_TOKENS``."""
    return text.isin(*MISSING_TOKENS)


def present(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return when(~is_missing_token(text), text)


def normalise_decimal_separator(text: Column) -> Column:
    """Replace every comma with a decimal point."""
    return replace(text, lit(","), lit("."))


def to_number(text: Column) -> Column:
    """Parse text such as ``12,25``, ``,5`` or ``2,5E-2`` as an exact decimal.

    Thousands separators, units and values that overflow the type are treated as malformed.
    """
    return coalesce(
        when(
            text.rlike(_NUMBER_PATTERN),
            normalise_decimal_separator(text).try_cast(MEASURE),
        ),
        when(text.rlike(_ZERO_PATTERN), lit(0).cast(MEASURE)),
    )


def is_malformed_number(text: Column) -> Column:
    """Check whether the text is present but cannot be parsed as a number."""
    return present(text).isNotNull() & to_number(text).isNull()


def cast_to_type(text: Column, type_name: str) -> Column:
    """Cast text to one of the column types used by the yearly datasets."""
    if type_name == TEXT:
        return present(text)
    if type_name == MEASURE:
        return to_number(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(type_name))


def normalise_place_name(text: Column | str) -> Column:
    """Trim and uppercase a place name for comparison."""
    return upper(trim(text))
