"""Lossless parsing of the count fields in statistics lines.

Legacy outputs format counts as doubles, such as ``3.0`` or ``1.2E9``. Casting through a double or
a decimal would silently lose precision, so the decimal point is shifted in the string instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    least,
    length,
    lit,
    regexp_replace,
    repeat,
    replace,
    split_part,
    substring_index,
    when,
)

# Matches positive integers of up to 18 digits, which always fit in 64 bits.
POSITIVE_INT_PATTERN = "[1-9][0-9]{0,17}"

_PLAIN_COUNT_PATTERN = rf"\A{POSITIVE_INT_PATTERN}\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?(E[0-9]+)?\z"
_TRAILING_ZEROS_PATTERN = r"(?<!0)0++\z"
_MAX_TRAILING_ZEROS = 18

# Error codes are negative and the most severe is lowest, so the minimum across a line's fields is
# the error to report. Each code is the negative index of its name in _ERROR_NAMES.
_ERROR_NAMES = ("not_a_number", "not_whole", "out_of_range")
_NOT_A_NUMBER = -3
_NOT_WHOLE = -2
_OUT_OF_RANGE = -1


def count_or_fault(field: Column) -> Column:
    """Parse a positive 64-bit count, or return a negative error code (see ``error_code_name``)."""
    mantissa = substring_index(field, "E", 1)
    exponent = concat(lit("0"), split_part(field, lit("E"), lit(2))).cast("double")
    digits = regexp_replace(replace(mantissa, lit(".")), _TRAILING_ZEROS_PATTERN, "")
    trailing_zeros = (
        exponent + length(substring_index(mantissa, ".", 1)) - length(digits)
    )
    count = concat(digits, repeat(lit("0"), trailing_zeros.cast("int"))).try_cast(
        "long"
    )
    return (
        when(field.rlike(_PLAIN_COUNT_PATTERN), field.cast("long"))
        .when(~field.rlike(_NUMBER_PATTERN), _NOT_A_NUMBER)
        .when(digits.isin("", "-"), _OUT_OF_RANGE)
        .when(trailing_zeros < 0, _NOT_WHOLE)
        .when(
            field.startswith("-") | (trailing_zeros > _MAX_TRAILING_ZEROS),
            _OUT_OF_RANGE,
        )
        .otherwise(coalesce(count, lit(_OUT_OF_RANGE)))
    )


def error_code_name(code: Column) -> Column:
    """Return the name of an error code, or null for a valid count."""
    return get(
        lit(list(_ERROR_NAMES)), least(code, lit(0)).cast("int") + len(_ERROR_NAMES)
    )
