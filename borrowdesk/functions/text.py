"""Number formatting for reason strings and memos."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    concat,
    lit,
    lpad,
    ltrim,
    reverse,
    sequence,
    transform,
    when,
)

from borrowdesk.functions.numeric import ColumnOrName, as_column

# The largest double needs 36 groups of 29 bits, or 35 of nine decimal digits. A product of two groups fits in a long.
_BINARY_GROUPS, _BINARY_BASE = 36, 2**29
_DECIMAL_GROUPS, _DECIMAL_DIGITS = 35, 9


def format_fixed_point(value: ColumnOrName, decimals: int = 0) -> Column:
    """Format the exact binary value, rounded half to even, without thousands separators. Infinity becomes ``inf``.

    ``format_string`` and ``bround`` both round the shortest decimal representation instead, which differs on ties.
    """
    value = as_column(value)
    fraction = "." + "0" * decimals if decimals else ""
    sign = when(value < 0, "-").otherwise("")
    return (
        when(
            F.abs(value) < 2.0**53,
            call_function("format_number", value, lit("0" + fraction)),
        )
        # Doubles from 2**53 up are all integers, which format_number would pad with zeros instead of exact digits.
        .when(
            F.abs(value) < math.inf,
            concat(sign, _to_decimal_string(F.abs(value)), lit(fraction)),
        ).when(F.abs(value) == math.inf, concat(sign, lit("inf")))
    )


def format_signed_integer(value: ColumnOrName) -> Column:
    """Format the value as an integer with an explicit sign."""
    value = as_column(value)
    return concat(when(value < 0, "-").otherwise("+"), format_fixed_point(F.abs(value)))


def _to_decimal_string(value: Column) -> Column:
    """Convert a positive integer-valued double to a decimal string using Horner's rule over its bit groups.

    Decimal groups are stored least significant first.
    """
    base = lit(10**_DECIMAL_DIGITS)

    def multiply_with_carry(acc: Column, group: Column) -> Column:
        """Multiply one group by the binary base. ``acc`` holds the carry, followed by the completed groups."""
        total = group * _BINARY_BASE + acc[0]
        carry = call_function("div", total, base)
        return concat(
            array(carry), F.slice(acc, 2, _DECIMAL_GROUPS), array(total % base)
        )

    def shift_in_bits(groups: Column, exponent: Column) -> Column:
        bits = (value / F.pow(float(_BINARY_BASE), exponent) % _BINARY_BASE).cast(
            "long"
        )
        return F.slice(
            aggregate(groups, array(bits), multiply_with_carry), 2, _DECIMAL_GROUPS
        )

    zero = array_repeat(lit(0).cast("long"), _DECIMAL_GROUPS)
    groups = aggregate(sequence(lit(_BINARY_GROUPS - 1), lit(0)), zero, shift_in_bits)
    padded = transform(
        reverse(groups), lambda group: lpad(group.cast("string"), _DECIMAL_DIGITS, "0")
    )
    return ltrim(array_join(padded, ""), lit("0"))
