"""Parse and validate monetary amounts for aggregation."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, translate, when

from cardflow.functions.text import strip

_DECIMAL = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null so they do not propagate into aggregates."""
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding whitespace; return null if invalid.

    A plain cast is too lenient: it also accepts '12d', '7f' and hexadecimal floats.
    """
    trimmed = strip(text)
    return when(trimmed.rlike(_DECIMAL), finite_or_null(trimmed.try_cast("double")))


def parse_dollars(text: Column) -> Column:
    """Parse an amount such as '$1,234.50' or '$-99.00'; return null if invalid."""
    return parse_decimal(translate(text, "$,", ""))


def purchase_amount() -> Column:
    """Return the dollar amount of a purchase, or null for refunds and zero amounts."""
    return expr("CASE WHEN amount > 0 THEN amount END")
