"""Avoid repeated evaluation of expensive column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator for use in `withColumn`.

    Catalyst inlines an ordinary expression into every downstream filter on its result. It cannot
    push those filters below a generator, so the wrapped expression is evaluated once per row.
    """
    return explode(array(value))
