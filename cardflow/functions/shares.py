"""Estimate proportions from small samples."""

from pyspark.sql import Column
from pyspark.sql.functions import sqrt


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the Wilson score interval's lower bound, a conservative estimate for small samples."""
    margin = z * sqrt(successes / trials * (trials - successes) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
