"""Row-wise arithmetic that never raises, regardless of ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | float


def guarded_log(value: Column) -> Column:
    """Return the natural logarithm of a positive value, or 0 for a non-positive or null value."""
    return F.when(value > 0, F.log(value)).otherwise(0.0)


def clamp(value: Column, low: Operand, high: Operand) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def count_cuts_below(value: Column, cuts: Sequence[Operand]) -> Column:
    """Count the sorted cut points strictly below the value using binary search, preserving nulls."""

    def binary_search(start: int, stop: int) -> Column:
        if start == stop:
            return F.lit(start)
        mid = (start + stop) // 2
        return F.when(value > cuts[mid], binary_search(mid + 1, stop)).otherwise(
            binary_search(start, mid)
        )

    return F.when(value.isNotNull(), binary_search(0, len(cuts)))


def equal_width_bin(value: Column, low: Operand, high: Operand, cells: int) -> Column:
    """Return the value's zero-based index among ``cells`` equal-width bins over ``[low, high]``, preserving nulls."""
    position = F.try_divide(cells * (value - low), F.lit(high) - F.lit(low))
    bin_index = clamp(F.floor(F.coalesce(position, F.lit(0.0))), 0, cells - 1)
    return F.when(value.isNotNull(), bin_index.cast("int"))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative integral decimals with exact half-even rounding. Division by zero returns null."""
    divisor = F.nullif(denominator, F.lit(0))
    quotient = F.call_function("div", numerator, divisor)
    twice_remainder = (numerator % divisor) * 2
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return quotient + round_up.cast("bigint")


def saturation(value: Column, ceiling: Operand, rate: float) -> Column:
    """Apply an exponential saturation (diminishing returns) curve that starts at 0 and approaches ``ceiling``."""
    return ceiling * (1 - F.exp(-rate * value))


def logistic_saturation(value: Column, rate: float) -> Column:
    """Apply the logistic function to positive values, leaving other values unchanged."""
    return F.when(value > 0, 1 / (1 + F.exp(-rate * value))).otherwise(value)
