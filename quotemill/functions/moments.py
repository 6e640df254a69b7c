"""Mean, sample standard deviation and k-sigma outlier test for two-decimal percentages.

The count, sum and sum of squares are stored as exact integers, with values scaled to hundredths.
They can be added and subtracted across windows, blocks and micro-batches without precision loss, a
constant series has a standard deviation of exactly zero, and results do not depend on row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,0)"
_SCALE_FACTOR = 100


def to_hundredths(value: Column) -> Column:
    """Convert a decimal with scale 2 to an integer number of hundredths."""
    return (value * _SCALE_FACTOR).cast("bigint")


def from_hundredths(hundredths: Column) -> Column:
    """Convert an integer number of hundredths to a decimal with scale 2."""
    return (hundredths.cast("decimal(20,0)") / _SCALE_FACTOR).cast("decimal(20,2)")


@dataclass(frozen=True)
class Moments:
    """Column expressions for the count, sum and sum of squares of a sample."""

    count: Column
    total: Column
    squares: Column

    @classmethod
    def of(cls, value: Column) -> Moments:
        """Return the moments of a single value; a null has a count of zero."""
        hundredths = to_hundredths(value).cast(TOTAL_TYPE)
        return cls(
            value.isNotNull().cast("bigint"), hundredths, hundredths * hundredths
        )

    @classmethod
    def named(cls, prefix: str) -> Moments:
        """Reference the moment columns created by ``columns(prefix)``."""
        return cls(*(F.col(name) for name in cls.names(prefix)))

    @classmethod
    def of_array(cls, values: Column) -> Column:
        """Aggregate an array of non-null values into a moments struct for ``unpacked``."""
        initial = cls(F.lit(0).cast("bigint"), *[F.lit(0).cast(TOTAL_TYPE)] * 2)

        def add(acc: Column, value: Column) -> Column:
            return (cls.unpacked(acc) + cls.of(value))._packed()

        return F.aggregate(values, initial._packed(), add)

    @classmethod
    def unpacked(cls, moments_struct: Column) -> Moments:
        """Extract the moments from a struct produced by ``of_array``."""
        return cls(*(moments_struct[name] for name in cls.names("all")))

    @staticmethod
    def names(prefix: str) -> list[str]:
        """Return the three column names for ``prefix``."""
        return [f"{prefix}_count", f"{prefix}_total", f"{prefix}_squares"]

    def columns(self, prefix: str) -> dict[str, Column]:
        """Return a name-to-column mapping for ``withColumns``."""
        return dict(zip(self.names(prefix), self._parts()))

    def aliased(self, prefix: str) -> list[Column]:
        """Return the three aliased columns for ``select`` or ``agg``."""
        return [column.alias(name) for name, column in self.columns(prefix).items()]

    def summed(self, window: WindowSpec | None = None) -> Moments:
        """Sum the moments over a group or each row's ``window`` frame; zeros if it is empty."""
        sums = map(F.sum, self._parts())
        return Moments(
            *(
                sum_expr if window is None else sum_expr.over(window)
                for sum_expr in sums
            )
        ).or_zero()

    def or_zero(self) -> Moments:
        """Replace null moments with zero, representing an empty sample."""
        return Moments(*(F.coalesce(column, F.lit(0)) for column in self._parts()))

    def __add__(self, other: Moments) -> Moments:
        return Moments(*(a + b for a, b in zip(self._parts(), other._parts())))

    def __sub__(self, other: Moments) -> Moments:
        return Moments(*(a - b for a, b in zip(self._parts(), other._parts())))

    @property
    def mean(self) -> Column:
        """The mean; null for an empty sample."""
        return F.try_divide(self.total.cast("double"), self.count * _SCALE_FACTOR)

    @property
    def scatter(self) -> Column:
        """The sample variance scaled by n * (n - 1), in hundredths squared."""
        return F.abs(
            scaled_covariance(self.count, self.total, self.total, self.squares)
        )

    @property
    def sigma(self) -> Column:
        """The sample standard deviation (divisor n - 1); null with fewer than two values."""
        count = self.count.cast("double")
        return F.when(
            count > 1, F.sqrt(self.scatter / (count * (count - 1))) / _SCALE_FACTOR
        )

    def excludes(self, value: Column, num_sigmas: float) -> Column:
        """Check whether ``value`` is more than ``num_sigmas`` standard deviations from the mean.

        The comparison is cross-multiplied, so a value exactly on the threshold is not an outlier.
        """
        count = self.count.cast("double")
        scaled_deviation = self._offset(value).cast("double")
        return scaled_deviation * scaled_deviation * (
            count - 1
        ) > self.scatter * count * (num_sigmas * num_sigmas)

    def is_below(self, value: Column) -> Column:
        """Check whether the mean is less than ``value``."""
        return self._offset(value) > 0

    def _parts(self) -> tuple[Column, Column, Column]:
        return self.count, self.total, self.squares

    def _packed(self) -> Column:
        return F.struct(*self.aliased("all"))

    def _offset(self, value: Column) -> Column:
        """Return ``n * (value - mean)`` in hundredths."""
        return to_hundredths(value).cast(TOTAL_TYPE) * self.count - self.total


def scaled_covariance(
    count: Column, sum_x: Column, sum_y: Column, sum_xy: Column
) -> Column:
    """Compute the sample covariance scaled by n * (n - 1) from the sums of x, y and x * y.

    Uses exact arithmetic, falling back to floating point only on overflow beyond 38 digits.
    """
    exact = F.try_subtract(F.try_multiply(sum_xy, count), F.try_multiply(sum_x, sum_y))
    approximate = sum_xy.cast("double") * count - sum_x.cast("double") * sum_y.cast(
        "double"
    )
    return F.coalesce(exact.cast("double"), approximate)
