"""Aggregate expressions and exact decimal means."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from castlake.functions.scalar import ColumnOrName, as_column, coalesce_default


def concat_sorted(column: ColumnOrName, separator: str = ",") -> Column:
    """Concatenate non-null strings in code-point order, keeping duplicates; null if none."""
    values = F.collect_list(column)
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), separator))


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return coalesce_default(F.sum(column), 0)


def to_unscaled(column: ColumnOrName, scale: int) -> Column:
    """Convert a decimal to its unscaled integer value for fast, exact summation."""
    return (as_column(column) * 10**scale).cast("bigint")


def mean_from_unscaled(
    unscaled_sum: ColumnOrName, count: ColumnOrName, scale: int
) -> Column:
    """Compute the mean from an unscaled sum and a count; null if the count is 0.

    This is a single division of exact totals, so equal means give identical doubles regardless
    of partitioning.
    """
    return F.try_divide(as_column(unscaled_sum), as_column(count) * 10**scale)
