"""Column expressions for vectors stored as ``array<float>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    exists,
    lit,
    sequence,
    size,
    transform,
    when,
)


def zero_vector(dimension: int) -> Column:
    """Return the all-zero placeholder for an image that could not be embedded."""
    return array_repeat(lit(0.0).cast("float"), dimension)


def is_nonzero_vector(vector: Column) -> Column:
    """Check whether ``vector`` is non-null and has a nonzero element. Never returns null."""
    return coalesce(exists(vector, lambda value: value != 0), lit(False))


def channel_means(features: Column, num_channels: int, channel_size: int) -> Column:
    """Average each of ``num_channels`` consecutive slices of ``channel_size`` values.

    Returns null if ``features`` has the wrong length. A channel containing a null has a null mean.
    """

    def average_channel(channel: Column) -> Column:
        values = F.slice(features, channel * channel_size + 1, channel_size)
        return (
            aggregate(values, lit(0.0), lambda acc, x: acc + x) / channel_size
        ).cast("float")

    means = transform(sequence(lit(0), lit(num_channels - 1)), average_channel)
    return when(size(features) == num_channels * channel_size, means)
