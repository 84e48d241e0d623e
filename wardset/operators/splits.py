"""Time-based splitting into training, validation and test sets."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    get,
    greatest,
    isnull,
    lit,
    percentile_approx,
    to_date,
    when,
)

from wardset.functions.times import timestamp_literal, to_seconds
from wardset.operators.cleaning import coerce_timestamps
from wardset.sources.tables import create_literal_df

SPLITS = ("train", "val", "test")

# Timestamp quantiles at which the validation and test splits start.
SPLIT_FRACTIONS = (0.7, 0.85)


class NoTimesError(ValueError):
    """Raised when there are no non-null timestamps to compute cutoffs from."""


@dataclass(frozen=True)
class Cutoffs:
    """Inclusive start timestamps of the validation and test splits."""

    val: datetime
    test: datetime

    def columns(self, prefix: str = "") -> list[Column]:
        return [
            timestamp_literal(self.val).alias(f"{prefix}val_timestamp"),
            timestamp_literal(self.test).alias(f"{prefix}test_timestamp"),
        ]


@dataclass(frozen=True)
class _QuantileBracket:
    """A time range containing quantile ``fraction``, with row counts before, in and after it."""

    fraction: float
    first: datetime = datetime.min
    last: datetime = datetime.max
    before: int = 0
    inside: int = 0
    after: int = 0

    def holds(self, time_col: str) -> str:
        """Return a SQL predicate that checks whether ``time_col`` is within this range."""
        return f"{time_col} BETWEEN TIMESTAMP_NTZ '{self.first}' AND TIMESTAMP_NTZ '{self.last}'"

    def as_struct(self) -> str:
        return f"struct({self.fraction}D AS p, {self.before}L AS below, {self.after}L AS above)"


def split_cutoffs(
    df: DataFrame, time_col: str, fractions: tuple[float, float] = SPLIT_FRACTIONS
) -> Cutoffs:
    """Return exact cutoffs at index ``floor(n * fraction)`` of the n sorted non-null timestamps."""
    val, test = _order_statistics(df, time_col, fractions)
    return Cutoffs(val.first, test.first)


def split_sizes(
    df: DataFrame, time_col: str, fractions: tuple[float, float] = SPLIT_FRACTIONS
) -> DataFrame:
    """Return one row with the ``split_cutoffs`` and each split's count of non-null timestamps."""
    val, test = _order_statistics(df, time_col, fractions)
    row = {
        "val_timestamp": val.first,
        "test_timestamp": test.first,
        "train_count": val.before,
        "val_count": test.before - val.before,
        "test_count": test.inside + test.after,
    }
    schema = (
        "val_timestamp timestamp_ntz, test_timestamp timestamp_ntz, "
        "train_count long, val_count long, test_count long"
    )
    return create_literal_df(df.sparkSession, [row], schema)


def approx_cutoffs(
    df: DataFrame,
    time_col: str,
    fractions: tuple[float, float] = SPLIT_FRACTIONS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate both cutoffs in one pass, each within ``rank_error * n`` ranks of the exact one."""
    percentiles = percentile_approx(time_col, list(fractions), round(1 / rank_error))
    summary = df.agg(count(time_col).alias("time_count"), percentiles.alias("times"))
    cutoffs = create_map(lit("val"), get("times", 0), lit("test"), get("times", 1))
    rows = summary.select(
        "time_count", explode(cutoffs).alias("cutoff_name", "cutoff_time")
    )
    return rows.select("cutoff_name", "time_count", "cutoff_time")


def temporal_split(
    df: DataFrame,
    time_col: str,
    cutoffs: Cutoffs,
    null_time_split: str | None = None,
    recorded: str | None = None,
) -> DataFrame:
    """Add a ``split`` column: train, val or test by timestamp, or ``null_time_split`` if null.

    If ``recorded`` names a recording time column, late-arriving rows are assigned to the split in
    which they were recorded.
    """
    effective_time = greatest(time_col, recorded) if recorded else col(time_col)
    split = (
        when(isnull(time_col), lit(null_time_split))
        .when(effective_time < timestamp_literal(cutoffs.val), "train")
        .when(effective_time < timestamp_literal(cutoffs.test), "val")
        .otherwise("test")
    )
    return df.withColumn("split", split)


def purged_split(
    df: DataFrame, time_col: str, cutoffs: Cutoffs, horizon: timedelta
) -> DataFrame:
    """Apply ``temporal_split`` and drop rows whose label window overlaps the next split."""
    split = col("split")
    window_end = col(time_col) + lit(horizon)
    return temporal_split(df, time_col, cutoffs).where(
        ((split == "train") & (window_end < timestamp_literal(cutoffs.val)))
        | ((split == "val") & (window_end < timestamp_literal(cutoffs.test)))
        | (split == "test")
    )


def recorded_before(df: DataFrame, recorded: str, cutoff: Column) -> DataFrame:
    """Keep rows whose ``recorded`` timestamp is null or before ``cutoff``.

    Splitting on event time alone leaks rows that were recorded after the cutoff.
    """
    coerced = coerce_timestamps(df, [recorded])
    return coerced.where(isnull(recorded) | (col(recorded) < cutoff))


def _order_statistics(
    df: DataFrame, time_col: str, fractions: tuple[float, float]
) -> list[_QuantileBracket]:
    """Narrow each quantile by day, second and exact timestamp until one distinct value remains.

    This avoids sorting the input. Each pass scans the time column and shuffles only a histogram,
    whose size is bounded by the number of time buckets regardless of the row count.
    """
    if not 0 <= fractions[0] <= fractions[1] < 1:
        raise ValueError(
            f"Expected two ascending fractions from 0 to below 1, got {fractions}"
        )
    timestamp = col(time_col).cast("timestamp_ntz")
    brackets = {fraction: _QuantileBracket(float(fraction)) for fraction in fractions}
    for bucket in (to_date(timestamp), to_seconds(timestamp), timestamp):
        pending = [
            bracket for bracket in brackets.values() if bracket.first != bracket.last
        ]
        if pending:
            narrowed = _narrow_brackets(
                df.select(timestamp, bucket).toDF("time", "bucket"), pending
            )
            if not narrowed:
                raise NoTimesError(
                    f"Cannot choose split times: the column {time_col} has no value"
                )
            brackets.update({bracket.fraction: bracket for bracket in narrowed})
    return [brackets[fraction] for fraction in fractions]


def _narrow_brackets(
    times: DataFrame, brackets: list[_QuantileBracket]
) -> list[_QuantileBracket]:
    """Narrow each bracket to the histogram bucket that contains its target rank."""
    histogram = (
        times.where(" OR ".join(bracket.holds("time") for bracket in brackets))
        .groupBy("bucket")
        .agg(F.min("time"), F.max("time"), count("*"))
        .toDF("bucket", "first", "last", "inside")
    )
    bracket_sql = ", ".join(
        f"if({b.holds('first')}, {b.as_struct()}, null)" for b in brackets
    )
    ranked = histogram.selectExpr("*", f"inline(array({bracket_sql}))").selectExpr(
        "*",
        "below + sum(inside) OVER (PARTITION BY p ORDER BY first) - inside AS before",
        "below + sum(inside) OVER (PARTITION BY p) + above AS total",
    )
    matched = ranked.where(
        "p IS NOT NULL AND floor(total * p) - before BETWEEN 0 AND inside - 1"
    )
    result = matched.selectExpr(
        "p", "first", "last", "before", "inside", "total - before - inside"
    )
    return [_QuantileBracket(*row) for row in result.collect()]
