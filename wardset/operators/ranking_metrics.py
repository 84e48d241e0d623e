"""Metrics for evaluating ranked predictions against ground-truth destinations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_position,
    avg,
    coalesce,
    col,
    count,
    exists,
    least,
    lit,
    size,
    sort_array,
    transform,
)


def hit_positions(ground_truth: Column, predictions: Column, k: int) -> Column:
    """Return the 1-based rank of each relevant item's first occurrence in the top ``k``."""
    top_k = F.slice(predictions, 1, k)
    hits = array_intersect(top_k, array_compact(ground_truth))
    positions = transform(hits, lambda item: array_position(top_k, item))
    return coalesce(sort_array(positions), array().cast("array<bigint>"))


def precision_at_k(hits: Column, k: int) -> Column:
    """Return an aggregate for the mean fraction of the top ``k`` positions that are hits."""
    return avg(size(hits) / k)


def recall_at_k(hits: Column, num_relevant: Column) -> Column:
    """Return an aggregate for the mean fraction of relevant items retrieved."""
    return avg(size(hits) / num_relevant)


def map_at_k(hits: Column, num_relevant: Column, k: int) -> Column:
    """Return an aggregate for the mean of ``average_precision`` over all rows (MAP@k)."""
    return avg(average_precision(hits, num_relevant, k))


def average_precision(hits: Column, num_relevant: Column, k: int) -> Column:
    """Compute a row's AP@k: the sum of the precision at each hit over the maximum possible hits."""
    precisions = transform(hits, lambda position, i: (i + 1) / position)
    precision_sum = aggregate(
        precisions, lit(0.0), lambda acc, precision: acc + precision
    )
    return precision_sum / least(num_relevant, lit(k))


def ranking_metrics(
    df: DataFrame, label_col: str, prediction_col: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the case count, precision@k, recall@k and MAP@k for each ``by`` group.

    Duplicates in either array count once. Rows with no ground-truth items are excluded.
    """
    cases = df.where(exists(label_col, lambda item: item.isNotNull())).select(
        *by,
        hit_positions(col(label_col), col(prediction_col), k).alias("_hits"),
        size(array_distinct(array_compact(label_col))).alias("_truth_size"),
    )
    hits = col("_hits")
    num_relevant = col("_truth_size")
    return cases.groupBy(*by).agg(
        count("*").alias("case_count"),
        precision_at_k(hits, k).alias(f"precision_at_{k}"),
        recall_at_k(hits, num_relevant).alias(f"recall_at_{k}"),
        map_at_k(hits, num_relevant, k).alias(f"map_at_{k}"),
    )
