"""Rank items by frequency, both globally and within a context such as a care unit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
)

from wardset.sources.workspace import checkpoint_table

RANKED_ITEMS_COLUMN = "ranked_items"


def most_common_items(df: DataFrame, items_col: str, k: int) -> Column:
    """Return an array literal of the top ``k`` items by row count, smaller item first on ties."""
    return _top_items(_count_items(df, items_col), k)


def fit_recommender(
    train_df: DataFrame,
    context_col: str,
    items_col: str,
    catalog: DataFrame,
    k: int,
    smoothing: float = 50.0,
) -> DataFrame:
    """Return the top ``k`` catalog items per context, plus a null-context fallback for unseen ones.

    Each context's counts are smoothed with ``smoothing`` pseudo-counts distributed by global
    frequency, so a rare context stays close to the global ranking. An item unseen in a context
    can reach its top ``k`` only if it is in the global top ``k``, so limiting unseen candidates
    to those gives the same rankings as scoring the whole catalog.
    """
    counts = checkpoint_table(_count_items(train_df, items_col, context_col))
    zero_counts = catalog.toDF("item").withColumn("uses", lit(0))
    by_item = counts.drop(context_col).unionByName(zero_counts).groupBy("item")
    global_counts = by_item.agg(F.sum("uses").alias("uses"))
    total = counts.agg(F.sum("uses")).first()[0] or 1
    fallback = _top_items(global_counts, k)

    context_counts = counts.where(col(context_col).isNotNull())
    global_candidates = (
        context_counts.select(context_col)
        .distinct()
        .select(context_col, explode(fallback).alias("item"))
    )
    prior = global_counts.select(
        "item", (col("uses") * (smoothing / total)).alias("prior")
    )
    candidates = context_counts.join(
        global_candidates, [context_col, "item"], "full"
    ).join(prior, "item")
    score = coalesce("uses", lit(0)) + col("prior")
    rank = row_number().over(
        Window.partitionBy(context_col).orderBy(score.desc(), "item")
    )
    top_items = candidates.withColumn("place", rank).where(col("place") <= k)
    rankings = top_items.groupBy(context_col).agg(
        sort_array(collect_list(struct("place", "item")))["item"].alias(
            RANKED_ITEMS_COLUMN
        )
    )
    fallback_df = train_df.sparkSession.range(1, numPartitions=1).select(
        fallback.alias(RANKED_ITEMS_COLUMN)
    )
    return rankings.unionByName(fallback_df, allowMissingColumns=True)


def recommend(df: DataFrame, model: DataFrame, context_col: str) -> DataFrame:
    """Add ``ranked_items`` by looking up each row's context in a ``fit_recommender`` model."""
    fallback = model.where(col(context_col).isNull()).first()[RANKED_ITEMS_COLUMN]
    ranked = coalesce(RANKED_ITEMS_COLUMN, lit(fallback).cast("array<bigint>"))
    return df.join(model, context_col, "left").select(
        *df.columns, ranked.alias(RANKED_ITEMS_COLUMN)
    )


def _count_items(df: DataFrame, items_col: str, *by: str) -> DataFrame:
    occurrences = df.select(*by, explode(array_distinct(items_col)).alias("item"))
    return occurrences.groupBy(*by, "item").agg(count("*").alias("uses"))


def _top_items(counts: DataFrame, k: int) -> Column:
    top_rows = counts.orderBy(col("uses").desc(), "item").limit(k).collect()
    return lit([row.item for row in top_rows]).cast("array<bigint>")
