"""A naive Bayes domain classifier built entirely from DataFrame expressions."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode_outer,
    expr,
    isnotnull,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    when,
    zeroifnull,
)

from wardset.functions.columns import named
from wardset.llm.frames import (
    broadcast_if_small,
    count_by_class,
    sample_per_class,
    sanitise_text,
)
from wardset.sources.workspace import checkpoint_table, scratch_tables

UNLABELLED = "unlabelled"

# Smoothing weight of the pooled word frequencies, so rare words do not favour small domains.
_POOLED_SHARE = 0.1

# Domains stored per row. Storage is sparse: a row exists only if one of its domains has the word.
_DOMAINS_PER_BLOCK = 8


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model, with a row of ``gains`` per word hash ``bucket`` and ``block`` of domains.

    A gain is a word's log-likelihood in a domain minus that in a domain where it was never seen.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    gains: DataFrame
    buckets: int


def fit_domain_classifier(
    labelled: DataFrame,
    domain_col: str,
    text_col: str = "text",
    max_rows_per_domain: int = 2_000,
    buckets: int = 1 << 16,
) -> DomainClassifier:
    """Fit a classifier on at most ``max_rows_per_domain`` distinct texts per domain.

    Any number of domains is supported, and priors are computed before sampling. Rows with a null
    domain are ignored; if no rows remain, the model has the single domain ``unlabelled``.
    """
    examples = labelled.select(
        named(domain_col).cast("string").alias("label"),
        sanitise_text(text_col).alias("text"),
    ).where("label IS NOT NULL")
    class_sizes = count_by_class(examples) or {UNLABELLED: 1}
    words = _hash_words_to_buckets(
        sample_per_class(examples, max_rows_per_domain), "label", buckets
    )
    with scratch_tables(labelled.sparkSession) as save:
        counts = save(words.dropna().groupBy("label", "bucket").count())
        totals = dict(counts.groupBy("label").sum("count").collect())
        domain_index = (array_position(lit(list(class_sizes)), col("label")) - 1).cast(
            "int"
        )
        domain_freq = (
            col("count")
            / lit([totals.get(domain, 0) for domain in class_sizes])[col("number")]
        )
        bucket_window = Window.partitionBy("bucket")
        pooled_freq = F.sum("count").over(bucket_window) / max(sum(totals.values()), 1)
        gain = log1p((1 - _POOLED_SHARE) * domain_freq / (_POOLED_SHARE * pooled_freq))
        slots = range(min(len(class_sizes), _DOMAINS_PER_BLOCK))
        gains = (
            expr(f"sum(if(number % {_DOMAINS_PER_BLOCK} = {slot}, gain, 0))")
            for slot in slots
        )
        gains_table = checkpoint_table(
            counts.withColumn("number", domain_index)
            .withColumn("gain", gain)
            .groupBy("bucket", expr(f"number DIV {_DOMAINS_PER_BLOCK} AS block"))
            .agg(array(*gains).alias("gains"))
            .withColumn("is_further", col("block") > F.min("block").over(bucket_window))
        )
    log_priors = tuple(
        math.log(size / sum(class_sizes.values())) for size in class_sizes.values()
    )
    return DomainClassifier(tuple(class_sizes), log_priors, gains_table, buckets)


def predict_domain_posteriors(
    docs: DataFrame,
    classifier: DomainClassifier,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each id's word count (``n_tokens``) and ``posteriors``, in domain order.

    Naive Bayes is overconfident on long texts, so the log-likelihood is divided by the square root
    of the word count. A text without words gets the priors. Rows with the same id, including null,
    are treated as one document.
    """
    texts = docs.select(
        named(id_col).alias("id"), sanitise_text(text_col).alias("text")
    )
    slots = range(min(len(classifier.domains), _DOMAINS_PER_BLOCK))
    evidence = f"try_divide(blocks[d DIV {_DOMAINS_PER_BLOCK}][d % {_DOMAINS_PER_BLOCK}], sqrt(n_tokens))"
    return (
        _hash_words_to_buckets(texts, "id", classifier.buckets)
        .join(broadcast_if_small(classifier.gains), "bucket", "left")
        .groupBy("id", zeroifnull("block").alias("block"))
        .agg(
            expr("count_if(bucket IS NOT NULL AND is_further IS NOT TRUE) AS n_tokens"),
            array(*(F.sum(col("gains")[slot]) for slot in slots)).alias("gains"),
        )
        .groupBy("id")
        .agg(F.sum("n_tokens"), expr("map_from_entries(collect_list((block, gains)))"))
        .toDF("id", "n_tokens", "blocks")
        .withColumn("priors", lit(list(classifier.log_priors)))
        .selectExpr(
            "*",
            f"transform(priors, (prior, d) -> prior + zeroifnull({evidence})) AS logs",
        )
        .selectExpr("*", "array_repeat(array_max(logs), size(logs)) AS tops")
        .selectExpr("*", "zip_with(logs, tops, (own, top) -> exp(own - top)) AS odds")
        .selectExpr(
            *("id", "n_tokens"),
            "aggregate(odds, 0D, (a, b) -> a + b, total -> transform(odds, own -> own / total))",
        )
        .toDF(id_col, "n_tokens", "posteriors")
    )


def _hash_words_to_buckets(texts: DataFrame, key_col: str, buckets: int) -> DataFrame:
    """Return ``key_col`` and a hash ``bucket`` per word, or a null bucket if a text has none."""
    words = regexp_extract_all(lower("text"), lit(r"\S+"), 0)
    bucket = when(isnotnull("word"), pmod(F.hash("word"), lit(buckets)))
    return texts.withColumn("word", explode_outer(words)).select(
        key_col, bucket.alias("bucket")
    )
