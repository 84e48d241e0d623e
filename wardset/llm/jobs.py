"""Predefined corpus jobs. Each takes a Spark session and the location of the source tables.

The jobs read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text). Classifier jobs train on all but one fold of the document
IDs and mark that fold as ``held_out`` so it can be used to evaluate accuracy.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from wardset.llm.band_fitting import fit_compression_bands
from wardset.llm.compression import CompressionBands, apply_quality_rules
from wardset.llm.decontamination import flag_contaminated, match_benchmark
from wardset.llm.domains import fit_domain_classifier
from wardset.llm.exact_duplicates import find_exact_duplicates
from wardset.llm.language import fit_language_model, identify_language
from wardset.llm.mixing import plan_mix
from wardset.llm.near_duplicates import jaccard_join
from wardset.llm.periodic_runs import collapse_periodic_runs
from wardset.llm.quality import QualityModel, fit_quality_model, score_quality
from wardset.llm.secrets import KNOWN_PATTERNS, RANDOM, scan_secrets
from wardset.llm.sharding import write_shards
from wardset.llm.spelling import group_spelling_variants, split_words
from wardset.llm.substrings import remove_repeated_passages
from wardset.llm.toxicity import fit_toxicity_model, score_toxicity
from wardset.operators.joins import lookup_join
from wardset.sources.tables import scan_table
from wardset.sources.workspace import resolve_output_folder

# Decision threshold: scores at or above this value are classified as positive.
THRESHOLD = 0.3

SHARD_BYTES = 16 << 20


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality."""
    docs = scan_table(spark, source, "documents")
    model = train_quality_model(docs, scan_table(spark, source, "labels"))
    return _format_predictions(
        score_quality(docs, model), "quality_score", _in_fold(0, of=5)
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model used by the jobs, with the text and ``n_chars`` as features."""
    return fit_quality_model(
        docs, labels.where(~_in_fold(0, of=5)), metadata=["n_chars"]
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    docs = scan_table(spark, source, "documents")
    return flag_contaminated(
        docs, match_benchmark(docs, scan_table(spark, source, "benchmark"))
    )


def secret_findings(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. ``base_sha256`` is the digest of that list
    excluding ``random`` findings, so it is independent of the tokenizer. An ``assign`` span covers
    the whole assignment, from its name to the end of its value.
    """
    docs = scan_table(spark, source, "documents")
    findings = scan_secrets(docs, vocabulary=vocabulary, with_names=True)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return findings.select(
        "doc_id",
        *map(count_spans, KNOWN_PATTERNS),
        sha2(format_spans(filter_spans(*KNOWN_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans(RANDOM),
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language; ``rejected`` flags those too far from the best match."""
    docs = scan_table(spark, source, "documents")
    held_out = _in_fold(2, of=4)
    return identify_language(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        col("lang_score").alias("score"),
        expr("accepted_lang != nearest_lang AS rejected"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = scan_table(spark, source, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, scan_table(spark, source, "labels").where(~held_out)
    )
    return _format_predictions(score_toxicity(docs, model), "toxic_score", held_out)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return jaccard_join(scan_table(spark, source, "documents"))


def mixing_rates(
    spark: SparkSession,
    source: str,
    domain: str = "lang",
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute per-document posteriors and sampling rates to match the target domain ``weights``.

    The classifier is trained on documents that have a label in the ``domain`` column. Documents are
    never upsampled, and by default large domains are downsampled in favour of small ones. Domains
    with very few tokens are kept in full and do not limit the others.
    """
    docs = scan_table(spark, source, "documents")
    return plan_mix(docs, fit_domain_classifier(docs, domain), weights=weights)


def texts_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document's text."""
    deduplicated = remove_repeated_passages(scan_table(spark, source, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "size(removed_spans) > 0 AS has_repeats",
        "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS removed_chars",
        "removed_spans",
        "n_chunks",
        "text",
    )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(scan_table(spark, source, "documents"))


def shard_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write shards of at most ``max_bytes`` of text and return each document's shard assignment."""
    docs = scan_table(spark, source, "documents")
    sharded_docs, manifest = write_shards(
        docs, resolve_output_folder(spark, output, "shards"), max_bytes
    )
    shards = manifest.withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    assignments = sharded_docs.selectExpr(
        "doc_id", "coalesce(octet_length(text), 0L) AS n_bytes", "shard_id"
    )
    return lookup_join(assignments, shards, ["shard_id"], "inner")


def quality_rule_verdicts(
    spark: SparkSession, source: str, fit_bands: bool = False
) -> DataFrame:
    """Check each document against the length, repetition and compression ratio rules.

    The default compression bands are those of typical prose. With ``fit_bands`` they are fitted to
    the corpus instead, which requires a second pass.
    """
    docs = scan_table(spark, source, "documents").select("doc_id", "text")
    bands = fit_compression_bands(docs) if fit_bands else CompressionBands()
    return apply_quality_rules(docs, bands=bands).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejection", "compression_ratio"),
        *("repetitive_share", "incompressible_share"),
    )


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map each word to a much more frequent similar spelling, if any, and to its variant group."""
    return group_spelling_variants(split_words(scan_table(spark, source, "documents")))


def periodic_runs(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's consecutively repeated word sequences and its collapsed text."""
    collapsed = collapse_periodic_runs(scan_table(spark, source, "documents"))
    return collapsed.select("doc_id", "runs", "collapsed_text")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _format_predictions(
    scored: DataFrame, score_col: str, held_out: Column
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= THRESHOLD).cast("int").alias("predicted"),
    )
