"""Nearest-centroid language identification with multiple TF-IDF centroids per language."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardset.functions.columns import named
from wardset.llm.frames import (
    add_text_columns,
    count_by_class,
    flat_map_texts,
    sample_per_class,
    sanitise_text,
)
from wardset.llm.texts import LETTER, Ragged, TextBlock

UNDETERMINED = "und"

_BUCKET_BITS = 15
_MAX_NGRAM_LENGTH = 3
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and unit-length centroids (one per column) with their languages and cosine radii."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    centroids: int = 4,
    max_rows_per_language: int = 1_000,
    radius_margin: float = 0.5,
    max_model_bytes: int = 1 << 30,
) -> LanguageModel:
    """Fit a language identification model on labelled rows. Texts without letters are not clustered.

    Document frequencies of hashed character n-grams are computed over all labelled rows. Spherical
    k-means then finds up to ``centroids`` clusters per language, each language in its own task,
    using at most ``max_rows_per_language`` distinct texts. A cluster's radius covers 95% of its
    members, extended by the fraction ``radius_margin`` of the remaining cosine distance.

    Every task receives a copy of the centroids, 128 KB each. If they would exceed
    ``max_model_bytes`` (2,049 or more languages by default), the number per language is reduced, to
    a minimum of one.
    """
    labelled = docs.select(
        named(lang_col).cast("string").alias("label"),
        sanitise_text(text_col).alias("text"),
    ).where("label IS NOT NULL")
    class_counts = count_by_class(labelled)
    idf = (
        np.log((1 + sum(class_counts.values())) / (1 + _document_frequencies(labelled)))
        + 1
    )
    idf = idf.astype(np.float32)
    if not class_counts:
        return LanguageModel(idf, np.zeros((len(idf), 0), np.float32), (), np.zeros(0))
    centroids = max(
        1, min(centroids, max_model_bytes // (idf.nbytes * len(class_counts)))
    )

    def vectorise(texts: pa.Array) -> list:
        ngrams, weights = _tfidf_vectors(texts, idf)
        return [ngrams.to_arrow(), ngrams.holding(weights).to_arrow()]

    def fit_centroids(vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("place")
        ngrams = Ragged.from_arrow(vectors["grams"])
        weights = Ragged.from_arrow(vectors["weights"])
        lang_centroids, cosine_thresholds = _spherical_k_means(
            ngrams, weights.values, centroids
        )
        labels = [vectors["label"][0].as_py()] * len(lang_centroids)
        radii = 1 - (1 - radius_margin) * cosine_thresholds
        return pa.table(
            {"label": labels, "centroid": list(lang_centroids), "radius": radii}
        )

    with_letters = labelled.where(col("text").rlike(r"\p{L}"))
    sample = sample_per_class(with_letters, max_rows_per_language)
    schema = "grams array<int>, weights array<float>"
    clusters = (
        add_text_columns(sample, vectorise, schema, col("text"))
        .drop("text")
        .where("size(grams) > 0")
        .groupBy("label")
        .applyInArrow(
            fit_centroids, "label string, centroid array<float>, radius double"
        )
        .toArrow()
        .sort_by("label")
    )
    centroid_matrix = (
        Ragged.from_arrow(clusters["centroid"]).values.reshape(-1, len(idf)).T
    )
    languages = tuple(clusters["label"].to_pylist())
    return LanguageModel(
        idf, centroid_matrix.copy(), languages, clusters["radius"].to_numpy()
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``nearest_lang``, its cosine similarity ``lang_score`` and ``accepted_lang`` to ``docs``.

    ``accepted_lang`` is the nearest language if the text is within that centroid's radius, and
    ``und`` otherwise. Both language columns are ``und``, with score 0, if the text is null or has
    no letters, or if the model is empty. Ties go to the language that sorts first. Rows are scored
    independently, without a shuffle.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    undetermined_idx = len(model.languages)

    def predict_batch(texts: pa.Array) -> list:
        ngrams, weights = _tfidf_vectors(texts, model.idf)
        # The extra zero column is the argmax only when the model has no centroids.
        cosines = np.column_stack(
            [
                _cosine_similarities(ngrams, weights, model.centroids),
                np.zeros(len(texts)),
            ]
        )
        nearest = np.where(ngrams.sizes > 0, cosines.argmax(axis=1), undetermined_idx)
        scores = np.clip(cosines.max(axis=1), 0, 1)
        accepted = np.where(
            1 - scores <= np.append(model.radii, 0)[nearest], nearest, undetermined_idx
        )
        return [labels.take(nearest), scores, labels.take(accepted)]

    schema = "nearest_lang string, lang_score double, accepted_lang string"
    return add_text_columns(docs, predict_batch, schema, sanitise_text(text_col))


def _count_char_ngrams(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the hash buckets and counts of each text's lowercase character n-grams.

    Non-letters are treated as whitespace, and whitespace-only n-grams are dropped.
    """
    lowercased = pc.utf8_lower(texts)
    block = TextBlock(lowercased)
    code_points = np.frombuffer(
        block.data.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    code_points = code_points * block.having(LETTER)[(block.data & 0xC0) != 0x80]
    sizes = pc.utf8_length(lowercased).to_numpy().astype(np.int64) + 1
    starts = np.cumsum(sizes) - sizes
    ngrams = np.empty((len(code_points), _MAX_NGRAM_LENGTH), np.uint32)
    prefix_hashes = np.zeros_like(code_points)
    for length in range(_MAX_NGRAM_LENGTH):
        ngrams[:, length] = hashes = (prefix_hashes + code_points) * np.uint32(
            0x9E3779B1
        )
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[starts] = 0
    buckets = (ngrams.ravel() >> (32 - _BUCKET_BITS)).view(np.int32)
    buckets[ngrams.ravel() == 0] = -1
    distinct, counts = Ragged.of_sizes(buckets, sizes * _MAX_NGRAM_LENGTH).distinct()
    return distinct.where(distinct.values >= 0), counts[distinct.values >= 0]


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_buckets(batch: pa.RecordBatch) -> list:
        counts = np.bincount(_count_char_ngrams(batch["text"])[0].values)
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = flat_map_texts(
        labelled.select("text"), count_buckets, "bucket long, texts long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(1 << _BUCKET_BITS)
    frequencies[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return frequencies


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Compute sparse, L2-normalised TF-IDF vectors with log-scaled term frequencies."""
    ngrams, counts = _count_char_ngrams(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[ngrams.values]
    norms = np.sqrt(ngrams.holding(np.square(weights)).reduce())
    return ngrams, weights / np.repeat(norms, ngrams.sizes)


def _cosine_similarities(
    ngrams: Ragged, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    spans = pairwise(ngrams.bounds.tolist())
    return np.array(
        [weights[a:b] @ centroids.take(ngrams.values[a:b], axis=0) for a, b in spans]
    )


def _spherical_k_means(
    ngrams: Ragged, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` centroids as rows, and each cluster's 5th-percentile cosine similarity."""
    n_features = 1 << _BUCKET_BITS
    n_samples = len(ngrams.sizes)

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        _, dense_ids = np.unique(assignments, return_inverse=True)
        flat_indices = np.repeat(dense_ids * n_features, ngrams.sizes) + ngrams.values
        sums = np.bincount(
            flat_indices, weights, (dense_ids.max() + 1) * n_features
        ).reshape(-1, n_features)
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)

    # Initialise from quantile bins of similarity to the mean so outliers don't get their own centroid.
    similarity_to_mean = _cosine_similarities(
        ngrams, weights, compute_centroids(np.zeros(n_samples)).T
    )[:, 0]
    assignments = similarity_to_mean.argsort(kind="stable").argsort() * k // n_samples
    for _ in range(_KMEANS_ITERATIONS):
        centroids = compute_centroids(assignments)
        cosines = _cosine_similarities(ngrams, weights, centroids.T.copy())
        assignments = cosines.argmax(axis=1)
    nonempty_clusters = np.unique(assignments)
    cosine_thresholds = [
        np.quantile(cosines[assignments == cluster, cluster], 0.05)
        for cluster in nonempty_clusters
    ]
    return centroids[nonempty_clusters], np.array(cosine_thresholds, np.float64)
