"""A quality classifier: a factorisation machine over words, text structure and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    lit,
    log2,
    pmod,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from wardset.functions.columns import named
from wardset.llm.frames import add_text_columns, sanitise_text
from wardset.llm.texts import (
    DIGIT,
    LETTER,
    SPACE,
    UPPER,
    Ragged,
    TextBlock,
    sigmoid,
    window_hashes,
)
from wardset.sources.workspace import checkpoint_table

# Knots in the piecewise-linear encoding of each structural statistic, allowing non-linear effects.
_NUM_KNOTS = 8
# Lower feature indices are reserved for the bias and structural statistics; hashed features follow.
_HASHED_FEATURE_OFFSET = 256

_BATCH_SIZE = 64
_LEARNING_RATE = 0.2
_FACTOR_LEARNING_RATE = 0.02
_REG_PARAM = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Per-feature weights and latent factors, plus the names of the input metadata columns.

    The interaction weight of two features is the dot product of their factors (Rendle,
    "Factorization Machines", 2010). Feature 0 is always 1, so its weight is the bias.
    """

    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...]

    @property
    def buckets(self) -> int:
        return len(self.weights) - _HASHED_FEATURE_OFFSET

    def margins(
        self, features: Ragged, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and the sum of its weighted factors.

        Pairwise interactions total half the difference between the squared sum and the sum of
        squares, so the cost is linear in the number of features.
        """
        terms = self.factors.take(features.values, axis=0) * values[:, None]
        factor_sums = features.holding(terms).reduce()
        unary_terms = self.weights[features.values] * values - 0.5 * np.einsum(
            "ij,ij->i", terms, terms
        )
        return (
            features.holding(unary_terms).reduce()
            + 0.5 * np.square(factor_sums).sum(axis=1),
            factor_sums,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_rows: int = 8_000,
    buckets: int = 1 << 16,
    rank: int = 8,
    steps: int = 400,
) -> QualityModel:
    """Fit a binary quality classifier on the documents labelled 0 or 1 in ``labels``.

    Training uses at most ``max_rows`` labelled documents, sampled by id hash. Spark extracts the
    features, then the model trains for ``steps`` mini-batches or one full epoch, whichever is
    longer. Rows with a null id or any other label are ignored, and labels for duplicate ids are
    averaged. With no labelled documents, the model scores every text 0.5.
    """
    inputs = docs.select(
        named(id_col).alias("id"),
        sanitise_text(text_col).alias("text"),
        _metadata_buckets(docs, metadata, buckets).alias("metadata"),
    )
    sampled_labels = (
        labels.select(
            named(id_col).alias("id"), named(label_col).cast("double").alias("label")
        )
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(inputs.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"))
        .limit(max_rows)
    )

    def build_feature_arrays(texts: pa.Array, hashed_metadata: pa.Array) -> list:
        features, values = _extract_features(texts, hashed_metadata, buckets)
        return [features.to_arrow(), features.holding(values).to_arrow()]

    examples = add_text_columns(
        inputs.join(broadcast(sampled_labels), "id"),
        build_feature_arrays,
        "features array<int>, amounts array<float>",
        col("text"),
        col("metadata"),
    )
    sort_key = xxhash64("text", "metadata", "label").alias("order")
    sample = checkpoint_table(examples.select(sort_key, "label", "features", "amounts"))
    if sample.count() > max_rows:
        # The join can only exceed max_rows when docs contains duplicate ids.
        sample = sample.dropDuplicates(["order"]).orderBy("order").limit(max_rows)
    factors = np.zeros((_HASHED_FEATURE_OFFSET + buckets, rank), np.float32)
    model = QualityModel(np.zeros(len(factors)), factors, tuple(metadata))
    _train(model, sample.toArrow().sort_by("order"), steps)
    return model


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    score_col: str = "quality_score",
) -> DataFrame:
    """Return ``docs`` with each row's predicted probability of label 1. Requires no shuffle.

    A score depends only on the row's text and metadata. Null and empty texts are scored as texts
    with no words, and null metadata is treated like any other value.
    """

    def score_batch(texts: pa.Array, hashed_metadata: pa.Array) -> list:
        margins, _ = model.margins(
            *_extract_features(texts, hashed_metadata, model.buckets)
        )
        return [sigmoid(margins)]

    metadata = _metadata_buckets(docs, model.metadata, model.buckets)
    return add_text_columns(
        docs, score_batch, f"`{score_col}` double", sanitise_text(text_col), metadata
    )


def _metadata_buckets(docs: DataFrame, columns: Sequence[str], buckets: int) -> Column:
    """Hash each column's value to a bucket, first binning numeric values by order of magnitude."""

    def hash_to_bucket(name: str) -> Column:
        value = named(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        return pmod(xxhash64(lit(name), value.cast("string")), lit(buckets))

    return array(*map(hash_to_bucket, columns)).cast("array<int>")


def _extract_features(
    texts: pa.Array, metadata: pa.Array, buckets: int
) -> tuple[Ragged, np.ndarray]:
    """Return the sparse feature indices and values for each text."""
    words = TextBlock(pc.ascii_lower(texts)).words()
    word_buckets, counts = words.holding(
        (words.values % buckets).astype(np.int32)
    ).distinct()
    word_values = np.sqrt(counts / np.repeat(words.sizes, word_buckets.sizes))

    statistics = _structural_features(TextBlock(texts), words)
    position = statistics * (_NUM_KNOTS - 1)
    knot = np.minimum(position.astype(np.int32), _NUM_KNOTS - 2)
    linear_idx = np.broadcast_to(
        1 + (_NUM_KNOTS + 1) * np.arange(statistics.shape[1]), knot.shape
    )
    metadata_idx = (
        Ragged.from_arrow(metadata).values.reshape(len(texts), -1)
        + _HASHED_FEATURE_OFFSET
    )
    bias_idx = np.zeros((len(texts), 1), np.int32)
    fixed_idx = np.hstack(
        [
            linear_idx,
            linear_idx + knot + 1,
            linear_idx + knot + 2,
            bias_idx,
            metadata_idx,
        ]
    )
    ones = np.ones((len(texts), 1 + metadata_idx.shape[1]))
    fixed_values = np.hstack([statistics, knot + 1 - position, position - knot, ones])

    insert_at = np.repeat(word_buckets.bounds[:-1], fixed_idx.shape[1])
    feature_idx = np.insert(
        word_buckets.values + _HASHED_FEATURE_OFFSET, insert_at, fixed_idx.ravel()
    )
    values = np.insert(word_values, insert_at, fixed_values.ravel()).astype(np.float32)
    return Ragged.of_sizes(feature_idx, word_buckets.sizes + fixed_idx.shape[1]), values


def _structural_features(block: TextBlock, words: Ragged) -> np.ndarray:
    """Return one row of length, character and repetition statistics per text, scaled to [0, 1]."""
    num_bytes = np.diff(block.offsets)
    num_words = np.maximum(words.sizes, 1)
    distinct, counts = words.distinct()
    trigrams = words.holding(window_hashes(words.values, 3))
    trigrams = trigrams.where(words.places + 3 <= np.repeat(words.sizes, words.sizes))
    starts, ends = block.runs(~block.having(SPACE))
    is_punctuation = (block.data == ord(".")) | (block.data == ord(","))
    ratios = [
        block.count(block.having(UPPER)) / num_bytes,
        block.count(block.having(DIGIT)) / num_bytes,
        block.count(~block.having(SPACE | LETTER | DIGIT) & ~is_punctuation)
        / num_bytes,
        block.count(is_punctuation) / num_words,
        (block.count(block.data == ord("\n")) - 1) / num_words,
        words.holding(ends - starts <= 3).reduce(dtype=np.int64) / num_words,
        distinct.holding(counts).reduce(np.maximum) / num_words,
        (trigrams.sizes - trigrams.distinct()[0].sizes) / num_words,
    ]
    word_stats = [
        np.log2(words.sizes + 1) / 12,
        num_bytes / num_words / 16,
        distinct.sizes / num_words,
    ]
    # Most ratios are small, so take the square root to spread them over more knots.
    return np.clip(np.column_stack([*np.sqrt(ratios), *word_stats]), 0, 1)


def _train(model: QualityModel, sample: pa.Table, steps: int) -> None:
    """Train the model in place with AdaGrad, minimising logistic loss on the sample."""
    if not sample.num_rows:
        return
    all_features = Ragged.from_arrow(sample["features"])
    all_values = Ragged.from_arrow(sample["amounts"]).values
    labels = sample["label"].to_numpy()
    sizes = all_features.sizes
    rng = np.random.default_rng(0)
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    weight_accumulator = np.full_like(model.weights, 1e-3)
    factor_accumulator = np.full_like(model.factors, 1e-3)
    steps = max(steps, -(-len(labels) // _BATCH_SIZE))
    batches = np.resize(rng.permutation(len(labels)), (steps, _BATCH_SIZE))
    for batch in batches:
        starts = Ragged.of_sizes(
            np.repeat(all_features.bounds[batch], sizes[batch]), sizes[batch]
        )
        offsets, rows = starts.values + starts.places, starts.rows
        features = starts.holding(all_features.values[offsets])
        values = all_values[offsets]
        margins, factor_sums = model.margins(features, values)
        errors = (sigmoid(margins) - labels[batch])[rows] * values / _BATCH_SIZE
        active_idx, inverse = np.unique(features.values, return_inverse=True)
        _adagrad_step(
            model.weights,
            weight_accumulator,
            active_idx,
            np.bincount(inverse, errors),
            _LEARNING_RATE,
        )
        gradients = np.column_stack(
            [np.bincount(inverse, errors * column[rows]) for column in factor_sums.T]
        )
        gradients -= np.bincount(inverse, errors * values)[
            :, None
        ] * model.factors.take(active_idx, axis=0)
        _adagrad_step(
            model.factors,
            factor_accumulator,
            active_idx,
            gradients,
            _FACTOR_LEARNING_RATE,
        )


def _adagrad_step(
    parameters: np.ndarray,
    accumulator: np.ndarray,
    indices: np.ndarray,
    gradients: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one AdaGrad update to the rows at ``indices``; ``accumulator`` sums squared gradients."""
    current = parameters.take(indices, axis=0)
    gradients = gradients.astype(parameters.dtype) + _REG_PARAM * current
    accumulator[indices] = sum_of_squares = accumulator.take(
        indices, axis=0
    ) + np.square(gradients)
    parameters[indices] = current - learning_rate * gradients / np.sqrt(sum_of_squares)
