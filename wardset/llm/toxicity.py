"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic texts."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    tanh,
    zeroifnull,
)

from wardset.functions.columns import named
from wardset.llm.class_grams import (
    EMPTY_NGRAM_KEY,
    count_selected_ngrams,
    build_weighted_ngrams,
)
from wardset.llm.frames import (
    MAX_BROADCAST_ROWS,
    add_text_columns,
    short_digest,
    flat_map_texts,
    unique_column_name,
    join_by_id,
    sanitise_text,
)
from wardset.llm.kneser_ney import estimate_ngram_models, compute_ngram_weights
from wardset.llm.texts import find_sorted, sigmoid
from wardset.operators.bloom import BloomFilter
from wardset.operators.joins import lookup_join
from wardset.sources.tables import create_literal_df
from wardset.sources.workspace import SaveFn, checkpoint_table, scratch_tables


@dataclass(frozen=True)
class ToxicityModel:
    """Checkpointed weights from ``compute_ngram_weights`` and their Platt scaling parameters."""

    weights: DataFrame
    order: int
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    order: int = 3,
    min_evidence: float = 5.0,
    min_factor: float = 3.0,
) -> ToxicityModel:
    """Fit a model on all documents labeled 1 (toxic) or 0 (non-toxic) in ``labels``.

    Every n-gram of up to ``order`` words is weighted in both classes. Sampling noise in thousands
    of neutral n-grams would outweigh a few toxic ones, so each is shrunk towards the backoff counts
    shared by the classes. Shrinkage decreases as an n-gram's evidence exceeds ``min_evidence`` and
    the evidence of its parts. Evidence is the G statistic for its relative document frequency being
    over ``min_factor`` times higher in one class. A phrase of neutral words is therefore learned
    like a single word, and an expression seen in only two toxic texts can get a small weight.
    No table is truncated to a fixed size.

    Rows with a null id or any other label are ignored, an id with both labels is treated as toxic,
    and texts are deduplicated. Unless both classes are present, all texts with words get the same
    score: 1 if all examples are toxic, otherwise 0.
    """
    if min(order, min_factor) < 1:
        raise ValueError("order and min_factor must be at least 1")
    doc_labels = (
        labels.select(
            named(id_col).alias("id"), named(label_col).cast("double").alias("label")
        )
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    texts = docs.select(
        named(id_col).alias("id"), sanitise_text(text_col).alias("text")
    )
    with scratch_tables(docs.sparkSession) as save:
        examples = _deduplicate_examples(
            join_by_id(texts, "id", save(doc_labels), "inner"), save
        )
        label_counts = dict(examples.groupBy("label").count().collect())
        if len(label_counts) < 2:
            empty_weights = create_literal_df(
                docs.sparkSession, [], "gram long, weight double"
            )
            return ToxicityModel(
                empty_weights, order, intercept=np.inf if 1 in label_counts else -np.inf
            )
        class_sizes = label_counts[0], label_counts[1]
        ngrams = build_weighted_ngrams(
            examples, class_sizes, order, min_evidence, min_factor, save
        )
        weights = checkpoint_table(
            compute_ngram_weights(estimate_ngram_models(ngrams, order, save))
        )
        return _calibrate(ToxicityModel(weights, order), examples)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add the per-token ``toxic_log_ratio`` and the probability ``toxic_score`` to ``docs``.

    Both values are 0 for null texts and texts without words. Scores depend only on the row's text,
    so duplicate rows get the same values.

    A model with up to ``max_broadcast_rows`` weights is broadcast to avoid a shuffle. A larger
    model is joined to the texts' n-grams, which gives the same scores.
    """
    ratio_col = unique_column_name()
    add_ratios = (
        _add_ratios_by_broadcast
        if model.weights.count() <= max_broadcast_rows
        else _add_ratios_by_join
    )
    probability = 0.5 + 0.5 * tanh(
        0.5 * (model.slope * col(ratio_col) + model.intercept)
    )
    scores = {
        "toxic_log_ratio": zeroifnull(ratio_col),
        "toxic_score": zeroifnull(probability),
    }
    return (
        add_ratios(docs, model, sanitise_text(text_col), ratio_col)
        .withColumns(scores)
        .drop(ratio_col)
    )


def _deduplicate_examples(examples: DataFrame, save: SaveFn) -> DataFrame:
    """Return the distinct ``label`` and ``text`` pairs, comparing texts by digest."""
    with scratch_tables(examples.sparkSession) as save_temp:
        indexed = save_temp(examples.withColumn("id", monotonically_increasing_id()))
        first_ids = indexed.groupBy("label", short_digest(col("text"))).agg(
            F.min("id").alias("id")
        )
        duplicate_ids = save_temp(
            indexed.select("id").join(first_ids.select("id"), "id", "left_anti")
        )
        return save(
            join_by_id(indexed, "id", duplicate_ids, "left_anti").select(
                "label", "text"
            )
        )


def _add_ratios_by_broadcast(
    docs: DataFrame, model: ToxicityModel, text: Column, name: str
) -> DataFrame:
    """Add each text's mean log-ratio (null if it has no words) using broadcast weights."""
    table = model.weights.toArrow().sort_by("gram")
    order = model.order
    keys = table["gram"].to_numpy()
    weights = np.append(table["weight"].to_numpy(), 0)
    may_have_weight = BloomFilter(model.weights, col("gram")).tester()

    def compute_ratios(texts: pa.Array) -> list:
        ngrams, counts = count_selected_ngrams(texts, order, may_have_weight)
        weight_sums = ngrams.holding(
            counts * weights[find_sorted(keys, ngrams.values)]
        ).reduce()
        token_counts = counts[ngrams.bounds[:-1]]
        return [pa.array(weight_sums / token_counts, mask=token_counts == 1)]

    return add_text_columns(docs, compute_ratios, f"{name} double", text)


def _add_ratios_by_join(
    docs: DataFrame, model: ToxicityModel, text: Column, name: str
) -> DataFrame:
    """Add the same ratios as ``_add_ratios_by_broadcast`` using a join on Bloom-filtered n-grams."""
    digest_col = unique_column_name()
    order = model.order
    keyed_docs = docs.withColumn(digest_col, short_digest(text))
    may_have_weight = BloomFilter(model.weights, col("gram")).tester()

    def explode_ngrams(batch: pa.RecordBatch) -> list:
        ngrams, counts = count_selected_ngrams(batch["text"], order, may_have_weight)
        return [batch[digest_col].take(ngrams.rows), ngrams.values, counts]

    texts = keyed_docs.select(digest_col, text.alias("text"))
    ngrams = flat_map_texts(
        texts, explode_ngrams, f"{digest_col} binary, gram long, n long"
    )
    token_count_sql = f"sum(n) FILTER (WHERE gram = {EMPTY_NGRAM_KEY} AND n > 1)"
    ratio = expr(f"sum(n * zeroifnull(weight)) / {token_count_sql}").alias(name)
    text_ratios = checkpoint_table(
        lookup_join(ngrams, model.weights, ["gram"]).groupBy(digest_col).agg(ratio)
    )
    return lookup_join(keyed_docs, text_ratios, [digest_col]).drop(digest_col)


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling on a histogram of the log-ratios, whose magnitude is at most a few dozen."""
    ratio = F.round("toxic_log_ratio", 3).alias("ratio")
    histogram = (
        score_toxicity(examples, model).groupBy(ratio, "label").count().toArrow()
    )
    histogram = histogram.sort_by([("ratio", "ascending"), ("label", "ascending")])
    ratios, labels, counts = (column.to_numpy() for column in histogram.columns)
    num_toxic = counts @ labels
    num_non_toxic = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    features = np.column_stack([ratios, np.ones(len(ratios))])

    def log_loss(params: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ params) - targets * (features @ params)
        )

    params = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(features @ params)
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (probs - targets)))
        params = min(
            (params - step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return replace(model, slope=float(params[0]), intercept=float(params[1]))
