"""Compute, store and attach image embeddings."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from wardset.functions.vectors import is_nonzero_vector, zero_vector
from wardset.imaging.decoders import MAX_IMAGE_BYTES, Decoder, jvm_decoder
from wardset.imaging.models import (
    BATCH_SIZE,
    EMBEDDING_DIMENSION,
    PATCH_MODEL,
    FeatureModel,
)
from wardset.imaging.pixels import model_input
from wardset.operators.images import decode_images, infer_features
from wardset.operators.joins import lookup_join
from wardset.sources.buckets import BucketSpec
from wardset.sources.saved import SavedTable
from wardset.sources.workspace import checkpoint_table

EMBEDDING_COL = "image_embedding"
EMBEDDING_OK_COL = "embedding_ok"

# Flags rows in a refresh whose image previously failed to embed.
RETRIED_COL = "_retried"


@dataclass(frozen=True)
class Embedder:
    """Converts image file bytes to embeddings.

    The default ``decoder`` keeps only the pixels needed for the model input while reading a file,
    using at most ``max_image_bytes`` of memory; see ``jvm_decoder``.
    """

    model: FeatureModel = PATCH_MODEL
    batch_size: int = BATCH_SIZE
    decoder: Decoder | None = None
    max_image_bytes: int = MAX_IMAGE_BYTES

    @property
    def vector_bytes(self) -> int:
        return 4 * self.model.dimension

    def embed(self, files: DataFrame) -> DataFrame:
        """Replace ``content`` with the embedding and a success flag, in one pass with no shuffle.

        Missing or unreadable files get a zero vector and a false flag. Supports streaming input.
        """
        return zero_fill_failures(self.vectors(files), self.model.dimension)

    def vectors(self, files: DataFrame) -> DataFrame:
        """Like ``embed``, but return null for missing or unreadable files and omit the flag."""
        images = decode_images(files, self.decoder_for(files.sparkSession))
        preprocess = partial(model_input, size=self.model.input_size)
        pooled = infer_features(
            images, self.model, self.batch_size, preprocess, pooled=True
        )
        return pooled.withColumnRenamed("features", EMBEDDING_COL)

    def decoder_for(self, spark: SparkSession) -> Decoder:
        """Return the configured decoder, or a default that keeps only the pixels the model needs."""
        return self.decoder or jvm_decoder(
            spark, self.max_image_bytes, self.model.input_size
        )


def zero_fill_failures(
    df: DataFrame, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Replace null embeddings with zero vectors, and flag the rows that had an embedding."""
    vector = col(EMBEDDING_COL)
    filled = coalesce(vector, zero_vector(dimension))
    return df.withColumns({EMBEDDING_COL: filled, EMBEDDING_OK_COL: vector.isNotNull()})


def attach_embeddings(
    df: DataFrame, store: DataFrame, key: str, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Join stored embeddings on ``key``, zero-fill missing ones and flag the valid ones.

    Failed images are stored as zero vectors, so a stored zero vector is treated as invalid.
    """
    vector = col(EMBEDDING_COL)
    return lookup_join(df, store.select(key, EMBEDDING_COL), [key]).withColumns(
        {
            EMBEDDING_COL: coalesce(vector, zero_vector(dimension)),
            EMBEDDING_OK_COL: is_nonzero_vector(vector),
        }
    )


def store_embeddings(
    df: DataFrame, key: str, store: SavedTable, buckets: BucketSpec | None = None
) -> None:
    """Upsert ``df`` into ``store`` by ``key``. The first write sets the schema and bucketing."""
    if store.exists():
        store.upsert(df.select(store.read().columns), [key], skip_empty=True)
    else:
        store.rewrite(df, None, buckets)


def refresh_embeddings(
    df: DataFrame,
    key: str,
    store: SavedTable,
    embed: Callable[[DataFrame], DataFrame],
    image_col: str | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Run ``embed`` only on rows with no valid embedding in ``store``, and upsert the results.

    If the store has ``image_col``, an embedding computed from a different image is invalid.
    Returns the keys of the processed rows and their ``action``: inserted, or retried after failing.
    Rows that fail again are not rewritten, so a refresh with no new results leaves the store as is.
    To support this, ``embed`` should preserve ``RETRIED_COL``. New embeddings are then written
    directly to the store, with no intermediate copy or shuffle.
    """
    if store.exists():
        existing = store.read_in_buckets()
        join_keys = [key, image_col] if image_col in existing.columns else [key]
        statuses = existing.select(
            *join_keys, is_nonzero_vector(col(EMBEDDING_COL)).alias("_usable")
        )
        # Usually few rows are pending. Checkpointing makes their size known, so joining them to
        # their files does not shuffle image data.
        pending = checkpoint_table(
            lookup_join(df, statuses, join_keys).where("_usable IS NOT TRUE")
        )
        if not pending.isEmpty():
            flagged = pending.withColumn(RETRIED_COL, isnotnull("_usable")).drop(
                "_usable"
            )
            embedded = embed(flagged)
            if RETRIED_COL not in embedded.columns:
                embedded = embedded.join(flagged.select(key, RETRIED_COL), key)
            store_embeddings(
                embedded.where(col(EMBEDDING_OK_COL) | ~col(RETRIED_COL)), key, store
            )
    else:
        pending = df.withColumn("_usable", lit(None))
        store_embeddings(embed(df), key, store, buckets)
    action = when(col("_usable").isNull(), "inserted").otherwise("retried")
    return pending.select(key, action.alias("action"))
