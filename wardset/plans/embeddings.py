"""Jobs that compute and attach image embeddings for the cohort's studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from wardset.clinical.extract import CohortExtract
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.clinical.studies import (
    embed_studies,
    resolve_image_store,
    refresh_study_vectors,
)
from wardset.functions.paths import image_path
from wardset.functions.vectors import is_nonzero_vector
from wardset.imaging.models import load_onnx_model
from wardset.operators import embeddings, images
from wardset.operators.annotations import TableKeys, annotate_table
from wardset.operators.embeddings import EMBEDDING_COL, EMBEDDING_OK_COL, Embedder
from wardset.operators.joins import lookup_join
from wardset.sources.image_buckets import BUCKETS_PREFIX, BucketedImageStore
from wardset.sources.saved import SavedTable, save_table
from wardset.sources.tables import scan_table
from wardset.sources.workspace import checkpoint_table, resolve_output_folder


def embed_images(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    embedder: Embedder = Embedder(),
    image_folder: str | None = None,
) -> DataFrame:
    """Save one embedding per study: load and preprocess its image, run inference and pool."""
    db = CohortExtract(spark, source, settings)
    study_embeddings = embed_studies(
        db["studies"], resolve_image_store(db.source, image_folder), embedder
    )
    return save_table(
        annotate_table(study_embeddings, TableKeys("study_id")), output, "embeddings"
    )


def embed_images_pretrained(
    spark: SparkSession,
    source: str,
    model_file: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    image_folder: str | None = None,
) -> DataFrame:
    """Run ``embed_images`` with a pretrained chest X-ray model loaded from an ONNX file."""
    embedder = Embedder(load_onnx_model(spark, model_file))
    return embed_images(spark, source, output, settings, embedder, image_folder)


def embed_bucketed_images(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    embedder: Embedder = Embedder(),
) -> DataFrame:
    """Run ``embed_images`` on an image store bucketed by path, for very large cohorts.

    The store in ``output/images`` is synced first, and embeddings are written to
    ``output/vectors``. Only files referenced by the studies are decoded, without shuffling them.
    """
    output_dir = resolve_output_folder(spark, output, "embeddings")
    image_store = BucketedImageStore(spark, f"{output_dir}/images")
    image_store.mirror(scan_table(spark, source, "cxr_files"))
    store_uri = BUCKETS_PREFIX + image_store.folder
    return embed_images(
        spark, source, f"{output_dir}/vectors", settings, embedder, store_uri
    )


def attach_embeddings(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join cached embeddings to studies without inference, using zero vectors for cache misses."""
    db = CohortExtract(spark, source, settings)
    studies = db.cut("studies").select("study_id", "subject_id", "study_time")
    return embeddings.attach_embeddings(
        studies, db.source["embedding_cache"], "study_id"
    )


def refresh_embedding_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    embedder: Embedder = Embedder(),
    image_folder: str | None = None,
) -> DataFrame:
    """Upsert embeddings for new and previously failed studies, and report the action per study.

    If the store does not exist, it is seeded from the source's embedding cache. New and cached
    embeddings are comparable only if ``embedder`` uses the model that produced the cache.
    """
    db = CohortExtract(spark, source, settings)
    embedding_store = SavedTable(
        spark, resolve_output_folder(spark, output, "embeddings")
    )
    if not embedding_store.exists():
        embeddings.store_embeddings(
            db.source["embedding_cache"], "study_id", embedding_store
        )
    image_store = resolve_image_store(db.source, image_folder)
    actions = refresh_study_vectors(
        db["studies"], embedding_store, image_store, embedder
    )
    return (
        embedding_store.read()
        .join(actions, "study_id", "left")
        .select(
            "study_id",
            coalesce("action", lit("kept")).alias("action"),
            EMBEDDING_COL,
            is_nonzero_vector(col(EMBEDDING_COL)).alias(EMBEDDING_OK_COL),
        )
    )


def embedding_coverage(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    image_folder: str | None = None,
) -> DataFrame:
    """Count studies and patients by embedding cache state and image file state."""
    db = CohortExtract(spark, source, settings)
    cache_state = when(is_nonzero_vector(col(EMBEDDING_COL)), "vector").otherwise(
        "zeros"
    )
    cached = db.source["embedding_cache"].select(
        "study_id", cache_state.alias("cache_state")
    )
    studies = lookup_join(db["studies"], cached, ["study_id"]).fillna(
        {"cache_state": "absent"}
    )
    study_paths = studies.select(
        "subject_id", "cache_state", image_path().alias("path")
    )

    def add_file_state(files: DataFrame) -> DataFrame:
        files = files.withColumn("exists", isnotnull("content"))
        decoded = images.decode_images(files, Embedder().decoder_for(spark))
        file_state = when(isnotnull("image"), "readable").when(
            col("exists"), "unreadable"
        )
        return decoded.withColumn("file_state", file_state).drop("image", "exists")

    study_states = resolve_image_store(db.source, image_folder).process(
        checkpoint_table(study_paths), add_file_state
    )
    return (
        study_states.fillna({"file_state": "missing"})
        .groupBy("cache_state", "file_state")
        .agg(
            count("*").alias("study_count"),
            count_distinct("subject_id").alias("patient_count"),
        )
    )


def pool_features(
    spark: SparkSession, source: str, channels: int = 16, cells: int = 64
) -> DataFrame:
    """Treat each cached embedding as flattened feature maps and average-pool each channel."""
    cache = scan_table(spark, source, "embedding_cache")
    feature_maps = cache.select("study_id", col(EMBEDDING_COL).alias("pooled"))
    return images.pool_features(feature_maps, "pooled", channels, cells)
