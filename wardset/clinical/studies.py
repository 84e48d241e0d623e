"""Select each X-ray study's representative image and derive its timestamp and embedding."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardset.functions.numbers import nan_to_null
from wardset.functions.paths import image_path, parse_study_id
from wardset.functions.times import compose_timestamp
from wardset.operators.embeddings import (
    RETRIED_COL,
    Embedder,
    refresh_embeddings,
    zero_fill_failures,
)
from wardset.operators.groups import earliest_per_group
from wardset.sources.buckets import BucketSpec
from wardset.sources.image_buckets import BUCKETS_PREFIX, BucketedImageStore
from wardset.sources.image_store import ImageFolder, ImageStore, ImageTable
from wardset.sources.saved import SavedTable
from wardset.sources.tables import Source

# Tasks sort their rows before writing buckets or splits, so a bucket should fit in task memory.
VECTOR_BUCKET_BYTES = 64 << 20

# With these ID types, the study ID can be parsed from the image path.
_INTEGER_ID_DTYPES = {("subject_id", "bigint"), ("study_id", "bigint")}


def image_sort_keys() -> list[Column]:
    """Return the sort keys for a study's images: raw date, unrounded time of day and DICOM ID."""
    return [col("studydate"), nan_to_null(col("studytime")), col("dicom_id")]


def image_time() -> Column:
    """Return the image acquisition timestamp, or null if the date or time of day is invalid."""
    return compose_timestamp(col("studydate"), col("studytime"))


def get_first_images(images_df: DataFrame) -> DataFrame:
    """Return each study's first image, replacing the date and time columns with ``study_time``."""
    first_images_df = earliest_per_group(images_df, "study_id", image_sort_keys())
    return first_images_df.withColumn("study_time", image_time()).drop(
        "studydate", "studytime"
    )


def resolve_image_store(source: Source, image_folder: str | None = None) -> ImageStore:
    """Return the store for a folder or ``buckets:FOLDER``, defaulting to the source image table."""
    if str(image_folder).startswith(BUCKETS_PREFIX):
        return BucketedImageStore(
            source.spark, image_folder.removeprefix(BUCKETS_PREFIX)
        )
    return (
        ImageFolder(image_folder) if image_folder else ImageTable(source["cxr_files"])
    )


def embed_studies(
    studies: DataFrame,
    store: ImageStore,
    embedder: Embedder,
    only_wanted: bool = False,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Compute an image embedding for each study.

    Returns ``study_id``, ``dicom_id``, the embedding and its success flag, plus ``RETRIED_COL`` if
    the input has it.

    By default, files are embedded without being shuffled, so a few unrequested files may also be
    processed. ``only_wanted`` decodes only the requested files, at the cost of shuffling them.
    ``ImageFolder`` and ``BucketedImageStore`` incur neither cost.

    If ``buckets`` is given, the output is partitioned accordingly. When an image table's files are
    smaller than their embeddings, the files are bucketed first to avoid shuffling the embeddings.
    """
    retry_cols = [RETRIED_COL] if RETRIED_COL in studies.columns else []
    requested_df = studies.select(
        "study_id", "dicom_id", *retry_cols, image_path().alias("path")
    )
    is_table = isinstance(store, ImageTable)
    if buckets and is_table and store.mean_file_bytes() < embedder.vector_bytes:
        if buckets.key == "study_id" and _INTEGER_ID_DTYPES <= set(studies.dtypes):
            files_df = store.fetch_into(buckets, requested_df, parse_study_id())
        else:
            files_df = buckets.arrange(store.fetch(requested_df))
        return embedder.embed(files_df.drop("path"))
    if only_wanted:
        vectors_df = embedder.embed(store.fetch(requested_df).drop("path"))
    else:
        vectors_df = store.process(requested_df, embedder.vectors).drop("path")
        vectors_df = zero_fill_failures(vectors_df, embedder.model.dimension)
    return buckets.arrange(vectors_df) if buckets else vectors_df


def plan_vector_buckets(
    studies: DataFrame, embedder: Embedder, least: int = 1
) -> BucketSpec:
    """Return a bucket spec on ``study_id`` sized to hold the embeddings of ``studies``."""
    num_buckets = math.ceil(
        studies.count() * embedder.vector_bytes / VECTOR_BUCKET_BYTES
    )
    return BucketSpec("study_id", max(num_buckets, least))


def refresh_study_vectors(
    studies: DataFrame, vector_table: SavedTable, store: ImageStore, embedder: Embedder
) -> DataFrame:
    """Refresh embeddings for studies that are new, previously failed or have a new first image.

    A new ``vector_table`` is bucketed by study. It is rebucketed only when the studies need more
    than twice its current bucket count, so it is shuffled at most once each time it doubles in size.
    """
    exists = vector_table.exists()
    buckets = vector_table.buckets()
    if not exists:
        parallelism = studies.sparkSession.sparkContext.defaultParallelism
        buckets = plan_vector_buckets(studies, embedder, least=parallelism)
    elif (
        buckets
        and (required_buckets := plan_vector_buckets(studies, embedder)).number
        > 2 * buckets.number
    ):
        buckets = required_buckets
        vector_table.rewrite(
            buckets.arrange(vector_table.read_in_buckets()), vector_table.tag, buckets
        )
    options = {"only_wanted": exists, "buckets": buckets}
    embed = partial(embed_studies, store=store, embedder=embedder, **options)
    return refresh_embeddings(
        studies, "study_id", vector_table, embed, "dicom_id", buckets
    )
