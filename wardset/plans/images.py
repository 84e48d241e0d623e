"""Jobs that locate, decode and preprocess all X-ray images, with statistics to verify each step."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline_outer,
    isnotnull,
    min_by,
    octet_length,
    sha2,
    struct,
    when,
)

from wardset.clinical.studies import image_sort_keys, resolve_image_store, image_time
from wardset.functions.paths import image_path
from wardset.imaging import pixels
from wardset.imaging.decoders import (
    MAX_IMAGE_BYTES,
    jvm_decoder,
    get_memory_requirements,
    read_header_size,
)
from wardset.operators import images
from wardset.operators.joins import lookup_join
from wardset.sources.image_buckets import BucketedImageStore
from wardset.sources.saved import save_table
from wardset.sources.sizes import repartition_if_small
from wardset.sources.tables import Source, scan_table
from wardset.sources.workspace import resolve_output_folder


def catalog_images(spark: SparkSession, source: str) -> DataFrame:
    """List every image with its timestamp and file path, flagging the earliest in each study."""
    metadata = scan_table(spark, source, "cxr_metadata")
    first_image = min_by("dicom_id", struct(*image_sort_keys())).alias("first_image")
    return lookup_join(
        metadata, metadata.groupBy("study_id").agg(first_image), ["study_id"]
    ).select(
        "dicom_id",
        "subject_id",
        "study_id",
        image_time().alias("image_time"),
        image_path().alias("path"),
        (col("dicom_id") == col("first_image")).alias("is_earliest"),
    )


def scan_images(
    spark: SparkSession, source: str, image_folder: str | None = None
) -> DataFrame:
    """Report whether each image's file exists, along with its size and checksum."""
    tables = Source(spark, source)
    image_paths = tables["cxr_metadata"].select("dicom_id", image_path().alias("path"))
    return (
        resolve_image_store(tables, image_folder)
        .fetch(image_paths)
        .select(
            "dicom_id",
            "path",
            col("content").isNotNull().alias("found"),
            octet_length("content").cast("long").alias("byte_count"),
            sha2("content", 256).alias("sha256"),
        )
    )


def bucket_images(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    buckets: int | None = None,
    mirror: bool = False,
) -> DataFrame:
    """Upsert image files into a store bucketed by path and list its contents.

    Other jobs can use ``buckets:OUTPUT`` as the image folder to avoid shuffling image data. With
    ``mirror``, files that are no longer in the source are removed from the store.
    """
    store = BucketedImageStore(
        spark, resolve_output_folder(spark, output, "image-buckets")
    )
    ingest_files = store.mirror if mirror else store.update
    ingest_files(scan_table(spark, source, "cxr_files"), buckets)
    return _list_stored_files(store)


def compact_images(
    spark: SparkSession, source: str, buckets: int | None = None
) -> DataFrame:
    """Compact the bucketed store at ``source``, dropping stale files, and list its contents.

    If the store has outgrown its buckets, the bucket count increases, by default without a shuffle.
    """
    store = BucketedImageStore(spark, source)
    store.compact(buckets)
    return _list_stored_files(store)


def image_memory_needs(
    spark: SparkSession, source: str, max_image_bytes: int = MAX_IMAGE_BYTES
) -> DataFrame:
    """Compute each image's memory requirements from its header and compare them with the limit.

    Other jobs treat oversized images as corrupt. Here ``fits`` distinguishes the cases: ``whole``,
    ``square`` (sufficient for embedding), ``nothing``, or null if there is no readable header.
    """
    requirements = get_memory_requirements(spark, col("content"), pixels.INPUT_SIZE)
    fits = (
        when(col("whole_bytes") <= max_image_bytes, "whole")
        .when(col("square_bytes") <= max_image_bytes, "square")
        .when(isnotnull("height"), "nothing")
    )
    files = scan_table(spark, source, "cxr_files")
    return files.select("path", inline_outer(array(requirements))).withColumn(
        "fits", fits
    )


def decode_images(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_image_bytes: int = MAX_IMAGE_BYTES,
) -> DataFrame:
    """Decode and save every image, and report its shape, middle row and channel means.

    Images whose decoded size exceeds ``max_image_bytes`` are treated as unreadable.
    """
    decoded = save_table(
        _read_decoded_images(spark, source, max_image_bytes), output, "pixels"
    )
    schema = "height int, width int, channels int, middle_row array<int>, channel_means array<double>"
    stats = images.measure_images(decoded, _describe_samples, schema)
    is_readable = col("height").isNotNull().alias("readable")
    return stats.select("path", is_readable, *stats.columns[1:])


def normalize_images(
    spark: SparkSession, source: str, max_image_bytes: int = MAX_IMAGE_BYTES
) -> DataFrame:
    """Convert images to grayscale, normalize to the model's range and report pixel statistics."""
    schema = (
        "height int, width int, min_value double, max_value double, mean_value double, "
        "middle_row array<float>"
    )
    decoded = _read_decoded_images(spark, source, max_image_bytes)
    return images.measure_images(decoded, _describe_normalized, schema)


def resize_crop_images(
    spark: SparkSession, source: str, max_image_bytes: int = MAX_IMAGE_BYTES
) -> DataFrame:
    """Resize and center-crop images to the model input size; report the crop, mean and diagonal."""
    input_size = pixels.INPUT_SIZE
    files = _read_files(spark, source).withColumn(
        "size", read_header_size(spark, col("content"))
    )
    cropped = images.decode_images(
        files, jvm_decoder(spark, max_image_bytes, input_size)
    )
    schema = "mean_value double, diagonal array<float>"
    short_side = "if(mean_value IS NULL, NULL, least(size.height, size.width))"
    return images.measure_images(cropped, _describe_model_input, schema).selectExpr(
        "path",
        f"try_cast({input_size}L * size.height DIV {short_side} AS int) AS resized_height",
        f"try_cast({input_size}L * size.width DIV {short_side} AS int) AS resized_width",
        f"int(rint((resized_height - {input_size}) / 2)) AS crop_top",
        f"int(rint((resized_width - {input_size}) / 2)) AS crop_left",
        *("mean_value", "diagonal"),
    )


def _list_stored_files(store: BucketedImageStore) -> DataFrame:
    file_stats = (
        "bigint(octet_length(content)) AS byte_count",
        "sha2(content, 256) AS sha256",
    )
    return store.files().selectExpr("path", "modified_at", *file_stats)


def _read_files(spark: SparkSession, source: str) -> DataFrame:
    return repartition_if_small(
        scan_table(spark, source, "cxr_files").select("path", "content")
    )


def _read_decoded_images(
    spark: SparkSession, source: str, max_image_bytes: int
) -> DataFrame:
    return images.decode_images(
        _read_files(spark, source), jvm_decoder(spark, max_image_bytes)
    )


def _describe_samples(image: np.ndarray) -> tuple:
    return (
        *image.shape,
        image[len(image) // 2].ravel().astype(np.int32),
        image.mean(axis=(0, 1)),
    )


def _describe_normalized(image: np.ndarray) -> tuple:
    normalized = pixels.normalize(pixels.grayscale(image))[:, :, 0]
    stats = normalized.min(), normalized.max(), normalized.mean(dtype=np.float64)
    return (
        *normalized.shape,
        *map(float, stats),
        normalized[len(normalized) // 2].copy(),
    )


def _describe_model_input(image: np.ndarray) -> tuple:
    model_input = pixels.model_input(image)[:, :, 0]
    return float(model_input.mean()), model_input.diagonal().copy()
