"""Operators on tables with an ``image`` column. None of them shuffles or drops rows.

An unreadable file has a null image, and the null propagates to all derived columns. Pixel data is
large, so chain steps in a single call where possible: each call is a round trip to a Python worker.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall, isnotnull, when
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructField, StructType

from wardset.functions.vectors import channel_means
from wardset.imaging import pixels
from wardset.imaging.arrays import FLOAT_IMAGE_TYPE, pack_images, unpack_images
from wardset.imaging.decoders import MAX_IMAGE_BYTES, Decoder, jvm_decoder
from wardset.imaging.models import BATCH_SIZE, FeatureModel

ImageTransform = Callable[[np.ndarray], np.ndarray | None]

_FLOAT_LIST_TYPE = pa.list_(pa.float32())


def decode_images(files: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Replace the binary ``content`` with a decoded ``image``: height, width, channels, pixels."""
    decoder = decoder or jvm_decoder(files.sparkSession)
    return files.withColumn("image", decoder(col("content"))).drop("content")


def transform_images(images: DataFrame, *steps: ImageTransform) -> DataFrame:
    """Apply ``steps``, such as those in ``imaging.pixels``, to each image in a single pass.

    A step that returns None makes the image null. Workers flush a batch as soon as it reaches
    ``MAX_IMAGE_BYTES``, so only a few full-size X-rays are in memory at once.
    """

    def apply_steps(image: np.ndarray | None) -> np.ndarray | None:
        for step in steps:
            image = None if image is None else step(image)
        return image

    output_field = pa.field("image", FLOAT_IMAGE_TYPE)
    return _map_images(
        images, apply_steps, pack_images, output_field, batch_bytes=MAX_IMAGE_BYTES
    )


def grayscale_images(images: DataFrame) -> DataFrame:
    """Convert each image to grayscale by averaging its channels."""
    return transform_images(images, pixels.grayscale)


def normalize_images(images: DataFrame, max_value: float = 255) -> DataFrame:
    """Rescale pixel values from [0, ``max_value``] to the range the feature model expects."""
    return transform_images(images, partial(pixels.normalize, max_value=max_value))


def resize_images(
    images: DataFrame, size: int = pixels.INPUT_SIZE, max_bytes: int = MAX_IMAGE_BYTES
) -> DataFrame:
    """Resize each image so that its shorter side is ``size``, preserving the aspect ratio.

    An extreme aspect ratio can produce gigabytes of output, so results over ``max_bytes`` become
    null. ``pixels.model_input`` computes only the center crop and has no such limit.
    """

    def resize(image: np.ndarray) -> np.ndarray | None:
        num_values = math.prod(pixels.resized_shape(image, size)) * image.shape[2]
        return (
            pixels.resize(image, size)
            if num_values * np.float32().nbytes <= max_bytes
            else None
        )

    return transform_images(images, resize)


def center_crop_images(images: DataFrame, size: int = pixels.INPUT_SIZE) -> DataFrame:
    """Center-crop each image to ``size`` by ``size`` pixels."""
    return transform_images(images, partial(pixels.center_crop, size=size))


def measure_images(
    images: DataFrame, measure_fn: Callable[[np.ndarray], tuple], schema: str
) -> DataFrame:
    """Replace ``image`` with the columns in ``schema``, computed by ``measure_fn``."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))
    measured = _map_images(
        images,
        measure_fn,
        partial(pa.array, type=arrow_type),
        pa.field("_all", arrow_type),
    )
    return measured.select("*", "_all.*").drop("_all")


def infer_features(
    images: DataFrame,
    model: FeatureModel,
    batch_size: int = BATCH_SIZE,
    preprocess: ImageTransform | None = None,
    pooled: bool = False,
) -> DataFrame:
    """Replace ``image`` with ``features``, the model output flattened in channel-major order.

    Only non-null images are passed to the model, at most ``batch_size`` at a time. ``preprocess``
    and ``pooled`` fuse preprocessing and average pooling into the same pass, so that neither the
    model inputs nor the feature maps leave the worker.
    """

    def infer_batch(batch: list[np.ndarray | None]) -> pa.Array:
        inputs = [image for image in batch if image is not None]
        if not inputs:
            return pa.nulls(len(batch), _FLOAT_LIST_TYPE)
        feature_maps = model.feature_maps(
            np.stack(inputs, dtype=np.float32).transpose(0, 3, 1, 2)
        )
        vectors = iter(
            feature_maps.mean(axis=2)
            if pooled
            else feature_maps.reshape(len(inputs), -1)
        )
        return pa.array(
            [None if image is None else next(vectors) for image in batch],
            _FLOAT_LIST_TYPE,
        )

    output_field = pa.field("features", _FLOAT_LIST_TYPE)
    return _map_images(
        images, preprocess or np.asarray, infer_batch, output_field, batch_size
    )


def pool_features(
    df: DataFrame, features_col: str, channels: int, spatial_size: int
) -> DataFrame:
    """Average-pool stored ``channels`` x ``spatial_size`` feature maps to one value per channel.

    The result is null for feature maps that have the wrong length or contain a null.
    """
    pooled = df.withColumn(
        features_col, channel_means(col(features_col), channels, spatial_size)
    )
    return pooled.withColumn(
        features_col, when(forall(features_col, isnotnull), col(features_col))
    )


def _map_images(
    images: DataFrame,
    step: Callable[[np.ndarray], object],
    batch_fn: Callable[[list], pa.Array],
    output_field: pa.Field,
    batch_size: int = BATCH_SIZE,
    batch_bytes: float = math.inf,
) -> DataFrame:
    """Map ``image`` to ``output_field`` with ``step`` per image, then ``batch_fn`` per batch."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, values in _rebatch_images(batches, step, batch_size, batch_bytes):
            yield rows.append_column(output_field, batch_fn(values))

    passthrough_fields = [field for field in images.schema if field.name != "image"]
    new_field = StructField(output_field.name, from_arrow_type(output_field.type))
    return images.mapInArrow(
        process_partition, StructType([*passthrough_fields, new_field])
    )


def _rebatch_images(
    batches: Iterator[pa.RecordBatch],
    step: Callable[[np.ndarray], object],
    size: int,
    batch_bytes: float,
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield batches of the non-image columns, paired with the result of ``step`` for each image.

    A batch is flushed at ``size`` rows, or once its arrays reach ``batch_bytes``. Spark's batches
    may hold thousands of thumbnails or a few full-size X-rays. Processing one image at a time keeps
    memory usage low in the first case and inference batches full in the second.
    """
    rows, values, buffered_bytes = [], [], 0
    for batch in batches:
        start = 0
        for end, image in enumerate(unpack_images(batch["image"]), 1):
            values.append(None if image is None else step(image))
            buffered_bytes += getattr(values[-1], "nbytes", 0)
            is_full = len(values) == size or buffered_bytes >= batch_bytes
            if is_full or end == batch.num_rows:
                # Concatenating copies the other columns, so the pixel buffer can be released.
                rows = [
                    pa.concat_batches([*rows, batch[start:end].drop_columns("image")])
                ]
                start = end
            if is_full:
                yield rows[0], values
                rows, values, buffered_bytes = [], [], 0
    if values:
        yield rows[0], values
