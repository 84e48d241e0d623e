"""Convert images between Arrow structs and NumPy arrays of shape (height, width, channels)."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_SHAPE_FIELDS = [
    ("height", pa.int32()),
    ("width", pa.int32()),
    ("channels", pa.int32()),
]

# Samples are row-major with interleaved channels. Decoded samples are big-endian and take 1 byte,
# 2 for 16-bit files, or 4 if interpolated. Processed samples are floats.
DECODED_IMAGE_TYPE = pa.struct([*_SHAPE_FIELDS, ("pixels", pa.binary())])
FLOAT_IMAGE_TYPE = pa.struct([*_SHAPE_FIELDS, ("pixels", pa.list_(pa.float32()))])


def unpack_images(images: pa.StructArray) -> Iterator[np.ndarray | None]:
    """Yield each image as a NumPy array, or None for a null image.

    Decoded samples range from 0 to 255 at any bit depth; 16-bit samples are rescaled to floats.
    """
    heights, widths, channels, samples = images.flatten()
    is_binary = pa.types.is_binary(samples.type) or pa.types.is_large_binary(
        samples.type
    )
    shapes = zip(heights.to_pylist(), widths.to_pylist(), channels.to_pylist())
    for shape, pixels in zip(shapes, samples):
        if not pixels.is_valid:
            yield None
        elif is_binary:
            data = np.frombuffer(pixels.as_buffer(), np.uint8)
            yield _scale_samples(data, len(data) // max(math.prod(shape), 1)).reshape(
                shape
            )
        else:
            yield pixels.values.to_numpy().reshape(shape)


def pack_images(images: Sequence[np.ndarray | None]) -> pa.StructArray:
    """Convert NumPy images to an Arrow array of ``FLOAT_IMAGE_TYPE``."""

    def to_fields(image: np.ndarray) -> tuple:
        return (*image.shape, image.astype(np.float32, copy=False).ravel())

    return pa.array(
        [None if image is None else to_fields(image) for image in images],
        FLOAT_IMAGE_TYPE,
    )


def _scale_samples(data: np.ndarray, bytes_per_sample: int) -> np.ndarray:
    if bytes_per_sample == 4:
        return data.view(">f4").astype(np.float32)
    return data.view(">u2") / np.float32(257) if bytes_per_sample == 2 else data
