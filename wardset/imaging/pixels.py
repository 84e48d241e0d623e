"""Preprocessing steps that convert an image of shape (height, width, channels) to model input."""

import numpy as np

# The feature model takes square images of this size, with values in [-VALUE_RANGE, VALUE_RANGE].
INPUT_SIZE = 224
VALUE_RANGE = 1024


def grayscale(image: np.ndarray) -> np.ndarray:
    """Convert to grayscale using the unweighted mean of all channels, including alpha."""
    if image.shape[2] == 1:
        return image.astype(np.float32, copy=False)
    return image.mean(axis=2, keepdims=True, dtype=np.float32)


def normalize(image: np.ndarray, max_value: float = 255) -> np.ndarray:
    """Rescale samples from [0, ``max_value``] to the model's input range."""
    return (image / np.float32(max_value / 2) - 1) * VALUE_RANGE


def resized_shape(image: np.ndarray, size: int = INPUT_SIZE) -> tuple[int, int]:
    """Return (height, width) with the shorter side scaled to ``size``, preserving aspect ratio."""
    height, width = image.shape[:2]
    shorter_side = min(height, width)
    return size * height // shorter_side, size * width // shorter_side


def crop_start(length: int, size: int = INPUT_SIZE) -> int:
    """Return the offset that centers a ``size`` crop in ``length`` pixels, rounding half to even."""
    return round((length - size) / 2)


def resize(image: np.ndarray, size: int = INPUT_SIZE) -> np.ndarray:
    """Resize the shorter side to ``size`` using bilinear interpolation without antialiasing."""
    shape = resized_shape(image, size)
    return _resample(image, shape, [np.arange(length) for length in shape])


def center_crop(image: np.ndarray, size: int = INPUT_SIZE) -> np.ndarray:
    """Crop the central ``size`` by ``size`` square, zero-padding smaller images first."""
    padding = [max(size - length, 0) for length in image.shape[:2]]
    image = np.pad(image, [*((n // 2, n - n // 2) for n in padding), (0, 0)])
    top, left = (crop_start(length, size) for length in image.shape[:2])
    return image[top : top + size, left : left + size]


def model_input(image: np.ndarray, size: int = INPUT_SIZE) -> np.ndarray:
    """Grayscale, normalize, resize and center-crop, computing only the pixels inside the crop."""
    shape = resized_shape(image, size)
    crop_indices = [np.arange(size) + crop_start(length, size) for length in shape]
    # The steps are linear and commute, so apply the per-pixel ones to whichever image is smaller.
    if image.shape[0] * image.shape[1] > size * size:
        return normalize(grayscale(_resample(image, shape, crop_indices)))
    return _resample(normalize(grayscale(image)), shape, crop_indices)


def _resample(
    image: np.ndarray, shape: tuple[int, int], indices: list[np.ndarray]
) -> np.ndarray:
    """Resize ``image`` to ``shape``, computing only the output rows and columns in ``indices``."""
    # Gathering whole rows is cheap, so interpolate columns when the row count is smallest.
    for axis in (0, 1) if len(image) > len(indices[0]) else (1, 0):
        length = image.shape[axis]
        position = np.clip(
            (indices[axis] + 0.5) * length / shape[axis] - 0.5, 0, length - 1
        )
        lower = position.astype(np.intp)
        weight = (position - lower).astype(np.float32).reshape(-1, *[1] * (2 - axis))
        lower_values = image.take(lower, axis).astype(np.float32, copy=False)
        image = image.take(np.minimum(lower + 1, length - 1), axis).astype(
            np.float32, copy=False
        )
        image -= lower_values
        image *= weight
        image += lower_values
    return image
