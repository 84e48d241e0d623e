"""Models that extract feature maps from batches of preprocessed images."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import SparkSession

from wardset.imaging.pixels import INPUT_SIZE
from wardset.sources.filesystem import SharedPath

# Image embedding length and maximum number of images per inference batch.
EMBEDDING_DIMENSION = 1024
BATCH_SIZE = 64

PredictFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class FeatureModel:
    """A feature extractor.

    ``load`` is called once per task. The function it returns maps float32 images of shape
    (n, 1, input_size, input_size) to features of shape (n, dimension, ...). ``name`` identifies
    the model that produced a saved embedding, so it must change whenever the weights do.
    """

    name: str
    load: Callable[[], PredictFn]
    dimension: int = EMBEDDING_DIMENSION
    input_size: int = INPUT_SIZE

    def feature_maps(self, images: np.ndarray) -> np.ndarray:
        """Run inference on a batch and return features of shape (n, dimension, spatial_size)."""
        features = np.asarray(self._predict(images), np.float32)
        if features.shape[:2] != (len(images), self.dimension):
            raise ValueError(
                f"{self.name} gave shape {features.shape} for {len(images)} images"
            )
        return features.reshape(len(images), self.dimension, -1)

    @cached_property
    def _predict(self) -> PredictFn:
        return self.load()


def patch_features(images: np.ndarray, patch: int = 32) -> np.ndarray:
    """Split each image into square patches; channel c holds the c-th pixel of every patch."""
    batch_size, _, height, width = images.shape
    grid = images.reshape(
        batch_size, height // patch, patch, width // patch, patch
    ).swapaxes(2, 3)
    return np.moveaxis(grid.reshape(*grid.shape[:3], patch * patch), 3, 1)


# Needs no weights and matches the output shape of DenseNet-121: 1,024 channels of 7x7.
PATCH_MODEL = FeatureModel("patches-32", lambda: patch_features)


def load_onnx_model(
    spark: SparkSession, path: str, dimension: int = EMBEDDING_DIMENSION
) -> FeatureModel:
    """Load a pretrained ONNX model whose first output is the feature map.

    Inference runs on a GPU if one is available to ``onnxruntime`` on the executors.
    """
    model_bytes = SharedPath(spark, path).read_bytes()
    broadcast_model = spark.sparkContext.broadcast(model_bytes)
    num_threads = int(spark.conf.get("spark.task.cpus", "1"))

    def load() -> PredictFn:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = num_threads
        available = onnxruntime.get_available_providers()
        providers = [
            p
            for p in ("CUDAExecutionProvider", "CPUExecutionProvider")
            if p in available
        ]
        session = onnxruntime.InferenceSession(
            broadcast_model.value, options, providers
        )
        return lambda images: session.run(None, {session.get_inputs()[0].name: images})[
            0
        ]

    return FeatureModel(
        f"onnx-{hashlib.sha256(model_bytes).hexdigest()[:16]}", load, dimension
    )
