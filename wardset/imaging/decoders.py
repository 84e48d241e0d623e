"""Image decoders that map a binary column of file contents to a ``DECODED_IMAGE_TYPE`` column."""

import io
import zipfile
from collections.abc import Callable
from importlib import resources
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, call_function, lit
from pyspark.sql.pandas.types import from_arrow_type

from wardset.imaging.arrays import DECODED_IMAGE_TYPE
from wardset.sources.filesystem import ScratchFolder
from wardset.sources.workspace import get_shared_folder

Decoder = Callable[[Column], Column]

# Twice the image size of the largest X-ray detectors. Each task holds a few copies of an image.
MAX_IMAGE_BYTES = 64 << 20

_DECODE = "wardset_decode_image"
_MEASURE = "wardset_image_size"
_WEIGH = "wardset_image_needs"
_REGISTERED_CONF_KEY = "wardset.imageDecoder.registered"
_DECODER_CLASS = "wardset.imaging.ImageDecoder"
_DECODED_IMAGE_SCHEMA = from_arrow_type(DECODED_IMAGE_TYPE)
_SIZE_SCHEMA = from_arrow_type(pa.struct(list(DECODED_IMAGE_TYPE)[:2]))
_MEMORY_FIELDS = [
    pa.field(name, pa.int64()) for name in ("whole_bytes", "square_bytes")
]
_MEMORY_REQUIREMENTS_SCHEMA = from_arrow_type(
    pa.struct([*list(DECODED_IMAGE_TYPE)[:3], *_MEMORY_FIELDS])
)
_JAVA_UDFS = {
    _DECODE: (_DECODER_CLASS, _DECODED_IMAGE_SCHEMA),
    _MEASURE: (f"{_DECODER_CLASS}$Size", _SIZE_SCHEMA),
    _WEIGH: (f"{_DECODER_CLASS}$Needs", _MEMORY_REQUIREMENTS_SCHEMA),
}
_REGISTRATION_LOCK = Lock()


def jvm_decoder(
    spark: SparkSession, max_bytes: int = MAX_IMAGE_BYTES, square: int | None = None
) -> Decoder:
    """Create a JPEG and PNG decoder that uses the executors' JVM codecs.

    Spark's image data source uses the same codecs, but only on files it has listed. A small Java
    UDF applies them to a binary column. It is compiled on first use by Janino, which ships with
    Spark, so there is no build step and nothing to install.

    A small file can decompress to gigabytes, so the required memory is computed from the image
    header. Images that need more than ``max_bytes`` decode to null, as do corrupt files.

    If ``square`` is set, large images are resized to that shorter side and center-cropped,
    matching ``pixels.resize`` and ``pixels.center_crop``. They can then be decoded in strips, so
    only 32 rows count against ``max_bytes``. The exception is a progressive JPEG, which the codec
    must buffer in full at two bytes per sample.
    """
    if not 0 < max_bytes < 1 << 31:
        raise ValueError("max_bytes must be positive and below 2 GiB")
    _ensure_udfs_registered(spark)
    return lambda content: call_function(
        _DECODE, content, lit(max_bytes), lit(square or 0)
    )


def read_header_size(spark: SparkSession, content: Column) -> Column:
    """Read ``height`` and ``width`` from a JPEG or PNG header without decoding any pixels."""
    _ensure_udfs_registered(spark)
    return call_function(_MEASURE, content)


def get_memory_requirements(
    spark: SparkSession, content: Column, square: int
) -> Column:
    """Return the shape of a JPEG or PNG and the minimum ``max_bytes`` that ``jvm_decoder`` needs.

    The minimum is ``whole_bytes`` without ``square`` and ``square_bytes`` with it. Both are null
    for an image of 2 ** 31 pixels, which the codecs reject, and all fields are null if the header
    is unreadable. No pixels are decoded, so corruption after the header is not detected.
    """
    _ensure_udfs_registered(spark)
    return call_function(_WEIGH, content, lit(square))


def python_decoder(decode: Callable[[bytes], np.ndarray]) -> Decoder:
    """Create a decoder for other formats, such as DICOM, using a library on the executors.

    ``decode`` must return unsigned 8- or 16-bit samples of shape (height, width) or (height, width,
    channels) and raise ``ValueError`` or ``OSError`` for an unreadable file.
    """

    def decode_image(content: bytes | None) -> dict | None:
        if content is None:
            return None
        try:
            samples = np.atleast_3d(decode(content))
        except (ValueError, OSError):
            return None
        pixels = samples.astype(
            "u1" if samples.itemsize == 1 else ">u2", casting="safe"
        ).tobytes()
        return dict(zip(DECODED_IMAGE_TYPE.names, (*samples.shape, pixels)))

    def decode_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [decode_image(content) for content in contents.to_pylist()],
            DECODED_IMAGE_TYPE,
        )

    return arrow_udf(decode_batch, _DECODED_IMAGE_SCHEMA)


def _ensure_udfs_registered(spark: SparkSession) -> None:
    with _REGISTRATION_LOCK:
        if not spark.conf.get(_REGISTERED_CONF_KEY, None):
            _compile_and_register_udfs(spark)
            spark.conf.set(_REGISTERED_CONF_KEY, "true")


def _compile_and_register_udfs(spark: SparkSession) -> None:
    compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(
        resources.files(__package__).joinpath("ImageDecoder.java").read_text()
    )
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as archive:
        for name, bytecode in compiler.getBytecodes().items():
            archive.writestr(
                zipfile.ZipInfo(name.replace(".", "/") + ".class"), bytes(bytecode)
            )
    # JAR names must be unique across all sessions of an application.
    jar_path = (
        ScratchFolder(get_shared_folder(spark), "decoder")
        / f"wardset-{uuid4().hex}.jar"
    )
    jar_path.create(jar_buffer.getvalue())
    spark.sql(f"ADD JAR '{jar_path}'")

    java_session = spark._jsparkSession
    for name, (java_class, return_type) in _JAVA_UDFS.items():
        java_udf = compiler.getClassLoader().loadClass(java_class).newInstance()
        java_session.udf().register(
            name, java_udf, java_session.parseDataType(return_type.json())
        )
