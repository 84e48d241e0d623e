"""Synthetic image files and a slow, simple reference implementation of the image pipeline."""

import math
import struct
import zlib
from collections.abc import Iterable

import numpy as np

_COLOR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}

# PNG interlacing passes as (first row, first column, row step, column step).
_ADAM7 = [
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
]
_ADAM7 += [(1, 0, 2, 1)]


def make_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png_bytes(
    samples: np.ndarray,
    extra: bytes = b"",
    color_type: int | None = None,
    interlaced: bool = False,
) -> bytes:
    """Encode 8-bit or big-endian 16-bit samples of shape (height, width, channels) as a PNG."""
    height, width, channels = samples.shape
    color_type = _COLOR_TYPES[channels] if color_type is None else color_type
    passes = (
        [samples[y::dy, x::dx] for y, x, dy, dx in _ADAM7] if interlaced else [samples]
    )
    scanlines = (row.tobytes() for subimage in passes for row in subimage if row.size)
    return _assemble_png(
        (width, height, 8 * samples.itemsize, color_type, 0, 0, interlaced),
        scanlines,
        extra,
    )


def make_one_bit_png(side: int) -> bytes:
    """Build a valid, highly compressed PNG that is black except for a white top-left quadrant."""
    black_half = bytes(side // 16)
    scanlines = [b"\xff" * len(black_half) + black_half] * (side // 2) + [
        black_half + black_half
    ] * (side // 2)
    return _assemble_png((side, side, 1, 0, 0, 0, 0), scanlines)


def _assemble_png(
    header: tuple, scanlines: Iterable[bytes], extra: bytes = b""
) -> bytes:
    compressor = zlib.compressobj()
    data = (
        b"".join(compressor.compress(b"\0" + row) for row in scanlines)
        + compressor.flush()
    )
    prefix = b"\x89PNG\r\n\x1a\n" + make_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", *header)
    )
    return prefix + extra + make_png_chunk(b"IDAT", data) + make_png_chunk(b"IEND", b"")


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode an 8-bit PNG from ``png_bytes``, or return None if it is not a complete PNG."""
    if not content or not content.endswith(make_png_chunk(b"IEND", b"")):
        return None
    width, height = struct.unpack(">II", content[16:24])
    scanlines = np.frombuffer(zlib.decompress(content[41:-16]), np.uint8).reshape(
        height, -1
    )
    return scanlines[:, 1:].reshape(height, width, -1)


def encode_jpeg(spark, samples: np.ndarray) -> bytes:
    """Encode grayscale or RGB samples as a JPEG using the JVM's ImageIO."""
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio.ImageIO
    output = java.io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(java.io.ByteArrayInputStream(png_bytes(samples))), "jpeg", output
    )
    return bytes(output.toByteArray())


def make_jpeg_with_known_samples(
    blocks_high: int, blocks_wide: int
) -> tuple[bytes, np.ndarray]:
    """Return a grayscale baseline JPEG built from random DCT coefficients, and its exact samples."""
    shape = (blocks_high, blocks_wide, 8, 8)
    coefficients = np.random.default_rng(0).choice(
        [*range(-60, 0), *range(1, 61)], shape
    )
    zigzag = sorted(
        np.ndindex(8, 8), key=lambda index: (sum(index), index[1 - sum(index) % 2])
    )
    bits, previous_dc = [], 0
    for block in coefficients.reshape(-1, 8, 8).tolist():
        for value in [block[0][0] - previous_dc, *(block[v][u] for v, u in zigzag[1:])]:
            # Both Huffman tables encode the symbol for an n-bit value as the four-bit code n.
            size = abs(value).bit_length()
            bits.append(
                f"{size << size | (value - (value < 0)) % 2**size:0{4 + size}b}"
            )
        previous_dc = block[0][0]
    bitstream = "".join(bits) + "1" * 7
    scan_data = int(bitstream[: len(bitstream) // 8 * 8], 2).to_bytes(
        len(bitstream) // 8
    )
    huffman_table = bytes([0, 0, 0, 11, *[0] * 12, *range(11)])
    segments = {
        0xDB: bytes([0, *[1] * 64]),
        0xC0: struct.pack(
            ">BHHBBBB", 8, 8 * blocks_high, 8 * blocks_wide, 1, 1, 0x11, 0
        ),
        0xC4: b"\x00" + huffman_table + b"\x10" + huffman_table,
        0xDA: bytes([1, 1, 0, 0, 63, 0]),
    }
    basis = np.cos(np.outer(np.arange(8) + 0.5, np.arange(8)) * np.pi / 8) / np.sqrt(
        [8, *[4] * 7]
    )
    samples = (
        (basis @ coefficients @ basis.T + 128)
        .swapaxes(1, 2)
        .reshape(8 * blocks_high, -1, 1)
    )
    return _assemble_jpeg(segments, scan_data), samples.clip(0, 255)


def make_flat_progressive_jpeg(side: int) -> bytes:
    """Build a grayscale progressive JPEG whose only scan encodes each block's mean of 128 in one bit."""
    segments = {
        0xDB: bytes([0, *[1] * 64]),
        0xC2: struct.pack(">BHHBBBB", 8, side, side, 1, 1, 0x11, 0),
        0xC4: bytes([0, 1, *[0] * 15, 0]),
        0xDA: bytes([1, 1, 0, 0, 0, 0]),
    }
    return _assemble_jpeg(segments, bytes((side // 8) ** 2 // 8))


def _assemble_jpeg(segments: dict[int, bytes], scan_data: bytes) -> bytes:
    header = (
        struct.pack(">BBH", 255, marker, len(body) + 2) + body
        for marker, body in segments.items()
    )
    return (
        b"\xff\xd8"
        + b"".join(header)
        + scan_data.replace(b"\xff", b"\xff\0")
        + b"\xff\xd9"
    )


def override_header_size(content: bytes, height: int, width: int) -> bytes:
    """Return a deliberately corrupted copy of a JPEG or PNG whose header declares the given size."""
    if content.startswith(b"\xff"):
        offset = content.index(b"\xff\xc0") + 5
        return (
            content[:offset] + struct.pack(">HH", height, width) + content[offset + 4 :]
        )
    header = make_png_chunk(b"IHDR", struct.pack(">II", width, height) + content[24:29])
    return content[:8] + header + content[33:]


def make_noise_image(
    height: int, width: int, channels: int = 1, seed: int = 0
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def expected_model_input(samples: np.ndarray) -> np.ndarray:
    """Compute the expected model input using one interpolation matrix per axis."""
    gray = (2 * samples.mean(axis=2) / 255 - 1) * 1024
    row_weights, column_weights = (
        _interpolation_matrix(size, 224 * size // min(gray.shape))
        for size in gray.shape
    )
    return row_weights @ gray @ column_weights.T


def expected_embedding(content: bytes | None) -> tuple[list[float], bool]:
    """Return (patch model embedding, True) for a ``png_bytes`` file, or (zeros, False) if undecodable."""
    samples = decode_png(content)
    if samples is None:
        return [0.0] * 1024, False
    return expected_vector(samples), True


def expected_vector(samples: np.ndarray) -> list[float]:
    model_input = expected_model_input(samples)
    offsets = range(0, 224, 32)
    patches = [
        model_input[top : top + 32, left : left + 32]
        for top in offsets
        for left in offsets
    ]
    return np.mean(patches, axis=0).ravel().tolist()


def _interpolation_matrix(source_size: int, scaled_size: int) -> np.ndarray:
    matrix = np.zeros((224, source_size))
    for index in range(224):
        position = (
            index + round((scaled_size - 224) / 2) + 0.5
        ) * source_size / scaled_size - 0.5
        position = min(max(position, 0), source_size - 1)
        matrix[index, math.floor(position)] += 1 - position % 1
        matrix[index, math.ceil(position)] += position % 1
    return matrix
