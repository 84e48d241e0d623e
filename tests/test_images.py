import hashlib

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.hospital import get_image_path, read_rows
from tests.pictures import (
    expected_model_input,
    expected_vector,
    encode_jpeg,
    make_jpeg_with_known_samples,
    make_noise_image,
    png_bytes,
    make_png_chunk,
    decode_png,
    override_header_size,
)
from wardset.imaging import pixels
from wardset.imaging.arrays import unpack_images
from wardset.imaging.decoders import python_decoder
from wardset.operators import images
from wardset.operators.embeddings import Embedder
from wardset.plans import images as jobs
from wardset.plans.streams import follow_image_files
from wardset.sources.image_store import ImageFolder
from wardset.sources.tables import scan_table


@pytest.fixture
def decode(table):
    def decode_contents(*contents, decoder=None) -> list:
        files = table("id int, content binary", *enumerate(contents))
        decoded = images.decode_images(files, decoder).toArrow().sort_by("id")
        return list(unpack_images(decoded["image"].combine_chunks()))

    return decode_contents


def test_png_samples_are_decoded_exactly(decode):
    originals = [make_noise_image(5, 7, channels) for channels in (1, 2, 3, 4)] + [
        make_noise_image(1, 1)
    ]
    for actual, original in zip(decode(*map(png_bytes, originals)), originals):
        np.testing.assert_array_equal(actual, original)


def test_decodes_16_bit_indexed_and_color_keyed_pngs(decode):
    gray = make_noise_image(3, 4)
    palette = make_noise_image(1, 256, 3)[0]
    gray_16_bit, indexed, color_keyed = decode(
        png_bytes((gray.astype(np.uint16) * 257).astype(">u2")),
        png_bytes(gray, make_png_chunk(b"PLTE", palette.tobytes()), color_type=3),
        png_bytes(gray, make_png_chunk(b"tRNS", b"\0\0")),
    )
    np.testing.assert_array_equal(gray_16_bit, gray)
    np.testing.assert_array_equal(indexed, palette[gray[:, :, 0]])
    np.testing.assert_array_equal(color_keyed, gray)


def test_jpeg_decoding_preserves_gray_levels_and_channel_order(spark, decode):
    gradient = np.add.outer(np.arange(30) * 3, np.arange(41) * 2).astype(np.uint8)[
        :, :, None
    ]
    red = np.full((16, 16, 3), (200, 40, 10), np.uint8)
    decoded = decode(encode_jpeg(spark, gradient), encode_jpeg(spark, red))
    for actual, original in zip(decoded, (gradient, red)):
        np.testing.assert_allclose(actual.astype(int), original, atol=3)


def test_corrupt_files_decode_to_null_without_affecting_later_rows(spark, table):
    png = png_bytes(make_noise_image(20, 20))
    jpeg = encode_jpeg(spark, make_noise_image(20, 20))
    # Synthetic corruption: truncation at every length, huge header dimensions and non-image bytes.
    corrupt = [
        original[:length] for original in (png, jpeg) for length in range(len(original))
    ]
    corrupt += [
        png[:16] + b"\0\0\xa0\0" * 2 + png[24:],
        b"<error/>",
        b"\xff\xd8\xff\xd9",
        None,
    ]
    rows = [
        row
        for content in corrupt
        for row in ((False, content), (True, png), (True, jpeg))
    ]
    decoded = images.decode_images(
        table("whole boolean, content binary", *rows).repartition(2)
    )
    assert decoded.where("whole = isnull(image)").count() == 0
    assert decoded.count() == len(rows)


def test_jpeg_with_known_samples_is_within_tolerance(table, decode):
    content, samples = make_jpeg_with_known_samples(5, 7)
    np.testing.assert_allclose(decode(content)[0], samples, atol=1)
    vectors = Embedder().embed(table("content binary", (content,)))
    assert_rows(vectors, [(expected_vector(samples), True)], tolerance=8.2)


def test_16_bit_samples_preserve_precision(decode):
    samples_12_bit = np.arange(4096, dtype=np.uint16).reshape(64, 64, 1)
    python_decoded = decode(b"", decoder=python_decoder(lambda content: samples_12_bit))
    for actual in (*decode(png_bytes(samples_12_bit.astype(">u2"))), *python_decoded):
        np.testing.assert_allclose(actual * 257, samples_12_bit, atol=0.01)


def test_inflated_header_dimensions_decode_to_null_in_batch_and_stream(
    spark, table, tmp_path
):
    # Synthetic corruption: each header declares about 2 GB, and the tasks share a 3 GB heap.
    jpeg = encode_jpeg(spark, make_noise_image(800, 800))
    png = png_bytes(make_noise_image(600, 600))
    padded_jpeg = jpeg + b"\0" * 5_000_000
    # This JPEG ends exactly where a restart marker is expected, after its 10,000 blocks.
    restart_jpeg = padded_jpeg.replace(b"\xff\xda", b"\xff\xdd\0\4\x27\x10\xff\xda", 1)
    originals = (jpeg, padded_jpeg, restart_jpeg, png)
    corrupt = [override_header_size(content, 46_000, 46_000) for content in originals]
    corrupt.append(override_header_size(png, 1, 2_000_000_000))
    assert min(map(len, corrupt)) > 300_000
    rows = [("bad", content) for content in corrupt * 4] + [
        ("good", jpeg),
        ("good", png),
    ]
    files = table("path string, content binary", *rows).repartition(4)
    files.write.parquet(str(tmp_path / "cxr_files"))
    streamed = follow_image_files(spark, str(tmp_path), str(tmp_path / "output"))
    for vectors in (Embedder().embed(files.sortWithinPartitions("path")), streamed):
        assert_rows(
            vectors.select("path", "embedding_ok"), [(p, p == "good") for p, _ in rows]
        )


def test_decodes_valid_large_uniform_image(spark, decode):
    uniform_image = np.full((4_200, 4_100, 1), 90, np.uint8)
    for actual in decode(png_bytes(uniform_image), encode_jpeg(spark, uniform_image)):
        assert np.array_equal(actual, uniform_image)


def test_python_decoder_supports_custom_formats(decode):
    two_row_decoder = python_decoder(
        lambda content: np.frombuffer(content, np.uint8).reshape(2, -1)
    )
    valid, malformed, missing = decode(
        b"\1\2\3\4", b"\1\2\3", None, decoder=two_row_decoder
    )
    assert valid.tolist() == [[[1], [2]], [[3], [4]]]
    assert malformed is None and missing is None


def test_grayscale_includes_alpha_and_normalize_spans_full_range():
    assert pixels.grayscale(np.array([[[0, 0, 0, 255]]], np.uint8)).item() == 63.75
    assert pixels.normalize(np.array([0, 127.5, 255], np.float32)).tolist() == [
        -1024,
        0,
        1024,
    ]


def test_center_crop_rounds_offset_half_to_even_and_pads_small_images():
    assert pixels.resized_shape(np.empty((448, 672, 1))) == (224, 336)
    assert [pixels.crop_start(length) for length in (224, 225, 227, 336)] == [
        0,
        0,
        2,
        56,
    ]
    assert pixels.center_crop(np.ones((1, 4, 1)), 2)[:, :, 0].tolist() == [
        [1, 1],
        [0, 0],
    ]


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (20, 33, 4), (227, 224, 1), (700, 451, 3), (2, 30_000, 1)]
)
def test_model_input_matches_reference_interpolation(shape):
    samples = make_noise_image(*shape)
    actual = pixels.model_input(samples)[:, :, 0]
    np.testing.assert_allclose(actual, expected_model_input(samples), atol=0.01)


def test_stepwise_preprocessing_matches_model_input(table):
    samples = make_noise_image(9, 14, 3)
    files = table("id int, content binary", (0, png_bytes(samples)), (1, b""))
    gray = images.grayscale_images(images.decode_images(files))
    cropped = images.center_crop_images(
        images.resize_images(images.normalize_images(gray))
    )
    valid, invalid = (row.image for row in sorted(cropped.collect()))
    assert valid[:3] == (224, 224, 1) and invalid is None
    np.testing.assert_allclose(
        valid.pixels, expected_model_input(samples).ravel(), atol=0.01
    )


def test_pooling_preserves_negative_values_and_rejects_malformed_maps(table):
    maps = [[1, 2, 3, 4, -5, -6, -7, -8], [1] * 7, [1] * 7 + [None], None]
    pooled = images.pool_features(
        table("id int, x array<float>", *enumerate(maps)), "x", 2, 4
    )
    assert_rows(pooled, [(0, [2.5, -6.5]), (1, None), (2, None), (3, None)])


def expected_rows(hospital: str, describe, fallback: tuple) -> list[tuple]:
    files = [
        (row["path"], decode_png(row["content"]))
        for row in read_rows(hospital, "cxr_files")
    ]
    return [
        (path, *(fallback if image is None else describe(image)))
        for path, image in files
    ]


def test_decode_job_reports_and_saves_all_pixels(spark, hospital, tmp_path):
    def describe(image):
        middle_row = image[len(image) // 2].ravel().tolist()
        return (True, *image.shape, middle_row, image.mean(axis=(0, 1)).tolist())

    report = jobs.decode_images(spark, hospital, str(tmp_path))
    assert_rows(report, expected_rows(hospital, describe, (False, *[None] * 5)))
    saved = spark.read.parquet(str(tmp_path / "v00000001")).select(
        "path", "image.pixels"
    )
    assert_rows(
        saved, expected_rows(hospital, lambda image: (image.tobytes(),), (None,))
    )


def test_normalize_job_matches_reference(spark, hospital):
    def describe(image):
        gray = (2 * image.mean(axis=2) / 255 - 1) * 1024
        return (
            *gray.shape,
            gray.min(),
            gray.max(),
            gray.mean(),
            gray[len(gray) // 2].tolist(),
        )

    expected = expected_rows(hospital, describe, (None,) * 6)
    assert_rows(jobs.normalize_images(spark, hospital), expected, tolerance=0.01)


def test_resize_crop_job_matches_reference(spark, hospital):
    def describe(image):
        height, width = (224 * side // min(image.shape[:2]) for side in image.shape[:2])
        top = round((height - 224) / 2)
        left = round((width - 224) / 2)
        cropped = expected_model_input(image)
        return height, width, top, left, cropped.mean(), cropped.diagonal().tolist()

    expected = expected_rows(hospital, describe, (None,) * 6)
    assert_rows(jobs.resize_crop_images(spark, hospital), expected, tolerance=0.01)


def test_complete_sample_files_match_metadata_dimensions(spark, sample):
    metadata = read_rows(sample, "cxr_metadata")
    sizes = {get_image_path(row): (row["n_rows"], row["n_columns"]) for row in metadata}
    expected = [
        (
            row["path"],
            *(sizes[row["path"].lower()] if len(row["content"]) > 60 else (None, None)),
        )
        for row in read_rows(sample, "cxr_files")
    ]
    assert_rows(
        jobs.decode_images(spark, sample).select("path", "height", "width"), expected
    )


def test_folder_scan_matches_written_file_sizes_and_checksums(
    spark, hospital, tmp_path
):
    ImageFolder(str(tmp_path)).write(scan_table(spark, hospital, "cxr_files"))
    files = {
        row["path"]: (
            True,
            len(row["content"]),
            hashlib.sha256(row["content"]).hexdigest(),
        )
        for row in read_rows(hospital, "cxr_files")
    }
    expected = [
        (
            row["dicom_id"],
            get_image_path(row),
            *files.get(get_image_path(row), (False, None, None)),
        )
        for row in read_rows(hospital, "cxr_metadata")
    ]
    assert_rows(jobs.scan_images(spark, hospital, image_folder=str(tmp_path)), expected)
