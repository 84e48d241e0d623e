"""Tests for decoding within a memory budget and extracting only the model's square crop."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.pictures import (
    expected_model_input,
    expected_vector,
    make_flat_progressive_jpeg,
    encode_jpeg,
    make_noise_image,
    make_one_bit_png,
    png_bytes,
    make_png_chunk,
)
from wardset.imaging import pixels
from wardset.imaging.arrays import pack_images, unpack_images
from wardset.imaging.decoders import jvm_decoder, get_memory_requirements
from wardset.operators import images
from wardset.operators.embeddings import Embedder
from wardset.operators.images import decode_images
from wardset.plans import images as jobs
from wardset.plans.streams import follow_image_files
from wardset.session import run_jobs_concurrently


@pytest.fixture
def decode(spark, table):
    def decode_contents(contents: list[bytes], **options) -> list:
        files = table("id int, content binary", *enumerate(contents))
        decoded = (
            decode_images(files, jvm_decoder(spark, **options)).toArrow().sort_by("id")
        )
        return list(unpack_images(decoded["image"].combine_chunks()))

    return decode_contents


def test_crop_decoded_in_strips_matches_full_image_crop(spark, decode):
    palette = make_png_chunk(b"PLTE", make_noise_image(1, 256, 3).tobytes())
    shapes = [
        (901, 450, 1),
        (450, 677, 3),
        (449, 449, 4),
        (70, 3_000, 2),
        (250_000, 1, 1),
    ]
    files = [png_bytes(make_noise_image(*shape)) for shape in shapes]
    files += [
        png_bytes(make_noise_image(700, 501, 3), interlaced=True),
        png_bytes(make_noise_image(500, 700, 2).view(">u2")),
        png_bytes(make_noise_image(500, 700), palette, color_type=3),
        make_one_bit_png(496),
        *(
            encode_jpeg(spark, make_noise_image(610, 480, channels))
            for channels in (1, 3)
        ),
        make_flat_progressive_jpeg(512),
    ]
    full_images = decode(files)
    assert min(image.size for image in full_images) > 200_000
    for crops in (
        decode(files, square=224),
        decode(files, square=224, max_bytes=200_000)[:-1],
    ):
        for crop, full_image in zip(crops, full_images):
            assert crop.shape == (224, 224, full_image.shape[2])
            np.testing.assert_allclose(
                *map(pixels.model_input, (crop, full_image)), atol=0.01
            )


def test_file_truncated_below_crop_region_is_unreadable(spark, decode):
    # Simulate corruption at the very end of tall images.
    png = png_bytes(make_noise_image(2_000, 300))
    jpeg = encode_jpeg(spark, make_noise_image(2_000, 300))
    assert (
        decode([png[:-20], png[:-900] + png[-12:], jpeg[:-900]], square=224)
        == [None] * 3
    )


def test_memory_budget_applies_to_decoded_bytes(decode):
    palette = make_png_chunk(b"PLTE", make_noise_image(1, 256, 3).tobytes())
    files = [
        png_bytes(make_noise_image(8, 12, 8).view(">u2")),
        png_bytes(make_noise_image(16, 16), palette, color_type=3),
    ]
    assert [image.shape for image in decode(files, max_bytes=768)] == [
        (8, 12, 4),
        (16, 16, 3),
    ]
    assert decode(files, max_bytes=767) == [None, None]


def test_strip_decoding_fits_small_budget_unless_progressive_or_too_wide(spark, decode):
    files = [
        encode_jpeg(spark, make_noise_image(512, 512)),
        make_flat_progressive_jpeg(512),
    ]
    files.append(png_bytes(make_noise_image(32, 7_000)))
    sequential, progressive, too_wide = decode(files, square=224, max_bytes=32 * 512)
    assert sequential is not None and progressive is None and too_wide is None


def test_memory_requirements_equal_minimum_sufficient_budgets(spark, table):
    palette = make_png_chunk(b"PLTE", make_noise_image(1, 256, 3).tobytes())
    contents = [
        png_bytes(make_noise_image(20, 30, 4)),
        png_bytes(make_noise_image(500, 450, 2).view(">u2"), interlaced=True),
        png_bytes(make_noise_image(9, 30_000), palette, color_type=3),
        encode_jpeg(spark, make_noise_image(610, 480, 3)),
        make_flat_progressive_jpeg(512),
    ]
    for content in contents:
        file_df = table("content binary", (content,))
        required = file_df.select(
            get_memory_requirements(spark, file_df.content, 224)
        ).first()[0]
        is_decoded_cols = [
            jvm_decoder(spark, budget - shortfall, crop_size)(
                file_df.content
            ).isNotNull()
            for budget, crop_size in (
                (required.whole_bytes, None),
                (required.square_bytes, 224),
            )
            for shortfall in (0, 1)
        ]
        assert file_df.select(is_decoded_cols).first() == (True, False, True, False)


def test_distinguishes_oversized_images_from_corrupt_files(spark, table, tmp_path):
    # Synthetic files; the last three have no image header.
    cases = [
        ("small", png_bytes(make_noise_image(10, 20, 3)), 600, 600, "whole"),
        ("tall", png_bytes(make_noise_image(3_000, 100)), 300_000, 3_200, "square"),
        ("progressive", make_flat_progressive_jpeg(512), 524_288, 524_288, "nothing"),
        ("beyond the codec", make_flat_progressive_jpeg(48_000), None, None, "nothing"),
        ("text", b"Not found", None, None, None),
        ("empty", b"", None, None, None),
        ("null", None, None, None, None),
    ]
    files = table("path string, content binary", *(case[:2] for case in cases))
    files.write.parquet(str(tmp_path / "cxr_files"))
    result = jobs.image_memory_needs(spark, str(tmp_path), 3_200).drop(
        "height", "width", "channels"
    )
    assert_rows(result, [(path, *rest) for path, _, *rest in cases])


def test_grayscale_palette_decodes_to_single_channel(decode):
    expected = np.kron([[255, 0], [0, 0]], np.ones((16, 16)))[:, :, None]
    np.testing.assert_array_equal(decode([make_one_bit_png(32)])[0], expected)


def test_jobs_handle_two_gigapixel_decompression_bomb(spark, table, tmp_path):
    small = make_noise_image(30, 40)
    rows = [("huge", make_one_bit_png(46_000)), ("small", png_bytes(small))]
    files = table("path string, content binary", *rows)
    source = str(tmp_path)
    files.write.parquet(f"{source}/cxr_files")
    quadrants = np.kron([[255, 0], [0, 0]], np.ones((112, 112)))[:, :, None]
    expected = [
        ("huge", expected_vector(quadrants), True),
        ("small", expected_vector(small), True),
    ]
    batch_df = Embedder().embed(files)
    run_stream = partial(follow_image_files, spark, source)
    run_jobs_concurrently(
        spark,
        lambda: assert_rows(batch_df, expected, tolerance=0.01),
        lambda: assert_rows(run_stream(f"{source}/output"), expected, tolerance=0.01),
    )
    decoded = jobs.decode_images(spark, source).select("path", "readable")
    assert_rows(decoded, [("huge", False), ("small", True)])


def test_resize_job_reports_crop_for_large_image(spark, table, tmp_path):
    image = make_noise_image(672, 1_011)
    files = table("path string, content binary", ("wide", png_bytes(image)))
    files.write.parquet(str(tmp_path / "cxr_files"))
    crop = expected_model_input(image)
    expected = ("wide", 224, 337, 0, 56, crop.mean(), crop.diagonal().tolist())
    assert_rows(
        jobs.resize_crop_images(spark, str(tmp_path), 50_000),
        [expected],
        tolerance=0.01,
    )


@pytest.mark.parametrize("shape", [(200_000, 1, 4), (1, 200_000, 4), (900, 220, 1)])
def test_model_input_memory_is_bounded_for_extreme_aspect_ratios(shape):
    image = make_noise_image(*shape)
    tracemalloc.start()
    crop = pixels.model_input(image)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 << 20
    np.testing.assert_allclose(crop[:, :, 0], expected_model_input(image), atol=0.01)


def test_resize_returns_null_when_output_exceeds_memory_budget(table):
    shapes = [(10, 20, 3), (10, 21, 3), (200_000, 1, 1)]
    files = table(
        "id int, content binary",
        *enumerate(png_bytes(make_noise_image(*s)) for s in shapes),
    )

    def get_resized_widths(**options):
        return images.resize_images(decode_images(files), **options).select(
            "id", "image.width"
        )

    assert_rows(
        get_resized_widths(max_bytes=224 * 448 * 3 * 4),
        [(0, 448), (1, None), (2, None)],
    )
    assert_rows(get_resized_widths(), [(0, 448), (1, 470), (2, None)])


def test_worker_emits_large_images_in_small_batches(table, monkeypatch):
    def pack_batch_sizes(batch: list) -> pa.Array:
        return pack_images(
            [None if i is None else np.full((1, 1, 1), len(batch)) for i in batch]
        )

    monkeypatch.setattr(images, "pack_images", pack_batch_sizes)
    # As floats, three X-rays of this size just exceed the worker's output buffer limit.
    large = png_bytes(np.zeros((3_056, 2_544, 1), np.uint8))
    small = png_bytes(make_noise_image(2, 2))
    contents = [large] * 4 + [None, small, large, large] + [small] * 65
    files = table("id int, content binary", *enumerate(contents)).coalesce(1)
    batch_sizes = images.grayscale_images(decode_images(files)).selectExpr(
        "id", "image.pixels[0]"
    )
    assert_rows(
        batch_sizes, list(enumerate([3, 3, 3, 5, None, 5, 5, 5, *[64] * 64, 1]))
    )
