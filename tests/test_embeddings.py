from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows, connect_duckdb, values
from tests.hospital import get_image_path, read_rows
from tests.pictures import expected_embedding, make_noise_image, png_bytes, decode_png
from wardset.clinical.studies import refresh_study_vectors
from wardset.imaging.models import PATCH_MODEL, FeatureModel
from wardset.imaging.pixels import model_input
from wardset.operators import images
from wardset.operators.embeddings import Embedder
from wardset.plans import embeddings as jobs
from wardset.plans.extraction_sql import STUDIES
from wardset.sources.image_store import ImageTable
from wardset.sources.saved import SavedTable

FILE_SCHEMA = "id int, content binary"


@pytest.fixture(scope="module")
def studies(hospital) -> list[dict]:
    """Return the cohort's studies, each with the content of its image file."""
    files = {row["path"]: row["content"] for row in read_rows(hospital, "cxr_files")}
    with connect_duckdb(hospital) as connection:
        result = connection.sql(STUDIES)
        rows = [dict(zip(result.columns, row)) for row in result.fetchall()]
    return [{**row, "content": files.get(get_image_path(row))} for row in rows]


@pytest.fixture(scope="module")
def cache(hospital) -> dict:
    rows = read_rows(hospital, "embedding_cache")
    return {row["study_id"]: row["image_embedding"] for row in rows}


def make_onnx_patch_model() -> bytes:
    """Build a synthetic ONNX equivalent of the patch model from a single SpaceToDepth node."""

    def field(number: int, *parts: bytes | int) -> bytes:
        if isinstance(parts[0], int):
            return bytes([number << 3, parts[0]])
        return bytes([number << 3 | 2, len(b"".join(parts))]) + b"".join(parts)

    float_tensor = field(2, field(1, field(1, 1)))
    int_attribute_type = b"\xa0\x01\x02"
    block_size = field(5, field(1, b"blocksize"), field(3, 32), int_attribute_type)
    node = field(
        1, field(1, b"x"), field(2, b"y"), field(4, b"SpaceToDepth"), block_size
    )
    graph_io = field(11, field(1, b"x"), float_tensor) + field(
        12, field(1, b"y"), float_tensor
    )
    return (
        field(1, 8)
        + field(7, node, field(2, b"patches"), graph_io)
        + field(8, field(2, 13))
    )


@pytest.mark.parametrize("arrow_rows", ["7", "10000"])
def test_model_receives_only_readable_images_in_full_batches(
    table, spark_settings, arrow_rows
):
    def report_batch_size(batch):
        assert batch.shape[1:] == (1, 224, 224) and batch.dtype == np.float32
        return np.full((len(batch), 2), len(batch))

    valid_png = png_bytes(make_noise_image(4, 4))
    files = table(
        FILE_SCHEMA, *enumerate([b""] * 64 + [valid_png] * 65 + [None])
    ).coalesce(1)
    vectors = Embedder(
        FeatureModel("sizes", lambda: report_batch_size, dimension=2)
    ).embed(files)
    sizes = [0] * 64 + [64] * 64 + [1, 0]
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_rows}):
        assert_rows(
            vectors, [(n, [size, size], size > 0) for n, size in enumerate(sizes)]
        )


def test_wrong_model_output_shape_raises_instead_of_returning_zeros(table):
    embedder = Embedder(
        FeatureModel("narrow", lambda: lambda batch: np.ones((len(batch), 3)))
    )
    with pytest.raises(Exception, match="narrow gave shape"):
        embedder.embed(
            table(FILE_SCHEMA, (0, png_bytes(make_noise_image(4, 4))))
        ).collect()


def test_fused_and_stepwise_embeddings_match(table):
    content = png_bytes(make_noise_image(30, 41, 3))
    files = table(FILE_SCHEMA, (0, content))
    preprocessed = images.transform_images(images.decode_images(files), model_input)
    features = images.infer_features(preprocessed, PATCH_MODEL)
    vector, _ = expected_embedding(content)
    assert_rows(
        images.pool_features(features, "features", 1024, 49),
        [(0, vector)],
        tolerance=0.01,
    )
    assert_rows(
        Embedder().embed(files), [(0, *expected_embedding(content))], tolerance=0.01
    )


def test_each_study_is_embedded_from_its_own_image(spark, hospital, studies, tmp_path):
    expected = [
        (s["study_id"], s["dicom_id"], *expected_embedding(s["content"]))
        for s in studies
    ]
    assert {row[-1] for row in expected} == {True, False}
    assert_rows(jobs.embed_images(spark, hospital), expected, tolerance=0.01)

    (tmp_path / "model.onnx").write_bytes(make_onnx_patch_model())
    onnx_vectors = jobs.embed_images_pretrained(
        spark, hospital, str(tmp_path / "model.onnx")
    )
    assert_rows(onnx_vectors, expected, tolerance=0.01)


def test_refresh_is_incremental_and_idempotent(
    spark, hospital, studies, cache, tmp_path
):
    pending = {
        s["study_id"]: s["content"]
        for s in studies
        if not any(cache.get(s["study_id"], []))
    }
    expected = [
        (key, "kept", cache[key], any(cache[key]))
        for key in cache.keys() - pending.keys()
    ]
    for key, content in pending.items():
        action = "retried" if key in cache else "inserted"
        expected.append((key, action, *expected_embedding(content)))
    image_count = spark.sparkContext.accumulator(0)

    def count_and_infer(batch):
        image_count.add(len(batch))
        return PATCH_MODEL.load()(batch)

    embedder = Embedder(FeatureModel("counting", lambda: count_and_infer))
    first_run = jobs.refresh_embedding_store(
        spark, hospital, str(tmp_path), embedder=embedder
    )
    assert_rows(first_run, expected, tolerance=0.01)
    assert image_count.value == sum(
        decode_png(content) is not None for content in pending.values()
    )

    second_run = jobs.refresh_embedding_store(spark, hospital, str(tmp_path))
    assert_rows(
        second_run.drop("action"), first_run.drop("action").collect(), tolerance=0
    )
    assert "inserted" not in values(second_run, "action")


def test_study_is_reembedded_when_its_first_image_changes(spark, table, tmp_path):
    contents = {
        name: png_bytes(make_noise_image(4, 4, seed=ord(name))) for name in "ab"
    }
    files = [
        (f"files/p1/p1/s2/{name}.jpg", content) for name, content in contents.items()
    ]
    store = ImageTable(table("path string, content binary", *files))
    vectors = SavedTable(spark, str(tmp_path))
    for name, content in contents.items():
        study = table("subject_id long, study_id long, dicom_id string", (1, 2, name))
        refresh_study_vectors(study, vectors, store, Embedder())
        assert_rows(
            vectors.read(), [(2, name, *expected_embedding(content))], tolerance=0.01
        )


def test_coverage_classifies_every_study(spark, hospital, studies, cache):
    patients_by_state = defaultdict(list)
    for study in studies:
        vector = cache.get(study["study_id"])
        content = study["content"]
        cache_state = (
            "absent" if vector is None else "vector" if any(vector) else "zeros"
        )
        decode_state = "unreadable" if decode_png(content) is None else "readable"
        file_state = "missing" if content is None else decode_state
        patients_by_state[cache_state, file_state].append(study["subject_id"])
    expected = [
        (*states, len(ids), len(set(ids))) for states, ids in patients_by_state.items()
    ]
    assert_rows(jobs.embedding_coverage(spark, hospital), expected)
